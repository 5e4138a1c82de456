WITH {day_l_staging}
SELECT parent_asin,
       max(product_title) AS product_title,
       max(seller) AS seller,
       max(price) AS price,
       count(*) AS total_reviews,
       avg(user_rating) AS avg_user_rating,
       count(*) FILTER (WHERE user_rating = 5) AS five_star_reviews,
       count(*) FILTER (WHERE user_rating = 1) AS one_star_reviews,
       count(*) FILTER (WHERE review_message IS NULL) AS reviews_without_message
FROM joined
GROUP BY parent_asin
