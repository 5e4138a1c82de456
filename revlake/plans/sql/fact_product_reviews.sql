WITH {day_l_staging}
SELECT parent_asin, product_title,
       count(review_message) AS number_of_reviews,
       avg(user_rating) AS avg_rating,
       CAST(sum(number_of_helpful_votes) AS BIGINT) AS total_helpful_votes,
       max(price) AS current_price
FROM joined
GROUP BY parent_asin, product_title
ORDER BY number_of_reviews
