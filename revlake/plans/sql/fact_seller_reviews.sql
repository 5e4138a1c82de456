WITH {day_l_staging}
SELECT seller,
       count(*) AS total_reviews,
       count(*) FILTER (WHERE review_message IS NULL) AS reviews_without_message,
       count(*) FILTER (WHERE user_rating = 5) AS five_star_reviews,
       count(*) FILTER (WHERE user_rating = 1) AS one_star_reviews,
       avg(user_rating) AS avg_rating,
       count(*) FILTER (WHERE review_message IS NULL) / count(*) AS pct_reviews_without_message,
       count(*) FILTER (WHERE user_rating = 5) / count(*) AS pct_five_star_reviews,
       count(*) FILTER (WHERE user_rating = 1) / count(*) AS pct_one_star_reviews
FROM joined
GROUP BY seller
ORDER BY total_reviews DESC
