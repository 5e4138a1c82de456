WITH {day_l_staging}
SELECT parent_asin, product_title,
       count(*) FILTER (WHERE user_rating >= 4) AS positive_reviews,
       count(*) FILTER (WHERE user_rating = 3) AS neutral_reviews,
       count(*) FILTER (WHERE user_rating <= 2) AS negative_reviews,
       ((count(*) FILTER (WHERE user_rating >= 4) * 20000 + count(*)) // (2 * count(*))) / 100.0 AS pct_positive_reviews
FROM joined
GROUP BY parent_asin, product_title
