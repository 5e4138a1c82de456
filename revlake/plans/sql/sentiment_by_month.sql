WITH {day_r_reviews}
SELECT month_utc AS month, count(*) AS reviews,
       count(*) FILTER (WHERE cr >= 4) AS positive_reviews,
       count(*) FILTER (WHERE cr = 3) AS neutral_reviews,
       count(*) FILTER (WHERE cr <= 2) AS negative_reviews,
       ((count(*) FILTER (WHERE cr >= 4) * 20000 + count(*)) // (2 * count(*))) / 100.0 AS pct_positive_reviews
FROM rr GROUP BY 1
