WITH {day_l_staging}
SELECT parent_asin,
       count(*) AS total_reviews,
       count(*) FILTER (WHERE review_message IS NULL) AS reviews_without_text,
       ((count(*) FILTER (WHERE review_message IS NULL) * 20000 + count(*)) // (2 * count(*))) / 100.0 AS pct_reviews_without_text,
       avg(number_of_helpful_votes) AS avg_helpful_votes
FROM joined
GROUP BY parent_asin
