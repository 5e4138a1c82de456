WITH {day_l_staging}
SELECT parent_asin, count(*) AS reviews, CAST(sum(helpful_vote) AS BIGINT) AS helpful_votes
FROM stg_reviews r
WHERE r.parent_asin IS NULL
   OR NOT EXISTS (SELECT 1 FROM stg_meta m WHERE m.parent_asin = r.parent_asin)
GROUP BY parent_asin
