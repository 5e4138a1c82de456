WITH {day_r_reviews}
SELECT ck AS parent_asin, count(DISTINCT parent_asin) AS raw_variants, count(*) AS rows
FROM rr WHERE ck IS NOT NULL GROUP BY ck HAVING count(DISTINCT parent_asin) >= 2
