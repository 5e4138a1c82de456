WITH {day_r_reviews}
SELECT ck AS parent_asin, count(*) AS approx_reviews
FROM rr WHERE ck IS NOT NULL GROUP BY ck
HAVING count(*) >= 0.01 * (SELECT count(*) FROM rr)
