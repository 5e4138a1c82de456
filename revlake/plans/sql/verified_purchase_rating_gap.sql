WITH {day_r_reviews}
SELECT ck AS parent_asin,
       count(*) FILTER (WHERE verified_purchase) AS verified_reviews,
       count(*) FILTER (WHERE NOT verified_purchase) AS unverified_reviews,
       count(*) FILTER (WHERE verified_purchase IS NULL) AS unknown_reviews,
       avg(cr) FILTER (WHERE verified_purchase) AS avg_verified,
       avg(cr) FILTER (WHERE NOT verified_purchase) AS avg_unverified,
       avg(cr) FILTER (WHERE verified_purchase) - avg(cr) FILTER (WHERE NOT verified_purchase) AS gap
FROM rr GROUP BY ck
