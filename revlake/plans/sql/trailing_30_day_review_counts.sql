WITH {day_r_reviews},
d AS (SELECT day_utc AS day, count(*) AS reviews FROM rr GROUP BY 1)
SELECT d.day, d.reviews,
       (SELECT count(*) FROM rr WHERE rr.day_utc BETWEEN d.day - 29 AND d.day) AS reviews_30d,
       (SELECT avg(cr) FROM rr WHERE rr.day_utc BETWEEN d.day - 29 AND d.day) AS avg_rating_30d
FROM d
