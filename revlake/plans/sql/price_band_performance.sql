WITH {day_l_staging}
SELECT CAST(CASE WHEN price >= 100 THEN 100 WHEN price >= 50 THEN 50 WHEN price >= 25 THEN 25
                 WHEN price >= 10 THEN 10 WHEN price >= 0 THEN 0 END AS DECIMAL(10,2)) AS band_floor,
       count(*) AS reviews, count(DISTINCT parent_asin) AS products, avg(user_rating) AS avg_user_rating,
       count(*) FILTER (WHERE user_rating = 5) / count(*) AS five_star_share
FROM joined GROUP BY 1
