WITH {day_l_staging},
rt AS (
  SELECT NULLIF(trim(CAST(parent_asin AS VARCHAR), {ws}), '') AS parent_asin,
         CASE WHEN rating BETWEEN 1 AND 5 AND NOT isnan(rating) THEN CAST(round(rating) AS INTEGER) END AS stars,
         strftime(timezone('UTC', review_time), '%Y-%m') AS month
  FROM review_snapshots WHERE run_date = (SELECT l FROM day_l)
)
SELECT m.seller, rt.month, count(*) AS reviews, avg(rt.stars) AS avg_rating,
       count(*) FILTER (WHERE rt.stars = 1) AS one_star_reviews
FROM rt LEFT JOIN stg_meta m ON rt.parent_asin = m.parent_asin
GROUP BY m.seller, rt.month
