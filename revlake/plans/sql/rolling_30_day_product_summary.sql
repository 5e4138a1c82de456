WITH {day_r_reviews},
anchor AS (SELECT CAST((SELECT r FROM day_r) AS DATE) AS a),
w AS (
  SELECT ck, cv, cr,
         timezone('UTC', review_time) >= (SELECT a FROM anchor) - INTERVAL 30 DAY AS cur
  FROM rr
  WHERE timezone('UTC', review_time) >= (SELECT a FROM anchor) - INTERVAL 60 DAY
    AND timezone('UTC', review_time) < (SELECT a FROM anchor)
),
g AS (
  SELECT ck AS parent_asin,
         count(*) FILTER (WHERE cur) AS reviews_30d,
         avg(cr) FILTER (WHERE cur) AS avg_rating_30d,
         CAST(coalesce(sum(cv) FILTER (WHERE cur), 0) AS BIGINT) AS helpful_votes_30d,
         count(*) FILTER (WHERE NOT cur) AS reviews_prev_30d
  FROM w GROUP BY ck
)
SELECT *,
  CASE WHEN reviews_prev_30d <> 0 THEN
    sign(reviews_30d - reviews_prev_30d)
    * ((abs(reviews_30d - reviews_prev_30d) * 20000 + reviews_prev_30d) // (2 * reviews_prev_30d)) / 100.0
  END AS change_pct
FROM g
