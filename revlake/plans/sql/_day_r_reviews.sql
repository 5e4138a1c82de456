-- Day R (latest review day) with votes, stars and key cleaned as staging does.
day_r AS (SELECT max(run_date) AS r FROM review_snapshots),
rr AS (
  SELECT *,
    CAST(CASE WHEN helpful_vote IS NULL OR helpful_vote < 0 THEN 0 ELSE helpful_vote END AS INTEGER) AS cv,
    NULLIF(trim(CAST(parent_asin AS VARCHAR), {ws}), '') AS ck,
    CASE WHEN rating BETWEEN 1 AND 5 AND NOT isnan(rating) THEN CAST(round(rating) AS INTEGER) END AS cr,
    strftime(timezone('UTC', review_time), '%Y-%m') AS month_utc,
    CAST(timezone('UTC', review_time) AS DATE) AS day_utc
  FROM review_snapshots
  WHERE run_date = (SELECT r FROM day_r)
)
