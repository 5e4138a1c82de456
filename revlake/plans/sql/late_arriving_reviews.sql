WITH
days AS (SELECT DISTINCT run_date FROM review_snapshots),
f AS (SELECT user_id, asin, review_time, min(run_date) AS first_run_date
      FROM review_snapshots GROUP BY 1, 2, 3),
fp AS (
  SELECT f.*, (SELECT max(run_date) FROM days WHERE days.run_date < f.first_run_date) AS previous_run_date
  FROM f
)
SELECT user_id, asin, review_time, first_run_date, previous_run_date,
       CAST(floor((epoch_us(CAST(first_run_date AS TIMESTAMP)) - epoch_us(timezone('UTC', review_time)))
                  / 86400000000.0) AS INTEGER) AS days_late
FROM fp
WHERE previous_run_date IS NOT NULL
  AND timezone('UTC', review_time) < CAST(previous_run_date AS TIMESTAMP)
