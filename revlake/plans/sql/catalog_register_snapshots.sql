SELECT run_date, count(*) AS rows FROM review_snapshots GROUP BY run_date
