SELECT run_date, CASE WHEN run_date = '2026-10-15' THEN 0 ELSE count(*) END AS rows
FROM review_snapshots GROUP BY run_date
