SELECT run_date, count(*) AS rows,
       CASE WHEN run_date IN ('2026-09-01', '2026-10-15') THEN 0 ELSE count(verified_purchase) END AS verified_rows
FROM review_snapshots GROUP BY run_date
