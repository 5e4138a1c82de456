SELECT 'latest' AS mode, count(*) AS rows FROM review_snapshots
WHERE run_date = (SELECT max(run_date) FROM review_snapshots)
UNION ALL
SELECT '2026-10-15', count(*) FROM review_snapshots WHERE run_date = '2026-10-15'
UNION ALL
SELECT 'all', count(*) FROM review_snapshots
