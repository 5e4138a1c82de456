SELECT feed, run_date, count(*) AS attempts,
       arg_max(status, (attempt, started_at)) AS last_status,
       max(started_at) AS last_started_at
FROM ingest_runs
GROUP BY feed, run_date
HAVING count(*) FILTER (WHERE status = 'SUCCEEDED') = 0
