SELECT run_date, count(*) AS rows_before,
       count(DISTINCT user_id) FILTER (WHERE user_id LIKE '%7') AS reviewers_erased,
       count(*) FILTER (WHERE user_id LIKE '%7') AS rows_erased,
       count(*) FILTER (WHERE NOT coalesce(user_id LIKE '%7', false)) AS rows_left
FROM review_snapshots GROUP BY run_date
