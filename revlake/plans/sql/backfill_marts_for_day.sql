WITH {day_l_staging@2026-09-01}, {mart_counts}
SELECT mart, '2026-09-01' AS run_date, CAST(rows AS BIGINT) AS rows FROM mart_counts
