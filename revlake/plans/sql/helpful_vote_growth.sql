WITH
days AS (SELECT DISTINCT run_date FROM review_snapshots),
rd AS (SELECT max(run_date) AS r FROM days),
pd AS (SELECT max(run_date) AS p FROM days WHERE run_date < (SELECT r FROM rd)),
c AS (
  SELECT user_id, asin, review_time, run_date,
         CAST(CASE WHEN helpful_vote IS NULL OR helpful_vote < 0 THEN 0 ELSE helpful_vote END AS INTEGER) AS v,
         NULLIF(trim(CAST(parent_asin AS VARCHAR), {ws}), '') AS ck
  FROM review_snapshots
),
now AS (SELECT user_id, asin, review_time, max(v) AS v, max(ck) AS ck FROM c
        WHERE run_date = (SELECT r FROM rd) GROUP BY 1, 2, 3),
bef AS (SELECT user_id, asin, review_time, max(v) AS v FROM c
        WHERE run_date = (SELECT p FROM pd) GROUP BY 1, 2, 3),
k AS (
  SELECT now.ck, now.v - bef.v AS gain, bef.v IS NOT NULL AS both_days
  FROM now LEFT JOIN bef USING (user_id, asin, review_time)
)
SELECT ck AS parent_asin,
       count(*) FILTER (WHERE both_days) AS reviews_in_both,
       count(*) FILTER (WHERE both_days AND gain > 0) AS reviews_gaining,
       CAST(sum(gain) FILTER (WHERE both_days) AS BIGINT) AS votes_gained,
       count(*) FILTER (WHERE NOT both_days) AS new_reviews
FROM k GROUP BY ck HAVING count(*) FILTER (WHERE both_days) > 0
