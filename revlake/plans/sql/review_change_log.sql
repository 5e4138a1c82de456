WITH following AS (
  SELECT run_date, lead(run_date) OVER (ORDER BY run_date) AS next
  FROM (SELECT DISTINCT run_date FROM review_snapshots)
),
-- A row comes on its day and goes on the next one.
events AS (
  SELECT *, 1 AS copies FROM review_snapshots
  UNION ALL BY NAME
  SELECT s.* REPLACE (f.next AS run_date), -1 AS copies
  FROM review_snapshots s JOIN following f USING (run_date) WHERE f.next IS NOT NULL
)
SELECT run_date, rating, title, text, images, asin, parent_asin, user_id, review_time, helpful_vote,
       verified_purchase, CAST(sum(copies) AS BIGINT) AS copies_change
FROM events GROUP BY ALL HAVING sum(copies) <> 0
