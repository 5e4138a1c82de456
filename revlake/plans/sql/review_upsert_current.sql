WITH ranked AS (
  SELECT *,
    row_number() OVER (PARTITION BY user_id, asin, review_time
                       ORDER BY run_date DESC, parent_asin DESC NULLS LAST, rating DESC NULLS LAST,
                                text DESC NULLS LAST, helpful_vote DESC NULLS LAST,
                                verified_purchase DESC NULLS LAST) AS rn,
    min(run_date) OVER (PARTITION BY user_id, asin, review_time) AS first_run_date,
    max(run_date) OVER (PARTITION BY user_id, asin, review_time) AS last_run_date
  FROM review_snapshots
)
SELECT user_id, asin, review_time, parent_asin, rating, text, helpful_vote, verified_purchase,
       first_run_date, last_run_date
FROM ranked WHERE rn = 1
