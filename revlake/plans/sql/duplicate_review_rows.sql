SELECT user_id, asin, review_time, count(*) AS copies
FROM review_snapshots
WHERE run_date = (SELECT max(run_date) FROM review_snapshots)
GROUP BY rating, title, text, images, asin, parent_asin, user_id, review_time, helpful_vote, verified_purchase, run_date
HAVING count(*) >= 2
