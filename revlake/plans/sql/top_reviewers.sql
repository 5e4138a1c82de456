WITH {day_r_reviews},
a AS (SELECT user_id, CAST(sum(cv) AS BIGINT) AS helpful_votes, count(*) AS reviews FROM rr GROUP BY user_id),
r AS (SELECT *, CAST(rank() OVER (ORDER BY helpful_votes DESC) AS INTEGER) AS rank FROM a)
SELECT user_id, helpful_votes, reviews, rank FROM r WHERE rank <= 100
