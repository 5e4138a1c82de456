WITH {day_r_reviews}
SELECT month_utc AS month, count(*) AS reviews, count(DISTINCT user_id) AS reviewers,
       count(cr) AS rated_reviews, avg(cr) AS avg_rating, CAST(sum(cv) AS BIGINT) AS helpful_votes
FROM rr GROUP BY 1 ORDER BY 1
