WITH {day_r_reviews}
SELECT user_id, count(*) AS reviews, count(DISTINCT ck) AS products, avg(cr) AS avg_rating,
       CAST(sum(cv) AS BIGINT) AS helpful_votes, min(review_time) AS first_review,
       max(review_time) AS last_review, count(*) FILTER (WHERE verified_purchase) AS verified_reviews
FROM rr GROUP BY user_id
