WITH {day_l_staging}
SELECT parent_asin, product_title,
       CAST(sum(number_of_helpful_votes) AS BIGINT) AS total_helpful_votes,
       avg(number_of_helpful_votes) AS avg_helpful_votes,
       max(number_of_helpful_votes) AS max_helpful_votes
FROM joined
GROUP BY parent_asin, product_title
