WITH {day_l_staging},
s AS (
  SELECT parent_asin, CAST(max(average_rating) AS DOUBLE) AS store_average_rating,
         max(number_of_ratings) AS store_rating_count
  FROM stg_meta WHERE parent_asin IS NOT NULL GROUP BY 1
),
r AS (
  SELECT parent_asin, count(*) AS review_rows, count(rating) AS rated_reviews, avg(rating) AS review_avg_rating
  FROM stg_reviews WHERE parent_asin IS NOT NULL GROUP BY 1
)
SELECT s.parent_asin, store_average_rating, store_rating_count,
       coalesce(review_rows, 0) AS review_rows, coalesce(rated_reviews, 0) AS rated_reviews,
       review_avg_rating, review_avg_rating - store_average_rating AS rating_gap
FROM s LEFT JOIN r USING (parent_asin)
