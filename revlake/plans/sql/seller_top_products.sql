WITH {day_l_staging},
g AS (
  SELECT seller, parent_asin, count(*) AS reviews, avg(user_rating) AS avg_user_rating
  FROM joined WHERE seller IS NOT NULL AND parent_asin IS NOT NULL GROUP BY 1, 2
),
r AS (SELECT *, CAST(rank() OVER (PARTITION BY seller ORDER BY reviews DESC) AS INTEGER) AS rank FROM g)
SELECT seller, parent_asin, reviews, avg_user_rating, rank FROM r WHERE rank <= 5
