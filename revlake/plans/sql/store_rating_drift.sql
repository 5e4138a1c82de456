WITH
common AS (
  SELECT DISTINCT r.run_date FROM (SELECT DISTINCT run_date FROM review_snapshots) r
  JOIN (SELECT DISTINCT run_date FROM product_snapshots) p USING (run_date)
),
store AS (
  SELECT NULLIF(trim(CAST(parent_asin AS VARCHAR), {ws}), '') AS parent_asin, run_date,
         max(CASE WHEN average_rating BETWEEN 1 AND 5 AND NOT isnan(average_rating)
                  THEN CAST(CAST(average_rating AS DECIMAL(3,2)) AS DOUBLE) END) AS store_rating
  FROM product_snapshots WHERE run_date IN (SELECT run_date FROM common)
    AND NULLIF(trim(CAST(parent_asin AS VARCHAR), {ws}), '') IS NOT NULL
  GROUP BY 1, 2
),
stars AS (
  SELECT NULLIF(trim(CAST(parent_asin AS VARCHAR), {ws}), '') AS parent_asin, run_date,
         avg(CASE WHEN rating BETWEEN 1 AND 5 AND NOT isnan(rating) THEN CAST(round(rating) AS INTEGER) END) AS review_rating
  FROM review_snapshots WHERE run_date IN (SELECT run_date FROM common)
    AND NULLIF(trim(CAST(parent_asin AS VARCHAR), {ws}), '') IS NOT NULL
  GROUP BY 1, 2
),
per_day AS (SELECT s.parent_asin, s.run_date, s.store_rating, r.review_rating
            FROM store s LEFT JOIN stars r USING (parent_asin, run_date)),
bounds AS (SELECT parent_asin, min(run_date) AS first_day, max(run_date) AS last_day
           FROM per_day GROUP BY parent_asin),
drift AS (
  SELECT b.parent_asin, b.first_day, b.last_day,
         f.store_rating AS store_rating_first, l.store_rating AS store_rating_last,
         f.review_rating AS review_rating_first, l.review_rating AS review_rating_last
  FROM bounds b
  JOIN per_day f ON f.parent_asin = b.parent_asin AND f.run_date = b.first_day
  JOIN per_day l ON l.parent_asin = b.parent_asin AND l.run_date = b.last_day
)
SELECT *, store_rating_last - store_rating_first AS store_change,
       review_rating_last - review_rating_first AS review_change
FROM drift
