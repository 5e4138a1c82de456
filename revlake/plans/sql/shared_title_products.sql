WITH {day_l_staging},
t AS (
  SELECT title, count(DISTINCT parent_asin) AS products, count(*) AS product_rows
  FROM stg_meta WHERE title IS NOT NULL GROUP BY title HAVING count(DISTINCT parent_asin) >= 2
)
SELECT t.title, t.products, t.product_rows,
       (SELECT count(*) FROM joined WHERE joined.product_title = t.title) AS reviews
FROM t
