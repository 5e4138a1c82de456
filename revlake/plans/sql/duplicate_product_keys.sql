WITH {day_l_staging},
d AS (
  SELECT parent_asin, count(*) AS product_rows, count(DISTINCT title) AS distinct_titles,
         count(DISTINCT seller) AS distinct_sellers
  FROM stg_meta WHERE parent_asin IS NOT NULL GROUP BY 1 HAVING count(*) >= 2
),
rc AS (SELECT parent_asin, count(*) AS reviews FROM stg_reviews GROUP BY 1)
SELECT d.parent_asin, product_rows, distinct_titles, distinct_sellers,
       coalesce(rc.reviews, 0) AS reviews, coalesce(rc.reviews, 0) * product_rows AS joined_rows
FROM d LEFT JOIN rc USING (parent_asin)
