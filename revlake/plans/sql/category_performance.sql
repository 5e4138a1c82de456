WITH {day_l_staging},
cat AS (
  SELECT NULLIF(trim(CAST(parent_asin AS VARCHAR), {ws}), '') AS parent_asin,
         NULLIF(trim(CAST(main_category AS VARCHAR), {ws}), '') AS main_category
  FROM product_snapshots WHERE run_date = (SELECT l FROM day_l)
),
j AS (
  SELECT r.parent_asin, r.rating AS stars, c.main_category
  FROM stg_reviews r LEFT JOIN cat c ON r.parent_asin = c.parent_asin
)
SELECT main_category, count(DISTINCT parent_asin) AS products, count(*) AS reviews,
       avg(stars) AS avg_user_rating,
       ((count(*) FILTER (WHERE stars >= 4) * 20000 + count(*)) // (2 * count(*))) / 100.0 AS pct_positive_reviews
FROM j GROUP BY main_category
