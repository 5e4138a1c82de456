WITH cleaned AS (
  SELECT
    NULLIF(trim(CAST(parent_asin AS VARCHAR), {ws}), '') AS parent_asin,
    NULLIF(trim(CAST(title AS VARCHAR), {ws}), '') AS title,
    NULLIF(trim(CAST(store AS VARCHAR), {ws}), '') AS seller,
    NULLIF(trim(CAST(main_category AS VARCHAR), {ws}), '') AS main_category,
    CASE WHEN price > 0 AND NOT isnan(price) AND NOT isinf(price)
         THEN CAST(price AS DECIMAL(10,2)) END AS price,
    CASE WHEN average_rating BETWEEN 1 AND 5 AND NOT isnan(average_rating)
         THEN CAST(average_rating AS DECIMAL(3,2)) END AS average_rating,
    CASE WHEN rating_number IS NULL THEN 0
         WHEN rating_number >= 0 THEN CAST(rating_number AS INTEGER) END AS number_of_ratings,
    run_date
  FROM product_snapshots
),
latest AS (
  SELECT *, max(run_date) OVER (PARTITION BY parent_asin) AS last_run_date
  FROM cleaned WHERE parent_asin IS NOT NULL
)
SELECT parent_asin, max(title) AS title, max(seller) AS seller, max(main_category) AS main_category,
       max(price) AS price, max(average_rating) AS average_rating,
       max(number_of_ratings) AS number_of_ratings, count(*) AS product_rows, last_run_date
FROM latest WHERE run_date = last_run_date
GROUP BY parent_asin, last_run_date
