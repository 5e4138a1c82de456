WITH
days AS (SELECT run_date, lag(run_date) OVER (ORDER BY run_date) AS prev
         FROM (SELECT DISTINCT run_date FROM product_snapshots)),
priced AS (
  SELECT NULLIF(trim(CAST(parent_asin AS VARCHAR), {ws}), '') AS parent_asin, run_date,
         max(CASE WHEN price > 0 AND NOT isnan(price) AND NOT isinf(price)
                  THEN CAST(price AS DECIMAL(10,2)) END) AS price,
         max(NULLIF(trim(CAST(store AS VARCHAR), {ws}), '')) AS seller
  FROM product_snapshots
  WHERE NULLIF(trim(CAST(parent_asin AS VARCHAR), {ws}), '') IS NOT NULL
  GROUP BY 1, 2
),
changes AS (
  SELECT cur.parent_asin, cur.run_date AS change_day, cur.seller,
         cur.price > old.price AS up, cur.price < old.price AS down
  FROM priced cur
  JOIN days d ON d.run_date = cur.run_date
  JOIN priced old ON old.parent_asin = cur.parent_asin AND old.run_date = d.prev
  WHERE cur.price IS DISTINCT FROM old.price
),
rv AS (
  SELECT NULLIF(trim(CAST(parent_asin AS VARCHAR), {ws}), '') AS parent_asin,
         CAST(timezone('UTC', review_time) AS DATE) AS day,
         CASE WHEN rating BETWEEN 1 AND 5 AND NOT isnan(rating) THEN CAST(round(rating) AS INTEGER) END AS stars
  FROM review_snapshots
  WHERE run_date = (SELECT max(run_date) FROM review_snapshots)
),
per_change AS (
  SELECT c.parent_asin, c.change_day, c.seller, c.up, c.down,
         count(r.parent_asin) FILTER (WHERE r.day < CAST(c.change_day AS DATE)) AS n_before,
         sum(r.stars) FILTER (WHERE r.day < CAST(c.change_day AS DATE)) AS s_before,
         count(r.stars) FILTER (WHERE r.day < CAST(c.change_day AS DATE)) AS k_before,
         count(r.parent_asin) FILTER (WHERE r.day >= CAST(c.change_day AS DATE)) AS n_after,
         sum(r.stars) FILTER (WHERE r.day >= CAST(c.change_day AS DATE)) AS s_after,
         count(r.stars) FILTER (WHERE r.day >= CAST(c.change_day AS DATE)) AS k_after
  FROM changes c LEFT JOIN rv r ON r.parent_asin = c.parent_asin
  GROUP BY 1, 2, 3, 4, 5
)
SELECT seller, count(*) AS price_changes,
       count(*) FILTER (WHERE up) AS price_increases,
       count(*) FILTER (WHERE down) AS price_decreases,
       CAST(sum(n_before) AS BIGINT) AS reviews_before,
       sum(s_before) / sum(k_before) AS avg_rating_before,
       CAST(sum(n_after) AS BIGINT) AS reviews_after,
       sum(s_after) / sum(k_after) AS avg_rating_after
FROM per_change GROUP BY seller
