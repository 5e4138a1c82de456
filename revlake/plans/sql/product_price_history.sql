WITH
days AS (SELECT run_date, CAST(row_number() OVER (ORDER BY run_date) AS INTEGER) AS idx
         FROM (SELECT DISTINCT run_date FROM product_snapshots)),
last_idx AS (SELECT max(idx) AS m FROM days),
daily AS (
  SELECT NULLIF(trim(CAST(parent_asin AS VARCHAR), {ws}), '') AS parent_asin, p.run_date, d.idx,
         max(CASE WHEN price > 0 AND NOT isnan(price) AND NOT isinf(price)
                  THEN CAST(price AS DECIMAL(10,2)) END) AS price
  FROM product_snapshots p JOIN days d USING (run_date)
  WHERE NULLIF(trim(CAST(parent_asin AS VARCHAR), {ws}), '') IS NOT NULL
  GROUP BY 1, 2, 3
),
flagged AS (
  SELECT *, CASE WHEN lag(idx) OVER w IS NULL OR lag(idx) OVER w <> idx - 1
                   OR lag(price) OVER w IS DISTINCT FROM price THEN 1 ELSE 0 END AS start
  FROM daily WINDOW w AS (PARTITION BY parent_asin ORDER BY idx)
),
versioned AS (
  SELECT *, sum(start) OVER (PARTITION BY parent_asin ORDER BY idx) AS version FROM flagged
),
v AS (SELECT parent_asin, version, any_value(price) AS price, min(idx) AS f, max(idx) AS t
      FROM versioned GROUP BY 1, 2)
SELECT v.parent_asin, v.price,
       (SELECT run_date FROM days WHERE idx = v.f) AS valid_from,
       (SELECT run_date FROM days WHERE idx = v.t + 1) AS valid_to,
       v.t = (SELECT m FROM last_idx) AS is_current
FROM v
