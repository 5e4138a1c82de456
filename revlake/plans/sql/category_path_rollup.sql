WITH {day_l_staging},
p AS (
  SELECT NULLIF(trim(CAST(parent_asin AS VARCHAR), {ws}), '') AS parent_asin, categories
  FROM product_snapshots WHERE run_date = (SELECT l FROM day_l) AND len(categories) > 0
),
nodes AS (
  SELECT DISTINCT CAST(n AS INTEGER) AS level, array_to_string(categories[1:n], ' > ') AS path, parent_asin
  FROM p, range(1, len(categories) + 1) t(n)
),
rc AS (SELECT parent_asin, count(*) AS reviews FROM stg_reviews WHERE parent_asin IS NOT NULL GROUP BY 1)
SELECT level, path, count(DISTINCT nodes.parent_asin) AS products,
       CAST(coalesce(sum(rc.reviews), 0) AS BIGINT) AS reviews
FROM nodes LEFT JOIN rc ON nodes.parent_asin = rc.parent_asin
GROUP BY level, path
