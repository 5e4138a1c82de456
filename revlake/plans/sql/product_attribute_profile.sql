WITH {day_l_staging},
p AS (SELECT * FROM product_snapshots WHERE run_date = (SELECT l FROM day_l)),
d AS (
  SELECT 'details.' || f AS field,
         NULLIF(trim(CAST(CASE f WHEN 'material' THEN details.material
                                 WHEN 'closure_type' THEN details.closure_type
                                 WHEN 'item_weight' THEN details.item_weight
                                 WHEN 'department' THEN details.department
                                 WHEN 'date_first_available' THEN details.date_first_available
                                 WHEN 'manufacturer' THEN details.manufacturer END AS VARCHAR), {ws}), '') AS v
  FROM p, (VALUES ('material'), ('closure_type'), ('item_weight'), ('department'),
                  ('date_first_available'), ('manufacturer')) fields(f)
),
l AS (
  SELECT field, filled FROM (
    SELECT 'features' AS field, len(features) > 0 AS filled FROM p
    UNION ALL SELECT 'description', len(description) > 0 FROM p
    UNION ALL SELECT 'images', len(images) > 0 FROM p
    UNION ALL SELECT 'videos', len(videos) > 0 FROM p
    UNION ALL SELECT 'categories', len(categories) > 0 FROM p
    UNION ALL SELECT 'bought_together', len(bought_together) > 0 FROM p)
)
SELECT field, count(v) AS filled_rows, count(v) / count(*) AS fill_rate, count(DISTINCT v) AS distinct_values
FROM d GROUP BY field
UNION ALL
SELECT field, count(*) FILTER (WHERE filled) AS filled_rows,
       count(*) FILTER (WHERE filled) / count(*) AS fill_rate, CAST(NULL AS BIGINT) AS distinct_values
FROM l GROUP BY field
