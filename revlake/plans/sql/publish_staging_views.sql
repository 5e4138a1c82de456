WITH {day_l_staging}
SELECT 'stg_reviews' AS view_name, (SELECT count(*) FROM stg_reviews) AS rows
UNION ALL SELECT 'stg_meta', (SELECT count(*) FROM stg_meta)
UNION ALL SELECT 'int_joined_product_data', (SELECT count(*) FROM joined)
