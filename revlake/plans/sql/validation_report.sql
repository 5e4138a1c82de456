WITH {day_l_staging},
rv AS (SELECT * FROM review_snapshots WHERE run_date = (SELECT l FROM day_l)),
pm AS (SELECT *, NULLIF(trim(CAST(parent_asin AS VARCHAR), {ws}), '') AS ck
       FROM product_snapshots WHERE run_date = (SELECT l FROM day_l)),
dk AS (SELECT ck, count(*) AS n FROM pm WHERE ck IS NOT NULL GROUP BY ck HAVING count(*) > 1)
SELECT 'reviews' AS table_name, 'helpful_vote_defaulted' AS rule,
       (SELECT count(*) FROM rv WHERE helpful_vote IS NULL OR helpful_vote < 0) AS rows
UNION ALL SELECT 'reviews', 'rating_missing', (SELECT count(*) FROM rv WHERE rating IS NULL)
UNION ALL SELECT 'reviews', 'rating_invalid',
  (SELECT count(*) FROM rv WHERE rating IS NOT NULL AND (isnan(rating) OR rating < 1 OR rating > 5))
UNION ALL SELECT 'reviews', 'rating_rounded',
  (SELECT count(*) FROM rv WHERE rating BETWEEN 1 AND 5 AND NOT isnan(rating) AND rating <> floor(rating))
UNION ALL SELECT 'reviews', 'parent_asin_missing', (SELECT count(*) FROM stg_reviews WHERE parent_asin IS NULL)
UNION ALL SELECT 'reviews', 'text_missing', (SELECT count(*) FROM stg_reviews WHERE text IS NULL)
UNION ALL SELECT 'meta_data', 'parent_asin_missing', (SELECT count(*) FROM pm WHERE ck IS NULL)
UNION ALL SELECT 'meta_data', 'title_missing', (SELECT count(*) FROM stg_meta WHERE title IS NULL)
UNION ALL SELECT 'meta_data', 'seller_missing', (SELECT count(*) FROM stg_meta WHERE seller IS NULL)
UNION ALL SELECT 'meta_data', 'average_rating_invalid',
  (SELECT count(*) FROM pm WHERE average_rating IS NOT NULL
     AND (isnan(average_rating) OR average_rating < 1 OR average_rating > 5))
UNION ALL SELECT 'meta_data', 'rating_number_defaulted', (SELECT count(*) FROM pm WHERE rating_number IS NULL)
UNION ALL SELECT 'meta_data', 'rating_number_negative', (SELECT count(*) FROM pm WHERE rating_number < 0)
UNION ALL SELECT 'meta_data', 'price_missing', (SELECT count(*) FROM pm WHERE price IS NULL)
UNION ALL SELECT 'meta_data', 'price_invalid',
  (SELECT count(*) FROM pm WHERE price IS NOT NULL AND (isnan(price) OR price <= 0))
UNION ALL SELECT 'meta_data', 'duplicate_key_rows', (SELECT coalesce(sum(n), 0) FROM dk)
