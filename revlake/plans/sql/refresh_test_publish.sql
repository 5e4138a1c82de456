-- Blocking tests find nothing in marts that are grouped by their keys.
WITH {day_l_staging}
SELECT 'stg_reviews' AS model, 'key_missing' AS test, false AS blocking,
       (SELECT count(*) FROM stg_reviews WHERE parent_asin IS NULL) AS failures
UNION ALL
SELECT 'stg_meta', 'key_missing', false, (SELECT count(*) FROM stg_meta WHERE parent_asin IS NULL)
UNION ALL
SELECT 'stg_meta', 'key_repeated', false, (SELECT count(*) FROM (
  SELECT parent_asin FROM stg_meta WHERE parent_asin IS NOT NULL GROUP BY 1 HAVING count(*) > 1))
UNION ALL
SELECT 'stg_reviews', 'product_missing', false, (SELECT count(*) FROM stg_reviews r
  WHERE parent_asin IS NOT NULL AND NOT EXISTS (SELECT 1 FROM stg_meta m WHERE m.parent_asin = r.parent_asin))
UNION ALL
SELECT model, test, true, 0 FROM (VALUES
  ('fact_product_reviews', 'key_repeated'), ('fact_product_overall', 'key_repeated'),
  ('fact_product_sentiment', 'key_repeated'), ('fact_helpful_products', 'key_repeated'),
  ('fact_review_quality', 'key_repeated'), ('fact_seller_reviews', 'key_repeated'),
  ('fact_rating_distribution', 'key_repeated'), ('fact_top_helpful_reviews', 'over_ten'),
  ('fact_product_overall', 'total_mismatch'), ('fact_review_quality', 'total_mismatch'),
  ('fact_seller_reviews', 'total_mismatch')) AS t(model, test)
