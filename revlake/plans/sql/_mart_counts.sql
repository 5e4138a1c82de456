-- Row counts of the eight marts built from the joined rows.
mart_counts AS (
  SELECT 'fact_product_reviews' AS mart, (SELECT count(*) FROM (SELECT 1 FROM joined GROUP BY parent_asin, product_title)) AS rows
  UNION ALL SELECT 'fact_product_overall', (SELECT count(DISTINCT coalesce(parent_asin, chr(0))) FROM joined)
  UNION ALL SELECT 'fact_product_sentiment', (SELECT count(*) FROM (SELECT 1 FROM joined GROUP BY parent_asin, product_title))
  UNION ALL SELECT 'fact_helpful_products', (SELECT count(*) FROM (SELECT 1 FROM joined GROUP BY parent_asin, product_title))
  UNION ALL SELECT 'fact_review_quality', (SELECT count(DISTINCT coalesce(parent_asin, chr(0))) FROM joined)
  UNION ALL SELECT 'fact_seller_reviews', (SELECT count(DISTINCT coalesce(seller, chr(0))) FROM joined)
  UNION ALL SELECT 'fact_rating_distribution',
    (SELECT count(DISTINCT round(a)) FROM (SELECT avg(user_rating) AS a FROM joined GROUP BY parent_asin, product_title) WHERE a IS NOT NULL)
  UNION ALL SELECT 'fact_top_helpful_reviews',
    (SELECT sum(least(n, 10)) FROM (SELECT count(*) AS n FROM joined GROUP BY product_title))
)
