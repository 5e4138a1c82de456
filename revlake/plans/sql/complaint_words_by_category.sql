WITH {day_l_staging},
cat AS (
  SELECT NULLIF(trim(CAST(parent_asin AS VARCHAR), {ws}), '') AS parent_asin,
         NULLIF(trim(CAST(main_category AS VARCHAR), {ws}), '') AS main_category
  FROM product_snapshots WHERE run_date = (SELECT l FROM day_l)
),
rated AS (
  SELECT c.main_category, r.text, r.rating <= 2 AS negative
  FROM stg_reviews r LEFT JOIN cat c ON r.parent_asin = c.parent_asin
  WHERE r.text IS NOT NULL AND r.rating IS NOT NULL AND r.rating <> 3
),
totals AS (
  SELECT main_category, count(*) FILTER (WHERE negative) AS n, count(*) FILTER (WHERE NOT negative) AS p
  FROM rated GROUP BY 1
),
used AS (
  SELECT main_category, negative, unnest(list_distinct(regexp_extract_all(
    lower(text), '[\pL\pM\p{Nd}]+(?:[''-][\pL\pM\p{Nd}]+)*'))) AS word
  FROM rated
),
counted AS (
  SELECT main_category, word, count(*) FILTER (WHERE negative) AS negative_reviews,
         count(*) FILTER (WHERE NOT negative) AS positive_reviews
  FROM used GROUP BY 1, 2
)
SELECT c.main_category, word, negative_reviews, positive_reviews,
       CASE WHEN n > 0 THEN negative_reviews / n::DOUBLE ELSE 0 END AS negative_share,
       CASE WHEN p > 0 THEN positive_reviews / p::DOUBLE ELSE 0 END AS positive_share
FROM counted c JOIN totals t ON c.main_category IS NOT DISTINCT FROM t.main_category
WHERE CASE WHEN n > 0 THEN negative_reviews / n::DOUBLE ELSE 0 END
    > CASE WHEN p > 0 THEN positive_reviews / p::DOUBLE ELSE 0 END
