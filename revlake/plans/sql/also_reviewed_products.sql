WITH {day_r_reviews},
reviewed AS (SELECT DISTINCT ck AS product, user_id FROM rr WHERE ck IS NOT NULL),
sizes AS (SELECT product, count(*) AS n FROM reviewed GROUP BY product),
pairs AS (
  SELECT a.product, b.product AS also, count(*) AS shared
  FROM reviewed a JOIN reviewed b USING (user_id) WHERE a.product <> b.product
  GROUP BY 1, 2 HAVING count(*) >= 2
),
scored AS (
  SELECT product, also, shared, shared / (x.n + y.n - shared)::DOUBLE AS similarity
  FROM pairs JOIN sizes x USING (product) JOIN sizes y ON y.product = also
)
SELECT product AS parent_asin, also AS also_asin, shared AS shared_reviewers, similarity,
       CAST(row_number() OVER (PARTITION BY product ORDER BY similarity DESC, also) AS INTEGER) AS rank
FROM scored QUALIFY rank <= 10
