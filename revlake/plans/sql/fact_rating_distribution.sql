WITH {day_l_staging},
products AS (
  SELECT avg(user_rating) AS avg_rating FROM joined GROUP BY parent_asin, product_title
),
buckets AS (
  SELECT CAST(round(avg_rating) AS DOUBLE) AS rating, count(*) AS number_of_products
  FROM products
  WHERE round(avg_rating) BETWEEN 1 AND 5
  GROUP BY 1
)
SELECT rating, number_of_products,
       ((number_of_products * 20000 + (SELECT sum(number_of_products) FROM buckets))
        // (2 * (SELECT sum(number_of_products) FROM buckets))) / 100.0 AS pct_of_products
FROM buckets
ORDER BY rating
