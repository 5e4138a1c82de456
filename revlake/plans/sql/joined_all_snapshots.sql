WITH
r AS (
  SELECT
    CAST(CASE WHEN helpful_vote IS NULL OR helpful_vote < 0 THEN 0 ELSE helpful_vote END AS INTEGER) AS number_of_helpful_votes,
    NULLIF(trim(CAST(parent_asin AS VARCHAR), {ws}), '') AS parent_asin,
    CASE WHEN rating BETWEEN 1 AND 5 AND NOT isnan(rating) THEN CAST(round(rating) AS INTEGER) END AS user_rating,
    NULLIF(trim(CAST(text AS VARCHAR), {ws}), '') AS review_message
  FROM review_snapshots
),
m AS (
  SELECT
    NULLIF(trim(CAST(parent_asin AS VARCHAR), {ws}), '') AS parent_asin,
    CASE WHEN average_rating BETWEEN 1 AND 5 AND NOT isnan(average_rating)
         THEN CAST(average_rating AS DECIMAL(3,2)) END AS average_rating,
    CASE WHEN rating_number IS NULL THEN 0
         WHEN rating_number >= 0 THEN CAST(rating_number AS INTEGER) END AS number_of_ratings,
    CASE WHEN price > 0 AND NOT isnan(price) AND NOT isinf(price)
         THEN CAST(price AS DECIMAL(10,2)) END AS price,
    NULLIF(trim(CAST(store AS VARCHAR), {ws}), '') AS seller,
    NULLIF(trim(CAST(title AS VARCHAR), {ws}), '') AS product_title
  FROM product_snapshots
)
SELECT r.parent_asin, number_of_helpful_votes, user_rating, review_message, product_title,
       seller, price, average_rating, number_of_ratings
FROM r LEFT JOIN m ON r.parent_asin = m.parent_asin
