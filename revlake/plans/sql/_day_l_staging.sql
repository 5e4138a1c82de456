-- Day L (latest day present in both feeds), both cleaned feeds and their join.
days_in_both AS (
  SELECT DISTINCT r.run_date
  FROM (SELECT DISTINCT run_date FROM review_snapshots) r
  JOIN (SELECT DISTINCT run_date FROM product_snapshots) p USING (run_date)
),
day_l AS (SELECT max(run_date) AS l FROM days_in_both),
stg_reviews AS (
  SELECT
    CAST(CASE WHEN helpful_vote IS NULL OR helpful_vote < 0 THEN 0 ELSE helpful_vote END AS INTEGER) AS helpful_vote,
    NULLIF(trim(CAST(parent_asin AS VARCHAR), {ws}), '') AS parent_asin,
    CASE WHEN rating BETWEEN 1 AND 5 AND NOT isnan(rating) THEN CAST(round(rating) AS INTEGER) END AS rating,
    NULLIF(trim(CAST(text AS VARCHAR), {ws}), '') AS text
  FROM review_snapshots
  WHERE run_date = (SELECT l FROM day_l)
),
stg_meta AS (
  SELECT
    NULLIF(trim(CAST(parent_asin AS VARCHAR), {ws}), '') AS parent_asin,
    CASE WHEN average_rating BETWEEN 1 AND 5 AND NOT isnan(average_rating)
         THEN CAST(average_rating AS DECIMAL(3,2)) END AS average_rating,
    CASE WHEN rating_number IS NULL THEN 0
         WHEN rating_number >= 0 THEN CAST(rating_number AS INTEGER) END AS number_of_ratings,
    CASE WHEN price > 0 AND NOT isnan(price) AND NOT isinf(price)
         THEN CAST(price AS DECIMAL(10,2)) END AS price,
    NULLIF(trim(CAST(store AS VARCHAR), {ws}), '') AS seller,
    NULLIF(trim(CAST(title AS VARCHAR), {ws}), '') AS title
  FROM product_snapshots
  WHERE run_date = (SELECT l FROM day_l)
),
joined AS (
  SELECT
    r.parent_asin,
    r.helpful_vote AS number_of_helpful_votes,
    r.rating AS user_rating,
    r.text AS review_message,
    m.title AS product_title,
    m.seller,
    m.price,
    m.average_rating,
    m.number_of_ratings
  FROM stg_reviews r
  LEFT JOIN stg_meta m ON r.parent_asin = m.parent_asin
)
