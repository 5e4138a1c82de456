WITH {day_l_staging},
rows_of AS (
  SELECT m.title, date_diff('microsecond', timezone('UTC', r.review_time),
                            CAST((SELECT l FROM day_l) AS TIMESTAMP)) / 86400000000.0 AS days_before
  FROM (SELECT NULLIF(trim(CAST(parent_asin AS VARCHAR), {ws}), '') AS parent_asin, review_time
        FROM review_snapshots WHERE run_date = (SELECT l FROM day_l)) r
  JOIN stg_meta m USING (parent_asin)
  WHERE m.title IS NOT NULL
),
placed AS (
  SELECT title, days_before <= 365 AS current_year FROM rows_of WHERE days_before > 0 AND days_before <= 730
),
totals AS (
  SELECT count(*) FILTER (WHERE current_year) AS n, count(*) FILTER (WHERE NOT current_year) AS p FROM placed
),
used AS (
  SELECT current_year, unnest(list_distinct(regexp_extract_all(
    lower(title), '[\pL\pM\p{Nd}]+(?:[''-][\pL\pM\p{Nd}]+)*'))) AS word
  FROM placed
),
counted AS (
  SELECT word, count(*) FILTER (WHERE current_year) AS reviews, count(*) FILTER (WHERE NOT current_year) AS reviews_prev
  FROM used GROUP BY 1
)
SELECT word, reviews, reviews_prev, reviews / nullif(n, 0)::DOUBLE AS share,
       reviews_prev / nullif(p, 0)::DOUBLE AS share_prev,
       (reviews / nullif(n, 0)::DOUBLE) / nullif(reviews_prev / nullif(p, 0)::DOUBLE, 0) AS growth
FROM counted, totals
