WITH {day_r_reviews},
w AS (
  SELECT cr AS rating,
         CASE WHEN NULLIF(trim(CAST(text AS VARCHAR), {ws}), '') IS NOT NULL
              THEN len(regexp_extract_all(NULLIF(trim(CAST(text AS VARCHAR), {ws}), ''), '[\p{L}\p{N}]+')) END AS words
  FROM rr
)
SELECT rating, count(*) AS reviews, count(words) AS reviews_with_text, avg(words) AS avg_words,
       max(words) AS max_words
FROM w GROUP BY rating ORDER BY rating NULLS FIRST
