WITH
days AS (SELECT run_date, lag(run_date) OVER (ORDER BY run_date) AS prev
         FROM (SELECT DISTINCT run_date FROM review_snapshots)),
content AS (
  SELECT user_id, asin, review_time, run_date,
         list_sort(list_distinct(list({'rating': rating, 'title': title, 'text': text, 'images': images,
                                       'parent_asin': parent_asin, 'helpful_vote': helpful_vote,
                                       'verified_purchase': verified_purchase}))) AS c
  FROM review_snapshots GROUP BY 1, 2, 3, 4
),
now_side AS (SELECT content.*, run_date AS day FROM content),
before_side AS (SELECT content.*, days.run_date AS day FROM content JOIN days ON content.run_date = days.prev),
pairs AS (
  SELECT coalesce(n.day, b.day) AS day, n.c AS now_c, b.c AS bef_c,
         n.user_id IS NOT NULL AS has_now, b.user_id IS NOT NULL AS has_bef
  FROM now_side n
  FULL JOIN before_side b ON n.day = b.day AND n.user_id = b.user_id AND n.asin = b.asin
                          AND n.review_time = b.review_time
),
counts AS (
  SELECT day,
         count(*) FILTER (WHERE has_now AND NOT has_bef) AS new_reviews,
         count(*) FILTER (WHERE has_bef AND NOT has_now) AS removed_reviews,
         count(*) FILTER (WHERE has_now AND has_bef AND now_c IS DISTINCT FROM bef_c) AS changed_reviews,
         count(*) FILTER (WHERE has_now AND has_bef AND now_c IS NOT DISTINCT FROM bef_c) AS unchanged_reviews
  FROM pairs GROUP BY day
)
SELECT d.run_date, d.prev AS previous_run_date,
       coalesce(new_reviews, 0) AS new_reviews, coalesce(removed_reviews, 0) AS removed_reviews,
       coalesce(changed_reviews, 0) AS changed_reviews, coalesce(unchanged_reviews, 0) AS unchanged_reviews
FROM days d LEFT JOIN counts c ON c.day = d.run_date
