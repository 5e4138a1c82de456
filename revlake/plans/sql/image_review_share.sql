WITH {day_r_reviews}
SELECT ck AS parent_asin, count(*) AS reviews,
       count(*) FILTER (WHERE len(images) > 0) AS reviews_with_images,
       CAST(sum(coalesce(len(images), 0)) AS BIGINT) AS images,
       count(*) FILTER (WHERE len(images) > 0) / count(*) AS share
FROM rr GROUP BY ck
