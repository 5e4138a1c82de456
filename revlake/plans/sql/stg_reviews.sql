WITH {day_l_staging}
SELECT helpful_vote, parent_asin, rating, text FROM stg_reviews
