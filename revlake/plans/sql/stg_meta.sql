WITH {day_l_staging}
SELECT parent_asin, average_rating, number_of_ratings, price, seller, title FROM stg_meta
