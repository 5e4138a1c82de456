WITH {day_l_staging}
SELECT * FROM joined
