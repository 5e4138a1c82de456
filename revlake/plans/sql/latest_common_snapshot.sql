SELECT
  (SELECT max(run_date) FROM review_snapshots) AS latest_review_date,
  (SELECT max(run_date) FROM product_snapshots) AS latest_product_date,
  (SELECT max(r.run_date)
     FROM (SELECT DISTINCT run_date FROM review_snapshots) r
     JOIN (SELECT DISTINCT run_date FROM product_snapshots) p USING (run_date)) AS run_date
