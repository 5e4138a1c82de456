"""Exact values of the nightly run and of SQL over the stored marts."""

from collections import defaultdict

from pyspark.sql import functions as F

from revlake.plans import refresh_jobs
from revlake.plans.inputs import DailyInputs

DAY = refresh_jobs.DELIVERY_DAY


def tidy(value):
    return (value or "").strip() or None


def records(spark, table):
    """The new day's rows, without those that were no JSON objects."""
    day = spark.table(table).where(F.col("run_date") == DAY)
    return (day.where("_corrupt_record IS NULL") if "_corrupt_record" in day.columns else day).collect()


def test_nightly_run_builds_marts_from_the_new_day(spark, sf0001):
    built = {r.mart: r.rows for r in refresh_jobs.nightly_ingest_and_refresh(spark, sf0001).collect()}
    products = defaultdict(list)
    for row in records(spark, "meta_data"):
        products[tidy(row.parent_asin)].append((tidy(row.title), tidy(row.store)))
    keys, titles, sellers = set(), set(), set()
    for row in records(spark, "reviews"):
        key = tidy(row.parent_asin)
        for title, seller in (key and products.get(key)) or [(None, None)]:
            keys.add(key)
            titles.add((key, title))
            sellers.add(seller)
    assert built["fact_product_overall"] == built["fact_review_quality"] == len(keys)
    assert built["fact_product_reviews"] == built["fact_helpful_products"] == len(titles)
    assert built["fact_seller_reviews"] == len(sellers)
    # Every day, the new one too, stays readable through SQL.
    newest = spark.sql("SELECT run_date, max(review_time) AS t FROM reviews GROUP BY run_date").collect()
    prices = spark.sql("SELECT run_date, max(price) AS p FROM meta_data GROUP BY run_date").collect()
    assert DAY in {r.run_date for r in newest} and all(r.t for r in newest)
    assert DAY in {r.run_date for r in prices} and all(r.p > 0 for r in prices)


def test_sql_over_marts_counts_products_per_seller(spark, sf0001):
    out = {r.seller: (r.total_reviews, r.products) for r in refresh_jobs.sql_over_marts(spark, sf0001).collect()}
    reviews, seller_of = defaultdict(int), {}
    for row in DailyInputs(spark, sf0001).joined.select("parent_asin", "seller").collect():
        reviews[row.seller] += 1
        seller_of[row.parent_asin] = max(seller_of.get(row.parent_asin) or "", row.seller or "") or None
    products = defaultdict(int)
    for key, seller in seller_of.items():
        products[seller] += key is not None
    assert out == {seller: (n, products[seller]) for seller, n in reviews.items()}
