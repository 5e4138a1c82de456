"""Jobs that return the staging tables, the join and each mart for day L.

Each job takes a Spark session and the folder holding the snapshot tables and
returns a lazy DataFrame; nothing is collected.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from revlake.operators import marts
from revlake.plans.inputs import DailyInputs
from revlake.sources import snapshots


def latest_common_snapshot(spark: SparkSession, folder: str) -> DataFrame:
    """Latest review day, latest product day and the latest day in both."""
    inputs = DailyInputs(spark, folder)
    return snapshots.latest_common_snapshot(inputs.reviews_all, inputs.products_all)


def stg_reviews(spark: SparkSession, folder: str) -> DataFrame:
    """Cleaned reviews of day L, one row per raw row."""
    return DailyInputs(spark, folder).stg_reviews


def stg_meta(spark: SparkSession, folder: str) -> DataFrame:
    """Cleaned product rows of day L, one row per raw row."""
    return DailyInputs(spark, folder).stg_meta


def int_joined_product_data(spark: SparkSession, folder: str) -> DataFrame:
    """Reviews of day L joined to the product rows of their key."""
    return DailyInputs(spark, folder).joined


def fact_product_reviews(spark: SparkSession, folder: str) -> DataFrame:
    """Per (product, title): reviews with text, mean stars, votes, top price."""
    return marts.fact_product_reviews(DailyInputs(spark, folder).totals)


def fact_product_overall(spark: SparkSession, folder: str) -> DataFrame:
    """Per product key: representative title, seller, price and review counts."""
    return marts.fact_product_overall(DailyInputs(spark, folder).totals)


def fact_product_sentiment(spark: SparkSession, folder: str) -> DataFrame:
    """Per (product, title): star bands and the positive percentage."""
    return marts.fact_product_sentiment(DailyInputs(spark, folder).totals)


def fact_helpful_products(spark: SparkSession, folder: str) -> DataFrame:
    """Per (product, title): total, mean and highest helpful votes."""
    return marts.fact_helpful_products(DailyInputs(spark, folder).totals)


def fact_review_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Per product key: reviews, reviews without text and its percentage."""
    return marts.fact_review_quality(DailyInputs(spark, folder).totals)


def fact_seller_reviews(spark: SparkSession, folder: str) -> DataFrame:
    """Per seller: review counts, star counts, mean stars and their fractions."""
    return marts.fact_seller_reviews(DailyInputs(spark, folder).totals)


def fact_rating_distribution(spark: SparkSession, folder: str) -> DataFrame:
    """Products per rounded mean rating and their share of bucketed products."""
    totals = DailyInputs(spark, folder).totals
    return marts.fact_rating_distribution(marts.fact_product_reviews(totals))


def fact_top_helpful_reviews(spark: SparkSession, folder: str) -> DataFrame:
    """For each product title, the k reviews with the most helpful votes."""
    return marts.fact_top_helpful_reviews(DailyInputs(spark, folder).joined)
