"""Jobs that refresh, backfill, publish and query the marts.

Each takes (spark, folder of tables). Stored tables go to a fresh lake folder
under the session's shared root and are registered in the session catalog.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revlake.plans import erasure, history, ingest, publishing, refresh
from revlake.plans.feed_jobs import DELIVERY_DAY
from revlake.plans.inputs import DailyInputs, StoreInputs
from revlake.session import materialize, new_work_dir
from revlake.sources import snapshots, tables

# Marts rebuilt by the subset refresh.
SUBSET = ["fact_rating_distribution", "fact_seller_reviews"]
# Day rebuilt by the backfill.
BACKFILL_DAY = "2026-09-01"

# An analyst's question over the published tables: sellers by review volume,
# with how many products each represents in the per-product mart.
SELLER_OVERVIEW_SQL = """
SELECT s.seller, s.total_reviews, s.avg_rating, coalesce(p.products, 0) AS products
FROM fact_seller_reviews s
LEFT JOIN (SELECT seller, count(parent_asin) AS products FROM fact_product_overall GROUP BY seller) p
ON s.seller <=> p.seller
ORDER BY s.total_reviews DESC
"""


def _lake(spark: SparkSession, purpose: str) -> ingest.Lake:
    return ingest.Lake(new_work_dir(spark, purpose))


def refresh_marts(spark: SparkSession, folder: str) -> DataFrame:
    """All eight marts rebuilt from day L; rows per stored mart."""
    built = refresh.refresh_marts(spark, DailyInputs(spark, folder), _lake(spark, "refresh"))
    return built.select("mart", "rows")


def refresh_marts_subset(spark: SparkSession, folder: str) -> DataFrame:
    """Only the named marts rebuilt; the other stored marts stay untouched."""
    built = refresh.refresh_marts(spark, DailyInputs(spark, folder), _lake(spark, "refresh-subset"),
                                  names=SUBSET)
    return built.select("mart", "rows")


def backfill_marts_for_day(spark: SparkSession, folder: str) -> DataFrame:
    """All marts rebuilt for an earlier day, stored apart from the current ones."""
    inputs = DailyInputs(spark, folder, day=BACKFILL_DAY)
    suffix = "__backfill_" + BACKFILL_DAY.replace("-", "_")
    return refresh.refresh_marts(spark, inputs, _lake(spark, "backfill"), table_suffix=suffix,
                                 folder_suffix=f"_backfill/run_date={BACKFILL_DAY}")


def bootstrap_lake(spark: SparkSession, folder: str, lake: ingest.Lake) -> None:
    """Load the existing snapshot tables into the lake's stores and catalog."""
    for feed, source in ((ingest.REVIEWS, tables.review_snapshots(spark, folder)),
                         (ingest.META_DATA, tables.product_snapshots(spark, folder))):
        snapshots.write_days(source, lake.snapshots(feed))
        snapshots.register_store(spark, feed, lake.snapshots(feed), source.schema)


def nightly_ingest_and_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest the new delivery of both feeds as a new day, then refresh all marts."""
    lake = _lake(spark, "nightly")
    bootstrap_lake(spark, folder, lake)
    lines = tables.feed_lines(spark, folder)
    for feed in ingest.FEEDS:  # reviews first, then products
        ingest.ingest_feed(spark, lines, feed, lake, DELIVERY_DAY)
    inputs = StoreInputs(spark, lake.snapshots(ingest.REVIEWS), lake.snapshots(ingest.META_DATA))
    return refresh.refresh_marts(spark, inputs, lake)


def publish_staging_views(spark: SparkSession, folder: str) -> DataFrame:
    return refresh.publish_staging_views(spark, DailyInputs(spark, folder))


def sql_over_marts(spark: SparkSession, folder: str, query: str = SELLER_OVERVIEW_SQL) -> DataFrame:
    """Publish snapshots, staging views and marts, then run an analyst's SQL."""
    inputs = DailyInputs(spark, folder)
    refresh.publish_snapshot_views(spark, inputs.reviews_all, inputs.products_all)
    refresh.publish_staging_views(spark, inputs)
    refresh.refresh_marts(spark, inputs, _lake(spark, "sql"))
    return spark.sql(query)


def erase_reviewers(spark: SparkSession, folder: str, last: str = "7") -> DataFrame:
    """Erase every reviewer whose id ends with a sign from all stored days, then rebuild all marts."""
    lake = _lake(spark, "erase")
    bootstrap_lake(spark, folder, lake)
    asked = tables.review_snapshots(spark, folder).select("user_id").filter(F.col("user_id").endswith(last))
    erased = erasure.erase_reviewers(spark, lake.snapshots(ingest.REVIEWS), asked)
    erased = materialize(erased)
    snapshots.refresh_store_table(spark, ingest.REVIEWS)
    inputs = StoreInputs(spark, lake.snapshots(ingest.REVIEWS), lake.snapshots(ingest.META_DATA))
    refresh.refresh_marts(spark, inputs, lake)
    return erased


def refresh_test_publish(spark: SparkSession, folder: str) -> DataFrame:
    """Build the marts of day L, test them, and publish them together if no blocking test fails."""
    return publishing.refresh_test_publish(spark, DailyInputs(spark, folder), _lake(spark, "tested"))


def append_delivery_to_history(spark: SparkSession, folder: str) -> DataFrame:
    """Append the delivery of both feeds to their histories; the product rows of all days, by SQL."""
    lake, lines = _lake(spark, "history"), tables.feed_lines(spark, folder)
    for feed, source, table in ((ingest.REVIEWS, tables.review_snapshots(spark, folder), "review_history"),
                                (ingest.META_DATA, tables.product_snapshots(spark, folder), "product_history")):
        snapshots.write_days(source, lake.snapshots(feed))
        history.append_delivery(spark, lines, feed, lake.snapshots(feed), DELIVERY_DAY, table)
    return spark.sql("""SELECT run_date, parent_asin, main_category, title, store, average_rating, rating_number, price
                        FROM product_history""")
