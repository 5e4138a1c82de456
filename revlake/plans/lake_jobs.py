"""Snapshot-store jobs: write days, rerun a day, drift, read modes, catalog.

Each job copies ``review_snapshots`` into a fresh store folder under the
session's shared root, applies its operation and reports what the store
holds afterwards, counted from the store itself.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revlake.operators import change_log
from revlake.session import new_work_dir
from revlake.sources import snapshots, tables

RUN_DATE = snapshots.RUN_DATE
# Table name the review snapshot store is registered under.
REVIEWS_TABLE = "reviews"


def _fresh_store(spark: SparkSession, purpose: str) -> str:
    return f"{new_work_dir(spark, purpose)}/reviews"


def snapshot_write(spark: SparkSession, folder: str) -> DataFrame:
    """Store every review day as its own partition; rows per stored day."""
    store = _fresh_store(spark, "snapshot-write")
    snapshots.write_days(tables.review_snapshots(spark, folder), store)
    return snapshots.count_store_days(spark, store)


def snapshot_same_day_rerun(spark: SparkSession, folder: str, day: str = "2026-12-01") -> DataFrame:
    """Write all days, then the same day again: it is replaced, not doubled."""
    store = _fresh_store(spark, "snapshot-rerun")
    source = tables.review_snapshots(spark, folder)
    snapshots.write_days(source, store)
    snapshots.write_day(snapshots.on_day(source, day), store, day)
    return snapshots.count_store_days(spark, store)


def snapshot_empty_rerun(spark: SparkSession, folder: str, day: str = "2026-10-15") -> DataFrame:
    """Write all days, then rewrite one day from an empty feed: it stays, empty."""
    store = _fresh_store(spark, "snapshot-empty")
    source = tables.review_snapshots(spark, folder)
    snapshots.write_days(source, store)
    empty = spark.createDataFrame([], source.drop(RUN_DATE).schema)
    snapshots.write_day(empty, store, day)
    return snapshots.count_store_days(spark, store)


def snapshot_schema_drift(spark: SparkSession, folder: str,
                          dropped: str = "verified_purchase",
                          drift_days: tuple[str, ...] = ("2026-09-01", "2026-10-15")) -> DataFrame:
    """Days written without a column read back with it as NULL."""
    store = _fresh_store(spark, "snapshot-drift")
    source = tables.review_snapshots(spark, folder)
    older = source.filter(F.col(RUN_DATE).isin(*drift_days)).drop(dropped)
    newer = source.filter(~F.col(RUN_DATE).isin(*drift_days))
    snapshots.write_days(older, store)
    snapshots.write_days(newer, store)
    merged = snapshots.read_store(spark, store, snapshots.ALL)
    return merged.groupBy(RUN_DATE).agg(
        F.count("*").alias("rows"), F.count(dropped).alias("verified_rows"))


def snapshot_read_modes(spark: SparkSession, folder: str, named_day: str = "2026-10-15") -> DataFrame:
    """Rows read back as the latest day, one named day and all days."""
    store = _fresh_store(spark, "snapshot-modes")
    snapshots.write_days(tables.review_snapshots(spark, folder), store)
    # Each read is counted by itself, so that an empty day reports 0 rows.
    latest, named, everything = (
        snapshots.read_store(spark, store, mode).agg(F.count("*").alias("rows"))
        .select(F.lit(mode).alias("mode"), "rows")
        for mode in (snapshots.LATEST, named_day, snapshots.ALL)
    )
    return latest.unionByName(named).unionByName(everything)


def catalog_register_snapshots(spark: SparkSession, folder: str,
                               first_days: tuple[str, ...] = ("2026-09-01", "2026-10-15")) -> DataFrame:
    """Register the store as a partitioned table; a later day shows after refresh."""
    store = _fresh_store(spark, "catalog")
    source = tables.review_snapshots(spark, folder)
    snapshots.write_days(source.filter(F.col(RUN_DATE).isin(*first_days)), store)
    snapshots.register_store(spark, REVIEWS_TABLE, store, source.schema)
    snapshots.write_days(source.filter(~F.col(RUN_DATE).isin(*first_days)), store)
    snapshots.refresh_store_table(spark, REVIEWS_TABLE)
    return spark.sql(
        f"SELECT {RUN_DATE}, count(*) AS rows FROM {REVIEWS_TABLE} GROUP BY {RUN_DATE}")


def review_change_log(spark: SparkSession, folder: str) -> DataFrame:
    """The review days stored as a log of changes, which is checked to give every day back."""
    source = tables.review_snapshots(spark, folder)
    store = _fresh_store(spark, "change-log")
    snapshots.write_days(change_log.changes(source, snapshots.snapshot_days(source)), store)
    log = snapshots.read_store(spark, store, snapshots.ALL).select(RUN_DATE, *[
        name for name in source.columns if name != RUN_DATE], change_log.CHANGE)
    change_log.check(log, source)
    return log
