"""Readers for the input tables kept as Parquet under one folder.

``review_snapshots`` and ``product_snapshots`` hold one full copy of a feed per
``run_date``; ``feed_lines`` holds the raw lines of a delivery of gzipped JSON
Lines files; ``ingest_runs`` is the log of ingest attempts. Readers only build
lazy scans, so projections and ``run_date`` filters reach the Parquet reader.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

REVIEW_SNAPSHOTS = "review_snapshots"
PRODUCT_SNAPSHOTS = "product_snapshots"
FEED_LINES = "feed_lines"
INGEST_RUNS = "ingest_runs"


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(folder, name))


def review_snapshots(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, REVIEW_SNAPSHOTS)


def product_snapshots(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, PRODUCT_SNAPSHOTS)


def feed_lines(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, FEED_LINES)


def ingest_runs(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, INGEST_RUNS)
