"""Mart refresh: add up the reviews per product once, then store every mart.

Seven of the eight marts read the review totals, one row per product row, which
are written once as Parquet to the shared folder. Only the most helpful reviews
need the reviews themselves.

Each mart is written to a new version folder and the table is then pointed
at it, so a refresh that stops half way never leaves a table holding a
partial write: the table still points at the last complete version, and the
next refresh replaces it as a whole.
"""

from __future__ import annotations

import uuid
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession

from revlake.operators import marts
from revlake.plans.ingest import Lake
from revlake.plans.inputs import DailyInputs
from revlake.session import new_work_dir

STAGING_VIEWS = ("stg_reviews", "stg_meta", "int_joined_product_data")
# Marts built at the same time during a refresh.
MART_CONCURRENCY = 4


def store_table(df: DataFrame, name: str, folder: str) -> None:
    """Replace a table as a whole: write a new version, then repoint the table."""
    spark = df.sparkSession
    version = f"{folder}/v-{uuid.uuid4().hex[:12]}"
    df.write.mode("overwrite").parquet(version)
    if spark.catalog.tableExists(name):
        if spark.table(name).dtypes == df.dtypes:
            spark.sql(f"ALTER TABLE {name} SET LOCATION '{version}'")
            spark.catalog.refreshTable(name)
            return
        # A table can't change its column types in place.
        spark.sql(f"DROP TABLE {name}")
    spark.sql(f"CREATE TABLE {name} USING parquet LOCATION '{version}'")


def refresh_marts(spark: SparkSession, inputs: DailyInputs, lake: Lake,
                  names: list[str] | None = None, table_suffix: str = "",
                  folder_suffix: str = "", concurrency: int = MART_CONCURRENCY) -> DataFrame:
    """Rebuild the named marts (all by default) from day L of ``inputs``.

    Returns one row per mart built: mart, run_date and rows of the stored
    table. An unknown mart name is an error, raised before anything is written.
    """
    wanted = list(marts.MART_NAMES) if names is None else list(names)
    unknown = [n for n in wanted if n not in marts.MART_BUILDERS]
    if unknown:
        raise ValueError(f"unknown marts: {', '.join(unknown)}")
    day = inputs.day
    if day is None:
        raise ValueError("the review and product feeds share no snapshot day")
    path = new_work_dir(spark, "review-totals")
    inputs.totals.write.parquet(path)
    totals = spark.read.parquet(path)

    def build(name: str) -> tuple[str, str, int]:
        if name == "fact_rating_distribution" and "fact_product_reviews" in wanted:
            # Reads the product-reviews mart of this same build and day.
            df = marts.fact_rating_distribution(spark.table(f"fact_product_reviews{table_suffix}"))
        else:
            df = marts.build_mart(name, totals, inputs.joined)
        table = f"{name}{table_suffix}"
        store_table(df, table, lake.mart(name, folder_suffix))
        return name, day, spark.table(table).count()

    ordered = [n for n in marts.MART_NAMES if n in wanted]
    first = [n for n in ordered if n == "fact_product_reviews"]
    rest = [n for n in ordered if n not in first]
    results = [build(n) for n in first]
    # Independent marts run as concurrent Spark jobs, so small stages of
    # one mart overlap with others instead of leaving executors idle.
    with ThreadPoolExecutor(max_workers=concurrency) as pool:
        results += list(pool.map(build, rest))
    return spark.createDataFrame(results, "mart string, run_date string, rows long")


def publish_staging_views(spark: SparkSession, inputs: DailyInputs) -> DataFrame:
    """Publish the cleaned feeds and the join as views; rows per view via SQL."""
    inputs.stg_reviews.createOrReplaceTempView("stg_reviews")
    inputs.stg_meta.createOrReplaceTempView("stg_meta")
    inputs.joined.createOrReplaceTempView("int_joined_product_data")
    counts = [spark.sql(f"SELECT '{v}' AS view_name, count(*) AS rows FROM {v}") for v in STAGING_VIEWS]
    out = counts[0]
    for c in counts[1:]:
        out = out.unionByName(c)
    return out


def publish_snapshot_views(spark: SparkSession, reviews: DataFrame, products: DataFrame) -> None:
    reviews.createOrReplaceTempView("review_snapshots")
    products.createOrReplaceTempView("product_snapshots")
