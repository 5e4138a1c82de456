"""Erase the reviews of people who ask for it from a stored history."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revlake.session import materialize, new_work_dir
from revlake.sources import snapshots
from revlake.sources.snapshots import RUN_DATE


def erase_reviewers(spark: SparkSession, store: str, reviewers: DataFrame) -> DataFrame:
    """Remove all rows of the reviewers (`user_id`, compared exactly) from every day of a store.

    Only days that hold such rows are rewritten. Their other rows are first written apart, so a
    run that stops half way can be repeated without loss: erasing again removes nothing more. A
    day that loses all rows stays, empty. Returns one row per stored day: run_date,
    rows_before, reviewers_erased, rows_erased and rows_left, counted in the rewritten store.

    Tables built from the store are not touched; rebuild them afterwards. Versions of them that
    earlier runs wrote stay where they are until their owner removes them.
    """
    days = snapshots.store_days(spark, store)
    everything = snapshots.read_store(spark, store, snapshots.ALL)
    asked = reviewers.select(F.col("user_id").alias("_asked")).filter("_asked IS NOT NULL").distinct()
    marked = everything.join(asked, F.col("user_id") == F.col("_asked"), "left")
    # One row per day.
    before = materialize(marked.groupBy(RUN_DATE).agg(
        F.count("*").alias("rows_before"), F.countDistinct("_asked").alias("reviewers_erased"),
        F.count("_asked").alias("rows_erased")))
    touched = sorted(row[RUN_DATE] for row in before.filter("rows_erased > 0").collect())
    if touched:
        kept = new_work_dir(spark, "kept-reviews")
        snapshots.write_days(marked.filter(F.col(RUN_DATE).isin(touched) & F.col("_asked").isNull()).drop("_asked"), kept)
        left = set(snapshots.store_days(spark, kept))
        if left:
            snapshots.write_days(spark.read.schema(everything.schema).parquet(kept), store)
        for day in touched:
            if day not in left:
                snapshots.write_day(everything.limit(0), store, day)
    zero = lambda name: F.coalesce(name, F.lit(0)).cast("long").alias(name)
    listed = spark.createDataFrame([(day,) for day in days], f"{RUN_DATE} string").join(before, RUN_DATE, "left")
    after = snapshots.count_store_days(spark, store).withColumnRenamed("rows", "rows_left")
    return listed.join(after, RUN_DATE).select(
        RUN_DATE, zero("rows_before"), zero("reviewers_erased"), zero("rows_erased"), "rows_left")
