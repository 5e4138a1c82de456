"""Review streams: first-sighting dedup and event-time daily counts.

Both read a snapshot store (``run_date=<day>`` folders of Parquet) as a file
stream. New day folders are picked up as they land; the checkpoint makes a
restart resume after the last processed file.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from revlake.functions.cleaning import clean_review_rating
from revlake.operators.history import REVIEW_KEY, review_dedup_by_month
from revlake.sources import snapshots

# How far behind the latest review time a review may arrive and still count.
LATE_ROW_TOLERANCE = "3 days"


def review_stream(spark: SparkSession, store: str, schema: T.StructType,
                  max_files_per_trigger: int | None = None) -> DataFrame:
    """A snapshot store as a stream of review rows with their ``run_date``."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(store)


def sighting_state(reviews: DataFrame) -> DataFrame:
    """Per review key: its earliest day and the first and latest trigger that saw it.

    ``current_timestamp()`` is the micro-batch time in a stream, so a key
    whose first and latest trigger times are equal was seen for the first
    time in the current trigger. Copies collapse in the aggregate, and the
    result does not depend on how days are split across triggers.
    """
    stamped = reviews.withColumn("_seen_at", F.current_timestamp())
    return stamped.groupBy(*REVIEW_KEY).agg(
        F.min(snapshots.RUN_DATE).alias("first_run_date"),
        F.min("_seen_at").alias("_first_seen_at"),
        F.max("_seen_at").alias("_last_seen_at"),
    )


def write_first_sightings(batch: DataFrame, batch_id: int, output: str) -> None:
    """Keep the keys first seen in this trigger; a replayed batch overwrites itself."""
    new = batch.filter(F.col("_first_seen_at") == F.col("_last_seen_at"))
    (new.select(*REVIEW_KEY, "first_run_date")
     .write.mode("overwrite").parquet(f"{output}/batch={batch_id}"))


ROCKSDB_PROVIDER = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def start_dedup(spark: SparkSession, store: str, schema: T.StructType, output: str,
                checkpoint: str) -> StreamingQuery:
    """Write each review key once, at its first sighting, as the stream goes.

    The per-key state grows with the number of distinct reviews and is never
    expired, so it is kept in RocksDB (off the JVM heap, spilling to local
    disk, checkpointed incrementally) unless the session already names a
    state store. Output folders are named by batch id, so a batch replayed
    after a failure replaces its own output: each key is written once.
    """
    key = "spark.sql.streaming.stateStore.providerClass"
    if not spark.conf.get(key, None) or "HDFSBackedStateStoreProvider" in spark.conf.get(key, ""):
        spark.conf.set(key, ROCKSDB_PROVIDER)
    return (sighting_state(review_stream(spark, store, schema))
            .writeStream.outputMode("update")
            .foreachBatch(lambda df, batch_id: write_first_sightings(df, batch_id, output))
            .option("checkpointLocation", checkpoint)
            .trigger(availableNow=True).start())


def dedup_summary(spark: SparkSession, output: str, days: list[str]) -> DataFrame:
    """Per month: distinct reviews and those first seen after their due day."""
    return review_dedup_by_month(spark.read.parquet(output).drop("batch"), days)


def windowed_counts(reviews: DataFrame, tolerance: str = LATE_ROW_TOLERANCE) -> DataFrame:
    """Daily review counts by event time; rows later than the watermark drop out.

    Each snapshot is a full copy, so a review comes again with every later one;
    it counts once.
    """
    return (
        reviews.withWatermark("review_time", tolerance)
        .dropDuplicatesWithinWatermark(list(REVIEW_KEY))
        .groupBy(F.window("review_time", "1 day"))
        .agg(F.count("*").alias("reviews"),
             F.avg(clean_review_rating("rating")).alias("avg_rating"))
        .select(F.col("window.start").alias("window_start"), F.col("window.end").alias("window_end"),
                "reviews", "avg_rating")
    )


def start_windowed_counts(spark: SparkSession, store: str, schema: T.StructType, output: str,
                          checkpoint: str) -> StreamingQuery:
    """Append each day's count once the watermark has passed its end."""
    return (windowed_counts(review_stream(spark, store, schema))
            .writeStream.format("parquet").option("path", output)
            .option("checkpointLocation", checkpoint).outputMode("append")
            .trigger(availableNow=True).start())
