"""Keep the marts current as snapshot days land for both feeds.

Both snapshot stores are read as file streams. Each micro-batch records which
days arrived for which feed in an arrivals log; when a day becomes present in
both feeds and is newer than the last built day, all marts are rebuilt from
it and the day is added to a build log. Both logs live in the lake, so a
restart resumes from the last completed day and never rebuilds it twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from revlake.plans import refresh
from revlake.plans.ingest import META_DATA, REVIEWS, Lake
from revlake.plans.inputs import StoreInputs
from revlake.sources import snapshots

ARRIVALS = "arrivals"
BUILDS = "builds"


def _read_log(spark: SparkSession, path: str, schema: str) -> DataFrame:
    if snapshots.path_exists(spark, path):
        return spark.read.schema(schema).parquet(path)
    return spark.createDataFrame([], schema)


def on_batch(spark: SparkSession, lake: Lake, batch: DataFrame, batch_id: int) -> None:
    days = batch.select("feed", snapshots.RUN_DATE).distinct()
    days.write.mode("overwrite").parquet(f"{lake.root}/{ARRIVALS}/batch={batch_id}")
    arrivals = _read_log(spark, f"{lake.root}/{ARRIVALS}", "feed string, run_date string")
    per_feed = {feed: {r[0] for r in arrivals.filter(F.col("feed") == feed).select(snapshots.RUN_DATE).collect()}
                for feed in (REVIEWS, META_DATA)}
    common = sorted(per_feed[REVIEWS] & per_feed[META_DATA])
    builds = _read_log(spark, f"{lake.root}/{BUILDS}", "mart string, run_date string, rows long")
    built = {r[0] for r in builds.select(snapshots.RUN_DATE).distinct().collect()}
    last_built = max(built) if built else ""
    if not common or common[-1] <= last_built:
        return
    day = common[-1]
    inputs = StoreInputs(spark, lake.snapshots(REVIEWS), lake.snapshots(META_DATA), day=day)
    result = refresh.refresh_marts(spark, inputs, lake)
    result.write.mode("overwrite").parquet(f"{lake.root}/{BUILDS}/day={day}")


def start_mart_refresher(spark: SparkSession, lake: Lake, review_schema: T.StructType,
                         product_schema: T.StructType, checkpoint: str) -> StreamingQuery:
    """Watch both stores; rebuild the marts whenever a new common day completes."""
    reviews = (spark.readStream.schema(review_schema).parquet(lake.snapshots(REVIEWS))
               .select(F.lit(REVIEWS).alias("feed"), snapshots.RUN_DATE))
    products = (spark.readStream.schema(product_schema).parquet(lake.snapshots(META_DATA))
                .select(F.lit(META_DATA).alias("feed"), snapshots.RUN_DATE))
    return (reviews.unionByName(products).writeStream
            .foreachBatch(lambda df, batch_id: on_batch(spark, lake, df, batch_id))
            .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())


def latest_build(spark: SparkSession, lake: Lake) -> DataFrame:
    """The marts of the most recent build: mart, run_date, rows."""
    builds = _read_log(spark, f"{lake.root}/{BUILDS}", "mart string, run_date string, rows long")
    last = builds.agg(F.max(snapshots.RUN_DATE)).scalar()
    return builds.filter(F.col(snapshots.RUN_DATE) == last).select("mart", snapshots.RUN_DATE, "rows")
