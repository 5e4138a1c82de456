"""Spark session defaults and the shared work folder."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

# Settings the jobs are tuned for: adaptive execution (coalescing small
# shuffle partitions, splitting skewed join partitions), UTC timestamps, and
# Arrow for the few Python steps.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.parquet.compression.codec": "snappy",
    "spark.ui.showConsoleProgress": "false",
}


# Settings for runs over very large inputs on a cluster, on top of the above:
# a generous initial shuffle width that adaptive execution coalesces down,
# larger target partitions for scans and shuffles, and RocksDB for streaming
# state. The shared checkpoint folder comes from the cluster.
CLUSTER_CONF = {
    "spark.sql.shuffle.partitions": "8000",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "256m",
    "spark.sql.files.maxPartitionBytes": "256m",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "512m",
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


def build_session(master: str | None = None, app_name: str = "revlake",
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create or reuse a session with the recommended settings applied."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_root(spark: SparkSession) -> str:
    """The shared folder for stores and lineage cuts.

    This is the cluster's ``spark.checkpoint.dir``; when a session has none,
    the SQL warehouse folder is used, which on a cluster is shared storage too.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.conf.get("spark.sql.warehouse.dir")
    return root.rstrip("/")


def new_work_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh, run-unique folder under the shared root for one job's output."""
    return f"{shared_root(spark)}/revlake/{purpose}-{uuid.uuid4().hex[:12]}"


def materialize(df):
    """Compute a DataFrame once for several consumers.

    The rows are written to a table in the shared folder, so losing an executor
    later costs a re-read, not a recomputation.
    """
    path = new_work_dir(df.sparkSession, "step")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
