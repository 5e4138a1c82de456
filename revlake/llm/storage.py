"""Intermediate tables in the shared folder, and document tables."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from revlake.session import new_work_dir


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """Write a table once as Parquet in the shared folder and read it back.

    Later steps start from the files, so a lost executor costs a re-read.
    """
    path = new_work_dir(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def stored_by_key(df: DataFrame, key: str, purpose: str) -> DataFrame:
    """Like `stored`, in buckets by a key: later groupings by it don't shuffle the table again."""
    spark = df.sparkSession
    buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    name = f"{purpose}_{uuid.uuid4().hex[:12]}"
    (df.repartition(buckets, key).write.bucketBy(buckets, key)
     .option("path", new_work_dir(spark, purpose)).saveAsTable(name))
    return spark.table(name)


def documents(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/documents.parquet")
