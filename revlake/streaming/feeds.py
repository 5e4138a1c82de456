"""Continuous feed normalization over a landing folder of JSON Lines files.

Files land as ``<landing>/<feed>/<name>.jsonl.gz`` in any order. The file
stream source records every file it has taken in its checkpoint, so a stop
and restart resumes where it left off and a file delivered again under the
same name is not processed again.

Each micro-batch is written with its batch id in the folder name and
overwrite semantics: a batch replayed after a failure replaces its own output
instead of adding a copy, which makes the sink exactly-once. Rejects go to a
side folder the same way.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from revlake.session import materialize
from revlake.sources import feeds


def write_batch(batch: DataFrame, batch_id: int, landing: str, output: str, rejects: str) -> None:
    """Normalize one micro-batch of files; replaying a batch id overwrites it."""
    lines = feeds.numbered_lines(batch, landing)
    parsed = materialize(feeds.parse(feeds.scan_lines(lines), ("value",)))
    (parsed.filter(F.col("kept")).select("feed", "file_name", "line_no", "value")
     .write.mode("overwrite").parquet(f"{output}/batch={batch_id}"))
    (parsed.filter(~F.col("kept"))
     .select("feed", "file_name", "line_no", F.col("raw_line").alias("line"), "reason")
     .write.mode("overwrite").parquet(f"{rejects}/batch={batch_id}"))


def start_feed_normalizer(spark: SparkSession, landing: str, output: str, rejects: str,
                          checkpoint: str, available_now: bool = True,
                          max_files_per_trigger: int | None = None,
                          remember_files_for: str = "3650d") -> StreamingQuery:
    """Start the stream: new files under ``landing`` -> normalized lines + rejects.

    ``available_now`` processes what has landed and stops (a scheduled run);
    otherwise the query keeps running and picks up files as they arrive.
    """
    # The source remembers every file it took for this long, so a file landed
    # again under the same name within the horizon is skipped, not re-read.
    reader = spark.readStream.format("text").option("lineSep", "\n").option("maxFileAge", remember_files_for)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    lines = feeds.located(reader.load(f"{landing.rstrip('/')}/*/*"))
    writer = (lines.writeStream
              .foreachBatch(lambda df, batch_id: write_batch(df, batch_id, landing, output, rejects))
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def read_normalized(spark: SparkSession, output: str) -> DataFrame:
    """All normalized lines written so far: file_name, line_no, value."""
    return spark.read.parquet(output).select("file_name", "line_no", "value")


def read_rejects(spark: SparkSession, rejects: str) -> DataFrame:
    return spark.read.parquet(rejects).select("file_name", "line_no", "line", "reason")
