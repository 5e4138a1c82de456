"""Feed ingest: from delivered JSON Lines to a registered, dated snapshot.

Layout under a lake folder::

    raw/<feed>/                     normalized JSON Lines, replaced per ingest
    rejects/<feed>/run_date=<day>/  malformed lines with file and raw text
    snapshots/<feed>/run_date=<day>/ Snappy Parquet, one folder per day
    ingest_runs/                    the run log, one row per attempt

The snapshot store of each feed is registered as a SQL table named after the
feed (``reviews``, ``meta_data``) and its partitions are recovered after every
write, so a new day is visible to SQL at once.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from revlake.operators.quality import FAILED, STOPPED, SUCCEEDED, runs_needing_restart
from revlake.session import materialize, new_work_dir
from revlake.sources import feeds, snapshots

REVIEWS = "reviews"
META_DATA = "meta_data"
FEEDS = (REVIEWS, META_DATA)
# Filled from the feed's epoch milliseconds where the stored days have it.
REVIEW_TIME = "review_time"


class Lake:
    """Paths of one lake folder."""

    def __init__(self, root: str):
        self.root = root.rstrip("/")

    def raw(self, feed: str) -> str:
        return f"{self.root}/raw/{feed}"

    def rejects(self, feed: str) -> str:
        return f"{self.root}/rejects/{feed}"

    def snapshots(self, feed: str) -> str:
        return f"{self.root}/snapshots/{feed}"

    @property
    def runs(self) -> str:
        return f"{self.root}/ingest_runs"

    def mart(self, name: str, suffix: str = "") -> str:
        return f"{self.root}/marts{suffix}/{name}"


def ingest_feed(spark: SparkSession, lines: DataFrame, feed: str, lake: Lake,
                run_date: str | None = None, schema: T.StructType | None = None) -> DataFrame:
    """Ingest one feed's delivery as the snapshot day ``run_date``.

    Blank lines are dropped, malformed lines are kept as rejects of the day,
    kept lines are normalized and stored as raw JSON Lines, then read with an
    inferred schema (or ``schema``) and stored as the day's Parquet snapshot,
    replacing only that day. The day takes the column types of the days already
    stored, so the feed's table, which is (re)registered, reads all of them. Values that
    Spark's JSON reader can't take, such as numbers of a thousand digits, are stored as text.
    Returns the normalized lines (file_name, line_no, value).
    """
    day = run_date or snapshots.today()
    feed_lines = lines.filter(F.col("feed") == feed)
    # Parsed once and kept for both outputs; only rejects need the raw line.
    parsed = materialize(feeds.parse(feeds.scan_lines(feed_lines), ("value", "record")).select(
        "file_name", "line_no", F.when(~F.col("kept"), F.col("raw_line")).alias("raw_line"),
        "kept", "value", "record", "reason"))

    bad = parsed.filter(~F.col("kept")).select(
        "file_name", "line_no", F.col("raw_line").alias("line"), "reason")
    bad.write.mode("overwrite").parquet(snapshots.day_path(lake.rejects(feed), day))

    good = parsed.filter(F.col("kept")).select("file_name", "line_no", "value")
    feeds.write_raw(good, lake.raw(feed))

    store = lake.snapshots(feed)
    # What a stopped attempt left of this day says nothing about the table's columns.
    known = snapshots.store_schema(spark, store, without=day)
    if good.isEmpty():
        records = spark.createDataFrame([], schema or T.StructType())
    else:
        source = lake.raw(feed)
        if not parsed.filter("record IS NOT NULL").isEmpty():
            source = new_work_dir(spark, "records")
            feeds.write_raw(parsed.filter("kept").select(F.coalesce("record", "value").alias("value")), source)
        records = feeds.infer_records(spark, source, schema)
    if REVIEW_TIME in known.names and "timestamp" in records.columns:
        millis = F.col("timestamp").try_cast("long")
        records = records.withColumn(REVIEW_TIME, F.timestamp_millis(millis))
    records = snapshots.conform(records, known)
    if not records.columns:  # nothing but empty objects, or no lines at all
        records = records.withColumn(feeds.CORRUPT, F.lit(None).cast("string"))
    snapshots.write_day(records, store, day)
    snapshots.register_store(spark, feed, store, records.schema)
    return good


def ingest_files(spark: SparkSession, root: str, lake: Lake, run_date: str | None = None) -> DataFrame:
    """Ingest the files of both feeds, delivered as ``<root>/<feed>/<name>``, as one snapshot day.

    A line feed, a carriage return or both end a line. Returns each line that isn't blank:
    file_name, line_no (blank lines counted), whether it was rejected, as a line of other
    bytes than UTF-8 or of anything but one JSON value, and its normalized value if not.
    """
    lines, day = feeds.read_delivery(spark, root, any_line_break=True), run_date or snapshots.today()
    found = []
    for feed in FEEDS:
        good = ingest_feed(spark, lines, feed, lake, day).withColumn("rejected", F.lit(False))
        bad = spark.read.parquet(snapshots.day_path(lake.rejects(feed), day)).select(
            "file_name", "line_no", F.lit(None).cast("string").alias("value"), F.lit(True).alias("rejected"))
        found.append(good.unionByName(bad).select("file_name", "line_no", "rejected", "value"))
    return found[0].unionByName(found[1])


def stored_rows(spark: SparkSession, lake: Lake, feed: str, day: str) -> int:
    return spark.table(feed).filter(F.col(snapshots.RUN_DATE) == day).count()


# ------------------------------------------------------------ run log


def write_run_log(runs: DataFrame, lake: Lake) -> None:
    runs.write.mode("overwrite").parquet(lake.runs)


def read_run_log(spark: SparkSession, lake: Lake) -> DataFrame:
    return spark.read.parquet(lake.runs)


def record_attempt(spark: SparkSession, lake: Lake, feed: str, day: str, status: str,
                   started: dt.datetime, finished: dt.datetime | None) -> None:
    """Append one attempt to the run log (attempt = the last attempt + 1)."""
    log = read_run_log(spark, lake)
    previous = log.filter((F.col("feed") == feed) & (F.col("run_date") == day)).agg(
        F.max("attempt")).first()[0] or 0
    row = spark.createDataFrame(
        [(uuid.uuid4().int >> 65, feed, day, previous + 1, status, started, finished)],
        log.schema)
    # The log is append-only: a new attempt adds a row and changes none.
    row.write.mode("append").parquet(lake.runs)


def restart_stopped_ingests(spark: SparkSession, lines: DataFrame, lake: Lake,
                            delivery_day: str) -> DataFrame:
    """Rerun every feed day of the delivery whose ingest stopped or failed.

    A (feed, day) needs a restart when its latest attempt stopped or failed and
    none succeeded; one still running is left alone. The
    rerun replaces whatever a stopped attempt left in that day's folder, so
    the day ends exactly as a single clean run leaves it. Each rerun is
    recorded in the run log, a failed one too. Returns one row per restarted feed day.
    """
    pending = (runs_needing_restart(read_run_log(spark, lake))
               .filter((F.col("run_date") == delivery_day) & F.col("last_status").isin(STOPPED, FAILED))
               .select("feed", "run_date").collect())
    delivered = {r["feed"] for r in lines.select("feed").distinct().collect()}
    results = []
    for row in sorted(pending, key=lambda r: r["feed"]):
        feed = row["feed"]
        if feed not in delivered:
            continue
        started = dt.datetime.now(dt.timezone.utc)
        status = FAILED
        try:
            ingest_feed(spark, lines, feed, lake, delivery_day)
            status = SUCCEEDED
        finally:
            record_attempt(spark, lake, feed, delivery_day, status, started, dt.datetime.now(dt.timezone.utc))
        results.append(feed)
    summary = feeds.reject_summary(lines.filter(F.col("feed").isin(results or [""])))
    counts = summary.groupBy("feed").agg(
        F.sum("kept_lines").cast("long").alias("kept_lines"),
        F.sum("rejected_lines").cast("long").alias("rejected_lines"))
    stored = [(feed, delivery_day, stored_rows(spark, lake, feed, delivery_day)) for feed in results]
    stored_df = spark.createDataFrame(stored, "feed string, run_date string, stored_rows long")
    return stored_df.join(counts, "feed", "left").select(
        "feed", "run_date", "kept_lines", "rejected_lines", "stored_rows")
