"""JSON Lines feeds: scan, reject, normalize, store raw, infer and snapshot.

A delivery is a set of gzipped JSON Lines files. As a DataFrame it is one row
per line: ``feed, file_name, line_no, line``. The steps:

1. scan: strip each line, drop blank ones silently;
2. parse: one Arrow-batched Python pass per line gives the normalized JSON
   text, or the reason the line is not valid JSON (a reject);
3. store the normalized lines as uncompressed JSON Lines, one folder per feed;
4. read that folder with schema inference and store it as a dated snapshot.

Parsing is narrow: nothing is shuffled until a report groups the results.
"""

from __future__ import annotations

import functools
import sys

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from revlake.functions import jsonlines
from revlake.functions.cleaning import strip_line
from revlake.session import new_work_dir

CORRUPT = "_corrupt_record"
LINE_COLUMNS = ["feed", "file_name", "line_no", "line"]

PARSE_SCHEMA = [
    T.StructField("kept", T.BooleanType()),
    T.StructField("value", T.StringType()),
    T.StructField("reason", T.StringType()),
    T.StructField("record", T.StringType()),
    T.StructField("fields", T.ArrayType(T.MapType(T.StringType(), T.StructType([
        T.StructField("text", T.StringType()),
        T.StructField("quoted", T.BooleanType()),
    ])))),
    T.StructField("keys", T.ArrayType(T.StructType([
        T.StructField("raw_key", T.StringType()),
        T.StructField("normalized_key", T.StringType()),
    ]))),
    T.StructField("collisions", T.ArrayType(T.StructType([
        T.StructField("path", T.StringType()),
        T.StructField("raw_key", T.StringType()),
        T.StructField("output_key", T.StringType()),
    ]))),
]


def _ship_by_value() -> None:
    """Send the per-line helpers to executors inside the task closure.

    Executors then need neither this package installed nor it on their path.
    """
    from pyspark import cloudpickle

    cloudpickle.register_pickle_by_value(sys.modules[jsonlines.__name__])


def read_delivery(spark: SparkSession, root: str, pattern: str = "*/*",
                  any_line_break: bool = False) -> DataFrame:
    """Read delivered JSON Lines files under ``root`` as numbered lines.

    Files are ``<root>/<feed>/<name>`` (gzip when the name ends in .gz); the
    feed is the first folder and ``file_name`` is the path below ``root``. A line ends at
    a line feed, so that a carriage return before it stays part of the line, or,
    with ``any_line_break``, at a line feed, a carriage return or the two together.
    Bytes are kept as delivered, valid UTF-8 or not, but for a byte order mark at a file's start.
    """
    reader = spark.read if any_line_break else spark.read.option("lineSep", "\n")
    return numbered_lines(located(reader.text(f"{root.rstrip('/')}/{pattern}")), root)


def located(lines: DataFrame) -> DataFrame:
    """Lines of text files with the path of their file and the place where their split of it begins."""
    return lines.select(F.col("value").alias("line"), F.col("_metadata.file_path").alias("path"),
                        F.col("_metadata.file_block_start").alias("split"))


def numbered_lines(lines: DataFrame, root: str) -> DataFrame:
    """Located lines -> feed, file_name, line_no, line.

    The lines stream through the tasks that read them into a table of the shared
    folder. There a line's number is its place in its split, after the lines of the
    file's earlier splits. A gzip file is a single split, but all later steps share its lines.
    """
    spark, path = lines.sparkSession, new_work_dir(lines.sparkSession, "delivered-lines")
    lines.withColumn("at", F.monotonically_increasing_id()).write.parquet(path)
    stored = spark.read.parquet(path)
    earlier = Window.partitionBy("path").orderBy("split").rowsBetween(Window.unboundedPreceding, -1)
    splits = stored.groupBy("path", "split").agg(F.min("at").alias("first"), F.count("*").alias("lines"))
    before = F.coalesce(F.sum("lines").over(earlier), F.lit(0)) - F.col("first") + 1
    # The path comes as a URL, in which a plus sign stands for itself.
    plain = F.url_decode(F.replace("path", F.lit("+"), F.lit("%2B")))
    name = F.substring_index(plain, f"/{root.rstrip('/').rsplit('/', 1)[-1]}/", -1)
    splits = splits.select("path", "split", before.alias("before"), name.alias("file_name"))
    return stored.join(splits, ["path", "split"]).select(
        F.regexp_extract("file_name", r"^([^/]+)/", 1).alias("feed"), "file_name",
        (F.col("at") + F.col("before")).alias("line_no"), "line")


def stripped(lines: DataFrame) -> DataFrame:
    """Every line with ``line`` stripped and the delivered text in ``raw_line``."""
    return lines.select("feed", "file_name", "line_no", F.col("line").alias("raw_line"),
                        F.when(F.is_valid_utf8("line"), strip_line("line")).otherwise(F.col("line")).alias("line"))


def scan_lines(lines: DataFrame) -> DataFrame:
    """Stripped, non-blank lines; blank lines are dropped without a report."""
    return stripped(lines).filter(F.col("line") != "")


ALL_OUTPUTS = ("value", "keys", "collisions")


def spread(lines: DataFrame) -> DataFrame:
    """Spread lines over the cluster's cores before the Python step.

    A gzip file is read by one task, so a delivery of few files would parse
    on few cores. When the input has fewer partitions than the cluster has
    cores, lines are redistributed round-robin; a large input already has
    many partitions and is left as it is.
    """
    cores = lines.sparkSession.sparkContext.defaultParallelism
    if lines.rdd.getNumPartitions() < cores:
        return lines.repartition(cores)
    return lines


def parse(lines: DataFrame, outputs: tuple[str, ...] = ALL_OUTPUTS) -> DataFrame:
    """Parse the stripped ``line`` of each row once, in Arrow batches.

    Other columns pass through. Adds kept (NULL for a blank line) and reason
    (why a line was rejected), then the requested ``outputs``: value (the
    normalized JSON text of a kept line), record (that text as Spark's JSON reader can
    take it, where it differs), fields (each record's fields as text), keys (raw and normalized object
    keys) and collisions (keys renamed with a suffix, with their path).
    Asking for fewer outputs skips the work they need.
    """
    _ship_by_value()
    broken = ~F.is_valid_utf8("line")
    lines = spread(lines).withColumn("broken", broken).withColumn("line", F.when(~broken, F.col("line")))
    added = [f for f in PARSE_SCHEMA if f.name in ("kept", "reason") or f.name in outputs]
    out_schema = T.StructType([f for f in lines.schema.fields if f.name not in ("line", "broken")] + added)
    body = functools.partial(jsonlines.parse_batches, fields=tuple(outputs))
    return lines.mapInArrow(body, out_schema)


def line_scan(lines: DataFrame) -> DataFrame:
    """The stripped non-blank lines of a delivery."""
    return scan_lines(lines).select(*LINE_COLUMNS)


def rejects(lines: DataFrame) -> DataFrame:
    """Non-blank lines that are not exactly one JSON value, as delivered.

    The raw line is kept unstripped with its file, line number and reason;
    the job carries on past them.
    """
    return (parse(scan_lines(lines), outputs=()).filter(~F.col("kept"))
            .select("file_name", "line_no", F.col("raw_line").alias("line"), "reason"))


def kept_lines(lines: DataFrame, outputs: tuple[str, ...] = ALL_OUTPUTS) -> DataFrame:
    """Parse results of the lines that are valid JSON."""
    return parse(scan_lines(lines).drop("raw_line"), outputs).filter(F.col("kept"))


def normalized_lines(lines: DataFrame) -> DataFrame:
    """Every kept line rewritten with normalized, collision-free keys."""
    return kept_lines(lines, ("value",)).select("file_name", "line_no", "value")


def normalized_lines_by_feed(lines: DataFrame) -> DataFrame:
    """Kept lines with their feed: feed, file_name, line_no, value."""
    return kept_lines(lines, ("value",)).select("feed", "file_name", "line_no", "value")


def key_normalization(lines: DataFrame) -> DataFrame:
    """Each distinct raw object key, its normalized name and lines using it."""
    return (
        kept_lines(lines, ("keys",)).select(F.explode("keys").alias("k"))
        .groupBy(F.col("k.raw_key").alias("raw_key"), F.col("k.normalized_key").alias("normalized_key"))
        .agg(F.count("*").alias("lines"))
    )


def key_collisions(lines: DataFrame) -> DataFrame:
    """Keys renamed with a ``__dup_`` suffix, with their object's path."""
    return kept_lines(lines, ("collisions",)).select(
        "file_name", "line_no", F.explode("collisions").alias("c")).select(
        "file_name", "line_no", "c.path", "c.raw_key", "c.output_key")


def reject_summary(lines: DataFrame) -> DataFrame:
    """Per delivered file: lines, blank, rejected and kept lines, reject rate."""
    parsed = parse(stripped(lines).drop("raw_line"), outputs=())
    summary = parsed.groupBy("feed", "file_name").agg(
        F.count("*").alias("lines"),
        F.count_if(F.col("kept").isNull()).alias("blank_lines"),
        F.count_if(F.col("kept") == F.lit(False)).alias("rejected_lines"),
        F.count_if(F.col("kept")).alias("kept_lines"),
    )
    nonblank = F.col("lines") - F.col("blank_lines")
    return summary.withColumn(
        "reject_rate", F.when(nonblank != 0, F.col("rejected_lines") / nonblank))


# ------------------------------------------------------------- storage


def write_raw(values: DataFrame, folder: str) -> None:
    """Store normalized lines as uncompressed JSON Lines, replacing the folder.

    Every stored line is ASCII: non-ASCII characters are escaped by the
    normalization step. Write errors fail the job.
    """
    (values.select("value").write.mode("overwrite").option("compression", "none")
     .text(folder))


def read_raw(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.text(folder).select(F.col("value"))


def infer_records(spark: SparkSession, folder: str, schema: T.StructType | None = None) -> DataFrame:
    """Parse stored JSON Lines into records.

    Without a schema every line is read to infer one: objects become rows,
    each object directly inside a top-level array becomes a row, and a bare
    scalar line yields a ``_corrupt_record`` row. Passing the schema skips
    the inference pass, which matters on very large feeds.
    """
    reader = spark.read.option("allowNonNumericNumbers", "true")
    if schema is not None:
        reader = reader.schema(schema)
    records = reader.json(folder)
    if records.columns == [CORRUPT]:  # no line is a record, which Spark's reader refuses to read
        return read_raw(spark, folder).withColumnRenamed("value", CORRUPT)
    return records


def schema_rows(spark: SparkSession, schema: T.StructType) -> DataFrame:
    """One row per top-level field: its name and SQL type text."""
    return spark.createDataFrame(
        [(f.name, f.dataType.simpleString()) for f in schema.fields], "field string, type string")
