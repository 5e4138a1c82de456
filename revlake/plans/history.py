"""A feed's whole history under one schema that no delivery changes.

A new delivery takes the columns and types of the days before it. Values without a form in their
column's type become NULL there, but nothing is lost: every field that isn't a plain
column, nested and unknown ones alike, is also kept as JSON text in the map `other_fields`.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from revlake.functions.cleaning import strip_line
from revlake.plans.ingest import REVIEW_TIME
from revlake.sources import feeds, snapshots
from revlake.sources.snapshots import RUN_DATE

OTHER_FIELDS = "other_fields"
_NUMBER = r"^-?(0|[1-9][0-9]*)(\.[0-9]+)?([eE][+-]?[0-9]+)?$"
_NOT_FINITE = ("NaN", "Infinity", "-Infinity")


def _number(field: Column) -> Column:
    """The text of a number, or of a string that holds one finite JSON number."""
    text = F.when(field["quoted"], strip_line(field["text"])).otherwise(field["text"])
    return F.when(text.rlike(_NUMBER) | (~field["quoted"] & text.isin(*_NOT_FINITE)), text)


def _double(field: Column) -> Column:
    value = _number(field).try_cast("double")
    return F.when(~field["quoted"] | (F.abs(value) < float("inf")), value)


def _whole(field: Column) -> Column:
    """A number without a fraction; 12.0 is one."""
    value = _number(field)
    exact = value.try_cast("decimal(38,9)")
    return F.when((exact == F.floor(exact)) & (value.try_cast("double") % 1 == 0), exact).try_cast("long")


def typed(field: Column, kind: T.DataType) -> Column:
    """A record's field as a value of a column's type."""
    if isinstance(kind, T.StringType):
        return field["text"]
    if isinstance(kind, (T.DoubleType, T.FloatType)):
        return _double(field).cast(kind)
    if isinstance(kind, T.IntegralType):
        return _whole(field).try_cast(kind)
    if isinstance(kind, T.BooleanType):
        return F.when(~field["quoted"] & field["text"].isin("true", "false"), field["text"] == "true")
    if isinstance(kind, (T.ArrayType, T.StructType, T.MapType)):
        return F.when(~field["quoted"], F.from_json(field["text"], kind))
    return field["text"].try_cast(kind)


def typed_records(lines: DataFrame, schema: T.StructType) -> DataFrame:
    """The records of delivered lines in the columns of a history, and their `other_fields`.

    Records are the lines' objects and the objects directly inside their arrays. The column
    `review_time` comes from the field `timestamp`, in milliseconds since 1970.
    """
    records = feeds.kept_lines(lines, ("fields",)).select(F.explode("fields").alias("r"))
    columns, plain = [], []
    for field in schema.fields:
        if field.name in (RUN_DATE, OTHER_FIELDS):
            continue
        if field.name == REVIEW_TIME:
            value, source = F.timestamp_millis(_whole(F.col("r")["timestamp"])), "timestamp"
        else:
            value, source = typed(F.col("r")[field.name], field.dataType), field.name
        columns.append(value.alias(field.name))
        if not isinstance(field.dataType, (T.ArrayType, T.StructType, T.MapType)):
            plain.append(source)
    others = F.map_filter("r", lambda name, _: ~name.isin(*plain))
    return records.select(*columns, F.transform_values(others, lambda _, field: field["text"]).alias(OTHER_FIELDS))


def append_delivery(spark: SparkSession, lines: DataFrame, feed: str, store: str, day: str, table: str) -> DataFrame:
    """Store a feed's delivery as a day of its history and register the whole history for SQL.

    The earlier days give the columns and stay as they are. Appending the same delivery again
    replaces its day by the same rows. Returns the table.
    """
    known = snapshots.store_schema(spark, store, without=day)
    records = typed_records(lines.filter(F.col("feed") == feed), known)
    snapshots.write_day(records, store, day)
    extra = [field for field in records.schema.fields if field.name not in known.names]
    snapshots.register_store(spark, table, store, T.StructType(known.fields + extra))
    return spark.table(table)
