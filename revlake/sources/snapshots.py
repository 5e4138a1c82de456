"""Dated snapshots: choosing days, reading, writing and registering stores.

A snapshot store holds one full copy of a feed per ``run_date``. It is either
a table with a ``run_date`` column or a Parquet folder partitioned by
``run_date=YYYY-MM-DD`` subfolders. Days are always handled as
``YYYY-MM-DD`` text.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from revlake.functions.cleaning import lenient_double

RUN_DATE = "run_date"
LATEST = "latest"
ALL = "all"


def today() -> str:
    """Today's date as YYYY-MM-DD, resolved once per run."""
    return dt.date.today().isoformat()


def snapshot_days(df: DataFrame) -> list[str]:
    """Sorted distinct days present in a snapshot table (one tiny aggregate)."""
    rows = df.select(F.col(RUN_DATE).cast("string").alias(RUN_DATE)).distinct().collect()
    return sorted(r[RUN_DATE] for r in rows if r[RUN_DATE] is not None)


def latest_common_snapshot(reviews: DataFrame, products: DataFrame) -> DataFrame:
    """One row: latest review day, latest product day, latest day in both.

    The mart refresh builds from the last column; it is NULL when the feeds
    share no day. Only the ``run_date`` column of each table is scanned.
    """
    review_days = reviews.select(F.col(RUN_DATE).cast("string").alias(RUN_DATE)).distinct()
    product_days = products.select(F.col(RUN_DATE).cast("string").alias(RUN_DATE)).distinct()
    common = review_days.join(product_days, RUN_DATE)
    spark = reviews.sparkSession
    return spark.range(1).select(
        review_days.agg(F.max(RUN_DATE)).scalar().alias("latest_review_date"),
        product_days.agg(F.max(RUN_DATE)).scalar().alias("latest_product_date"),
        common.agg(F.max(RUN_DATE)).scalar().alias(RUN_DATE),
    )


def on_day(df: DataFrame, day: str | None) -> DataFrame:
    """Rows of one snapshot day; a literal filter the scan can prune with."""
    if day is None:
        return df.limit(0)
    return df.filter(F.col(RUN_DATE) == F.lit(day))


# ---------------------------------------------------------------- stores


def _fs_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, hadoop_path


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _fs_path(spark, path)
    return fs.exists(hadoop_path)


def store_days(spark: SparkSession, store: str) -> list[str]:
    """Days of a partitioned store, found by listing its partition folders.

    Listing sees a day whose partition holds no rows, which a ``max`` over the
    rows would miss.
    """
    fs, root = _fs_path(spark, store)
    if not fs.exists(root):
        return []
    days = []
    prefix = f"{RUN_DATE}="
    for status in fs.listStatus(root):
        name = status.getPath().getName()
        if status.isDirectory() and name.startswith(prefix):
            days.append(name[len(prefix):])
    return sorted(days)


def day_path(store: str, day: str) -> str:
    return f"{store.rstrip('/')}/{RUN_DATE}={day}"


def write_day(df: DataFrame, store: str, day: str, schema: T.StructType | None = None) -> None:
    """Store one snapshot day as Snappy Parquet, replacing only that day.

    The day's own folder is overwritten, so other days are never touched and a
    rerun leaves a single copy. An empty feed still produces the day's folder:
    the rows are written with their schema (or ``schema`` when given), which an
    inferred empty feed would lack.
    """
    data = df.drop(RUN_DATE) if RUN_DATE in df.columns else df
    if not data.columns:
        if schema is None:
            raise ValueError("an empty feed needs an explicit schema to be stored")
        data = df.sparkSession.createDataFrame([], schema)
    (data.write.mode("overwrite").option("compression", "snappy")
     .parquet(day_path(store, day)))


def write_days(df: DataFrame, store: str) -> None:
    """Store every day present in ``df`` in one pass, each replacing only its day.

    Dynamic partition overwrite rewrites exactly the ``run_date`` folders the
    data holds and leaves all other days alone.
    """
    (df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .option("compression", "snappy").partitionBy(RUN_DATE).parquet(store))


def read_store(spark: SparkSession, store: str, mode: str = LATEST,
               schema: T.StructType | None = None) -> DataFrame:
    """Read a partitioned store as its latest day, one named day, or all days.

    ``"latest"`` takes the greatest day whose partition exists, even if
    empty; ``"all"`` reads every day at once with columns merged across days
    (a day lacking a column reads it as NULL). ``run_date`` comes back as text.
    """
    reader = spark.read.option("mergeSchema", "true").option("basePath", store)
    if schema is not None:
        reader = reader.schema(schema)
    if mode == ALL:
        df = reader.parquet(store)
    else:
        day = store_days(spark, store)[-1] if mode == LATEST else mode
        if day is None:
            raise ValueError(f"store {store} has no days")
        df = reader.parquet(day_path(store, day))
    return df.withColumn(RUN_DATE, F.col(RUN_DATE).cast("string"))


def store_schema(spark: SparkSession, store: str, without: str | None = None) -> T.StructType:
    """The merged columns of a store's days, leaving out ``run_date`` and one day to be replaced."""
    paths = [day_path(store, day) for day in store_days(spark, store) if day != without]
    if not paths:
        return T.StructType()
    return spark.read.option("mergeSchema", "true").parquet(*paths).schema


def conform(records: DataFrame, schema: T.StructType) -> DataFrame:
    """Records with all columns of ``schema`` in its types, then the columns new to it.

    Days stored this way can always be read together. A value that has no form in
    the wanted type, such as the price "on request", becomes NULL.
    """
    have = {f.name: f.dataType for f in records.schema.fields}
    known = [_converted(F.col(f"`{f.name}`"), have[f.name], f.dataType).alias(f.name) if f.name in have
             else F.lit(None).cast(f.dataType).alias(f.name) for f in schema.fields]
    return records.select(*known, *[F.col(f"`{name}`") for name in have if name not in schema.names])


def _converted(value: Column, have: T.DataType, want: T.DataType) -> Column:
    if have == want:
        return value
    if isinstance(have, T.StructType) and isinstance(want, T.StructType):
        old = {f.name: f.dataType for f in have.fields}
        fields = [(_converted(value.getField(f.name), old[f.name], f.dataType) if f.name in old
                   else F.lit(None).cast(f.dataType)).alias(f.name) for f in want.fields]
        fields += [value.getField(name).alias(name) for name in old if name not in want.names]
        return F.when(value.isNotNull(), F.struct(*fields))
    if isinstance(have, T.ArrayType) and isinstance(want, T.ArrayType):
        return F.transform(value, lambda v: _converted(v, have.elementType, want.elementType))
    nested = (T.StructType, T.ArrayType, T.MapType)
    if isinstance(have, nested):
        value, have = F.to_json(value), T.StringType()
    if isinstance(want, nested):
        return F.from_json(value.cast("string"), want)
    if isinstance(have, T.StringType) and isinstance(want, T.NumericType):
        value = lenient_double(value, is_text=True)
    return value.try_cast(want)


def count_store_days(spark: SparkSession, store: str) -> DataFrame:
    """Rows per day folder of a store, empty days included with 0."""
    days = store_days(spark, store)
    listed = spark.createDataFrame([(d,) for d in days], f"{RUN_DATE} string")
    counts = read_store(spark, store, ALL).groupBy(RUN_DATE).agg(F.count("*").alias("rows"))
    return (listed.join(counts, RUN_DATE, "left")
            .select(RUN_DATE, F.coalesce("rows", F.lit(0)).cast("long").alias("rows")))


def _ddl(spark: SparkSession, schema: T.StructType) -> str:
    """The columns as SQL, names quoted at every depth: a nested key may be `3D`."""
    return spark._jvm.org.apache.spark.sql.types.StructType.fromJson(schema.json()).toDDL()


def register_store(spark: SparkSession, table: str, store: str, schema: T.StructType) -> None:
    """Register a store as an external SQL table partitioned by ``run_date``.

    The table is (re)created over the folder with ``run_date`` as a text
    partition column, then its partitions are recovered, so every day written
    so far is visible to SQL in this session.
    """
    columns = T.StructType([f for f in schema.fields if f.name != RUN_DATE]).add(RUN_DATE, "string")
    spark.sql(f"DROP TABLE IF EXISTS {table}")
    spark.sql(
        f"CREATE TABLE {table} ({_ddl(spark, columns)}) USING parquet "
        f"PARTITIONED BY ({RUN_DATE}) LOCATION '{store}'"
    )
    spark.catalog.recoverPartitions(table)


def refresh_store_table(spark: SparkSession, table: str) -> None:
    """Make newly written days of a registered store visible to SQL."""
    spark.catalog.recoverPartitions(table)
    spark.catalog.refreshTable(table)
