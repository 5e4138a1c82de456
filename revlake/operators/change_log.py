"""Snapshot days as a log of changes: how often each row's content came or went."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from revlake.sources.snapshots import RUN_DATE

CHANGE = "copies_change"


def changes(snapshots: DataFrame, days: list[str]) -> DataFrame:
    """Per day and content (all columns but `run_date`), the change in its number of rows
    since the day before, where there is one.

    The copies of all days are counted in one pass, in a counter per day. Equal contents have
    equal columns, where NULL equals NULL and NaN equals NaN.
    """
    content = [name for name in snapshots.columns if name != RUN_DATE]
    if not days:
        return snapshots.select(RUN_DATE, *content, F.lit(0).cast("long").alias(CHANGE)).limit(0)
    counted = snapshots.groupBy(*content).agg(*[
        F.count_if(F.col(RUN_DATE) == day).alias(f"_{k}") for k, day in enumerate(sorted(days))])
    steps = [F.struct(F.lit(day).alias(RUN_DATE), (F.col(f"_{k}") - (F.col(f"_{k - 1}") if k else 0)).alias(CHANGE))
             for k, day in enumerate(sorted(days))]
    changed = F.explode(F.filter(F.array(*steps), lambda step: step[CHANGE] != 0)).alias("_step")
    return counted.select(*content, changed).select(f"_step.{RUN_DATE}", *content, f"_step.{CHANGE}")


def rebuild(log: DataFrame, day: str) -> DataFrame:
    """All rows of a day, from the changes up to it."""
    content = [name for name in log.columns if name not in (RUN_DATE, CHANGE)]
    copies = log.filter(F.col(RUN_DATE) <= day).groupBy(*content).agg(F.sum(CHANGE).alias("_copies"))
    return copies.filter("_copies > 0").select(
        F.explode(F.sequence(F.lit(1), F.col("_copies"))).alias("_copy"), *content).drop("_copy")


def check(log: DataFrame, snapshots: DataFrame) -> None:
    """Compare each day that the log gives with its snapshot, by number of rows and a sum of
    row hashes, and raise ValueError if any differs. Only one row per day leaves the tasks."""
    content = [name for name in snapshots.columns if name != RUN_DATE]
    digest, wide = F.xxhash64(*content).cast("decimal(38,0)"), T.DecimalType(38, 0)
    changed = log.groupBy(RUN_DATE).agg(F.sum(CHANGE), F.sum(F.col(CHANGE).cast(wide) * F.xxhash64(*content))).collect()
    found, rows, total = {}, 0, 0
    stored = snapshots.groupBy(RUN_DATE).agg(F.count("*"), F.sum(digest)).collect()
    steps = {row[0]: row[1:] for row in changed}
    for day in sorted({row[0] for row in stored} | set(steps)):
        more = steps.get(day, (0, 0))
        rows, total = rows + more[0], total + int(more[1])
        found[day] = (rows, total)
    wrong = [row[0] for row in stored if found[row[0]] != (row[1], int(row[2]))]
    if wrong:
        raise ValueError(f"the change log doesn't give these days back: {', '.join(sorted(wrong))}")
