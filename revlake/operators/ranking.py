"""Top-k selection that stays distributed.

Ranking over a whole table with a window that has no partition key moves
every row into one task. These helpers avoid that: a global top-k first finds
the k-th best value with a per-task ``limit`` merge, and only rows at or above
that value take part in the exact rank.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from revlake.session import materialize


def top_k_with_ties(df: DataFrame, value: str, k: int, rank_col: str = "rank") -> DataFrame:
    """Rows whose rank by ``value`` (descending) is at most k; ties all kept.

    rank = 1 + the number of rows with a strictly greater value. The k-th
    greatest value is found with an ordered limit (each task keeps its own k
    best), so the cut needs no single-task sort of the whole input. Rows at
    or above the cut are ranked through their distinct values, of which
    there are at most k, and a join on the value brings the rank back.
    NULL values never rank. The input is materialized once, since the cut,
    the ranks and the rows all read it.
    """
    ranked = materialize(df.filter(F.col(value).isNotNull()))
    cut = ranked.select(value).orderBy(F.desc(value)).limit(k).agg(F.min(value)).scalar()
    kept = ranked.filter(F.col(value) >= cut)
    per_value = kept.groupBy(value).agg(F.count("*").alias("_n"))
    # At most k distinct values survive the cut, so this window is tiny.
    above = F.sum("_n").over(Window.orderBy(F.desc(value)).rowsBetween(Window.unboundedPreceding, -1))
    ranks = per_value.select(value, (F.coalesce(above, F.lit(0)) + 1).cast("int").alias(rank_col))
    return kept.join(F.broadcast(ranks), value)


def top_rows_per_group(df: DataFrame, group: str | list[str], order: list, k: int) -> DataFrame:
    """At most k rows per group, by ``order``; k is the feature, not a cap.

    Planned as a window group limit: each task keeps only its k best rows per
    group before the shuffle, so a huge group (a common or NULL title) sends
    at most k rows per task across the network.
    """
    keys = [group] if isinstance(group, str) else group
    window = Window.partitionBy(*keys).orderBy(*order)
    return (df.withColumn("_rank", F.row_number().over(window))
            .filter(F.col("_rank") <= k).drop("_rank"))


def rank_within_groups(df: DataFrame, group: str | list[str], value: str, k: int,
                       rank_col: str = "rank") -> DataFrame:
    """Rows ranked by ``value`` descending within each group, rank <= k.

    rank = 1 + the rows of the group with a strictly greater value, so ties
    at the cut are all kept. Spark applies the limit per task before the
    shuffle (window group limit), bounding what a large group ships.
    """
    keys = [group] if isinstance(group, str) else group
    window = Window.partitionBy(*keys).orderBy(F.desc(value))
    return (df.withColumn(rank_col, F.rank().over(window).cast("int"))
            .filter(F.col(rank_col) <= k))
