"""Sketch-based aggregates for large inputs.

Distinct counts use HyperLogLog sketches and quantiles use Spark's mergeable
quantile summaries, both computed as partial aggregates per task and merged
after the shuffle, so no group's values are ever gathered in one place.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

KEY = "parent_asin"

# Size of the distinct-reviewer sketch: 2^14 buckets once dense, about 0.8 %
# relative standard error. Small groups stay in the sketch's compact list and
# set modes, which grow with the group's distinct values, not with 2^14.
DISTINCT_LG_K = 14
# Quantile accuracy: the rank error is at most n / accuracy.
QUANTILE_ACCURACY = 10_000
VOTE_QUANTILES = [0.5, 0.9, 0.99]
# Minimum share of all reviews for a frequent product.
FREQUENT_SHARE = 0.01


def approx_distinct_reviewers(cleaned_reviews: DataFrame, lg_k: int = DISTINCT_LG_K) -> DataFrame:
    """Per product: exact review count and an estimate of distinct reviewers.

    A product catalog has very many small groups and a few huge ones. A
    sketch that starts sparse keeps the per-group buffer proportional to the
    group for the many small products, while the dense form bounds memory
    for the huge ones.
    """
    sketch = F.hll_sketch_agg("user_id", lg_k)
    return cleaned_reviews.groupBy(KEY).agg(
        F.count("*").alias("reviews"),
        F.hll_sketch_estimate(sketch).cast("double").alias("approx_reviewers"),
    )


def approx_helpful_vote_quantiles(joined: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Per seller: review count and approximate 50th, 90th, 99th vote percentiles."""
    q = F.percentile_approx("number_of_helpful_votes", VOTE_QUANTILES, accuracy)
    return (
        joined.groupBy("seller")
        .agg(F.count("*").alias("reviews"), q.alias("_q"))
        .select(
            "seller",
            "reviews",
            F.col("_q")[0].cast("int").alias("p50_votes"),
            F.col("_q")[1].cast("int").alias("p90_votes"),
            F.col("_q")[2].cast("int").alias("p99_votes"),
        )
    )


def frequent_products(cleaned_reviews: DataFrame, share: float = FREQUENT_SHARE) -> DataFrame:
    """Products drawing at least ``share`` of all reviews, with their counts.

    Counts are exact: a partial-then-final count per key is as cheap as a
    sketch here and leaves no error. The total is a scalar subquery, so the
    filter needs neither a join nor a window over all products.
    """
    total = cleaned_reviews.agg(F.count("*")).scalar()
    return (
        cleaned_reviews.filter(F.col(KEY).isNotNull())
        .groupBy(KEY)
        .agg(F.count("*").alias("approx_reviews"))
        .filter(F.col("approx_reviews") >= total * F.lit(share))
    )
