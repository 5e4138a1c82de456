"""Products that share their reviewers."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from revlake.functions.cleaning import clean_text
from revlake.session import materialize

KEY = "parent_asin"


def _reviewed(raw_reviews: DataFrame) -> DataFrame:
    """Each product's reviewers, once: parent_asin, user_id, `top` and the product's `reviewers`.

    `top` marks the product's busiest reviewer, by the number of products they reviewed.
    """
    pairs = materialize(raw_reviews.select(clean_text(KEY).alias(KEY), "user_id")
                        .filter(f"{KEY} IS NOT NULL AND user_id IS NOT NULL").distinct())
    busy = pairs.join(pairs.groupBy("user_id").agg(F.count("*").alias("products")), "user_id")
    per_product = busy.groupBy(KEY).agg(
        F.count("*").alias("reviewers"), F.max(F.struct("products", "user_id")).alias("busiest"))
    return materialize(busy.join(per_product, KEY).select(
        KEY, "user_id", "products", "reviewers", (F.col("user_id") == F.col("busiest.user_id")).alias("top")))


def also_reviewed(raw_reviews: DataFrame, k: int = 10, min_shared: int = 2) -> DataFrame:
    """For each product the k others with the most similar sets of reviewers.

    Similarity is the number of shared reviewers over those of either product. Ties go to
    the smaller key; partners with fewer than `min_shared` (two at least) shared reviewers don't count.

    Two products with two shared reviewers share one who isn't the busiest of both. So a pair
    is looked for only where a reviewer isn't the busiest of one of the products, which spares
    the many pairs of a reviewer who reviews nearly everything. The busiest ones are compared
    afterwards, which makes the counts exact.
    """
    if min_shared < 2:
        raise ValueError("two products must share at least two reviewers")
    reviewed = _reviewed(raw_reviews)
    active = reviewed.filter("products > 1")
    one = active.filter("NOT top").select("user_id", F.col(KEY).alias("one"))
    other = active.select("user_id", F.col(KEY).alias("other"), "top")
    # Where neither is at the top, both orders meet and one of them counts.
    met = one.join(other, "user_id").filter("one != other AND (top OR one < other)")
    shared = met.groupBy(F.least("one", "other").alias("one"), F.greatest("one", "other").alias("other")).agg(
        F.count("*").alias("met"))
    products = reviewed.filter("top").select(KEY, "reviewers", "user_id")
    for side in ("one", "other"):
        shared = shared.join(products.toDF(side, f"{side}_reviewers", f"{side}_top"), side)
    both = F.col("met") + (F.col("one_top") == F.col("other_top")).cast("long")
    pairs = shared.withColumn("shared_reviewers", both).filter(F.col("shared_reviewers") >= min_shared)
    either = F.col("one_reviewers") + F.col("other_reviewers") - F.col("shared_reviewers")
    sides = F.explode(F.array(F.struct(F.col("one").alias(KEY), F.col("other").alias("also_asin")),
                              F.struct(F.col("other").alias(KEY), F.col("one").alias("also_asin"))))
    both_ways = pairs.select(sides.alias("pair"), "shared_reviewers",
                             (F.col("shared_reviewers") / either).alias("similarity"))
    best = Window.partitionBy(KEY).orderBy(F.desc("similarity"), "also_asin")
    return (both_ways.select("pair.*", "shared_reviewers", "similarity")
            .withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= k))
