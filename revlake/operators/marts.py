"""The reporting marts built from reviews and products.

Reviews are first added up per product key and only then joined to the product
rows (``review_totals``), so a product holding a large share of the reviews
joins as one row and no review text is shuffled. All marts but the most helpful
reviews are sums over those totals; NULL keys and titles are groups of their own.

In the joined rows, *votes* is ``number_of_helpful_votes``, *stars* is
``user_rating`` and repeated rows all count.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from revlake.functions.cleaning import count_where, fraction, pct_half_up
from revlake.operators.ranking import top_rows_per_group

KEY = "parent_asin"
VOTES = "number_of_helpful_votes"
STARS = "user_rating"
MESSAGE = "review_message"

# Reviews kept per title in the most-helpful-reviews mart.
TOP_HELPFUL_K = 10


def review_totals(reviews: DataFrame, products: DataFrame,
                  product_extra: list[str] | None = None) -> DataFrame:
    """Each product row with the sums over its key's cleaned reviews.

    Columns: the key, product_title, seller, price (and ``product_extra``), then
    reviews, with_text, votes, top_votes and stars_1 to stars_5, the reviews per
    star value. Keys without a product row keep their sums beside NULLs; products
    without reviews are left out, as in the joined reviews.
    """
    per_key = reviews.groupBy(KEY).agg(
        F.count("*").alias("reviews"),
        F.count("text").alias("with_text"),
        F.sum("helpful_vote").alias("votes"),
        F.max("helpful_vote").alias("top_votes"),
        *[count_where(F.col("rating") == n).alias(f"stars_{n}") for n in range(1, 6)],
    )
    rows = products.filter(F.col(KEY).isNotNull()).select(
        KEY, F.col("title").alias("product_title"), "seller", "price", *(product_extra or []))
    return per_key.join(rows, KEY, "left")


def total(name: str) -> Column:
    return F.sum(name).cast("long")


def mean_stars() -> Column:
    """Mean stars of a group of totals; NULL where no review is rated."""
    stars = {n: F.sum(f"stars_{n}") for n in range(1, 6)}
    return fraction(sum(n * count for n, count in stars.items()), sum(stars.values()))


def fact_product_reviews(totals: DataFrame) -> DataFrame:
    """Per (product, title): reviews with text, mean stars, votes, top price.

    ``number_of_reviews`` counts only rows with text and may be 0, while the
    mean covers every rated row. The highest price stands for the current
    one. Returned ordered by ``number_of_reviews`` ascending.
    """
    return product_reviews(totals).orderBy("number_of_reviews")


def product_reviews(totals: DataFrame) -> DataFrame:
    """The rows of ``fact_product_reviews`` in no order, as they are stored."""
    return totals.groupBy(KEY, "product_title").agg(
        total("with_text").alias("number_of_reviews"),
        mean_stars().alias("avg_rating"),
        total("votes").alias("total_helpful_votes"),
        F.max("price").alias("current_price"),
    )


def fact_product_overall(totals: DataFrame) -> DataFrame:
    """Per product key: representative title, seller, price and review counts.

    Title, seller and price are independent maxima and may come from
    different product rows of a repeated key.
    """
    return totals.groupBy(KEY).agg(
        F.max("product_title").alias("product_title"),
        F.max("seller").alias("seller"),
        F.max("price").alias("price"),
        total("reviews").alias("total_reviews"),
        mean_stars().alias("avg_user_rating"),
        total("stars_5").alias("five_star_reviews"),
        total("stars_1").alias("one_star_reviews"),
        (total("reviews") - total("with_text")).alias("reviews_without_message"),
    )


def fact_product_sentiment(totals: DataFrame) -> DataFrame:
    """Per (product, title): star bands and the positive percentage.

    Sentiment comes from stars, not text: positive from 4 stars, neutral at 3,
    negative up to 2. The percentage's denominator is every row, unrated ones included.
    """
    return (
        totals.groupBy(KEY, "product_title")
        .agg(
            (total("stars_4") + total("stars_5")).alias("positive_reviews"),
            total("stars_3").alias("neutral_reviews"),
            (total("stars_1") + total("stars_2")).alias("negative_reviews"),
            total("reviews").alias("_rows"),
        )
        .withColumn("pct_positive_reviews", pct_half_up("positive_reviews", "_rows"))
        .drop("_rows")
    )


def fact_helpful_products(totals: DataFrame) -> DataFrame:
    """Per (product, title): total, mean and highest helpful votes."""
    return totals.groupBy(KEY, "product_title").agg(
        total("votes").alias("total_helpful_votes"),
        fraction(F.sum("votes"), F.sum("reviews")).alias("avg_helpful_votes"),
        F.max("top_votes").alias("max_helpful_votes"),
    )


def fact_review_quality(totals: DataFrame) -> DataFrame:
    """Per product key: reviews, reviews without text and its percentage."""
    return (
        totals.groupBy(KEY)
        .agg(
            total("reviews").alias("total_reviews"),
            (total("reviews") - total("with_text")).alias("reviews_without_text"),
            fraction(F.sum("votes"), F.sum("reviews")).alias("avg_helpful_votes"),
        )
        .select(
            KEY,
            "total_reviews",
            "reviews_without_text",
            pct_half_up("reviews_without_text", "total_reviews").alias("pct_reviews_without_text"),
            "avg_helpful_votes",
        )
    )


def fact_seller_reviews(totals: DataFrame) -> DataFrame:
    """Per seller: review counts, star counts, mean stars and their fractions.

    The NULL seller pools unmatched reviews and products without a store.
    The ``pct_*`` columns are unrounded fractions between 0 and 1. Returned
    ordered by ``total_reviews`` descending.
    """
    return seller_reviews(totals).orderBy(F.desc("total_reviews"))


def seller_reviews(totals: DataFrame) -> DataFrame:
    """The rows of ``fact_seller_reviews`` in no order, as they are stored."""
    return (
        totals.groupBy("seller")
        .agg(
            total("reviews").alias("total_reviews"),
            (total("reviews") - total("with_text")).alias("reviews_without_message"),
            total("stars_5").alias("five_star_reviews"),
            total("stars_1").alias("one_star_reviews"),
            mean_stars().alias("avg_rating"),
        )
        .withColumn("pct_reviews_without_message",
                    fraction("reviews_without_message", "total_reviews"))
        .withColumn("pct_five_star_reviews", fraction("five_star_reviews", "total_reviews"))
        .withColumn("pct_one_star_reviews", fraction("one_star_reviews", "total_reviews"))
    )


def fact_rating_distribution(product_reviews: DataFrame) -> DataFrame:
    """Products per rounded mean rating and their share of bucketed products.

    Reads the product-reviews mart: each of its rows is one product, the
    NULL-key row included. Unrated products leave before the total is taken.
    The share is a window over at most five bucket rows.
    """
    buckets = (
        product_reviews.select(F.round("avg_rating", 0).alias("rating"))
        .filter(F.col("rating").between(1, 5))
        .groupBy("rating")
        .agg(F.count("*").alias("number_of_products"))
    )
    all_products = F.sum("number_of_products").over(Window.partitionBy())
    return (
        buckets.select(
            F.col("rating").cast("double").alias("rating"),
            "number_of_products",
            pct_half_up(F.col("number_of_products"), all_products).alias("pct_of_products"),
        )
        .orderBy("rating")
    )


def fact_top_helpful_reviews(joined: DataFrame, k: int = TOP_HELPFUL_K) -> DataFrame:
    """For each product title, the k reviews with the most helpful votes.

    Products sharing a title compete; NULL titles form one group. Ties at the
    cut are broken by message, stars and seller so reruns agree.
    """
    order = [
        F.desc(VOTES),
        F.asc_nulls_last(MESSAGE),
        F.asc_nulls_last(STARS),
        F.asc_nulls_last("seller"),
    ]
    return top_rows_per_group(joined, "product_title", order, k).select(
        MESSAGE, STARS, VOTES, "seller", "product_title")


# Mart name -> builder of its stored rows. The rating distribution reads the product-reviews mart, the most
# helpful reviews come from the joined reviews, and all others from the review totals.
MART_BUILDERS: dict[str, Callable[[DataFrame], DataFrame]] = {
    "fact_product_reviews": product_reviews,
    "fact_product_overall": fact_product_overall,
    "fact_product_sentiment": fact_product_sentiment,
    "fact_helpful_products": fact_helpful_products,
    "fact_review_quality": fact_review_quality,
    "fact_seller_reviews": seller_reviews,
    "fact_rating_distribution": fact_rating_distribution,
    "fact_top_helpful_reviews": fact_top_helpful_reviews,
}

MART_NAMES = list(MART_BUILDERS)


def build_mart(name: str, totals: DataFrame, joined: DataFrame) -> DataFrame:
    if name not in MART_BUILDERS:
        raise ValueError(f"unknown mart: {name}")
    if name == "fact_top_helpful_reviews":
        return fact_top_helpful_reviews(joined)
    if name == "fact_rating_distribution":
        return fact_rating_distribution(product_reviews(totals))
    return MART_BUILDERS[name](totals)
