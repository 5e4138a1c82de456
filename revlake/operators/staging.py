"""Staging: validate and clean both feeds, then join reviews to products.

Cleaning never drops a row; it turns invalid values into NULL or a default.
The join keeps every review, attaches every product row with the same key and
does not deduplicate products, so a repeated product key multiplies reviews.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from revlake.functions.cleaning import (
    clean_price,
    clean_product_rating,
    clean_rating_count,
    clean_review_rating,
    clean_text,
    clean_votes,
    lenient_double,
)

KEY = "parent_asin"


def raw_number(df: DataFrame, name: str):
    """A raw numeric field as it should be validated.

    Text is read as a number when the whole trimmed text is one (feeds may
    carry prices as text); a field missing from the feed reads as NULL.
    """
    if name not in df.columns:
        return F.lit(None).cast("double")
    dtype = df.schema[name].dataType
    if isinstance(dtype, T.StringType):
        return lenient_double(name, is_text=True)
    if isinstance(dtype, (T.DoubleType, T.FloatType)):
        col = F.col(name)
        return F.when(~F.isnan(col), F.round(col, 0)) if name in _WHOLE_NUMBER_FIELDS else col
    return F.col(name)


def raw_text(df: DataFrame, name: str):
    return F.col(name) if name in df.columns else F.lit(None).cast("string")


# Fields that count things: fractional raw values are rounded before the cast.
_WHOLE_NUMBER_FIELDS = {"helpful_vote", "rating_number"}


def stg_reviews(raw: DataFrame, extra: list | None = None) -> DataFrame:
    """Cleaned reviews, one row per raw review row.

    Columns: helpful_vote int (never NULL), parent_asin, rating int (1-5 or
    NULL), text (NULL when blank), then any ``extra`` columns (e.g. the review
    time) that a report carries along.
    """
    return raw.select(
        clean_votes(raw_number(raw, "helpful_vote")).alias("helpful_vote"),
        clean_text(raw_text(raw, KEY)).alias(KEY),
        clean_review_rating(raw_number(raw, "rating")).alias("rating"),
        clean_text(raw_text(raw, "text")).alias("text"),
        *(extra or []),
    )


def stg_meta(raw: DataFrame, extra: list | None = None) -> DataFrame:
    """Cleaned product rows, one row per raw product row; keys may repeat.

    Columns: parent_asin, average_rating decimal(3,2), number_of_ratings int,
    price decimal(10,2), seller (from store), title, then any ``extra``
    columns a report carries along.
    """
    return raw.select(
        clean_text(raw_text(raw, KEY)).alias(KEY),
        clean_product_rating(raw_number(raw, "average_rating")).alias("average_rating"),
        clean_rating_count(raw_number(raw, "rating_number")).alias("number_of_ratings"),
        clean_price(raw_number(raw, "price")).alias("price"),
        clean_text(raw_text(raw, "store")).alias("seller"),
        clean_text(raw_text(raw, "title")).alias("title"),
        *(extra or []),
    )


JOINED_COLUMNS = [
    KEY,
    "number_of_helpful_votes",
    "user_rating",
    "review_message",
    "product_title",
    "seller",
    "price",
    "average_rating",
    "number_of_ratings",
]


def join_reviews_products(reviews: DataFrame, products: DataFrame,
                          review_extra: list[str] | None = None,
                          product_extra: list[str] | None = None) -> DataFrame:
    """Left join of cleaned reviews to cleaned product rows on the exact key.

    A NULL key matches nothing. Spark picks the strategy at run time: a
    broadcast hash join while the product side is small, a sort-merge join
    with skewed-partition splitting (adaptive execution) once it is not. The
    product catalog grows with the data, so no broadcast is forced here.
    ``review_extra`` and ``product_extra`` carry further columns along.
    """
    r = reviews.select(
        F.col(KEY),
        F.col("helpful_vote").alias("number_of_helpful_votes"),
        F.col("rating").alias("user_rating"),
        F.col("text").alias("review_message"),
        *(review_extra or []),
    )
    p = products.filter(F.col(KEY).isNotNull()).select(
        F.col(KEY),
        F.col("title").alias("product_title"),
        "seller",
        "price",
        "average_rating",
        "number_of_ratings",
        *(product_extra or []),
    )
    return r.join(p, KEY, "left").select(
        *JOINED_COLUMNS, *(review_extra or []), *(product_extra or []))


def int_joined_product_data(reviews: DataFrame, products: DataFrame) -> DataFrame:
    """Each cleaned review with every product row of its key (or NULLs)."""
    return join_reviews_products(reviews, products)
