"""Reports over the reviews of one snapshot day, with values cleaned as staging does.

Inputs are raw review rows of one day; every report cleans votes, stars and
keys with the staging rules and counts repeated rows. Time-based reports use
the UTC date of ``review_time``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from revlake.functions.cleaning import (
    clean_review_rating,
    clean_text,
    clean_votes,
    count_where,
    day_start_utc,
    fraction,
    month_of,
    pct_half_up,
    utc_day,
)
from revlake.operators.ranking import top_k_with_ties
from revlake.operators.staging import raw_number

KEY = "parent_asin"

# Days in each window of the rolling product summary and the trailing counts.
WINDOW_DAYS = 30
# Reviewers listed by the top-reviewers report (ties at the cut kept).
TOP_REVIEWERS_K = 100


def cleaned(raw: DataFrame, *extra: str) -> DataFrame:
    """Raw reviews with votes, stars and key cleaned, plus the named columns."""
    return raw.select(
        clean_votes(raw_number(raw, "helpful_vote")).alias("helpful_vote"),
        clean_text(KEY).alias(KEY),
        clean_review_rating(raw_number(raw, "rating")).alias("rating"),
        *extra,
    )


def monthly_review_trend(raw: DataFrame) -> DataFrame:
    """Per month: reviews, distinct reviewers, rated reviews, mean stars, votes."""
    return (
        cleaned(raw, "review_time", "user_id")
        .groupBy(month_of("review_time").alias("month"))
        .agg(
            F.count("*").alias("reviews"),
            F.countDistinct("user_id").alias("reviewers"),
            F.count("rating").alias("rated_reviews"),
            F.avg("rating").alias("avg_rating"),
            F.sum("helpful_vote").cast("long").alias("helpful_votes"),
        )
        .orderBy("month")
    )


def sentiment_by_month(raw: DataFrame) -> DataFrame:
    """Per month: star bands and the positive percentage of all reviews."""
    stars = F.col("rating")
    return (
        cleaned(raw, "review_time")
        .groupBy(month_of("review_time").alias("month"))
        .agg(
            F.count("*").alias("reviews"),
            count_where(stars >= 4).alias("positive_reviews"),
            count_where(stars == 3).alias("neutral_reviews"),
            count_where(stars <= 2).alias("negative_reviews"),
        )
        .withColumn("pct_positive_reviews", pct_half_up("positive_reviews", "reviews"))
    )


def rolling_product_summary(raw: DataFrame, day: str, window_days: int = WINDOW_DAYS) -> DataFrame:
    """Per product: the last ``window_days`` before the day against the ones before.

    The current window is [A - n days, A) and the previous one
    [A - 2n days, A - n days), where A is the snapshot day at 00:00 UTC. Only
    rows of the two windows are read; the time filter reaches the scan.
    """
    # Whole UTC days: an interval of days would follow the session's time zone.
    anchor, current_from, previous_from = (
        day_start_utc(F.date_sub(F.to_date(F.lit(day)), n * window_days)) for n in range(3))
    t = F.col("review_time")
    rows = cleaned(raw, "review_time").filter((t >= previous_from) & (t < anchor))
    current = t >= current_from
    summary = rows.groupBy(KEY).agg(
        count_where(current).alias("reviews_30d"),
        F.avg(F.when(current, F.col("rating"))).alias("avg_rating_30d"),
        F.coalesce(F.sum(F.when(current, F.col("helpful_vote"))), F.lit(0))
        .cast("long").alias("helpful_votes_30d"),
        count_where(~current).alias("reviews_prev_30d"),
    )
    return summary.withColumn(
        "change_pct",
        pct_half_up(F.col("reviews_30d") - F.col("reviews_prev_30d"), "reviews_prev_30d"),
    )


def trailing_review_counts(raw: DataFrame, window_days: int = WINDOW_DAYS) -> DataFrame:
    """Per day with reviews: that day's count and trailing-window count and mean.

    Rows are first reduced to one row per UTC day (partial aggregation), so
    the range window runs over one row per calendar day, not per review.
    """
    daily = (
        cleaned(raw, "review_time")
        .groupBy(utc_day("review_time").alias("day"))
        .agg(
            F.count("*").alias("reviews"),
            F.sum("rating").alias("_rating_sum"),
            F.count("rating").alias("_rated"),
        )
        .withColumn("_day_number", F.unix_date("day"))
    )
    # One row per calendar day with reviews: a bounded input for this window.
    trailing = Window.orderBy("_day_number").rangeBetween(-(window_days - 1), 0)
    return daily.select(
        "day",
        "reviews",
        F.sum("reviews").over(trailing).alias("reviews_30d"),
        (F.sum("_rating_sum").over(trailing) / F.sum("_rated").over(trailing)).alias("avg_rating_30d"),
    )


def verified_purchase_rating_gap(raw: DataFrame) -> DataFrame:
    """Per product: mean stars of verified-purchase reviews against the rest."""
    vp, stars = F.col("verified_purchase"), F.col("rating")
    return (
        cleaned(raw, "verified_purchase")
        .groupBy(KEY)
        .agg(
            count_where(vp).alias("verified_reviews"),
            count_where(~vp).alias("unverified_reviews"),
            count_where(vp.isNull()).alias("unknown_reviews"),
            F.avg(F.when(vp, stars)).alias("avg_verified"),
            F.avg(F.when(~vp, stars)).alias("avg_unverified"),
        )
        .withColumn("gap", F.col("avg_verified") - F.col("avg_unverified"))
    )


def image_review_share(raw: DataFrame) -> DataFrame:
    """Per product: reviews with customer photos and the number of photos."""
    photos = F.when(F.col("images").isNull(), F.lit(0)).otherwise(F.size("images"))
    return (
        cleaned(raw, photos.alias("_photos"))
        .groupBy(KEY)
        .agg(
            F.count("*").alias("reviews"),
            count_where(F.col("_photos") > 0).alias("reviews_with_images"),
            F.sum("_photos").cast("long").alias("images"),
        )
        .withColumn("share", fraction("reviews_with_images", "reviews"))
    )


def reviewer_activity(raw: DataFrame) -> DataFrame:
    """Per reviewer: reviews, products, mean stars, votes, first and last review."""
    return (
        cleaned(raw, "user_id", "review_time", "verified_purchase")
        .groupBy("user_id")
        .agg(
            F.count("*").alias("reviews"),
            F.countDistinct(KEY).alias("products"),
            F.avg("rating").alias("avg_rating"),
            F.sum("helpful_vote").cast("long").alias("helpful_votes"),
            F.min("review_time").alias("first_review"),
            F.max("review_time").alias("last_review"),
            count_where(F.col("verified_purchase")).alias("verified_reviews"),
        )
    )


def top_reviewers(activity: DataFrame, k: int = TOP_REVIEWERS_K) -> DataFrame:
    """Reviewers ranked by helpful votes earned, rank <= k, ties all kept."""
    return top_k_with_ties(activity, "helpful_votes", k).select(
        "user_id", "helpful_votes", "reviews", "rank")


def key_variants_after_trim(raw: DataFrame) -> DataFrame:
    """Cleaned product keys that the raw reviews spell in several ways."""
    return (
        raw.select(F.col(KEY).alias("_raw"), clean_text(KEY).alias(KEY))
        .filter(F.col(KEY).isNotNull())
        .groupBy(KEY)
        .agg(F.countDistinct("_raw").alias("raw_variants"), F.count("*").alias("rows"))
        .filter(F.col("raw_variants") >= 2)
    )


def duplicate_review_rows(raw: DataFrame) -> DataFrame:
    """Groups of review rows repeated in full within one snapshot day.

    Rows compare on every column (NULL equals NULL and NaN equals NaN in
    Spark's grouping), so the grouping key is the whole row.
    """
    return (
        raw.groupBy(*raw.columns)
        .agg(F.count("*").alias("copies"))
        .filter(F.col("copies") >= 2)
        .select("user_id", "asin", "review_time", "copies")
    )


# A word is a run of letters or digits, in any script.
WORD = r"[\p{L}\p{N}]+"


def review_length_by_rating(raw: DataFrame) -> DataFrame:
    """Per cleaned star rating (NULL a group): how long the review texts are.

    Words are runs of letters or digits; reviews without text count in
    ``reviews`` but not in the word statistics.
    """
    text = clean_text("text")
    words = F.when(text.isNotNull(), F.regexp_count(text, F.lit(WORD)))
    return (
        cleaned(raw, words.alias("_words"))
        .groupBy("rating")
        .agg(
            F.count("*").alias("reviews"),
            F.count("_words").alias("reviews_with_text"),
            F.avg("_words").alias("avg_words"),
            F.max("_words").alias("max_words"),
        )
        .orderBy(F.asc_nulls_first("rating"))
    )
