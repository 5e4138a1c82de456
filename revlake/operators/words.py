"""Words of review texts and product titles, and where they are used more than elsewhere."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

KEY = "parent_asin"
# Letters, combining marks and digits; a single apostrophe or hyphen joins two runs of them.
_RUN = r"[\p{L}\p{M}\p{Nd}]+"
WORD = f"{_RUN}(?:['-]{_RUN})*"


def distinct_words(text: str) -> Column:
    """The different words of a lower-cased text."""
    return F.array_distinct(F.regexp_extract_all(F.lower(text), F.lit(WORD), F.lit(0)))


def complaint_words(stg_reviews: DataFrame, products: DataFrame) -> DataFrame:
    """Per main category, the words that stand in a larger share of its negative reviews (one or
    two stars) than of its positive ones (four or five), each review counted once a word.

    `products` has one row per product row (`parent_asin`, `main_category`). A review counts
    once for each product row of its key, or once without category if there is none.
    Words are added up per product before the categories join.
    """
    stars = F.col("rating")
    rated = stg_reviews.filter("text IS NOT NULL AND rating != 3").select(
        KEY, "text", (stars <= 2).cast("long").alias("negative"), (stars >= 4).cast("long").alias("positive"))
    # The empty word stands for the review itself, which gives the categories' totals.
    words = F.explode(F.concat(F.array(F.lit("")), distinct_words("text")))
    used = rated.select(KEY, words.alias("word"), "negative", "positive").groupBy(KEY, "word").agg(
        F.sum("negative").alias("negative"), F.sum("positive").alias("positive"))
    categories = products.filter(F.col(KEY).isNotNull()).groupBy(KEY, "main_category").agg(F.count("*").alias("rows"))
    rows = F.coalesce("rows", F.lit(1))
    counted = used.join(categories, KEY, "left").groupBy("main_category", "word").agg(
        F.sum(F.col("negative") * rows).alias("negative_reviews"),
        F.sum(F.col("positive") * rows).alias("positive_reviews"))
    # One row per category.
    totals = counted.filter("word = ''").select(
        F.col("main_category").alias("of"), F.col("negative_reviews").alias("all_negative"),
        F.col("positive_reviews").alias("all_positive"))
    share = lambda part, whole: F.when(F.col(whole) > 0, F.col(part) / F.col(whole)).otherwise(0.0)
    return (counted.filter("word != ''").join(totals, F.col("main_category").eqNullSafe(F.col("of")))
            .withColumn("negative_share", share("negative_reviews", "all_negative"))
            .withColumn("positive_share", share("positive_reviews", "all_positive"))
            .filter("negative_share > positive_share")
            .select("main_category", "word", "negative_reviews", "positive_reviews", "negative_share", "positive_share"))


def title_word_trends(reviews: DataFrame, products: DataFrame, day: str, year_days: int = 365) -> DataFrame:
    """Words of product titles with their share of reviews in the year before a day and in the
    one before that, and how the share grew.

    `reviews` has `parent_asin` and `review_time`, `products` `parent_asin` and `title`. A
    review counts once for each titled product row of its key. The reviews are added up per
    title, so that each different title is cut into words once.
    """
    end = dt.datetime.fromisoformat(day).replace(tzinfo=dt.timezone.utc)
    edges = [F.lit((end - dt.timedelta(days=n * year_days)).isoformat()).cast("timestamp") for n in (2, 1, 0)]
    when = F.col("review_time")
    within = lambda low, high: F.count_if((when >= low) & (when < high))
    per_key = reviews.filter((when >= edges[0]) & (when < edges[2])).groupBy(KEY).agg(
        within(edges[1], edges[2]).alias("reviews"), within(edges[0], edges[1]).alias("reviews_prev"))
    titled = products.filter("title IS NOT NULL").join(per_key, KEY).groupBy("title").agg(
        F.sum("reviews").alias("reviews"), F.sum("reviews_prev").alias("reviews_prev"))
    # The empty word stands for the title itself, which gives the totals.
    words = F.explode(F.concat(F.array(F.lit("")), distinct_words("title")))
    counted = titled.select(words.alias("word"), "reviews", "reviews_prev").groupBy("word").agg(
        F.sum("reviews").alias("reviews"), F.sum("reviews_prev").alias("reviews_prev"))
    total = lambda part: counted.filter("word = ''").select(part).scalar()
    share = lambda part: F.when(total(part) > 0, F.col(part) / total(part))
    return (counted.filter("word != ''")
            .withColumn("share", share("reviews")).withColumn("share_prev", share("reviews_prev"))
            .withColumn("growth", F.when(F.col("share_prev") > 0, F.col("share") / F.col("share_prev")))
            .select("word", "reviews", "reviews_prev", "share", "share_prev", "growth"))
