"""Reports over the cleaned feeds of day L and their join.

Most take the staging outputs (``stg_reviews``, ``stg_meta``) or the review
totals per product row. Per-key review counts are aggregated before any join, so a product with
a large share of the reviews joins as one row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from revlake.functions.cleaning import (
    clean_product_rating,
    clean_review_rating,
    clean_text,
    count_where,
    fraction,
    month_of,
    pct_half_up,
)
from revlake.operators.marts import mean_stars, total
from revlake.operators.ranking import rank_within_groups
from revlake.operators.staging import join_reviews_products, raw_number

KEY = "parent_asin"
STARS = "user_rating"

# Lower bounds, in dollars, of the price bands.
PRICE_BAND_FLOORS = [0, 10, 25, 50, 100]
# Products listed per seller, ties at the cut kept.
SELLER_TOP_K = 5
# List-valued product fields profiled for being filled in.
PRODUCT_LIST_FIELDS = ["features", "description", "images", "videos", "categories",
                       "bought_together"]


def reviews_per_key(stg_reviews: DataFrame) -> DataFrame:
    """One row per non-NULL review key with its review count."""
    return (stg_reviews.filter(F.col(KEY).isNotNull())
            .groupBy(KEY).agg(F.count("*").alias("reviews")))


def category_performance(totals_with_category: DataFrame) -> DataFrame:
    """Per main category: products, joined reviews, mean stars, positive share."""
    return (
        totals_with_category.groupBy("main_category")
        .agg(
            F.countDistinct(KEY).alias("products"),
            total("reviews").alias("reviews"),
            mean_stars().alias("avg_user_rating"),
            (total("stars_4") + total("stars_5")).alias("_positive"),
        )
        .withColumn("pct_positive_reviews", pct_half_up("_positive", "reviews"))
        .drop("_positive")
    )


def category_path_rollup(products: DataFrame, stg_reviews: DataFrame) -> DataFrame:
    """Products and reviews at every level of the products' category paths.

    ``products`` has the cleaned key and the raw ``categories`` list. Each
    list of length m yields its m prefixes; prefixes are joined with ' > '.
    """
    cats = F.col("categories")
    prefixes = F.transform(
        F.sequence(F.lit(1), F.size(cats)),
        lambda n: F.struct(n.alias("level"), F.array_join(F.slice(cats, 1, n), " > ").alias("path")),
    )
    nodes = (
        products.filter(cats.isNotNull() & (F.size(cats) > 0))
        .select(KEY, F.explode(prefixes).alias("node"))
        .select(F.col("node.level").cast("int").alias("level"), F.col("node.path").alias("path"), KEY)
        .distinct()
    )
    with_reviews = nodes.join(reviews_per_key(stg_reviews), KEY, "left")
    # (level, path, key) rows are already distinct, so counting keys counts products.
    return with_reviews.groupBy("level", "path").agg(
        F.count(KEY).alias("products"),
        F.coalesce(F.sum("reviews"), F.lit(0)).cast("long").alias("reviews"),
    )


def seller_top_products(totals: DataFrame, k: int = SELLER_TOP_K) -> DataFrame:
    """For each seller, its k most reviewed products, ties at the cut kept."""
    per_product = (
        totals.filter(F.col("seller").isNotNull() & F.col(KEY).isNotNull())
        .groupBy("seller", KEY)
        .agg(total("reviews").alias("reviews"), mean_stars().alias("avg_user_rating"))
    )
    return rank_within_groups(per_product, "seller", "reviews", k).select(
        "seller", KEY, "reviews", "avg_user_rating", "rank")


def price_band(price: F.Column, floors: list[float] = PRICE_BAND_FLOORS) -> F.Column:
    """The greatest band floor <= price; NULL for no price."""
    band = None
    for floor in sorted(floors):
        cond = price >= F.lit(floor)
        band = F.when(cond, F.lit(floor)) if band is None else F.when(cond, F.lit(floor)).otherwise(band)
    return band.cast("decimal(10,2)")


def price_band_performance(totals: DataFrame, floors: list[float] = PRICE_BAND_FLOORS) -> DataFrame:
    """Per price band: reviews, products, mean stars and five-star share."""
    return (
        totals.groupBy(price_band(F.col("price"), floors).alias("band_floor"))
        .agg(
            total("reviews").alias("reviews"),
            F.countDistinct(KEY).alias("products"),
            mean_stars().alias("avg_user_rating"),
            total("stars_5").alias("_five"),
        )
        .withColumn("five_star_share", fraction("_five", "reviews"))
        .drop("_five")
    )


def shared_title_products(stg_meta: DataFrame, totals: DataFrame) -> DataFrame:
    """Titles held by two or more product keys, which compete for top reviews."""
    titles = (
        stg_meta.filter(F.col("title").isNotNull())
        .groupBy("title")
        .agg(F.countDistinct(KEY).alias("products"), F.count("*").alias("product_rows"))
        .filter(F.col("products") >= 2)
    )
    reviews = (totals.filter(F.col("product_title").isNotNull())
               .groupBy(F.col("product_title").alias("title"))
               .agg(total("reviews").alias("reviews")))
    return (titles.join(reviews, "title", "left")
            .select("title", "products", "product_rows",
                    F.coalesce("reviews", F.lit(0)).cast("long").alias("reviews")))


def product_attribute_profile(raw_products: DataFrame) -> DataFrame:
    """How often each attribute and list field is filled in one product day.

    Every row contributes one entry per field, so a single aggregation by
    field gives the row count, the filled count and the distinct values.
    """
    detail_fields = []
    details_type = raw_products.schema["details"].dataType if "details" in raw_products.columns else None
    if isinstance(details_type, T.StructType):
        detail_fields = [f.name for f in details_type.fields]
    entries = []
    for name in detail_fields:
        value = clean_text(F.col("details").getField(name))
        entries.append(F.struct(F.lit(f"details.{name}").alias("field"),
                                value.isNotNull().alias("filled"),
                                value.alias("value"), F.lit(True).alias("is_detail")))
    for name in PRODUCT_LIST_FIELDS:
        if name not in raw_products.columns:
            continue
        col = F.col(name)
        entries.append(F.struct(F.lit(name).alias("field"),
                                (col.isNotNull() & (F.size(col) > 0)).alias("filled"),
                                F.lit(None).cast("string").alias("value"),
                                F.lit(False).alias("is_detail")))
    exploded = raw_products.select(F.explode(F.array(*entries)).alias("e")).select("e.*")
    return (
        exploded.groupBy("field")
        .agg(
            F.count("*").alias("_rows"),
            count_where(F.col("filled")).alias("filled_rows"),
            F.countDistinct("value").alias("_distinct"),
            F.max("is_detail").alias("_is_detail"),
        )
        .select(
            "field",
            "filled_rows",
            fraction("filled_rows", "_rows").alias("fill_rate"),
            F.when(F.col("_is_detail"), F.col("_distinct")).cast("long").alias("distinct_values"),
        )
    )


def seller_monthly_ratings(stg_reviews_timed: DataFrame, stg_meta: DataFrame) -> DataFrame:
    """Per (seller, month): joined reviews, mean stars and one-star reviews."""
    joined = join_reviews_products(stg_reviews_timed, stg_meta, review_extra=["review_time"])
    return (
        joined.groupBy("seller", month_of("review_time").alias("month"))
        .agg(
            F.count("*").alias("reviews"),
            F.avg(STARS).alias("avg_rating"),
            count_where(F.col(STARS) == 1).alias("one_star_reviews"),
        )
    )


def orphan_reviews(stg_reviews: DataFrame, stg_meta: DataFrame) -> DataFrame:
    """Review keys that match no product row (NULL included), with counts."""
    product_keys = stg_meta.filter(F.col(KEY).isNotNull()).select(KEY)
    per_key = stg_reviews.groupBy(KEY).agg(
        F.count("*").alias("reviews"), F.sum("helpful_vote").cast("long").alias("helpful_votes"))
    return per_key.join(product_keys, KEY, "left_anti")


def duplicate_product_keys(stg_meta: DataFrame, stg_reviews: DataFrame) -> DataFrame:
    """Product keys with several rows and how far they multiply joined reviews."""
    dups = (
        stg_meta.filter(F.col(KEY).isNotNull())
        .groupBy(KEY)
        .agg(
            F.count("*").alias("product_rows"),
            F.countDistinct("title").alias("distinct_titles"),
            F.countDistinct("seller").alias("distinct_sellers"),
        )
        .filter(F.col("product_rows") >= 2)
    )
    return (
        dups.join(reviews_per_key(stg_reviews), KEY, "left")
        .withColumn("reviews", F.coalesce("reviews", F.lit(0)).cast("long"))
        .withColumn("joined_rows", F.col("reviews") * F.col("product_rows"))
        .select(KEY, "product_rows", "distinct_titles", "distinct_sellers", "reviews", "joined_rows")
    )


def product_rating_reconciliation(stg_meta: DataFrame, stg_reviews: DataFrame) -> DataFrame:
    """The store's own rating per product against what the cleaned reviews give."""
    store = (
        stg_meta.filter(F.col(KEY).isNotNull())
        .groupBy(KEY)
        .agg(
            F.max("average_rating").cast("double").alias("store_average_rating"),
            F.max("number_of_ratings").alias("store_rating_count"),
        )
    )
    reviews = (
        stg_reviews.filter(F.col(KEY).isNotNull())
        .groupBy(KEY)
        .agg(
            F.count("*").alias("review_rows"),
            F.count("rating").alias("rated_reviews"),
            F.avg("rating").alias("review_avg_rating"),
        )
    )
    return store.join(reviews, KEY, "left").select(
        KEY,
        "store_average_rating",
        "store_rating_count",
        F.coalesce("review_rows", F.lit(0)).cast("long").alias("review_rows"),
        F.coalesce("rated_reviews", F.lit(0)).cast("long").alias("rated_reviews"),
        "review_avg_rating",
        (F.col("review_avg_rating") - F.col("store_average_rating")).alias("rating_gap"),
    )


def store_rating_drift(products: DataFrame, reviews: DataFrame, days: list[str]) -> DataFrame:
    """Per product: the store's rating and the review mean, first day against last.

    Over the snapshot days present in both feeds (``days``), per cleaned key
    and day: the store's rating (greatest valid ``average_rating`` of its rows)
    and the mean of its reviews' valid stars. Both feeds are reduced to one row
    per (key, day) before they meet, so a popular product joins as a few rows.
    Products need a store rating on at least one of the days.
    """
    in_days = F.col("run_date").isin(*days)
    store = (
        products.filter(in_days)
        .select(clean_text(KEY).alias(KEY), "run_date",
                clean_product_rating(raw_number(products, "average_rating")).cast("double").alias("store"))
        .filter(F.col(KEY).isNotNull())
        .groupBy(KEY, "run_date").agg(F.max("store").alias("store_rating"))
    )
    stars = (
        reviews.filter(in_days)
        .select(clean_text(KEY).alias(KEY), "run_date",
                clean_review_rating(raw_number(reviews, "rating")).alias("stars"))
        .filter(F.col(KEY).isNotNull())
        .groupBy(KEY, "run_date").agg(F.avg("stars").alias("review_rating"))
    )
    per_day = store.join(stars, [KEY, "run_date"], "left")
    drift = per_day.groupBy(KEY).agg(
        F.min("run_date").alias("first_day"),
        F.max("run_date").alias("last_day"),
        F.min_by("store_rating", "run_date").alias("store_rating_first"),
        F.max_by("store_rating", "run_date").alias("store_rating_last"),
        F.min_by("review_rating", "run_date").alias("review_rating_first"),
        F.max_by("review_rating", "run_date").alias("review_rating_last"),
    )
    return drift.select(
        "*",
        (F.col("store_rating_last") - F.col("store_rating_first")).alias("store_change"),
        (F.col("review_rating_last") - F.col("review_rating_first")).alias("review_change"),
    )
