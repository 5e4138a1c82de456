"""Jobs for the analytical reports: each takes (spark, folder of tables).

Review-only reports read day R, the latest review snapshot; reports that
need products read day L, the latest day present for both feeds.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revlake.functions.cleaning import clean_text
from revlake.operators import (
    approx,
    history,
    marts,
    product_reports,
    quality,
    related_products,
    review_reports,
    sentiment_model,
    staging,
    words,
)
from revlake.plans.inputs import DailyInputs
from revlake.session import materialize, new_work_dir
from revlake.sources import tables

# ---------------------------------------------------------------- day R


def monthly_review_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Per month: reviews, distinct reviewers, rated reviews, mean stars, votes."""
    return review_reports.monthly_review_trend(DailyInputs(spark, folder).latest_raw_reviews)


def sentiment_by_month(spark: SparkSession, folder: str) -> DataFrame:
    """Per month: star bands and the positive percentage of all reviews."""
    return review_reports.sentiment_by_month(DailyInputs(spark, folder).latest_raw_reviews)


def rolling_30_day_product_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per product: the last ``window_days`` before the day against the ones before."""
    inputs = DailyInputs(spark, folder)
    return review_reports.rolling_product_summary(inputs.latest_raw_reviews, inputs.latest_review_day)


def trailing_30_day_review_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Per day with reviews: that day's count and trailing-window count and mean."""
    return review_reports.trailing_review_counts(DailyInputs(spark, folder).latest_raw_reviews)


def verified_purchase_rating_gap(spark: SparkSession, folder: str) -> DataFrame:
    """Per product: mean stars of verified-purchase reviews against the rest."""
    return review_reports.verified_purchase_rating_gap(DailyInputs(spark, folder).latest_raw_reviews)


def image_review_share(spark: SparkSession, folder: str) -> DataFrame:
    """Per product: reviews with customer photos and the number of photos."""
    return review_reports.image_review_share(DailyInputs(spark, folder).latest_raw_reviews)


def reviewer_activity(spark: SparkSession, folder: str) -> DataFrame:
    """Per reviewer: reviews, products, mean stars, votes, first and last review."""
    return review_reports.reviewer_activity(DailyInputs(spark, folder).latest_raw_reviews)


def top_reviewers(spark: SparkSession, folder: str) -> DataFrame:
    """Reviewers ranked by helpful votes earned, rank <= k, ties all kept."""
    return review_reports.top_reviewers(reviewer_activity(spark, folder))


def key_variants_after_trim(spark: SparkSession, folder: str) -> DataFrame:
    """Cleaned product keys that the raw reviews spell in several ways."""
    return review_reports.key_variants_after_trim(DailyInputs(spark, folder).latest_raw_reviews)


def duplicate_review_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of review rows repeated in full within one snapshot day."""
    return review_reports.duplicate_review_rows(DailyInputs(spark, folder).latest_raw_reviews)


def approx_distinct_reviewers(spark: SparkSession, folder: str) -> DataFrame:
    """Per product: exact review count and an estimate of distinct reviewers."""
    raw = DailyInputs(spark, folder).latest_raw_reviews
    return approx.approx_distinct_reviewers(review_reports.cleaned(raw, "user_id"))


def frequent_products(spark: SparkSession, folder: str) -> DataFrame:
    """Products drawing at least ``share`` of all reviews, with their counts."""
    raw = DailyInputs(spark, folder).latest_raw_reviews
    return approx.frequent_products(review_reports.cleaned(raw))


# ---------------------------------------------------------------- day L


def _meta_with_category(inputs: DailyInputs) -> DataFrame:
    return staging.stg_meta(inputs.raw_products, extra=[clean_text("main_category").alias("main_category")])


def category_performance(spark: SparkSession, folder: str) -> DataFrame:
    """Per main category: products, joined reviews, mean stars, positive share."""
    inputs = DailyInputs(spark, folder)
    totals = marts.review_totals(inputs.stg_reviews, _meta_with_category(inputs), ["main_category"])
    return product_reports.category_performance(totals)


def category_path_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Products and reviews at every level of the products' category paths."""
    inputs = DailyInputs(spark, folder)
    products = inputs.raw_products.select(clean_text("parent_asin").alias("parent_asin"), "categories")
    return product_reports.category_path_rollup(products, inputs.stg_reviews)


def seller_top_products(spark: SparkSession, folder: str) -> DataFrame:
    """For each seller, its k most reviewed products, ties at the cut kept."""
    return product_reports.seller_top_products(DailyInputs(spark, folder).totals)


def price_band_performance(spark: SparkSession, folder: str) -> DataFrame:
    """Per price band: reviews, products, mean stars and five-star share."""
    return product_reports.price_band_performance(DailyInputs(spark, folder).totals)


def shared_title_products(spark: SparkSession, folder: str) -> DataFrame:
    """Titles held by two or more product keys, which compete for top reviews."""
    inputs = DailyInputs(spark, folder)
    return product_reports.shared_title_products(inputs.stg_meta, inputs.totals)


def product_attribute_profile(spark: SparkSession, folder: str) -> DataFrame:
    """How often each attribute and list field is filled in one product day."""
    return product_reports.product_attribute_profile(DailyInputs(spark, folder).raw_products)


def seller_monthly_ratings(spark: SparkSession, folder: str) -> DataFrame:
    """Per (seller, month): joined reviews, mean stars and one-star reviews."""
    inputs = DailyInputs(spark, folder)
    timed = staging.stg_reviews(inputs.raw_reviews, extra=["review_time"])
    return product_reports.seller_monthly_ratings(timed, inputs.stg_meta)


def orphan_reviews(spark: SparkSession, folder: str) -> DataFrame:
    """Review keys that match no product row (NULL included), with counts."""
    inputs = DailyInputs(spark, folder)
    return product_reports.orphan_reviews(inputs.stg_reviews, inputs.stg_meta)


def duplicate_product_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Product keys with several rows and how far they multiply joined reviews."""
    inputs = DailyInputs(spark, folder)
    return product_reports.duplicate_product_keys(inputs.stg_meta, inputs.stg_reviews)


def product_rating_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """The store's own rating per product against what the cleaned reviews give."""
    inputs = DailyInputs(spark, folder)
    return product_reports.product_rating_reconciliation(inputs.stg_meta, inputs.stg_reviews)


def validation_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per (table, rule): how many rows of the day the rule changed or flagged."""
    inputs = DailyInputs(spark, folder)
    return quality.validation_report(inputs.raw_reviews, inputs.raw_products)


def approx_helpful_vote_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Per seller: review count and approximate 50th, 90th, 99th vote percentiles."""
    return approx.approx_helpful_vote_quantiles(DailyInputs(spark, folder).joined)


# ---------------------------------------------------------- across days


def joined_all_snapshots(spark: SparkSession, folder: str) -> DataFrame:
    """Every review day joined to every product day, ignoring ``run_date``.

    This is how a reader that scans all snapshot days at once behaves: a
    review in k days matching m product rows over all days yields k * m rows.
    Kept for comparison; the marts read one day.
    """
    inputs = DailyInputs(spark, folder)
    return staging.int_joined_product_data(staging.stg_reviews(inputs.reviews_all),
                                           staging.stg_meta(inputs.products_all))


def helpful_vote_growth(spark: SparkSession, folder: str) -> DataFrame:
    """Per product: votes gained between two snapshot days by reviews in both."""
    inputs = DailyInputs(spark, folder)
    days = inputs.review_days
    if len(days) < 2:
        raise ValueError("vote growth needs two review snapshot days")
    return history.helpful_vote_growth(inputs.reviews_all, days[-1], days[-2])


def snapshot_diff_reviews(spark: SparkSession, folder: str) -> DataFrame:
    """Per day: reviews new, removed, changed or unchanged since the day before."""
    inputs = DailyInputs(spark, folder)
    return history.snapshot_diff_reviews(inputs.reviews_all, inputs.review_days)


def late_arriving_reviews(spark: SparkSession, folder: str) -> DataFrame:
    """Reviews first seen in a snapshot although posted before the previous day."""
    inputs = DailyInputs(spark, folder)
    return history.late_arriving_reviews(inputs.reviews_all, inputs.review_days)


def product_price_history(spark: SparkSession, folder: str) -> DataFrame:
    """Price versions per product, merged day by day into a stored history."""
    inputs = DailyInputs(spark, folder)
    store = new_work_dir(spark, "price-history")
    return _apply_days(spark, inputs.products_all, inputs.product_days, history.merge_price_history,
                       store, [history.KEY])


def runs_needing_restart(spark: SparkSession, folder: str) -> DataFrame:
    """Feed days whose ingest never succeeded, with their latest attempt."""
    return quality.runs_needing_restart(tables.ingest_runs(spark, folder))


def _apply_days(spark: SparkSession, snapshots_df: DataFrame, days: list[str], merge, folder: str,
                keys: list[str]) -> DataFrame:
    """Apply snapshot days in order as merges by key; each version is stored.

    Every version is written to shared storage, bucketed and sorted by the
    merge key, and registered as a table. The next merge then joins the
    stored version without shuffling it again (only the incoming day moves),
    and lineage stays one merge long, so a lost executor recomputes at most
    one day's merge.
    """
    buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    run = uuid.uuid4().hex[:8]
    current, previous_table = None, None
    for i, day in enumerate(days):
        merged = merge(current, snapshots_df.filter(F.col("run_date") == day), day)
        table = f"merge_{run}_v{i:04d}"
        (merged.write.mode("overwrite").bucketBy(buckets, *keys).sortBy(*keys)
         .option("path", f"{folder}/v{i:04d}-{day}").saveAsTable(table))
        if previous_table:
            spark.sql(f"DROP TABLE IF EXISTS {previous_table}")  # catalog entry only; files stay
        current, previous_table = spark.table(table), table
    return current


def review_upsert_current(spark: SparkSession, folder: str) -> DataFrame:
    """One row per review: the latest version over all snapshot days."""
    inputs = DailyInputs(spark, folder)
    store = new_work_dir(spark, "current-reviews")
    return _apply_days(spark, inputs.reviews_all, inputs.review_days, history.merge_reviews, store,
                       history.REVIEW_KEY)


def product_upsert_current(spark: SparkSession, folder: str) -> DataFrame:
    """One cleaned row per product key, from the latest day holding it."""
    inputs = DailyInputs(spark, folder)
    store = new_work_dir(spark, "current-products")
    current = _apply_days(spark, inputs.products_all, inputs.product_days, history.merge_products, store,
                          [history.KEY])
    return current.select("parent_asin", *history.PRODUCT_VALUES, "product_rows", "last_run_date")


def review_sentiment_classifier(spark: SparkSession, folder: str) -> DataFrame:
    """Train on day R's reviews, save the model and metrics, predict the holdout."""
    labelled = sentiment_model.labelled_reviews(DailyInputs(spark, folder).latest_raw_reviews)
    labelled = materialize(labelled)
    model = sentiment_model.train(labelled)
    out = new_work_dir(spark, "sentiment-model")
    model.write().overwrite().save(f"{out}/model")
    predictions = sentiment_model.predict(model, labelled)
    sentiment_model.holdout_metrics(predictions).write.mode("overwrite").parquet(f"{out}/metrics")
    return sentiment_model.per_key(predictions)


def review_length_by_rating(spark: SparkSession, folder: str) -> DataFrame:
    """Review text length per star rating in the latest review snapshot."""
    return review_reports.review_length_by_rating(DailyInputs(spark, folder).latest_raw_reviews)


def store_rating_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Store rating against review mean per product, first common day vs last."""
    inputs = DailyInputs(spark, folder)
    common = sorted(set(inputs.review_days) & set(inputs.product_days))
    return product_reports.store_rating_drift(inputs.products_all, inputs.reviews_all, common)


def seller_price_change_impact(spark: SparkSession, folder: str) -> DataFrame:
    """Per seller: review stars before and after product price changes (latest review day)."""
    inputs = DailyInputs(spark, folder)
    return history.seller_price_change_impact(inputs.products_all, inputs.latest_raw_reviews,
                                              inputs.product_days)


def also_reviewed_products(spark: SparkSession, folder: str) -> DataFrame:
    """For each product the ten others that most share its reviewers (latest review day)."""
    return related_products.also_reviewed(DailyInputs(spark, folder).latest_raw_reviews)


def complaint_words_by_category(spark: SparkSession, folder: str) -> DataFrame:
    """Per main category: words that unhappy customers use more often than happy ones."""
    inputs = DailyInputs(spark, folder)
    return words.complaint_words(inputs.stg_reviews, _meta_with_category(inputs))


def style_word_trends(spark: SparkSession, folder: str) -> DataFrame:
    """Words of product titles that gain or lose share of reviews from one year to the next."""
    inputs = DailyInputs(spark, folder)
    reviews = staging.stg_reviews(inputs.raw_reviews, extra=["review_time"])
    return words.title_word_trends(reviews, inputs.stg_meta, inputs.day)
