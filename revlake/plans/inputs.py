"""The inputs of the daily jobs, resolved once from a folder of tables.

Two days matter. ``L`` is the latest day present for both reviews and
products: the marts build from it. ``R`` is the latest review day: the
review-only reports read it. Both are resolved by a tiny aggregate over the
``run_date`` column and then used as literal filters, so each scan reads only
that day's row groups.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revlake.operators import marts, staging
from revlake.sources import snapshots, tables
from revlake.sources.feeds import CORRUPT


class DailyInputs:
    """Lazy, shared DataFrames for one folder of snapshot tables."""

    def __init__(self, spark: SparkSession, folder: str | None, day: str | None = None,
                 reviews: DataFrame | None = None, products: DataFrame | None = None):
        self.spark = spark
        self.folder = folder
        self._day = day
        self._reviews = reviews
        self._products = products

    @classmethod
    def from_frames(cls, reviews: DataFrame, products: DataFrame, day: str | None = None) -> "DailyInputs":
        """Inputs over snapshot DataFrames that carry a ``run_date`` column."""
        return cls(reviews.sparkSession, None, day, reviews, products)

    @cached_property
    def reviews_all(self) -> DataFrame:
        if self._reviews is not None:
            return self._reviews
        return tables.review_snapshots(self.spark, self.folder)

    @cached_property
    def products_all(self) -> DataFrame:
        if self._products is not None:
            return self._products
        return tables.product_snapshots(self.spark, self.folder)

    @cached_property
    def _days(self) -> dict[str, list[str]]:
        """Days of both tables from one small aggregate over their run_date columns."""
        tagged = self.reviews_all.select(F.lit("reviews").alias("_t"), snapshots.RUN_DATE).unionByName(
            self.products_all.select(F.lit("products").alias("_t"), snapshots.RUN_DATE))
        rows = tagged.groupBy("_t").agg(
            F.collect_set(F.col(snapshots.RUN_DATE).cast("string")).alias("_days")).collect()
        found = {r["_t"]: sorted(d for d in r["_days"] if d is not None) for r in rows}
        return {"reviews": found.get("reviews", []), "products": found.get("products", [])}

    @cached_property
    def review_days(self) -> list[str]:
        return self._days["reviews"]

    @cached_property
    def product_days(self) -> list[str]:
        return self._days["products"]

    @cached_property
    def day(self) -> str | None:
        """L: the named day (checked to exist in both) or the latest common day."""
        if self._day is not None:
            if self._day not in self.review_days or self._day not in self.product_days:
                raise ValueError(f"snapshot day {self._day} is not present for both feeds")
            return self._day
        common = sorted(set(self.review_days) & set(self.product_days))
        return common[-1] if common else None

    @cached_property
    def latest_review_day(self) -> str | None:
        """R: the greatest review snapshot day."""
        return self.review_days[-1] if self.review_days else None

    # Day L -------------------------------------------------------------
    @cached_property
    def raw_reviews(self) -> DataFrame:
        return snapshots.on_day(self.reviews_all, self.day)

    @cached_property
    def raw_products(self) -> DataFrame:
        return snapshots.on_day(self.products_all, self.day)

    @cached_property
    def stg_reviews(self) -> DataFrame:
        return staging.stg_reviews(self.raw_reviews)

    @cached_property
    def stg_meta(self) -> DataFrame:
        return staging.stg_meta(self.raw_products)

    @cached_property
    def joined(self) -> DataFrame:
        return staging.int_joined_product_data(self.stg_reviews, self.stg_meta)

    @cached_property
    def totals(self) -> DataFrame:
        """Reviews added up per key beside each product row; see ``marts.review_totals``."""
        return marts.review_totals(self.stg_reviews, self.stg_meta)

    # Day R -------------------------------------------------------------
    @cached_property
    def latest_raw_reviews(self) -> DataFrame:
        return snapshots.on_day(self.reviews_all, self.latest_review_day)


class StoreInputs(DailyInputs):
    """Inputs read from two partitioned snapshot stores instead of tables.

    Days are found by listing partition folders, and each day is read on its
    own, so days whose inferred column types differ never need merging.
    Records that are not JSON objects (a ``_corrupt_record`` row) are not
    reviews or products and are left out.
    """

    def __init__(self, spark: SparkSession, review_store: str, product_store: str,
                 day: str | None = None):
        super().__init__(spark, None, day)
        self.review_store = review_store
        self.product_store = product_store

    @cached_property
    def review_days(self) -> list[str]:
        return snapshots.store_days(self.spark, self.review_store)

    @cached_property
    def product_days(self) -> list[str]:
        return snapshots.store_days(self.spark, self.product_store)

    def _records(self, store: str, day: str | None) -> DataFrame:
        if day is None:
            raise ValueError(f"store {store} has no usable day")
        df = snapshots.read_store(self.spark, store, day)
        if CORRUPT in df.columns:
            df = df.filter(F.col(CORRUPT).isNull()).drop(CORRUPT)
        return df

    @cached_property
    def raw_reviews(self) -> DataFrame:
        return self._records(self.review_store, self.day)

    @cached_property
    def raw_products(self) -> DataFrame:
        return self._records(self.product_store, self.day)

    @cached_property
    def latest_raw_reviews(self) -> DataFrame:
        return self._records(self.review_store, self.latest_review_day)
