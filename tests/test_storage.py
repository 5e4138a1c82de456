"""Snapshot stores, catalog registration and mart tables in a scratch folder."""

import pytest
from pyspark.sql import functions as F

from revlake.operators import marts
from revlake.plans import ingest, refresh
from revlake.plans.inputs import DailyInputs
from revlake.sources import snapshots, tables

from .test_golden import PRODUCTS, REVIEWS


@pytest.fixture
def day_frames(spark):
    reviews = spark.createDataFrame(
        REVIEWS, "parent_asin string, rating double, helpful_vote bigint, text string")
    products = spark.createDataFrame(
        PRODUCTS, "parent_asin string, title string, store string, price double, "
                  "average_rating double, rating_number bigint")
    return reviews, products


def counts(spark, store):
    return {r.run_date: r.rows for r in snapshots.count_store_days(spark, store).collect()}


def test_same_day_twice_keeps_one_copy(spark, scratch_dir, day_frames):
    reviews, _ = day_frames
    store = f"{scratch_dir}/reviews"
    snapshots.write_day(reviews, store, "2026-01-01")
    snapshots.write_day(reviews, store, "2026-01-01")
    assert counts(spark, store) == {"2026-01-01": 9}


def test_latest_and_all_reads(spark, scratch_dir, day_frames):
    reviews, products = day_frames
    rs, ps = f"{scratch_dir}/reviews", f"{scratch_dir}/products"
    for day in ("2026-01-01", "2026-01-02"):
        snapshots.write_day(reviews, rs, day)
        snapshots.write_day(products, ps, day)
    assert snapshots.read_store(spark, rs, "latest").count() == 9
    assert snapshots.read_store(spark, rs, "all").count() == 18
    latest = DailyInputs.from_frames(snapshots.read_store(spark, rs, "all"),
                                     snapshots.read_store(spark, ps, "all"))
    assert latest.day == "2026-01-02"
    assert latest.joined.count() == 10
    # Reading every day at once multiplies matched reviews across days.
    from revlake.operators import staging
    everything = staging.int_joined_product_data(
        staging.stg_reviews(snapshots.read_store(spark, rs, "all")),
        staging.stg_meta(snapshots.read_store(spark, ps, "all")))
    assert everything.count() == 8 * 4 + 2 * 2


def test_empty_rerun_keeps_the_day_empty(spark, scratch_dir, day_frames):
    reviews, _ = day_frames
    store = f"{scratch_dir}/reviews"
    snapshots.write_day(reviews, store, "2026-01-01")
    snapshots.write_day(reviews, store, "2026-01-02")
    snapshots.write_day(reviews.limit(0), store, "2026-01-02")
    assert counts(spark, store) == {"2026-01-01": 9, "2026-01-02": 0}
    assert snapshots.read_store(spark, store, "latest").count() == 0


def test_added_column_reads_null_for_older_days(spark, scratch_dir, day_frames):
    reviews, _ = day_frames
    store = f"{scratch_dir}/reviews"
    snapshots.write_day(reviews, store, "2026-01-01")
    snapshots.write_day(reviews.withColumn("extra", F.lit("x")), store, "2026-01-02")
    merged = snapshots.read_store(spark, store, "all")
    per_day = {r.run_date: r.n for r in merged.groupBy("run_date").agg(F.count("extra").alias("n")).collect()}
    assert per_day == {"2026-01-01": 0, "2026-01-02": 9}


def test_registered_table_sees_new_days(spark, scratch_dir, day_frames):
    reviews, _ = day_frames
    store = f"{scratch_dir}/reviews"
    snapshots.write_day(reviews, store, "2026-01-01")
    snapshots.register_store(spark, "test_reviews", store, reviews.schema)
    snapshots.write_day(reviews, store, "2026-01-02")
    snapshots.refresh_store_table(spark, "test_reviews")
    rows = spark.sql("SELECT run_date, count(*) AS n FROM test_reviews GROUP BY run_date").collect()
    assert {r.run_date: r.n for r in rows} == {"2026-01-01": 9, "2026-01-02": 9}
    assert dict(spark.table("test_reviews").dtypes)["run_date"] == "string"


def test_refresh_uses_latest_day_in_both_feeds(spark, scratch_dir, day_frames):
    reviews, products = day_frames
    inputs = DailyInputs.from_frames(
        reviews.withColumn("run_date", F.lit("2026-01-01")).unionByName(
            reviews.withColumn("run_date", F.lit("2026-01-02"))),
        products.withColumn("run_date", F.lit("2026-01-01")))
    lake = ingest.Lake(f"{scratch_dir}/lake")
    built = {r.mart: (r.run_date, r.rows) for r in refresh.refresh_marts(spark, inputs, lake).collect()}
    assert set(built) == set(marts.MART_NAMES)
    assert all(day == "2026-01-01" for day, _ in built.values())
    assert built["fact_product_reviews"][1] == 7
    assert built["fact_rating_distribution"][1] == 3
    assert spark.table("fact_seller_reviews").count() == 4


def test_subset_refresh_leaves_other_marts(spark, scratch_dir, day_frames):
    reviews, products = day_frames
    inputs = DailyInputs.from_frames(reviews.withColumn("run_date", F.lit("2026-01-01")),
                                     products.withColumn("run_date", F.lit("2026-01-01")))
    lake = ingest.Lake(f"{scratch_dir}/lake")
    refresh.refresh_marts(spark, inputs, lake, table_suffix="_subset_test")
    before = spark.table("fact_product_overall_subset_test").inputFiles()
    refresh.refresh_marts(spark, inputs, lake, names=["fact_seller_reviews"], table_suffix="_subset_test")
    assert spark.table("fact_product_overall_subset_test").inputFiles() == before
    with pytest.raises(ValueError):
        refresh.refresh_marts(spark, inputs, lake, names=["fact_unknown"])


def test_bundled_tables_read(spark, sf0001):
    assert tables.review_snapshots(spark, sf0001).count() > 0
