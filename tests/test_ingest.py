"""Feed ingest laws on small made-up deliveries."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from revlake.plans import ingest
from revlake.sources import snapshots

# Review lines made up for the test: untidy keys, a blank line, a reject,
# a top-level array and a bare scalar.
LINES = [
    '{"Rating": 5.0, "Parent ASIN": " B01 ", "text": "great", "helpful-vote": 2}',
    "   ",
    '{"rating": 2.0, "parent_asin": "B02", "text": "poor"',
    '[{"rating": 4.0, "parent_asin": "B01"}, {"rating": 1.0, "parent_asin": "B03"}]',
    "7",
]


def delivery(spark, lines, feed="reviews"):
    rows = [(feed, f"{feed}/part-0.jsonl.gz", i + 1, line) for i, line in enumerate(lines)]
    return spark.createDataFrame(rows, "feed string, file_name string, line_no long, line string")


def day_counts(spark, lake, feed):
    return {r.run_date: r.rows for r in snapshots.count_store_days(spark, lake.snapshots(feed)).collect()}


def test_ingest_stores_one_copy_per_day(spark, scratch_dir):
    lake = ingest.Lake(f"{scratch_dir}/lake")
    lines = delivery(spark, LINES)
    kept = ingest.ingest_feed(spark, lines, "reviews", lake, "2026-01-01")
    assert sorted(r.line_no for r in kept.collect()) == [1, 4, 5]
    ingest.ingest_feed(spark, lines, "reviews", lake, "2026-01-02")
    ingest.ingest_feed(spark, lines, "reviews", lake, "2026-01-02")
    # Objects are records, the array's objects are records, the scalar is a corrupt record.
    assert day_counts(spark, lake, "reviews") == {"2026-01-01": 4, "2026-01-02": 4}
    table = spark.table("reviews")
    assert {"rating", "parent_asin", "text", "helpful_vote", "run_date"} <= set(table.columns)
    rejects = spark.read.parquet(lake.rejects("reviews")).collect()
    assert {(r.run_date.isoformat() if hasattr(r.run_date, "isoformat") else r.run_date, r.line_no)
            for r in rejects} == {("2026-01-01", 3), ("2026-01-02", 3)}
    raw = [r.value for r in spark.read.text(lake.raw("reviews")).collect()]
    assert len(raw) == 3 and all(v.isascii() for v in raw)


def test_empty_feed_gives_an_empty_day(spark, scratch_dir):
    lake = ingest.Lake(f"{scratch_dir}/lake")
    ingest.ingest_feed(spark, delivery(spark, LINES), "reviews", lake, "2026-01-01")
    empty = delivery(spark, LINES).limit(0)
    ingest.ingest_feed(spark, empty, "reviews", lake, "2026-01-02")
    assert day_counts(spark, lake, "reviews") == {"2026-01-01": 4, "2026-01-02": 0}
    assert spark.table("reviews").filter(F.col("run_date") == "2026-01-01").count() == 4


def test_days_with_other_types_and_keys_stay_readable(spark, scratch_dir):
    # Product lines made up for the test: prices as numbers and text, keys that SQL must quote.
    lake = ingest.Lake(f"{scratch_dir}/lake")
    days = {
        "2026-01-01": ['{"parent_asin": "A", "price": 12.5, "details": {"3D": "yes", "size": 4}}'],
        "2026-01-02": ['{"parent_asin": "A", "price": " 7.25 ", "details": {"5": 1, "size": "XL"}}',
                       '{"parent_asin": "B", "price": "7f", "extra": true}'],
        "2026-01-03": [],
        "2026-01-04": ["{}", "{}"],
    }
    for day, lines in days.items():
        delivered = delivery(spark, lines or ["x"], "meta_data").limit(len(lines))
        ingest.ingest_feed(spark, delivered, "meta_data", lake, day)
    stored = spark.sql("SELECT run_date, parent_asin, price, extra FROM meta_data").collect()
    assert sorted(map(tuple, stored), key=repr) == sorted([
        ("2026-01-01", "A", 12.5, None), ("2026-01-02", "A", 7.25, None), ("2026-01-02", "B", None, True),
        ("2026-01-04", None, None, None), ("2026-01-04", None, None, None)], key=repr)


def test_first_delivery_of_empty_objects(spark, scratch_dir):
    lake = ingest.Lake(f"{scratch_dir}/lake")
    ingest.ingest_feed(spark, delivery(spark, ["{}", "{}"]), "reviews", lake, "2026-01-01")
    assert day_counts(spark, lake, "reviews") == {"2026-01-01": 2}


def test_restart_logs_failures_and_leaves_running_attempts(spark, scratch_dir, monkeypatch):
    lake = ingest.Lake(f"{scratch_dir}/lake")
    started = dt.datetime(2026, 1, 1)
    ingest.write_run_log(spark.createDataFrame(
        [(1, "reviews", "2026-01-01", 1, "STOPPED", started, None),
         (2, "meta_data", "2026-01-01", 1, "RUNNING", started, None)],
        "run_id long, feed string, run_date string, attempt int, status string, "
        "started_at timestamp, finished_at timestamp"), lake)
    tried = []

    def broken(spark, lines, feed, *rest):
        tried.append(feed)
        raise OSError("disk full")

    monkeypatch.setattr(ingest, "ingest_feed", broken)
    lines = delivery(spark, LINES).union(delivery(spark, LINES, "meta_data"))
    with pytest.raises(OSError):
        ingest.restart_stopped_ingests(spark, lines, lake, "2026-01-01")
    assert tried == ["reviews"]
    log = {(r.feed, r.attempt, r.status) for r in ingest.read_run_log(spark, lake).collect()}
    assert log == {("reviews", 1, "STOPPED"), ("meta_data", 1, "RUNNING"), ("reviews", 2, "FAILED")}
