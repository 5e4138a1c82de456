"""Structured Streaming jobs on small made-up snapshot deliveries."""

import datetime as dt

from pyspark.sql import functions as F

from revlake.sources import snapshots
from revlake.streaming import reviews as review_stream

SCHEMA = ("user_id string, asin string, review_time timestamp, rating double, helpful_vote bigint, "
          "run_date string")
T = dt.datetime(2026, 3, 10, 12, 0)


def deliver(spark, store, rows, day):
    df = spark.createDataFrame(rows, SCHEMA)
    snapshots.write_day(df.filter(F.col("run_date") == day), store, day)
    return df.schema


def test_dedup_emits_each_review_once_across_restarts(spark, scratch_dir):
    # Made-up reviews: a review repeated inside and across days, one arriving late.
    days = {
        "2026-03-11": [("u1", "a", T, 5.0, 1, "2026-03-11"), ("u1", "a", T, 5.0, 1, "2026-03-11"),
                       ("u2", "a", T, 3.0, 0, "2026-03-11")],
        "2026-03-12": [("u1", "a", T, 5.0, 4, "2026-03-12"), ("u3", "b", T, 1.0, 0, "2026-03-12")],
        "2026-03-13": [("u3", "b", T, 1.0, 2, "2026-03-13")],
    }
    store, out, ck = f"{scratch_dir}/reviews", f"{scratch_dir}/first_seen", f"{scratch_dir}/ck"
    for day, rows in days.items():
        schema = deliver(spark, store, rows, day)
        review_stream.start_dedup(spark, store, schema, out, ck).awaitTermination()
    first = {(r.user_id, r.asin): r.first_run_date for r in spark.read.parquet(out).collect()}
    assert first == {("u1", "a"): "2026-03-11", ("u2", "a"): "2026-03-11", ("u3", "b"): "2026-03-12"}
    summary = review_stream.dedup_summary(spark, out, list(days)).collect()
    assert [(r.month, r.reviews, r.late_reviews) for r in summary] == [("2026-03", 3, 1)]


def test_dedup_when_several_days_land_before_one_trigger(spark, scratch_dir):
    # Made-up reviews: the second and third days land together, so one
    # trigger sees both; u1 appears on all three days.
    days = {
        "2026-03-11": [("u1", "a", T, 5.0, 1, "2026-03-11")],
        "2026-03-12": [("u1", "a", T, 5.0, 2, "2026-03-12"), ("u2", "b", T, 4.0, 0, "2026-03-12")],
        "2026-03-13": [("u2", "b", T, 4.0, 1, "2026-03-13"), ("u1", "a", T, 5.0, 3, "2026-03-13")],
    }
    store, out, ck = f"{scratch_dir}/reviews", f"{scratch_dir}/first_seen", f"{scratch_dir}/ck"
    schema = deliver(spark, store, days["2026-03-11"], "2026-03-11")
    review_stream.start_dedup(spark, store, schema, out, ck).awaitTermination()
    deliver(spark, store, days["2026-03-12"], "2026-03-12")
    deliver(spark, store, days["2026-03-13"], "2026-03-13")
    review_stream.start_dedup(spark, store, schema, out, ck).awaitTermination()
    rows = [(r.user_id, r.first_run_date) for r in spark.read.parquet(out).collect()]
    assert sorted(rows) == [("u1", "2026-03-11"), ("u2", "2026-03-12")]


def test_windowed_counts_drop_rows_behind_the_watermark(spark, scratch_dir):
    # Made-up stream: day one moves event time forward; a row from long before
    # arrives in a later delivery and is too late to count.
    day1 = [("u1", "a", T, 5.0, 0, "2026-03-11"), ("u2", "a", T + dt.timedelta(days=6), 4.0, 0, "2026-03-11")]
    day2 = [("u3", "b", T - dt.timedelta(days=20), 1.0, 0, "2026-03-12"),
            ("u4", "b", T + dt.timedelta(days=12), 2.0, 0, "2026-03-12")]
    store, out, ck = f"{scratch_dir}/reviews", f"{scratch_dir}/daily", f"{scratch_dir}/ck"
    for rows, day in ((day1, "2026-03-11"), (day2, "2026-03-12")):
        schema = deliver(spark, store, rows, day)
        review_stream.start_windowed_counts(spark, store, schema, out, ck).awaitTermination()
    counts = {r.window_start.date(): r.reviews for r in spark.read.parquet(out).collect()}
    assert counts.get(T.date()) == 1
    assert (T - dt.timedelta(days=20)).date() not in counts
