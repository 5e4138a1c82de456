"""Merges and day-to-day comparisons against brute-force Python versions."""

import datetime as dt

from pyspark.sql import functions as F

from revlake.operators import history
from revlake.operators.ranking import top_k_with_ties

T0 = dt.datetime(2026, 1, 1, 12, 0)
SCHEMA = ("user_id string, asin string, review_time timestamp, parent_asin string, rating double, "
          "text string, helpful_vote bigint, verified_purchase boolean, run_date string")


def snapshot_rows():
    # Made-up reviews over three days: one grows its votes, one disappears,
    # one arrives late, and one row is repeated in full.
    a = ("u1", "p1", T0, "P1", 5.0, "good", 1, True)
    b = ("u2", "p1", T0, "P1", 3.0, "ok", 0, False)
    c = ("u3", "p2", T0, "P2", 1.0, "bad", 2, None)
    return [
        (*a, "2026-02-01"), (*a, "2026-02-01"), (*b, "2026-02-01"),
        (*a[:6], 4, a[7], "2026-03-01"), (*c, "2026-03-01"),
        (*a[:6], 4, a[7], "2026-04-01"), (*c, "2026-04-01"),
    ]


def test_snapshot_diff(spark):
    df = spark.createDataFrame(snapshot_rows(), SCHEMA)
    days = ["2026-02-01", "2026-03-01", "2026-04-01"]
    out = {r.run_date: tuple(r)[1:] for r in history.snapshot_diff_reviews(df, days).collect()}
    assert out == {"2026-02-01": (None, 2, 0, 0, 0), "2026-03-01": ("2026-02-01", 1, 1, 1, 0),
                   "2026-04-01": ("2026-03-01", 0, 0, 0, 2)}


def test_snapshot_diff_sees_nulls_and_microseconds(spark):
    # Made-up rows: a value moves from one column to the next, and a time by a microsecond.
    schema = "user_id string, asin string, review_time timestamp, a string, b string, seen timestamp, run_date string"
    later = T0.replace(microsecond=1)
    df = spark.createDataFrame([
        ("u1", "p", T0, "x", None, T0, "2026-02-01"), ("u1", "p", T0, None, "x", T0, "2026-03-01"),
        ("u2", "p", T0, "x", None, T0, "2026-02-01"), ("u2", "p", T0, "x", None, later, "2026-03-01"),
        ("u3", "p", T0, "x", None, None, "2026-02-01"), ("u3", "p", T0, "x", None, None, "2026-03-01"),
    ], schema)
    out = {r.run_date: tuple(r)[2:] for r in history.snapshot_diff_reviews(df, ["2026-02-01", "2026-03-01"]).collect()}
    assert out["2026-03-01"] == (0, 0, 2, 1)


def test_late_arrivals(spark):
    df = spark.createDataFrame(snapshot_rows(), SCHEMA)
    days = ["2026-02-01", "2026-03-01", "2026-04-01"]
    late = history.late_arriving_reviews(df, days).collect()
    assert [(r.user_id, r.first_run_date, r.previous_run_date, r.days_late) for r in late] == [
        ("u3", "2026-03-01", "2026-02-01", 58)]


def test_review_upsert_is_idempotent(spark):
    df = spark.createDataFrame(snapshot_rows(), SCHEMA)
    days = ["2026-02-01", "2026-03-01", "2026-04-01"]
    current = None
    for day in days:
        current = history.merge_reviews(current, df.filter(F.col("run_date") == day), day)
    again = current
    for day in days:
        again = history.merge_reviews(again, df.filter(F.col("run_date") == day), day)
    first = sorted(tuple(r) for r in current.collect())
    assert first == sorted(tuple(r) for r in again.collect())
    by_user = {r.user_id: r for r in current.collect()}
    assert by_user["u1"].helpful_vote == 4 and by_user["u1"].first_run_date == "2026-02-01"
    assert by_user["u2"].last_run_date == "2026-02-01"


def test_top_k_with_ties_matches_rank(spark):
    values = [(f"r{i}", v) for i, v in enumerate([9, 9, 7, 7, 7, 5, 3, 3, 1, None])]
    df = spark.createDataFrame(values, "id string, v long")
    for k in range(1, 10):
        got = sorted((r.id, r.rank) for r in top_k_with_ties(df, "v", k).collect())
        present = [(i, v) for i, v in values if v is not None]
        expected = sorted((i, 1 + sum(1 for _, w in present if w > v)) for i, v in present
                          if 1 + sum(1 for _, w in present if w > v) <= k)
        assert got == expected, k


def test_price_history_merge_equals_batch(spark):
    # Made-up product days: a price that holds, changes, vanishes and returns.
    rows = [
        ("K1", 10.0, "d1"), ("K1", 10.0, "d2"), ("K1", 12.0, "d3"), ("K1", 12.0, "d4"),
        ("K2", None, "d1"), ("K2", None, "d2"), ("K2", 5.0, "d4"),
        (" K3 ", 7.0, "d2"), ("K3", 7.0, "d2"), ("K3", 8.0, "d2"),
        ("", 1.0, "d1"),
    ]
    df = spark.createDataFrame(rows, "parent_asin string, price double, run_date string")
    days = ["d1", "d2", "d3", "d4"]
    merged = None
    for day in days:
        merged = history.merge_price_history(merged, df.filter(F.col("run_date") == day), day)
    batch = history.product_price_history(df, days)
    as_set = lambda d: sorted((tuple(r) for r in d.select(*history.HISTORY_COLUMNS).collect()), key=repr)
    assert as_set(merged) == as_set(batch)
    again = history.merge_price_history(merged, df.filter(F.col("run_date") == "d4"), "d4")
    assert as_set(again) == as_set(merged)
    k1 = sorted((r.valid_from, r.valid_to) for r in batch.collect() if r.parent_asin == "K1")
    assert k1 == [("d1", "d3"), ("d3", None)]
