"""Change logs, erasure and tested publishing on small made-up histories."""

import pytest
from pyspark.sql import functions as F

from revlake.operators import change_log, related_products
from revlake.plans import erasure, publishing
from revlake.plans.ingest import Lake
from revlake.plans.inputs import DailyInputs
from revlake.sources import snapshots

SCHEMA = "user_id string, rating double, images array<struct<url: string>>, run_date string"


@pytest.fixture(scope="module")
def history(spark):
    # Made up for the test: repeated rows, NaN, NULL and lists; u7 is alone on the last day.
    first = [("u1", 5.0, [("a",)]), ("u1", 5.0, [("a",)]), ("u7", float("nan"), None), (None, 1.0, [])]
    second = [("u1", 5.0, [("a",)]), ("u7", float("nan"), None), ("u7", 2.0, [(None,)]), (None, 1.0, [])]
    rows = [(*r, "2026-01-01") for r in first] + [(*r, "2026-01-02") for r in second]
    return spark.createDataFrame(rows + [("u7", 3.0, None, "2026-01-03")], SCHEMA)


def text_of(df):
    return sorted(map(str, df.drop("run_date").collect()))


def test_every_day_is_rebuilt_from_its_changes(history):
    days = snapshots.snapshot_days(history)
    log = change_log.changes(history, days)
    assert {(r.run_date, r.user_id, r.rating if r.rating == r.rating else "nan"): r.copies_change for r in log.collect()
            if r.run_date == "2026-01-02"} == {("2026-01-02", "u1", 5.0): -1, ("2026-01-02", "u7", 2.0): 1}
    for day in days:
        assert text_of(change_log.rebuild(log, day)) == text_of(history.filter(F.col("run_date") == day))
    change_log.check(log, history)
    with pytest.raises(ValueError, match="2026-01-02, 2026-01-03"):
        change_log.check(log.filter("run_date != '2026-01-02'"), history)
    assert change_log.changes(history.limit(0), []).count() == 0


def test_erased_reviewers_leave_every_day(spark, history, scratch_dir):
    store = f"{scratch_dir}/reviews"
    snapshots.write_days(history, store)
    asked = spark.createDataFrame([("u7",), ("u7",), ("U1",), (None,), ("nobody",)], "user_id string")
    counts = [("2026-01-01", 4, 1, 1, 3), ("2026-01-02", 4, 1, 2, 2), ("2026-01-03", 1, 1, 1, 0)]
    assert sorted(map(tuple, erasure.erase_reviewers(spark, store, asked).collect())) == counts
    left = snapshots.read_store(spark, store, snapshots.ALL)
    assert text_of(left) == text_of(history.filter("user_id IS NULL OR user_id != 'u7'"))
    assert spark.read.option("recursiveFileLookup", "true").parquet(store).filter("user_id = 'u7'").count() == 0
    again = [(day, rest, 0, 0, rest) for day, _, _, _, rest in counts]
    assert sorted(map(tuple, erasure.erase_reviewers(spark, store, asked).collect())) == again


def marts_of(spark, title, day="2026-01-01"):
    reviews = spark.createDataFrame([(5.0, "good", "p1", "u1", 3, day)], "rating double, text string, "
                                    "parent_asin string, user_id string, helpful_vote long, run_date string")
    products = spark.createDataFrame([("p1", title, "s", day)], "parent_asin string, title string, store string, "
                                     "run_date string")
    return DailyInputs.from_frames(reviews, products)


def test_marts_are_published_together_or_not_at_all(spark, scratch_dir, monkeypatch):
    lake = Lake(f"{scratch_dir}/lake")
    report = publishing.refresh_test_publish(spark, marts_of(spark, "first"), lake)
    assert report.count() == 15 and report.agg(F.sum("failures")).first()[0] == 0
    shown = lambda: {spark.table(name).first()["product_title"] for name in
                     ("fact_product_reviews", "fact_top_helpful_reviews", "fact_product_sentiment")}
    assert shown() == {"first"}
    # A limit that no table meets stands for a failing test.
    monkeypatch.setattr(publishing, "MOST_TOP_REVIEWS", 0)
    with pytest.raises(publishing.FailedTests, match="over_ten of fact_top_helpful_reviews") as failure:
        publishing.refresh_test_publish(spark, marts_of(spark, "second"), lake)
    assert failure.value.report.filter("failures > 0").count() == 1
    assert shown() == {"first"}
    monkeypatch.undo()
    folders = publishing.build(spark, marts_of(spark, "second"), lake)
    with pytest.raises(Exception):
        publishing.publish(spark, folders | {"fact_top_helpful_reviews": f"{scratch_dir}/not there"})
    assert shown() == {"first"}
    publishing.publish(spark, folders)
    assert shown() == {"second"}


def test_products_that_share_busy_reviewers(spark):
    # Made up for the test: one reviewer of everything, one of nearly everything, and small groups.
    pairs = [("all", k) for k in range(40)] + [("most", k) for k in range(0, 40, 2)]
    pairs += [(f"u{k % 7}", k * 3 % 40) for k in range(60)] + [("all", 1)]
    reviews = spark.createDataFrame([(f" p{k:02d} ", user) for user, k in pairs] + [(None, "all"), (" ", "all")],
                                    "parent_asin string, user_id string")
    sets = {}
    for user, k in pairs:
        sets.setdefault(f"p{k:02d}", set()).add(user)
    expected = set()
    for one in sets:
        shared = [(-len(sets[one] & sets[other]) / len(sets[one] | sets[other]), other, len(sets[one] & sets[other]))
                  for other in sets if other != one and len(sets[one] & sets[other]) >= 2]
        expected |= {(one, other, n, -score, k + 1) for k, (score, other, n) in enumerate(sorted(shared)[:5])}
    assert set(map(tuple, related_products.also_reviewed(reviews, k=5).collect())) == expected
