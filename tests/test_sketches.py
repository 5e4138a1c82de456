"""Approximate aggregates stay inside their stated error on the sample data."""

import math

from pyspark.sql import functions as F

from revlake.plans import report_jobs


def test_distinct_reviewers_within_error(spark, sf0001):
    df = report_jobs.approx_distinct_reviewers(spark, sf0001)
    raw = report_jobs.DailyInputs(spark, sf0001).latest_raw_reviews
    from revlake.functions.cleaning import clean_text
    exact = {r[0]: r[1] for r in raw.groupBy(clean_text("parent_asin")).agg(
        F.countDistinct("user_id")).collect()}
    for row in df.collect():
        truth = exact[row.parent_asin]
        allowed = 1 if truth < 20 else 0.05 * truth
        assert abs(row.approx_reviewers - truth) <= allowed


def test_vote_quantiles_within_error(spark, sf0001):
    joined = report_jobs.DailyInputs(spark, sf0001).joined
    votes = {}
    for r in joined.select("seller", "number_of_helpful_votes").collect():
        votes.setdefault(r[0], []).append(r[1])
    for row in report_jobs.approx_helpful_vote_quantiles(spark, sf0001).collect():
        ordered = sorted(votes[row.seller])
        n = len(ordered)
        slack = max(1, 0.01 * n)
        for q, got in ((0.5, row.p50_votes), (0.9, row.p90_votes), (0.99, row.p99_votes)):
            exact_pos = max(1, math.ceil(q * n))
            positions = [i + 1 for i, v in enumerate(ordered) if v == got]
            assert positions and min(abs(p - exact_pos) for p in positions) <= slack
        assert row.p50_votes <= row.p90_votes <= row.p99_votes


def test_frequent_products_complete(spark, sf0001):
    df = report_jobs.frequent_products(spark, sf0001)
    found = {r.parent_asin: r.approx_reviews for r in df.collect()}
    raw = report_jobs.DailyInputs(spark, sf0001).latest_raw_reviews
    from revlake.functions.cleaning import clean_text
    exact = {r[0]: r[1] for r in raw.groupBy(clean_text("parent_asin")).count().collect() if r[0]}
    total = raw.count()
    for key, n in exact.items():
        if n >= 0.01 * total:
            assert found[key] == n
        if n < 0.005 * total:
            assert key not in found
