"""Laws that hold for any input, checked on generated feeds.

The generated rows are made up for the test: keys drawn from a tiny pool
(with padding, blanks and NULLs), ratings and votes including invalid ones,
and texts including blanks.
"""

import json

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from revlake.operators import marts, staging

KEYS = st.sampled_from(["A", " A", "B", "b", "", "  ", None, "C "])
REVIEW = st.tuples(KEYS, st.one_of(st.none(), st.sampled_from([0.0, 1.0, 2.5, 3.0, 4.49, 4.5, 5.0, 6.0,
                                                                 float("nan")])),
                   st.one_of(st.none(), st.integers(-3, 50)),
                   st.one_of(st.none(), st.sampled_from(["", " ", "ok", " great ", "\tmeh"])))
PRODUCT = st.tuples(KEYS, st.one_of(st.none(), st.sampled_from(["Hat", " Hat", "Scarf", ""])),
                    st.one_of(st.none(), st.sampled_from(["Acme", "Bolt", " "])),
                    st.one_of(st.none(), st.sampled_from([-1.0, 0.0, 0.004, 9.99, 120.0])),
                    st.one_of(st.none(), st.sampled_from([0.0, 1.0, 4.25, 5.5])),
                    st.one_of(st.none(), st.integers(-1, 20)))
SETTINGS = settings(max_examples=5, deadline=None, suppress_health_check=list(HealthCheck))


def frames(spark, reviews, products):
    r = spark.createDataFrame(reviews, "parent_asin string, rating double, helpful_vote bigint, text string")
    p = spark.createDataFrame(products, "parent_asin string, title string, store string, price double, "
                                        "average_rating double, rating_number bigint")
    return r, p


def total(df, col):
    return df.agg(F.sum(col)).first()[0] or 0


@SETTINGS
@given(st.lists(REVIEW, min_size=1, max_size=25), st.lists(PRODUCT, max_size=10))
def test_row_count_laws(spark, reviews, products):
    r, p = frames(spark, reviews, products)
    stg_r, stg_m = staging.stg_reviews(r), staging.stg_meta(p)
    assert stg_r.count() == len(reviews) and stg_m.count() == len(products)
    joined = staging.int_joined_product_data(stg_r, stg_m).cache()
    totals = marts.review_totals(stg_r, stg_m)
    n = joined.count()
    matches = {}
    for key in (row.parent_asin for row in stg_m.collect()):
        if key is not None:
            matches[key] = matches.get(key, 0) + 1
    expected = sum(max(1, matches.get(row.parent_asin, 0)) if row.parent_asin is not None else 1
                   for row in stg_r.collect())
    assert n == expected
    assert total(marts.fact_product_overall(totals), "total_reviews") == n
    assert total(marts.fact_review_quality(totals), "total_reviews") == n
    assert total(marts.fact_seller_reviews(totals), "total_reviews") == n
    with_text = total(marts.fact_product_reviews(totals), "number_of_reviews")
    assert with_text + total(marts.fact_review_quality(totals), "reviews_without_text") == n
    top = marts.fact_top_helpful_reviews(joined, k=2)
    per_title = {}
    for row in joined.collect():
        per_title.setdefault(row.product_title, []).append(row.number_of_helpful_votes)
    kept = {}
    for row in top.collect():
        kept.setdefault(row.product_title, []).append(row.number_of_helpful_votes)
    for title, votes in per_title.items():
        assert sorted(kept[title], reverse=True) == sorted(votes, reverse=True)[:2]
    joined.unpersist()


@SETTINGS
@given(st.lists(REVIEW, min_size=1, max_size=25), st.lists(PRODUCT, max_size=10))
def test_marts_do_not_depend_on_partitioning(spark, reviews, products):
    r, p = frames(spark, reviews, products)
    one = staging.stg_reviews(r.coalesce(1)), staging.stg_meta(p.coalesce(1))
    many = staging.stg_reviews(r.repartition(5)), staging.stg_meta(p.repartition(3))
    for name in ("fact_product_reviews", "fact_product_overall", "fact_seller_reviews",
                 "fact_rating_distribution", "fact_top_helpful_reviews"):
        a, b = (marts.build_mart(name, marts.review_totals(*both), staging.int_joined_product_data(*both))
                for both in (one, many))
        assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0, name


JSON_VALUES = st.recursive(
    st.one_of(st.none(), st.booleans(), st.integers(-10**20, 10**20), st.floats(allow_nan=False),
              st.text(max_size=6)),
    lambda children: st.one_of(st.lists(children, max_size=4),
                               st.dictionaries(st.text(max_size=5), children, max_size=4)),
    max_leaves=12)


def leaves(value):
    if isinstance(value, dict):
        return [x for v in value.values() for x in leaves(v)]
    if isinstance(value, list):
        return [x for v in value for x in leaves(v)]
    return [value]
