"""Staging, join and marts on a small hand-made feed with every awkward case.

The rows are made up for the test: padded and NULL keys, an orphan review, a
repeated product key, a shared title, an unreviewed product, invalid ratings
and a tie in votes.
"""

from decimal import Decimal

import pytest

from revlake.operators import marts, staging

REVIEWS = [
    ("A", 5.0, 3, " great "),
    (" A", 4.0, None, ""),
    ("A", 0.0, -2, "meh"),
    ("B", 2.0, 7, "thin"),
    ("B", 3.0, 7, None),
    ("C", 6.0, 1, " \t "),
    ("D", 4.5, 2, "fits"),
    ("Z", 1.0, 0, "bad"),
    (None, 3.0, 4, "who"),
]
PRODUCTS = [
    (" A ", " Scarf ", "Acme", 19.999, 4.5, 10),
    ("B", "Scarf", "Acme", 0.0, 0.0, None),
    ("C", "Hat", "  ", 0.004, 5.0, -1),
    ("D", "Belt", "Bolt", 5.0, 3.0, 2),
    ("D", "Belt XL", "Zed", 7.5, 3.0, 2),
    ("E", "Sock", "Bolt", 1.0, 1.0, 0),
    ("", "Ghost", "Bolt", 2.0, 2.0, 1),
]


@pytest.fixture(scope="module")
def staged(spark):
    reviews = spark.createDataFrame(
        REVIEWS, "parent_asin string, rating double, helpful_vote bigint, text string")
    products = spark.createDataFrame(
        PRODUCTS, "parent_asin string, title string, store string, price double, "
                  "average_rating double, rating_number bigint")
    return staging.stg_reviews(reviews), staging.stg_meta(products)


@pytest.fixture(scope="module")
def joined(staged):
    return staging.int_joined_product_data(*staged)


@pytest.fixture(scope="module")
def totals(staged):
    return marts.review_totals(*staged)


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def d(x):
    return Decimal(x)


def test_join_multiplies_repeated_keys(joined):
    assert joined.count() == 10
    assert joined.columns == staging.JOINED_COLUMNS


def test_product_reviews(totals):
    out = marts.fact_product_reviews(totals)
    assert out.columns == ["parent_asin", "product_title", "number_of_reviews", "avg_rating",
                           "total_helpful_votes", "current_price"]
    assert rows(out) == rows_of([
        ("A", "Scarf", 2, 4.5, 3, d("20.00")), ("B", "Scarf", 1, 2.5, 14, None),
        ("C", "Hat", 0, None, 1, d("0.00")), ("D", "Belt", 1, 5.0, 2, d("5.00")),
        ("D", "Belt XL", 1, 5.0, 2, d("7.50")), ("Z", None, 1, 1.0, 0, None),
        (None, None, 1, 3.0, 4, None)])
    counts = [r.number_of_reviews for r in out.collect()]
    assert counts == sorted(counts)


def rows_of(values):
    return sorted(values, key=repr)


def test_product_overall(totals):
    assert rows(marts.fact_product_overall(totals)) == rows_of([
        ("A", "Scarf", "Acme", d("20.00"), 3, 4.5, 1, 0, 1),
        ("B", "Scarf", "Acme", None, 2, 2.5, 0, 0, 1),
        ("C", "Hat", None, d("0.00"), 1, None, 0, 0, 1),
        ("D", "Belt XL", "Zed", d("7.50"), 2, 5.0, 2, 0, 0),
        ("Z", None, None, None, 1, 1.0, 0, 1, 0),
        (None, None, None, None, 1, 3.0, 0, 0, 0)])


def test_product_sentiment(totals):
    assert rows(marts.fact_product_sentiment(totals)) == rows_of([
        ("A", "Scarf", 2, 0, 0, 66.67), ("B", "Scarf", 0, 1, 1, 0.0), ("C", "Hat", 0, 0, 0, 0.0),
        ("D", "Belt", 1, 0, 0, 100.0), ("D", "Belt XL", 1, 0, 0, 100.0), ("Z", None, 0, 0, 1, 0.0),
        (None, None, 0, 1, 0, 0.0)])


def test_helpful_products(totals):
    assert rows(marts.fact_helpful_products(totals)) == rows_of([
        ("A", "Scarf", 3, 1.0, 3), ("B", "Scarf", 14, 7.0, 7), ("C", "Hat", 1, 1.0, 1),
        ("D", "Belt", 2, 2.0, 2), ("D", "Belt XL", 2, 2.0, 2), ("Z", None, 0, 0.0, 0),
        (None, None, 4, 4.0, 4)])


def test_review_quality(totals):
    assert rows(marts.fact_review_quality(totals)) == rows_of([
        ("A", 3, 1, 33.33, 1.0), ("B", 2, 1, 50.0, 7.0), ("C", 1, 1, 100.0, 1.0),
        ("D", 2, 0, 0.0, 2.0), ("Z", 1, 0, 0.0, 0.0), (None, 1, 0, 0.0, 4.0)])


def test_seller_reviews(totals):
    out = marts.fact_seller_reviews(totals)
    assert rows(out) == rows_of([
        ("Acme", 5, 2, 1, 0, 3.5, 0.4, 0.2, 0.0), (None, 3, 1, 0, 1, 2.0, 1 / 3, 0.0, 1 / 3),
        ("Bolt", 1, 0, 1, 0, 5.0, 0.0, 1.0, 0.0), ("Zed", 1, 0, 1, 0, 5.0, 0.0, 1.0, 0.0)])
    totals = [r.total_reviews for r in out.collect()]
    assert totals == sorted(totals, reverse=True)


def test_rating_distribution(totals):
    out = marts.fact_rating_distribution(marts.fact_product_reviews(totals))
    assert [tuple(r) for r in out.collect()] == [(1.0, 1, 16.67), (3.0, 2, 33.33), (5.0, 3, 50.0)]


def test_top_helpful_reviews(joined):
    top1 = marts.fact_top_helpful_reviews(joined, k=1)
    assert rows(top1) == rows_of([
        ("thin", 2, 7, "Acme", "Scarf"), (None, None, 1, None, "Hat"), ("fits", 5, 2, "Bolt", "Belt"),
        ("fits", 5, 2, "Zed", "Belt XL"), ("who", 3, 4, None, None)])
    assert marts.fact_top_helpful_reviews(joined).count() == 10
