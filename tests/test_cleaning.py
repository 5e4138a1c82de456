import math
from decimal import Decimal
from fractions import Fraction

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from revlake.functions.cleaning import (
    clean_price,
    clean_product_rating,
    clean_rating_count,
    clean_review_rating,
    clean_text,
    clean_votes,
    lenient_double,
    pct_half_up,
    strip_line,
)


def one_column(spark, values, dtype, expr):
    df = spark.createDataFrame([(v,) for v in values], f"x {dtype}")
    return [r[0] for r in df.select(expr(F.col("x"))).collect()]


def test_clean_text_trims_whitespace_but_not_no_break_spaces(spark):
    values = [" a b ", "", " \t\n", None, " x　", " y ", "Ünï  côdé"]
    assert one_column(spark, values, "string", clean_text) == [
        "a b", None, None, None, "x", " y ", "Ünï  côdé"]


def test_clean_text_casts_numbers(spark):
    assert one_column(spark, [123], "int", clean_text) == ["123"]


def test_strip_line_removes_unicode_whitespace_and_carriage_returns(spark):
    values = ["  {\"a\": 1}\r", " {} ", " \t ", "x  y"]
    assert one_column(spark, values, "string", strip_line) == ['{"a": 1}', "{}", "", "x  y"]


def test_votes_default_to_zero(spark):
    assert one_column(spark, [None, -1, 0, 7], "bigint", clean_votes) == [0, 0, 0, 7]


def test_votes_beyond_int_fail(spark):
    with pytest.raises(Exception):
        one_column(spark, [3_000_000_000], "bigint", clean_votes)


def test_review_rating_range_and_half_up(spark):
    values = [0.9, 1.0, 4.4, 4.5, 5.0, 5.1, None, float("nan")]
    assert one_column(spark, values, "double", clean_review_rating) == [
        None, 1, 4, 5, 5, None, None, None]


def test_product_rating(spark):
    values = [0.0, 1.0, 4.256, 5.0, 5.001, float("nan")]
    assert one_column(spark, values, "double", clean_product_rating) == [
        None, Decimal("1.00"), Decimal("4.26"), Decimal("5.00"), None, None]


def test_rating_count(spark):
    assert one_column(spark, [None, -1, 0, 12], "bigint", clean_rating_count) == [0, None, 0, 12]


def test_price(spark):
    values = [-1.0, 0.0, 0.004, 19.999, float("nan"), None]
    assert one_column(spark, values, "double", clean_price) == [
        None, None, Decimal("0.00"), Decimal("20.00"), None, None]


def test_price_overflow_fails(spark):
    with pytest.raises(Exception):
        one_column(spark, [1e9], "double", clean_price)


def test_price_given_as_text(spark):
    values = ["12.5", " 7 ", "from 9.99", None]
    out = one_column(spark, values, "string", lambda c: clean_price(lenient_double(c, is_text=True)))
    assert out == [Decimal("12.50"), Decimal("7.00"), None, None]


def test_percentages(spark):
    df = spark.createDataFrame([(2, 3), (1, 32), (23, 4000), (0, 5), (-1, 8), (1, 0)], "n long, d long")
    out = [r[0] for r in df.select(pct_half_up("n", "d")).collect()]
    assert out == [66.67, 3.13, 0.58, 0.0, -12.5, None]


def exact_pct(n: int, d: int) -> float:
    q = Fraction(100 * abs(n), d)
    hundredths = math.floor(q * 100 + Fraction(1, 2))
    return math.copysign(hundredths / 100, n) if n else 0.0


@settings(max_examples=30, deadline=None)
@given(st.lists(st.tuples(st.integers(-10**7, 10**7), st.integers(1, 10**6)), min_size=1, max_size=40))
def test_percentage_matches_exact_arithmetic(spark, pairs):
    df = spark.createDataFrame(pairs, "n long, d long")
    got = [r[0] for r in df.select(pct_half_up("n", "d")).collect()]
    assert got == [exact_pct(n, d) for n, d in pairs]
