"""Column expressions that validate and clean raw feed values.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation. None of them filters rows: invalid values become NULL or a
default, and the row count of a cleaned table equals its input's.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Whitespace removed by clean(): Java's Character.isWhitespace set, i.e. spaces,
# tabs, line breaks and the Unicode space separators, but not the no-break
# spaces U+00A0, U+2007 and U+202F.
_EDGE_WHITESPACE = (
    "\t\n\x0b\f\r\x1c\x1d\x1e\x1f \u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006"
    "\u2008\u2009\u200a\u2028\u2029\u205f\u3000"
)

# Whitespace removed when stripping a delivered feed line: everything Unicode
# treats as white space, no-break spaces and carriage returns included.
LINE_WHITESPACE_CLASS = (
    r"[\t\n\x{0B}\f\r\x{1C}-\x{1F} \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}"
    r"\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"
)

# Review star bounds, inclusive.
MIN_STARS = 1
MAX_STARS = 5


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def clean_text(c: str | Column) -> Column:
    """Text without leading and trailing whitespace; NULL when nothing is left.

    Case, inner spaces and Unicode are kept. Spark's ``trim`` only removes
    the space character, so a tab-only review would otherwise count as text.
    """
    stripped = F.btrim(_col(c).cast("string"), F.lit(_EDGE_WHITESPACE))
    return F.nullif(stripped, F.lit(""))


def strip_line(c: str | Column) -> Column:
    """A feed line without leading or trailing Unicode whitespace."""
    pattern = f"^{LINE_WHITESPACE_CLASS}+|{LINE_WHITESPACE_CLASS}+\\z"
    return F.regexp_replace(_col(c), pattern, "")


# A number as text. A cast alone also reads type suffixes, as in "7f" or "12.5d".
_NUMBER = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\z"


def lenient_double(c: str | Column, is_text: bool = False) -> Column:
    """A raw numeric value as double.

    Feeds sometimes carry numbers as text. Text is read as a number only when
    the whole trimmed text is one; otherwise it becomes NULL instead of
    failing the job.
    """
    col = _col(c)
    if is_text:
        text = clean_text(col)
        return F.when(text.rlike(_NUMBER), text.try_cast("double"))
    return col.cast("double")


INT_MAX = 2_147_483_647
# Largest value decimal(10,2) holds once rounded to cents.
PRICE_LIMIT = 99_999_999.995


def _fail_if(cond: Column, message: str, value: Column) -> Column:
    """``value``, or a job failure where ``cond`` holds, whatever the ANSI setting."""
    return F.when(cond, F.raise_error(F.lit(message))).otherwise(value)


def clean_votes(c: str | Column) -> Column:
    """Helpful votes: NULL or negative counts as 0. Values beyond int fail."""
    col = _col(c)
    votes = F.when(col.isNull() | (col < 0), F.lit(0)).otherwise(col)
    return _fail_if(votes > INT_MAX, "helpful_vote exceeds the int range", votes).cast("int")


def clean_review_rating(c: str | Column) -> Column:
    """Review stars: kept when 1 <= stars <= 5, rounded half up to an integer."""
    col = _col(c).cast("double")
    valid = col.between(MIN_STARS, MAX_STARS) & ~F.isnan(col)
    return F.when(valid, F.round(col, 0).cast("int"))


def clean_product_rating(c: str | Column) -> Column:
    """The store's mean rating: kept when in 1..5, as decimal(3,2) half up."""
    col = _col(c).cast("double")
    valid = col.between(MIN_STARS, MAX_STARS) & ~F.isnan(col)
    return F.when(valid, col.cast("decimal(3,2)"))


def clean_rating_count(c: str | Column) -> Column:
    """Rating count: NULL means none (0); a negative count is unknown (NULL)."""
    col = _col(c)
    return F.when(col.isNull(), F.lit(0)).when(col >= 0, col.cast("int"))


def clean_price(c: str | Column) -> Column:
    """Price: kept when strictly positive and a number, as decimal(10,2).

    The test comes before rounding, so 0.004 is kept as 0.00. A price too
    large for decimal(10,2), infinity included, fails the job rather than being clamped.
    """
    col = _col(c).cast("double")
    valid = (col > 0) & ~F.isnan(col)
    return F.when(valid, _fail_if(col >= PRICE_LIMIT, "price exceeds decimal(10,2)", col)
                  .cast("decimal(10,2)"))


def pct_half_up(n: str | Column, d: str | Column) -> Column:
    """100 * n / d rounded half up (away from zero) to 2 decimals, exactly.

    Computed on longs so that ties such as 23/4000 = 0.575 % round the same
    way on every engine; NULL when d is 0 or NULL.
    """
    num, den = _col(n).cast("long"), _col(d).cast("long")
    scaled, twice = F.abs(num) * 20000 + den, den * 2
    magnitude = ((scaled - F.pmod(scaled, twice)) / twice).cast("long")
    hundredths = F.when(num < 0, -magnitude).otherwise(magnitude)
    return F.when(den != 0, hundredths.cast("double") / F.lit(100.0))


def fraction(n: str | Column, d: str | Column) -> Column:
    """n / d as an unrounded double; NULL when d is 0."""
    num, den = _col(n), _col(d)
    return F.when(den != 0, num.cast("double") / den.cast("double"))


MICROS_PER_DAY = 86_400_000_000


def utc_day(ts: str | Column) -> Column:
    """The UTC calendar date of a timestamp, whatever the session time zone."""
    days = F.floor(F.unix_micros(_col(ts)) / F.lit(MICROS_PER_DAY)).cast("int")
    return F.date_from_unix_date(days)


def month_of(ts: str | Column) -> Column:
    """'YYYY-MM' of a timestamp's UTC date."""
    return F.date_format(utc_day(ts), "yyyy-MM")


def day_start_utc(day: str | Column) -> Column:
    """Midnight UTC of a 'YYYY-MM-DD' day, as a timestamp."""
    days = F.unix_date(F.to_date(_col(day)))
    return F.timestamp_micros(days.cast("long") * F.lit(MICROS_PER_DAY))


def count_where(cond: Column) -> Column:
    """Rows where the condition is true; a NULL condition counts as 0."""
    return F.count_if(F.coalesce(cond, F.lit(False)))
