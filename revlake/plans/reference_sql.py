"""Independent SQL statements of what several jobs return.

The ``sql`` folder beside this module holds one DuckDB statement per job,
written straight from each job's definition over views named after the input
tables. The test suite runs them on small inputs and compares the results with
the Spark jobs. ``{day_l_staging}`` expands to shared CTEs (day L, both
cleaned feeds and their join), ``{day_r_reviews}`` to the cleaned reviews of
day R, ``{mart_counts}`` to the row count of each mart, and
``{day_l_staging@YYYY-MM-DD}`` to the staging CTEs of a named day and ``{ws}`` to the whitespace set that
cleaning trims.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")

# Code points trimmed by clean(): tab, line feed, vertical tab, form feed,
# carriage return, the four information separators, space, and the Unicode
# space separators except the no-break ones (U+00A0, U+2007, U+202F).
CLEAN_WHITESPACE = [
    0x09, 0x0A, 0x0B, 0x0C, 0x0D, 0x1C, 0x1D, 0x1E, 0x1F, 0x20,
    0x1680, 0x2000, 0x2001, 0x2002, 0x2003, 0x2004, 0x2005, 0x2006,
    0x2008, 0x2009, 0x200A, 0x2028, 0x2029, 0x205F, 0x3000,
]


# Code points stripped from delivered feed lines: all Unicode white space,
# no-break spaces and the next-line control included.
LINE_WHITESPACE = sorted(set(CLEAN_WHITESPACE) | {0x85, 0xA0, 0x2007, 0x202F})


def _whitespace_literal(points=CLEAN_WHITESPACE) -> str:
    return "(" + " || ".join(f"chr({cp})" for cp in points) + ")"


def _read(name: str) -> str:
    return (SQL_DIR / f"{name}.sql").read_text()


def load(name: str) -> str:
    return expand(_read(name))


def expand(text: str) -> str:
    """Expand the shared CTE and whitespace placeholders of a statement."""
    marker = "{day_l_staging@"
    while marker in text:
        start = text.index(marker)
        end = text.index("}", start)
        day = text[start + len(marker):end]
        fixed = _read("_day_l_staging").replace(
            "SELECT max(run_date) AS l FROM days_in_both", f"SELECT '{day}' AS l")
        text = text[:start] + fixed + text[end + 1:]
    for part in ("day_l_staging", "day_r_reviews", "mart_counts"):
        if "{" + part + "}" in text:
            text = text.replace("{" + part + "}", _read("_" + part))
    text = text.replace("{line_ws}", _whitespace_literal(LINE_WHITESPACE))
    return text.replace("{ws}", _whitespace_literal())


def names() -> list[str]:
    return sorted(p.stem for p in SQL_DIR.glob("*.sql") if not p.stem.startswith("_"))


def all_statements() -> dict[str, str]:
    return {name: load(name) for name in names()}
