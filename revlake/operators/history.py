"""Reports and merges across snapshot days.

A review's natural key is ``(user_id, asin, review_time)``; a product's is its
cleaned ``parent_asin``. The list of snapshot days is small (one per
delivery), so day-to-day lookups use a literal map built from it instead of a
join or a window over all rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from revlake.functions.cleaning import (
    clean_price,
    clean_product_rating,
    clean_rating_count,
    clean_review_rating,
    clean_text,
    clean_votes,
    day_start_utc,
    month_of,
    utc_day,
)
from revlake.operators.staging import raw_number

REVIEW_KEY = ["user_id", "asin", "review_time"]
KEY = "parent_asin"
RUN_DATE = "run_date"


def day_lookup(pairs: dict[str, str | None]) -> Column:
    """A literal map from each snapshot day to a related day (or NULL)."""
    items = []
    for day, other in sorted(pairs.items()):
        items += [F.lit(day), F.lit(other).cast("string")]
    return F.create_map(*items) if items else F.create_map().cast("map<string,string>")


def previous_days(days: list[str]) -> dict[str, str | None]:
    return {d: (days[i - 1] if i else None) for i, d in enumerate(days)}


def next_days(days: list[str]) -> dict[str, str | None]:
    return {d: (days[i + 1] if i + 1 < len(days) else None) for i, d in enumerate(days)}


def helpful_vote_growth(snapshots: DataFrame, latest: str, previous: str) -> DataFrame:
    """Per product: votes gained between two snapshot days by reviews in both."""
    rows = snapshots.filter(F.col(RUN_DATE).isin(latest, previous)).select(
        *REVIEW_KEY, RUN_DATE,
        clean_votes(raw_number(snapshots, "helpful_vote")).alias("votes"),
        clean_text(KEY).alias(KEY),
    )
    in_latest = F.col(RUN_DATE) == latest
    per_key = rows.groupBy(*REVIEW_KEY).agg(
        F.max(F.when(in_latest, F.col("votes"))).alias("votes_now"),
        F.max(F.when(~in_latest, F.col("votes"))).alias("votes_before"),
        F.max(F.when(in_latest, F.lit(1))).alias("_now"),
        F.max(F.when(~in_latest, F.lit(1))).alias("_before"),
        F.max(F.when(in_latest, F.col(KEY))).alias(KEY),
    ).filter(F.col("_now").isNotNull())
    both = F.col("_before").isNotNull()
    gain = F.col("votes_now") - F.col("votes_before")
    return (
        per_key.groupBy(KEY)
        .agg(
            F.count_if(both).alias("reviews_in_both"),
            F.count_if(both & (gain > 0)).alias("reviews_gaining"),
            F.sum(F.when(both, gain)).cast("long").alias("votes_gained"),
            F.count_if(~both).alias("new_reviews"),
        )
        .filter(F.col("reviews_in_both") > 0)
    )


def row_digest(columns: list[str]) -> Column:
    """A digest of a row's values; nulls count, and so do microseconds."""
    text = F.to_json(F.struct(*columns), {
        "ignoreNullFields": "false", "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
        "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"})
    return F.unhex(F.sha2(text, 256))


def snapshot_diff_reviews(snapshots: DataFrame, days: list[str]) -> DataFrame:
    """Per day: reviews new, removed, changed or unchanged since the day before.

    A key's content in a day is the set of its distinct rows without
    ``run_date``. Rows are reduced to digests where they are read. One
    aggregation per review key gathers its distinct (day, digest) versions;
    identical copies collapse in the partial aggregate, so a key holds at most
    one entry per distinct version and day, however often the feed repeats it.
    Consecutive days are then compared inside each key's row, and only
    (day, status) pairs leave it, so the whole diff costs a single shuffle of
    keys and digests.
    """
    content_cols = [c for c in snapshots.columns if c not in REVIEW_KEY and c != RUN_DATE]
    versions = (
        snapshots.select(*REVIEW_KEY, F.struct(F.col(RUN_DATE).alias("_day"),
                                               row_digest(content_cols).alias("_row")).alias("_v"))
        .groupBy(*REVIEW_KEY)
        .agg(F.collect_set("_v").alias("_vs"))
    )
    prev, following = day_lookup(previous_days(days)), day_lookup(next_days(days))

    def content(day):
        return F.sort_array(F.transform(F.filter("_vs", lambda v: v["_day"] == day), lambda v: v["_row"]))

    seen = F.array_distinct(F.transform("_vs", lambda v: v["_day"]))
    candidates = F.array_distinct(F.filter(
        F.concat(seen, F.transform(seen, lambda d: following[d])), lambda d: d.isNotNull()))

    def status(day):
        now, then = content(day), content(prev[day])
        has_now, has_then = F.size(now) > 0, F.size(then) > 0
        return F.struct(day.alias("day"), (F.when(has_now & ~has_then, "new")
                                           .when(~has_now & has_then, "removed")
                                           .when(now == then, "unchanged")
                                           .otherwise("changed")).alias("status"))

    statuses = versions.select(F.explode(F.transform(candidates, status)).alias("s")).select("s.*")
    counts = statuses.groupBy("day").agg(
        *[F.count_if(F.col("status") == name).alias(f"{name}_reviews")
          for name in ("new", "removed", "changed", "unchanged")])
    listed = snapshots.sparkSession.createDataFrame([(d,) for d in days], "day string")
    return listed.join(counts, "day", "left").select(
        F.col("day").alias(RUN_DATE),
        prev[F.col("day")].alias("previous_run_date"),
        *[F.coalesce(c, F.lit(0)).cast("long").alias(c)
          for c in ["new_reviews", "removed_reviews", "changed_reviews", "unchanged_reviews"]],
    )


def late_arriving_reviews(snapshots: DataFrame, days: list[str]) -> DataFrame:
    """Reviews first seen in a snapshot although posted before the previous day."""
    prev = day_lookup(previous_days(days))
    first = snapshots.groupBy(*REVIEW_KEY).agg(F.min(RUN_DATE).alias("first_run_date"))
    first_start = day_start_utc("first_run_date")
    return (
        first.withColumn("previous_run_date", prev[F.col("first_run_date")])
        .filter(F.col("previous_run_date").isNotNull()
                & (F.col("review_time") < day_start_utc("previous_run_date")))
        .withColumn(
            "days_late",
            F.floor((F.unix_micros(first_start) - F.unix_micros("review_time"))
                    / F.lit(86_400_000_000)).cast("int"),
        )
    )


def review_dedup_by_month(first_seen: DataFrame, days: list[str]) -> DataFrame:
    """Per month: distinct reviews and those first seen after their due day.

    ``first_seen`` has one row per review key with the day it first appeared.
    A review is late when it first appeared on a day other than the earliest
    day after its ``review_time``.
    """
    due = F.lit(None).cast("string")
    for day in sorted(days, reverse=True):
        due = F.when(F.col("review_time") < day_start_utc(F.lit(day)), F.lit(day)).otherwise(due)
    return (
        first_seen.groupBy(month_of("review_time").alias("month"))
        .agg(
            F.count("*").alias("reviews"),
            F.count_if(F.col("first_run_date") != F.coalesce(due, F.lit(""))).alias("late_reviews"),
        )
    )


# ------------------------------------------------------------- merges

REVIEW_VALUES = ["parent_asin", "rating", "text", "helpful_vote", "verified_purchase"]


def reviews_of_day(rows: DataFrame, day: str) -> DataFrame:
    """One row per review key of one day: its winning version of that day.

    Identical repeats collapse; among differing rows of one key the greatest
    by value wins, so the choice is the same on every run.
    """
    best = F.max(F.struct(*[F.col(c) for c in REVIEW_VALUES])).alias("_best")
    return rows.groupBy(*REVIEW_KEY).agg(best).select(
        *REVIEW_KEY, *[F.col(f"_best.{c}").alias(c) for c in REVIEW_VALUES],
        F.lit(day).alias("first_run_date"), F.lit(day).alias("last_run_date"))


def merge_reviews(current: DataFrame | None, rows: DataFrame, day: str) -> DataFrame:
    """Upsert one snapshot day into the current-reviews table, by review key.

    Keys of the day take the day's version unless the table already holds a
    later day's version; untouched keys stay as they are; ``first_run_date``
    keeps the earliest day seen. Applying a day twice changes nothing.
    """
    incoming = reviews_of_day(rows, day)
    if current is None:
        return incoming
    cols = current.columns
    old = current.alias("o")
    new = incoming.alias("n")
    merged = old.join(new, REVIEW_KEY, "full")
    take_new = F.col("o.last_run_date").isNull() | (F.col("n.last_run_date").isNotNull()
                                                     & (F.col("n.last_run_date") >= F.col("o.last_run_date")))
    out = [F.col(k) for k in REVIEW_KEY]
    for c in REVIEW_VALUES:
        out.append(F.when(take_new, F.col(f"n.{c}")).otherwise(F.col(f"o.{c}")).alias(c))
    out.append(F.least("o.first_run_date", "n.first_run_date").alias("first_run_date"))
    out.append(F.greatest("o.last_run_date", "n.last_run_date").alias("last_run_date"))
    return merged.select(*out).select(*cols)


PRODUCT_VALUES = ["title", "seller", "main_category", "price", "average_rating", "number_of_ratings"]


def products_of_day(rows: DataFrame, day: str) -> DataFrame:
    """One cleaned row per product key of one day: greatest value per field."""
    cleaned = rows.select(
        clean_text(KEY).alias(KEY),
        clean_text("title").alias("title"),
        clean_text("store").alias("seller"),
        clean_text("main_category").alias("main_category"),
        clean_price(raw_number(rows, "price")).alias("price"),
        clean_product_rating(raw_number(rows, "average_rating")).alias("average_rating"),
        clean_rating_count(raw_number(rows, "rating_number")).alias("number_of_ratings"),
    ).filter(F.col(KEY).isNotNull())
    return cleaned.groupBy(KEY).agg(
        *[F.max(c).alias(c) for c in PRODUCT_VALUES],
        F.count("*").alias("product_rows"),
        F.lit(day).alias("last_run_date"),
    )


def merge_products(current: DataFrame | None, rows: DataFrame, day: str) -> DataFrame:
    """Upsert one product day into the current-products table, by key.

    A key of the day replaces the stored row unless that row comes from a
    later day; keys absent from the day are kept as they are.
    """
    incoming = products_of_day(rows, day)
    if current is None:
        return incoming
    cols = current.columns
    kept = current.join(incoming.select(KEY, F.col("last_run_date").alias("_incoming_day")), KEY, "left")
    stays = kept.filter(F.col("_incoming_day").isNull() | (F.col("last_run_date") > F.col("_incoming_day")))
    newer = incoming.join(current.select(KEY, F.col("last_run_date").alias("_stored_day")), KEY, "left")
    arrives = newer.filter(F.col("_stored_day").isNull() | (F.col("_stored_day") <= F.col("last_run_date")))
    return stays.select(*cols).unionByName(arrives.select(*cols))


def day_prices(rows: DataFrame) -> DataFrame:
    """One row per cleaned product key of one day: its greatest valid price."""
    return (
        rows.select(clean_text(KEY).alias(KEY), clean_price(raw_number(rows, "price")).alias("price"))
        .filter(F.col(KEY).isNotNull())
        .groupBy(KEY)
        .agg(F.max("price").alias("price"))
    )


HISTORY_COLUMNS = [KEY, "price", "valid_from", "valid_to", "is_current"]


def merge_price_history(history: DataFrame | None, rows: DataFrame, day: str) -> DataFrame:
    """Apply the next product day to the price history, by key.

    An open version whose key is present with the same price (NULL equal to
    NULL) stays open; an open version whose key is absent or repriced is
    closed with ``valid_to`` = this day; a key without an open version at the
    same price opens one from this day. Closed versions are untouched. Days
    must be applied in order; applying the latest day again changes nothing.
    """
    prices = day_prices(rows)
    opened = prices.select(KEY, "price", F.lit(day).alias("valid_from"),
                           F.lit(None).cast("string").alias("valid_to"), F.lit(True).alias("is_current"))
    if history is None:
        return opened
    closed = history.filter(~F.col("is_current"))
    open_now = history.filter(F.col("is_current")).alias("h")
    today = prices.alias("d")
    paired = open_now.join(today, F.col(f"h.{KEY}") == F.col(f"d.{KEY}"), "full")
    same = (F.col(f"h.{KEY}").isNotNull() & F.col(f"d.{KEY}").isNotNull()
            & F.col("h.price").eqNullSafe(F.col("d.price")))
    kept = paired.filter(F.col(f"h.{KEY}").isNotNull()).select(
        F.col(f"h.{KEY}").alias(KEY), F.col("h.price").alias("price"), F.col("h.valid_from"),
        F.when(same, F.col("h.valid_to")).otherwise(F.lit(day)).alias("valid_to"),
        same.alias("is_current"))
    started = paired.filter(F.col(f"d.{KEY}").isNotNull() & ~F.coalesce(same, F.lit(False))).select(
        F.col(f"d.{KEY}").alias(KEY), F.col("d.price").alias("price"), F.lit(day).alias("valid_from"),
        F.lit(None).cast("string").alias("valid_to"), F.lit(True).alias("is_current"))
    return closed.select(*HISTORY_COLUMNS).unionByName(kept).unionByName(started)


def product_price_history(snapshots: DataFrame, days: list[str]) -> DataFrame:
    """Price versions per product: stretches of consecutive days, same price.

    A version starts when the product was absent the product day before or
    its price differed (NULL equal to NULL). It ends at the first later
    product day where the key is absent or the price differs (``valid_to``),
    NULL while it lasts to the latest product day.
    """
    index = {d: i for i, d in enumerate(days)}
    idx_map = F.create_map(*[x for d, i in sorted(index.items()) for x in (F.lit(d), F.lit(i))])
    day_at = F.create_map(*[x for d, i in sorted(index.items()) for x in (F.lit(i), F.lit(d))])
    daily = (
        snapshots.select(clean_text(KEY).alias(KEY), RUN_DATE,
                         clean_price(raw_number(snapshots, "price")).alias("price"))
        .filter(F.col(KEY).isNotNull())
        .groupBy(KEY, RUN_DATE)
        .agg(F.max("price").alias("price"))
        .withColumn("_idx", idx_map[F.col(RUN_DATE)])
    )
    # One row per (product, day): each product's window holds at most one row
    # per snapshot day.
    by_day = Window.partitionBy(KEY).orderBy("_idx")
    starts = (
        F.lag("_idx").over(by_day).isNull()
        | (F.lag("_idx").over(by_day) != F.col("_idx") - 1)
        | ~F.lag("price").over(by_day).eqNullSafe(F.col("price"))
    )
    versioned = daily.withColumn("_start", starts.cast("int")).withColumn(
        "_version", F.sum("_start").over(by_day.rowsBetween(Window.unboundedPreceding, 0)))
    last = len(days) - 1
    return (
        versioned.groupBy(KEY, "_version")
        .agg(F.first("price").alias("price"), F.min("_idx").alias("_from"), F.max("_idx").alias("_to"))
        .select(
            KEY,
            "price",
            day_at[F.col("_from")].alias("valid_from"),
            F.when(F.col("_to") < last, day_at[F.col("_to") + 1]).alias("valid_to"),
            (F.col("_to") == last).alias("is_current"),
        )
    )


def seller_price_change_impact(products: DataFrame, reviews: DataFrame, days: list[str]) -> DataFrame:
    """Per seller: reviews and mean stars before and after its products' price changes.

    A price change is a product key present on two consecutive product days
    with different greatest valid prices (NULL equal to NULL); it happens on
    the later day D. Each review of the product (``reviews`` is one review
    snapshot) counts as before the change when posted before D 00:00 UTC and
    after it otherwise. Reviews are first reduced to one row per (product,
    UTC day), so a product with a large share of the reviews joins its few
    change events as a handful of rows. The seller is the product's greatest
    cleaned store on day D.
    """
    previous = day_lookup(previous_days(days))
    priced = (
        products.select(clean_text(KEY).alias(KEY), RUN_DATE,
                        clean_price(raw_number(products, "price")).alias("price"),
                        clean_text("store").alias("seller"))
        .filter(F.col(KEY).isNotNull())
        .groupBy(KEY, RUN_DATE)
        .agg(F.max("price").alias("price"), F.max("seller").alias("seller"))
    )
    before_day = priced.select(KEY, F.col(RUN_DATE).alias("_prev_day"), F.col("price").alias("_old_price"))
    changes = (
        priced.withColumn("_prev_day", previous[F.col(RUN_DATE)])
        .join(before_day, [KEY, "_prev_day"])
        .filter(~F.col("price").eqNullSafe(F.col("_old_price")))
        .select(KEY, F.col(RUN_DATE).alias("change_day"), "seller",
                (F.col("price") > F.col("_old_price")).alias("_up"),
                (F.col("price") < F.col("_old_price")).alias("_down"))
    )
    daily_reviews = (
        reviews.select(clean_text(KEY).alias(KEY), utc_day("review_time").alias("_day"),
                       clean_review_rating(raw_number(reviews, "rating")).alias("_stars"))
        .filter(F.col(KEY).isNotNull())
        .groupBy(KEY, "_day")
        .agg(F.count("*").alias("_n"), F.sum("_stars").alias("_sum"), F.count("_stars").alias("_rated"))
    )
    after = F.col("_day") >= F.to_date("change_day")
    paired = changes.join(daily_reviews, KEY, "left")
    per_change = paired.groupBy(KEY, "change_day", "seller", "_up", "_down").agg(
        F.coalesce(F.sum(F.when(~after, F.col("_n"))), F.lit(0)).alias("_n_before"),
        F.sum(F.when(~after, F.col("_sum"))).alias("_sum_before"),
        F.sum(F.when(~after, F.col("_rated"))).alias("_rated_before"),
        F.coalesce(F.sum(F.when(after, F.col("_n"))), F.lit(0)).alias("_n_after"),
        F.sum(F.when(after, F.col("_sum"))).alias("_sum_after"),
        F.sum(F.when(after, F.col("_rated"))).alias("_rated_after"),
    )
    return per_change.groupBy("seller").agg(
        F.count("*").alias("price_changes"),
        F.count_if(F.col("_up")).alias("price_increases"),
        F.count_if(F.col("_down")).alias("price_decreases"),
        F.sum("_n_before").cast("long").alias("reviews_before"),
        (F.sum("_sum_before") / F.sum("_rated_before")).alias("avg_rating_before"),
        F.sum("_n_after").cast("long").alias("reviews_after"),
        (F.sum("_sum_after") / F.sum("_rated_after")).alias("avg_rating_after"),
    )
