"""Find benchmark passages in documents by a set of their word windows.

The benchmark's windows of ten words are hashed and sent to every task, and each
window of every document is looked up there. A match counts only if the words
themselves are equal.
"""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WINDOW = 10
# A window's row takes about 200 bytes, so the set sent out stays under 200 MB.
MOST_BROADCAST = 1_000_000


def _words(text: str) -> Column:
    lowered = F.translate(F.coalesce(text, F.lit("")), ascii_uppercase, ascii_lowercase)
    return F.array_remove(F.split(lowered, r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"), "")


def _windows(size: int) -> Column:
    """All windows of so many words as (at, size, hash), from columns words and hashes."""
    cut = lambda _, i: F.struct(i.alias("at"), F.lit(size).alias("size"),
                                F.xxhash64(*[F.get("hashes", i + k) for k in range(size)]).alias("hash"))
    return F.slice(F.transform("hashes", cut), F.lit(1),
                   F.greatest(F.size("hashes") - (size - 1), F.lit(0)))


def _hashed(frame: DataFrame) -> DataFrame:
    return frame.withColumn("hashes", F.transform("words", lambda word: F.xxhash64(word)))


def _phrase(at: Column, size: Column) -> Column:
    return F.array_join(F.slice("words", at + 1, size), " ")


def full_length(benchmark: DataFrame) -> DataFrame:
    """The items long enough for a whole window; a shorter one can be any text's everyday words."""
    return benchmark.where(F.size(_words("text")) >= WINDOW)


def benchmark_windows(benchmark: DataFrame) -> DataFrame:
    """Each distinct window: `hash`, `size`, `phrase` and `items`, the ids of its items.

    An item with fewer than ten words is one window, and one without words has none.
    """
    items = benchmark.select("item_id", _words("text").alias("words")).where(F.size("words") > 0)
    size = F.least(F.size("words"), F.lit(WINDOW))
    short = F.struct(F.lit(0).alias("at"), F.size("words").alias("size"),
                     F.lit(None).cast("long").alias("hash"))
    windows = _hashed(items).withColumn("size", size).withColumn("window", F.explode(
        F.when(F.col("size") < WINDOW, F.array(short)).otherwise(_windows(WINDOW))))
    phrases = windows.select("item_id", "size", _phrase(F.col("window.at"), F.col("size")).alias("phrase"))
    # Hashed as documents' windows are: the hash of the words' hashes.
    hashes = F.transform(F.split("phrase", " "), lambda word: F.xxhash64(word))
    sizes = range(1, WINDOW + 1)
    hash_ = F.coalesce(*[F.when(F.col("size") == n, F.xxhash64(
        *[F.get("hashes", F.lit(k)) for k in range(n)])) for n in sizes])
    return (phrases.groupBy("size", "phrase").agg(F.collect_set(F.col("item_id").cast("string")).alias("items"))
            .withColumn("hashes", hashes).withColumn("hash", hash_).drop("hashes"))


def find_contamination(docs: DataFrame, benchmark: DataFrame,
                       carry: list[str] | None = None) -> DataFrame:
    """The documents (the columns to carry, by default all) with a struct `found`.

    It holds n_words, hits (the places of words inside benchmark windows, from 0) and items (the
    sorted ids, as strings, of items with a window in the text). Null texts have no
    words. Every row is judged by itself, so null or repeated ids do no harm.
    """
    windows = benchmark_windows(benchmark).cache()
    sizes = {WINDOW} | {row["size"] for row in windows.select("size").distinct().collect()}
    if windows.count() <= MOST_BROADCAST:
        windows = F.broadcast(windows)
    carry = [name for name in carry or docs.columns if name != "found"]
    own = F.struct(*[F.col(f"`{name}`") for name in carry])
    texts = _hashed(docs.select(own.alias("doc"), F.monotonically_increasing_id().alias("row"),
                                _words("text").alias("words")))
    # One more entry stands for the document itself, so that it stays without hits too.
    itself = F.struct(F.lit(-1).alias("at"), F.lit(0).alias("size"), F.lit(None).cast("long").alias("hash"))
    scanned = texts.withColumn("window", F.explode(F.concat(
        F.array(itself), *[_windows(size) for size in sorted(sizes)]))).select(
        "row", "doc", "words", "window.*")
    known = windows.select(F.col("hash").alias("known"), "phrase", "items")
    first = F.col("at") < 0
    matched = scanned.join(known, F.col("hash") == F.col("known"), "left").where(
        first | (F.col("known").isNotNull() & (F.col("phrase") == _phrase(F.col("at"), F.col("size")))))
    found = matched.select(
        "row", F.when(first, F.col("doc")).alias("doc"),
        F.when(first, F.size("words")).alias("n_words"),
        F.when(~first, F.struct("at", "size", "items")).alias("hit"),
    ).groupBy("row").agg(F.first("doc", ignorenulls=True).alias("doc"),
                         F.max("n_words").cast("long").alias("n_words"),
                         F.collect_list("hit").alias("hits"))
    places = F.array_sort(F.array_distinct(F.flatten(F.transform(
        "hits", lambda hit: F.sequence(hit["at"], hit["at"] + hit["size"] - 1)))))
    items = F.array_sort(F.array_distinct(F.flatten("hits.items")))
    return found.select(
        *[F.col("doc").getField(name).alias(name) for name in carry],
        F.struct("n_words", places.alias("hits"), items.alias("items")).alias("found"))
