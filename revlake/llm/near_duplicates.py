"""Find near-duplicate documents: sketches, banding, and an exact check of each link.

A document is its set of five-word shingles. Its sketch is filled in rounds: each round
throws every shingle into a bin, and the second half of the rounds gives all shingles
to one bin each, so every coordinate gets a value, and coordinates agree as often as the
sets overlap. Documents that agree on a whole band of coordinates form clusters, and the
full sets within a cluster are compared, in blocks. Blocks report a link only where it joins
documents that were still apart.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revlake.llm.storage import stored
from revlake.llm.tokens import slices

SHINGLE = 5
# Sets that overlap by 0.8 miss all bands once in a million pairs, by 0.85 once in a billion.
BANDS, BAND_ROWS = 36, 5
# Documents compared at a time; larger clusters are dealt out in pairs of such blocks.
BLOCK = 1000
_SIZE = BANDS * BAND_ROWS


def _mix(x: np.ndarray, seed: int) -> np.ndarray:
    """Another 64-bit hash of the values for each seed."""
    x = x ^ np.uint64((seed * 0x9E3779B97F4A7C15) % (1 << 64))
    x = (x ^ (x >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    x = (x ^ (x >> np.uint64(33))) * np.uint64(0xC4CEB9FE1A85EC53)
    return x ^ (x >> np.uint64(33))


def shingle_sets(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The distinct shingle hashes of each text in a row, sorted, and where each set ends.

    A text of fewer than five words is one shingle; one without words, or a null, has none.
    """
    lowered = pc.ascii_lower(pc.fill_null(texts.cast(pa.large_string()), ""))
    words = pc.split_pattern_regex(lowered, r"[\t-\r ]+")
    coded = words.flatten().dictionary_encode()
    distinct = coded.dictionary.to_pandas()
    hashes = pd.util.hash_array(distinct.to_numpy(object), categorize=False)
    codes = coded.indices.to_numpy()
    filled = (distinct != "").to_numpy()[codes]
    owner = np.repeat(np.arange(len(texts)), np.diff(words.offsets.to_numpy()))[filled]
    hashes = hashes[codes][filled]
    ends = np.searchsorted(owner, np.arange(len(texts)), "right")
    # A window's hash depends on its words and their order.
    window = np.zeros(max(0, len(hashes) - SHINGLE + 1), np.uint64)
    for k in range(SHINGLE):
        window = _mix(window + hashes[k:k + len(window)], k + 1)
    sets, start = [], 0
    for end in ends.tolist():
        if end - start >= SHINGLE:
            sets.append(np.unique(window[start:end - SHINGLE + 1]))
        elif end > start:
            short = np.zeros(1, np.uint64)
            for k in range(start, end):
                short = _mix(short + hashes[k], k - start + 1)
            sets.append(_mix(short, 100 + end - start))
        else:
            sets.append(np.zeros(0, np.uint64))
        start = end
    return np.concatenate(sets), np.cumsum([len(s) for s in sets])


def sketch(shingles: np.ndarray, owner: np.ndarray, n: int) -> np.ndarray:
    """Sketches of n sets; owner gives the set of each shingle. Rows of empty sets stay at the top value."""
    top = np.iinfo(np.uint64).max
    cells = np.full(n * _SIZE, top)
    for turn in range(2 * _SIZE):
        if not len(shingles):
            break
        value = _mix(shingles, turn + 1)
        bin_ = value % np.uint64(_SIZE) if turn < _SIZE else np.uint64(turn - _SIZE)
        # Earlier rounds win over later ones.
        value = (np.uint64(turn) << np.uint64(55)) | (value >> np.uint64(9))
        np.minimum.at(cells, owner * _SIZE + bin_.astype(np.int64), value)
        open_ = (cells.reshape(n, _SIZE) == top).any(axis=1)[owner]
        shingles, owner = shingles[open_], owner[open_]
    return cells.reshape(n, _SIZE)


def signatures(docs: DataFrame) -> DataFrame:
    """Per document: `doc_id`, `text_key`, `n_shingles`, `digest` of the set and its `bands`."""
    def run(batches):
        for batch in slices(batches):
            shingles, ends = shingle_sets(batch.column("text"))
            starts = np.concatenate([[0], ends[:-1]])
            sizes = ends - starts
            cells = sketch(shingles, np.repeat(np.arange(len(sizes)), sizes), len(sizes))
            bands = np.zeros((len(sizes), BANDS), np.uint64)
            for k in range(BAND_ROWS):
                bands = _mix(bands + cells[:, k::BAND_ROWS], k + 1)
            bands = (bands + np.arange(BANDS, dtype=np.uint64)).astype(np.int64)
            digests = [hashlib.blake2b(shingles[a:b].tobytes(), digest_size=16).digest()
                       for a, b in zip(starts, ends)]
            yield pa.record_batch([
                batch.column("doc_id"), batch.column("text_key"), sizes, digests,
                pa.ListArray.from_arrays(np.arange(0, bands.size + 1, BANDS, dtype=np.int32), bands.ravel()),
            ], ["doc_id", "text_key", "n_shingles", "digest", "bands"])

    return docs.select("doc_id", F.xxhash64("text").alias("text_key"), "text").mapInArrow(
        run, "doc_id long, text_key long, n_shingles long, digest binary, bands array<long>")


def _linked(texts: pa.Table, percent: int) -> pa.Table:
    """Links between the documents of a block that are enough to reach all that are close."""
    shingles, ends = shingle_sets(texts["text"].combine_chunks())
    n, sizes = len(ends), np.diff(ends, prepend=0)
    _, code, seen = np.unique(shingles, return_inverse=True, return_counts=True)
    owner = np.repeat(np.arange(n), sizes)
    # Shingles of a single document can't be shared.
    code, owner = code[seen[code] > 1], owner[seen[code] > 1]
    starts = np.searchsorted(owner, np.arange(n + 1))
    by_code = np.argsort(code, kind="stable")
    holders, first = owner[by_code], np.searchsorted(code[by_code], np.arange(len(seen) + 1))
    label, a, b = np.arange(n), [], []
    for one in range(n):
        own = code[starts[one]:starts[one + 1]]
        counts = first[own + 1] - first[own]
        at = np.arange(counts.sum()) + np.repeat(first[own] - np.cumsum(counts) + counts, counts)
        shared = np.bincount(holders[at], minlength=n)
        close = np.flatnonzero(100 * shared >= percent * np.maximum(1, sizes + sizes[one] - shared))
        apart, where = np.unique(label[close], return_index=True)
        if len(apart) > 1:
            others = close[where[apart != label[one]]]
            a += [one] * len(others)
            b += others.tolist()
            label[np.isin(label, apart)] = apart[0]
    nodes = texts["digest"]
    return pa.table([nodes.take(pa.array(a, pa.int64())), nodes.take(pa.array(b, pa.int64()))], ["a", "b"])


def _blocks(clusters: DataFrame) -> DataFrame:
    """Deal nodes (`node`, `label`) out to groups in which every two nodes of a cluster meet."""
    sizes = clusters.groupBy("label").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("n"))
    bins = max(1, clusters.count() // BLOCK)
    own = F.pmod(F.xxhash64("node"), F.col("n")).cast("int")
    # Small clusters share groups; the groups of a large one are pairs of its blocks.
    return clusters.join(sizes, "label").withColumn("own", own).withColumn(
        "other", F.explode(F.sequence(F.lit(0), F.col("n") - 1))).select(
        F.col("node").alias("digest"), F.when(F.col("n") == 1, F.pmod(F.xxhash64("label"), F.lit(bins))).otherwise(
            F.xxhash64("label", F.least("own", "other"), F.greatest("own", "other"))).alias("block")).where(
        "block IS NOT NULL")


def components(links: DataFrame) -> DataFrame:
    """Label the linked nodes (`a`, `b`) with the smallest node they reach: `node`, `label`.

    Each round moves every node to its smallest neighbour and keeps only the links between
    nodes that are still apart, so the links shrink from round to round.
    """
    labels = None
    while True:
        links = stored(links.where("a <> b").select(
            F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct(), "links")
        if labels is not None and links.isEmpty():
            return labels
        ends = links.select(F.col("a").alias("node"), F.col("a").alias("near")).union(
            links.select(F.col("b").alias("node"), F.col("a").alias("near")))
        moved = stored(ends.groupBy("node").agg(F.min("near").alias("to")), "moved")
        if labels is None:
            labels = moved.toDF("node", "label")
        else:
            labels = stored(labels.join(moved.toDF("label", "to"), "label", "left").select(
                "node", F.coalesce("to", "label").alias("label")), "labels")
        links = links.join(moved.toDF("a", "to_a"), "a").join(moved.toDF("b", "to_b"), "b").select(
            F.col("to_a").alias("a"), F.col("to_b").alias("b"))


def find_groups(docs: DataFrame, percent: int = 80) -> DataFrame:
    """Per document: `doc_id`, `text_key`, `n_shingles`, `component_id`, `component_key` and `kept`.

    Documents whose sets share at least so many percent of their union are linked;
    `component_id` is the smallest `doc_id` reachable over links, and that document is kept.
    Where ids are null or repeated, `component_key`, the `text_key` of the group's first
    document by id and key, tells that one from the others.
    Documents without words are linked with nothing, and so is a null text. A null
    `doc_id` counts as larger than any other. Repeated rows are linked like any copies.
    """
    signed = stored(signatures(docs), "signatures")
    # Equal sets are one class, so copies are never compared with each other.
    classes = stored(signed.where("n_shingles > 0").groupBy("digest").agg(
        F.min(F.struct(F.col("doc_id").isNull().alias("last"), "doc_id", "text_key")).alias("first"),
        F.first("n_shingles").alias("size"), F.first("bands").alias("bands")), "classes")
    members = classes.select("digest", F.explode("bands").alias("band"))
    hubs = members.groupBy("band").agg(F.count("*").alias("n"), F.min("digest").alias("hub")).where("n > 1")
    clusters = components(members.join(hubs, "band").where("digest <> hub").select(
        F.col("digest").alias("a"), F.col("hub").alias("b")))

    wanted = clusters.select(F.col("node").alias("digest")).join(classes, "digest").select(
        "digest", F.col("first.doc_id").alias("first_id"), F.col("first.text_key").alias("first_key"))
    texts = docs.select("doc_id", "text", F.xxhash64("text").alias("text_key")).join(
        wanted, F.col("doc_id").eqNullSafe(F.col("first_id")) & (F.col("text_key") == F.col("first_key")))
    texts = texts.dropDuplicates(["digest"]).select("digest", "text")
    links = (texts.join(_blocks(clusters), "digest").select("block", "digest", "text").groupBy("block")
             .applyInArrow(lambda table: _linked(table, percent), "a binary, b binary"))
    groups = classes.join(components(links).toDF("digest", "label"), "digest", "left").select(
        "digest", "first", F.coalesce("label", "digest").alias("label"))
    lowest = groups.groupBy("label").agg(F.min("first").alias("lowest"))
    named = groups.join(lowest, "label").select(
        "digest", F.col("lowest.doc_id").alias("component_id"), F.col("lowest.text_key").alias("component_key"))
    alone = signed.where("n_shingles = 0").withColumns(
        {"component_id": F.col("doc_id"), "component_key": F.col("text_key")})
    grouped = signed.where("n_shingles > 0").join(named, "digest").unionByName(alone)
    return grouped.select("doc_id", "text_key", "n_shingles", "component_id", "component_key",
                          F.col("doc_id").eqNullSafe(F.col("component_id")).alias("kept"))
