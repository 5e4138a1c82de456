"""Score documents with a trigram model of the whole corpus and stupid backoff.

Words, word pairs and triples are exploded block by block: a block asks for each of its n-grams once,
with its own count. The counts are added up in tables partitioned by hash and joined back to
the blocks, where each document's scores are summed. So an n-gram that fills a third of the
corpus is one entry of each block and loads no task more than others.

One occurrence, the document's own, is taken off each count, so a text can't vouch for itself.
"""

from __future__ import annotations

import uuid

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revlake.llm.storage import stored
from revlake.llm.tokens import slices

BACKOFF = 0.4
_FACTOR = np.uint64(0x9E3779B97F4A7C15)
# Bytes of text in a block; a longer document is a block of its own.
BLOCK = 24 << 20
# Words of the corpus for each part of the count table, beyond the first parts.
WORDS_A_PART, LEAST_PARTS = 1_000_000, 200
# Bits that tell the n-grams of a part apart. A part holds a few million of them at any size of
# the corpus, so about one in a million shares its bits with another and gets their common count.
GRAM_BITS = 41
# A block's n-grams are sorted in so many ranges of hashes, one by one, to need little memory.
RANGES = 8


def blocks(docs: DataFrame) -> DataFrame:
    """Documents in blocks: their ids, where each one's words end, and the words as places in
    the block's `vocabulary` of hashes (`codes`, compressed 32-bit numbers)."""
    def run(batches):
        for batch in slices(batches, BLOCK):
            texts = pc.utf8_lower(pc.fill_null(batch.column("text").cast(pa.large_string()), ""))
            words = pc.split_pattern_regex(texts, r"[\t-\r ]+")
            coded = words.flatten().dictionary_encode()
            distinct = coded.dictionary.to_numpy(zero_copy_only=False)
            codes = coded.indices.to_numpy().astype(np.int32)
            filled = (distinct != "")[codes]
            ends = words.offsets.to_numpy()[1:]
            ends = ends - np.searchsorted(np.flatnonzero(~filled), ends)
            hashes = pd.util.hash_array(distinct, categorize=False).astype(np.int64)
            codes = codes[filled]
            yield pa.record_batch([
                pa.array([uuid.uuid4().hex]), pa.array([batch.column("doc_id").to_pylist()], pa.list_(pa.int64())),
                pa.array([ends], pa.list_(pa.int64())), pa.array([hashes], pa.list_(pa.int64())),
                pa.array([pa.compress(codes, "zstd", asbytes=True)]), pa.array([len(codes)], pa.int64()),
            ], ["block", "doc_ids", "ends", "vocabulary", "codes", "n_words"])

    return docs.select("doc_id", "text").mapInArrow(
        run, "block string, doc_ids array<long>, ends array<long>, vocabulary array<long>, "
             "codes binary, n_words long")


def _unpack(packed: bytes, size: int, kind: type) -> np.ndarray:
    return np.frombuffer(pa.decompress(packed, size * np.dtype(kind).itemsize, "zstd"), kind)


def _grams(block: dict) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The hashes of a block's words, word pairs and triples, in this order, whether each lies
    in one document, and the document of each word. An n-gram at i begins with the word i."""
    codes, size = _unpack(block["codes"], block["n_words"], np.int32), block["n_words"]
    grams = np.empty(size + max(size - 1, 0) + max(size - 2, 0), np.uint64)
    words, pairs, triples = np.split(grams, [size, size + max(size - 1, 0)])
    words[:] = np.array(block["vocabulary"], np.int64).view(np.uint64)[codes]
    np.multiply(words[:-1], _FACTOR, out=pairs)
    pairs += words[1:]
    np.right_shift(pairs[:-1], np.uint64(29), out=triples)
    triples ^= pairs[:-1]
    triples *= _FACTOR
    triples += words[2:]
    owner = np.repeat(np.arange(len(block["ends"]), dtype=np.int32), np.diff(block["ends"], prepend=0))
    inside = [np.ones(size, bool), owner[:-1] == owner[1:], owner[:-2] == owner[2:]]
    return grams, np.concatenate(inside), owner


def _width(parts: int) -> int:
    """How many hashes belong to each part of the count table."""
    return (1 << 64) // parts + 1


def _by_range(grams: np.ndarray, inside: np.ndarray, parts: int):
    """The n-grams' places by ranges of their hashes, with the parts of each range."""
    several = parts // RANGES + 1
    for first in range(0, parts, several):
        low, high = first * _width(parts), min((first + several) * _width(parts), 1 << 64) - 1
        yield range(first, first + several), np.flatnonzero(
            inside & (grams >= np.uint64(low)) & (grams <= np.uint64(high)))


def _steps(places: np.ndarray) -> bytes:
    """Rising numbers as the steps between them, which need fewer bytes."""
    steps = np.diff(places, prepend=np.uint64(0))
    return steps.astype("<u4" if steps.max() < 1 << 32 else "<u8").tobytes()


def _places(steps: bytes, count: int) -> np.ndarray:
    return np.cumsum(np.frombuffer(steps, f"<u{len(steps) // count}"), dtype=np.uint64)


def _ask(parts: int):
    """Each block's distinct n-grams with their counts there, by part of the count table."""
    width = _width(parts)
    shift, width = np.uint64(max(width.bit_length() - GRAM_BITS, 0)), np.uint64(width)

    def ask(name: str, grams: np.ndarray) -> pa.RecordBatch:
        distinct, counts = np.unique(grams, return_counts=True)
        part, starts = np.unique(distinct // width, return_index=True)
        offsets = pa.array(np.append(starts, len(distinct)).astype(np.int32))
        places = (distinct % width) >> shift
        return pa.record_batch([
            part.astype(np.int32), pa.array([name] * len(part), pa.string()),
            pa.array([_steps(own) for own in np.split(places, starts[1:])], pa.binary()),
            pa.ListArray.from_arrays(offsets, counts.astype(np.int32))], ["part", "block", "grams", "counts"])

    def run(batches):
        for batch in batches:
            for k in range(len(batch)):
                block = batch.slice(k, 1).to_pylist()[0]
                grams, inside, _ = _grams(block)
                for _, places in _by_range(grams, inside, parts):
                    if len(places):
                        yield ask(block["block"], grams[places])

    return run


def _count(asked: pa.Table) -> pa.Table:
    """What a part of the count table answers to each block, in the order of its n-grams."""
    sizes = pc.list_value_length(asked["counts"]).to_numpy()
    grams = np.concatenate([_places(own, n) for own, n in zip(asked["grams"].to_pylist(), sizes)])
    _, place = np.unique(grams, return_inverse=True)
    totals = np.bincount(place, pc.list_flatten(asked["counts"]).to_numpy()).astype(np.int64)[place]
    answers = [pa.compress(own, "zstd", asbytes=True) for own in np.split(totals, np.cumsum(sizes)[:-1])]
    return pa.table([asked["block"], asked["part"], pa.array(answers, pa.binary()), pa.array(sizes, pa.int32())],
                    ["block", "part", "totals", "size"])


def _score(total: int, parts: int):
    """Look up a block's n-grams in the answers, and sum up each document's scores."""
    def run(blocks: pa.Table, answers: pa.Table) -> pa.Table:
        block = blocks.to_pylist()[0]
        grams, inside, owner = _grams(block)
        answers = answers.sort_by("part").to_pylist()
        seen = np.zeros(len(grams), np.int64)
        for own, places in _by_range(grams, inside, parts):
            totals = [_unpack(a["totals"], a["size"], np.int64) for a in answers if a["part"] in own]
            if totals:
                seen[places] = np.concatenate(totals)[np.unique(grams[places], return_inverse=True)[1]]
        del grams
        size = block["n_words"]
        words, pairs, triples = seen[:size], seen[size:2 * size - 1], seen[2 * size - 1:]
        # Each word after a document's first is foretold by the two words before it, where there
        # are two, or else by one, or else by none. A step back costs a factor.
        one = BACKOFF * np.maximum(words[1:] - 1, 0.5) / max(total, 1)
        values = np.where(pairs > 1, (pairs - 1) / np.maximum(words[:-1] - 1, 1), one)
        third = owner[:-2] == owner[2:]
        values[1:] = np.where(triples > 1, (triples - 1) / np.maximum(pairs[:-1] - 1, 1),
                              values[1:] * np.where(third, BACKOFF, 1))
        inside, n = owner[:-1] == owner[1:], len(block["ends"])
        n_pairs = np.bincount(owner[:-1][inside], minlength=n)
        sums = np.bincount(owner[:-1][inside], np.log10(values[inside]), n)
        means = pa.array(sums / np.maximum(n_pairs, 1), pa.float64(), mask=n_pairs == 0)
        return pa.table([pa.array(block["doc_ids"], pa.int64()), pa.array(n_pairs, pa.int64()), means],
                        ["doc_id", "n_pairs", "score"])

    return run


def score(docs: DataFrame) -> DataFrame:
    """`doc_id`, `n_pairs` and `score`, the mean log10 of the scores of all words but the
    first, for each row. A score is the share of a word among those that follow the same two
    words, or one, in the rest of the corpus.

    Rows with the same `doc_id` are scored by themselves. A text with fewer than two words, or
    a null, has no pairs and a null score.
    """
    encoded = stored(blocks(docs), "blocks")
    total = encoded.agg(F.sum("n_words")).first()[0] or 0
    parts = LEAST_PARTS + total // WORDS_A_PART
    asked = encoded.mapInArrow(_ask(parts), "part int, block string, grams binary, counts array<int>")
    answers = asked.groupBy("part").applyInArrow(_count, "block string, part int, totals binary, size int")
    return encoded.groupBy("block").cogroup(answers.groupBy("block")).applyInArrow(
        _score(total, parts), "doc_id long, n_pairs long, score double")
