"""Find passages and lines that repeat an earlier text, to the word.

A passage is found by its windows of words, so it may start and end inside sentences. Most
windows stand nowhere else. To leave these out early, each text gets anchors: the shorter
windows with the smallest hash around. Equal passages have an equal anchor, so only windows
around anchors that occur again are compared over all documents. Whole lines are units too.

Texts stay in blocks all along. A block sends its distinct hashes to the parts of a table that
spans the corpus, each part answers, and the block turns the answers into whole passages.

The occurrence with the lowest (`doc_id`, place) stays, and later ones go.
"""

from __future__ import annotations

import uuid

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revlake.llm.storage import stored, stored_by_key
from revlake.llm.tokens import slices

# Bytes of text in a block; a longer document is a block of its own.
BLOCK = 8 << 20
# Words of the corpus for each part of the table of anchors, beyond the first parts.
WORDS_A_PART, LEAST_PARTS = 10_000_000, 60
_SPACE = np.array([chr(point).isspace() for point in range(0x3002)])
_FACTOR, _MIX = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xBF58476D1CE4E5B9)
_INVERSE = np.uint64(pow(int(_FACTOR), -1, 1 << 64))
_NONE = np.uint64((1 << 64) - 1)
# Stands for a null `doc_id`, and like it comes before all others.
_NO_ID = np.iinfo(np.int64).min
_ARRAYS = {"vocabulary": np.uint64, "widths": np.int32, "codes": np.int32, "gaps": np.int32, "opens": np.bool_}


def _packed(values: np.ndarray) -> bytes:
    """Their count and the numbers, compressed: all lowest bytes first, as the high ones are mostly alike."""
    planes = values.view(np.uint8).reshape(-1, values.itemsize).T
    return len(values).to_bytes(8, "little") + pa.compress(planes.tobytes(), "zstd", asbytes=True)


def _unpacked(data: bytes, kind: type) -> np.ndarray:
    n, size = int.from_bytes(data[:8], "little"), np.dtype(kind).itemsize
    planes = np.frombuffer(pa.decompress(data[8:], n * size, "zstd", asbytes=True), np.uint8)
    return np.frombuffer(planes.reshape(size, n).T.tobytes(), kind)


def _joined(column: pa.ChunkedArray, kind: type) -> np.ndarray:
    return np.concatenate([np.zeros(0, kind), *(_unpacked(data, kind) for data in column.to_pylist())])


def blocks(docs: DataFrame) -> DataFrame:
    """Documents in blocks: their ids, where each one's words end, and per word its place in the
    block's `vocabulary` of hashes and `widths`, the gap before it, and whether it opens a line."""
    def run(batches):
        for batch in slices(batches, BLOCK):
            words, gaps, opens, ends = [], [], [], []
            for text in batch.column("text").to_pylist():
                points = np.frombuffer((text or "").encode("utf-32-le"), np.uint32)
                space = np.pad(_SPACE[np.minimum(points, len(_SPACE) - 1)], 1, constant_values=True)
                edges = np.flatnonzero(space[1:] != space[:-1])
                line = np.searchsorted(np.flatnonzero(points == ord("\n")), edges[::2])
                # The only letter that grows in lower case: widths must stay as they are.
                words += (text or "").replace("\u0130", "i").lower().split()
                gaps.append(edges[::2] - np.append(0, edges[1::2])[:-1])
                opens.append(np.diff(line, prepend=-1) > 0)
                ends.append(len(words))
            coded = pa.array(words, pa.large_string()).dictionary_encode()
            hashes = pd.util.hash_array(coded.dictionary.to_numpy(zero_copy_only=False), categorize=False)
            widths = pc.utf8_length(coded.dictionary).to_numpy()
            arrays = [hashes, widths, coded.indices.to_numpy(), *map(np.concatenate, (gaps, opens))]
            packed = [_packed(a.astype(kind)) for a, kind in zip(arrays, _ARRAYS.values())]
            row = [uuid.uuid4().hex, batch.column("doc_id").to_pylist(), ends, len(words), *packed]
            kinds = [pa.string(), pa.list_(pa.int64()), pa.list_(pa.int64()), pa.int64(), *[pa.binary()] * 5]
            yield pa.record_batch([pa.array([cell], kind) for cell, kind in zip(row, kinds)],
                                  ["block", "doc_ids", "ends", "n_words", *_ARRAYS])

    return docs.select("doc_id", "text").mapInArrow(
        run, "block string, doc_ids array<long>, ends array<long>, n_words long, vocabulary binary, "
             "widths binary, codes binary, gaps binary, opens binary")


def _mixed(sums: np.ndarray) -> np.ndarray:
    sums = (sums ^ (sums >> np.uint64(31))) * _MIX
    return sums ^ (sums >> np.uint64(29))


class _Block:
    """A block's words, with the hashes of its windows, anchors and lines."""

    def __init__(self, row: dict, least_words: int):
        n = row["n_words"]
        vocabulary, widths, codes, gaps, opens = (_unpacked(row[name], kind) for name, kind in _ARRAYS.items())
        self.words = vocabulary[codes]
        self.firsts = np.array([0, *row["ends"]])
        self.owner = np.repeat(np.arange(len(row["ends"])), np.diff(self.firsts))
        self.ids = pa.array(row["doc_ids"], pa.int64()).fill_null(_NO_ID).to_numpy()
        lengths = widths[codes].astype(np.int64)
        passed = np.append(0, np.cumsum(gaps + lengths))
        self.stops = passed[1:] - passed[self.firsts[self.owner]]
        self.starts = self.stops - lengths
        # Sums of words, each worth less by one factor than the word before: any window's hash is
        # the difference of two sums.
        self.powers, falling = (np.multiply.accumulate(np.where(np.arange(n) > 0, factor, np.uint64(1)))
                                for factor in (_FACTOR, _INVERSE))
        self.sums = np.append(np.uint64(0), np.cumsum(self.words * falling))
        self.least_words = least_words
        # Every window of least_words holds so many anchor-sized ones.
        self.anchor_size = least_words // 2 + 1
        self.spread = least_words - self.anchor_size + 1
        self.anchors, self.anchor_hashes = self._anchors()
        self.lines = np.flatnonzero(opens)
        self.line_words = np.diff(self.lines, append=n)
        self.line_hashes = self._hashes(self.lines, self.line_words)
        self.asked = np.unique(np.concatenate([self.anchor_hashes, self.line_hashes]), return_counts=True)

    def _hashes(self, places: np.ndarray, sizes: np.ndarray | int) -> np.ndarray:
        stops = places + sizes
        return _mixed((self.sums[stops] - self.sums[places]) * self.powers[stops - 1])

    def windows(self, size: int) -> np.ndarray:
        """The hash of each window of words; one across two documents has none."""
        n = max(len(self.words) - size + 1, 0)
        return np.where(self.owner[:n] == self.owner[size - 1:][:n], self._hashes(np.arange(n), size), _NONE)

    def _anchors(self) -> tuple[np.ndarray, np.ndarray]:
        hashes = self.windows(self.anchor_size)
        if len(hashes) < self.spread:
            return np.zeros(0, np.int64), np.zeros(0, np.uint64)
        around = np.lib.stride_tricks.sliding_window_view(hashes, self.spread)
        smallest = np.zeros(len(hashes), bool)
        smallest[np.argmin(around, axis=1) + np.arange(len(around))] = True
        at = np.flatnonzero(smallest & (hashes != _NONE))
        return at, hashes[at]

    def units(self, repeated: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Places, sizes and hashes of the lines that occur again, and of the windows around
        anchors that do. `repeated` tells which of the asked hashes those are."""
        known = self.asked[0][repeated]
        hashes = self.windows(self.least_words)
        marks = np.zeros(len(self.words) + 1, np.int64)
        marks[self.anchors[np.isin(self.anchor_hashes, known)] + 1] = 1
        near = np.cumsum(marks)
        at = np.flatnonzero((near[self.spread:][:len(hashes)] > near[:len(hashes)]) & (hashes != _NONE))
        lines = np.isin(self.line_hashes, known)
        # A line never equals a window: its hash is turned over.
        return (np.concatenate([at, self.lines[lines]]),
                np.concatenate([np.full(len(at), self.least_words), self.line_words[lines]]),
                np.concatenate([hashes[at], ~self.line_hashes[lines]]))

    def place_in_text(self, places: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The document's id and the word's number in it."""
        owner = self.owner[places]
        return self.ids[owner], (places - self.firsts[owner]).astype(np.int32)


def _by_part(parts: int, block: str, hashes: np.ndarray, **values: np.ndarray) -> pa.Table:
    """A block's distinct sorted hashes and values of theirs, a row for each part of the table."""
    part, starts = np.unique(hashes // np.uint64((1 << 64) // parts + 1), return_index=True)
    split = {name: np.split(column, starts[1:])[:len(part)] for name, column in values.items()}
    steps = [np.diff(own, prepend=np.uint64(0)) for own in np.split(hashes, starts[1:])[:len(part)]]
    columns = {name: pa.array(map(_packed, own), pa.binary()) for name, own in {"hashes": steps, **split}.items()}
    return pa.table({"part": pa.array(part.astype(np.int32)), "block": pa.array([block] * len(part), pa.string()), **columns})


def _sent(asked: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """The hashes that the blocks sent to a part, and where each block's end."""
    own = [np.cumsum(_unpacked(data, np.uint64)) for data in asked["hashes"].to_pylist()]
    return np.concatenate(own), np.cumsum([len(hashes) for hashes in own])[:-1]


def _ask(parts: int, least_words: int):
    """Each block's distinct anchors and lines, and whether it holds them more than once."""
    def run(batches):
        for batch in batches:
            for row in batch.to_pylist():
                hashes, counts = _Block(row, least_words).asked
                yield from _by_part(parts, row["block"], hashes, again=counts > 1).to_batches()

    return run


def _repeated(asked: pa.Table) -> pa.Table:
    """Which of each block's hashes occur again, there or in another block."""
    hashes, stops = _sent(asked)
    _, place, counts = np.unique(hashes, return_inverse=True, return_counts=True)
    found = np.bincount(place, _joined(asked["again"], np.bool_)) + counts > 1
    return pa.table([asked["part"], asked["block"], pa.array(map(_packed, np.split(found[place], stops)), pa.binary())],
                    ["part", "block", "repeated"])


def _lowest(hashes: np.ndarray, ids: np.ndarray, numbers: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The distinct hashes, which of their occurrences has the lowest place, and their counts."""
    order = np.lexsort((numbers, ids))
    distinct, first, counts = np.unique(hashes[order], return_index=True, return_counts=True)
    return distinct, order[first], counts


def _claim(parts: int, least_words: int):
    """Each block's distinct windows and lines that may occur again, with their lowest places there."""
    def run(blocks: pa.Table, answers: pa.Table) -> pa.Table:
        row = blocks.to_pylist()[0]
        block = _Block(row, least_words)
        places, _, hashes = block.units(_joined(answers.sort_by("part")["repeated"], np.bool_))
        ids, numbers = block.place_in_text(places)
        distinct, first, counts = _lowest(hashes, ids, numbers)
        return _by_part(parts, row["block"], distinct, again=counts > 1, ids=ids[first], numbers=numbers[first])

    return run


def _first_places(claims: pa.Table) -> pa.Table:
    """The lowest place of each block's hashes over all blocks; number -1 where a hash occurs once."""
    hashes, stops = _sent(claims)
    ids, numbers = _joined(claims["ids"], np.int64), _joined(claims["numbers"], np.int32)
    distinct, first, counts = _lowest(hashes, ids, numbers)
    place = np.searchsorted(distinct, hashes)
    found = (np.bincount(place, _joined(claims["again"], np.bool_)) + counts > 1)[place]
    lowest = [np.where(found, ids[first][place], 0), np.where(found, numbers[first][place], -1).astype(np.int32)]
    return pa.table([claims["part"], claims["block"],
                     *(pa.array(map(_packed, np.split(values, stops)), pa.binary()) for values in lowest)],
                    ["part", "block", "ids", "numbers"])


def _passages(least_words: int):
    """A block's windows and lines that stand earlier elsewhere, joined to passages."""
    def run(blocks: pa.Table, answers: pa.Table) -> pa.Table:
        block = _Block(blocks.to_pylist()[0], least_words)
        answers = answers.sort_by("part")
        places, sizes, hashes = block.units(_joined(answers["repeated"].drop_null(), np.bool_))
        claimed = np.unique(hashes, return_inverse=True)[1]
        first_ids = _joined(answers["ids"].drop_null(), np.int64)[claimed]
        first_numbers = _joined(answers["numbers"].drop_null(), np.int32)[claimed]
        ids, numbers = block.place_in_text(places)
        # What overlaps the occurrence that stays, in a text that repeats itself, stays too.
        later = np.flatnonzero((first_numbers >= 0) & ((ids != first_ids) | (numbers >= first_numbers + sizes)))
        later = later[np.lexsort((sizes[later], places[later]))]
        places, owner = places[later], block.owner[places[later]]
        reached = np.maximum.accumulate(places + sizes[later])
        opens = np.ones(len(later), bool)
        opens[1:] = (places[1:] > reached[:-1]) | (owner[1:] != owner[:-1])
        closes = np.append(opens[1:], True)[:len(later)]
        first, stop = places[opens], reached[closes]
        first_ids = first_ids[later][opens]
        return pa.table([
            pa.array(ids[later][opens], mask=ids[later][opens] == _NO_ID), pa.array(block.starts[first], pa.int32()),
            pa.array(block.stops[stop - 1], pa.int32()), pa.array(stop - first, pa.int64()),
            pa.array(first_ids, mask=first_ids == _NO_ID)], ["doc_id", "start", "end", "n_words", "first_doc_id"])

    return run


def repeated_passages(docs: DataFrame, least_words: int = 25) -> DataFrame:
    """The passages to remove: `doc_id`, `start`, `end` (characters, end exclusive), `n_words`
    and `first_doc_id`, where the passage's first words stay.

    A passage has at least so many words, or is made of whole lines, which may be shorter.
    Null and empty texts have none. Rows that share a `doc_id` count as one place, so exact
    copies of a row keep their text, and a passage that they share is returned once.
    """
    encoded = stored_by_key(blocks(docs), "block", "blocks")
    parts = LEAST_PARTS + (encoded.agg(F.sum("n_words")).first()[0] or 0) // WORDS_A_PART
    asked = encoded.mapInArrow(_ask(parts, least_words), "part int, block string, hashes binary, again binary")
    repeated = stored(asked.groupBy("part").applyInArrow(
        _repeated, "part int, block string, repeated binary"), "repeated")
    claims = encoded.groupBy("block").cogroup(repeated.groupBy("block")).applyInArrow(
        _claim(parts, least_words),
        "part int, block string, hashes binary, again binary, ids binary, numbers binary")
    first_places = claims.groupBy("part").applyInArrow(
        _first_places, "part int, block string, ids binary, numbers binary")
    answers = repeated.unionByName(first_places, allowMissingColumns=True)
    return encoded.groupBy("block").cogroup(answers.groupBy("block")).applyInArrow(
        _passages(least_words), "doc_id long, start int, end int, n_words long, first_doc_id long").distinct()
