"""Pack documents into token sequences beside lexically similar documents.

Whole windows of a long document become sequences of their own. What is left of
each document goes into a shard with an inverted index; each seed's window is
filled with the unused neighbours that BM25 ranks highest. A neighbour that does
not fit is cut, and its rest seeds the next window, so only the end of a shard
is short. That end is cut at powers of two, which need no padding.

Rests are sorted over the whole corpus by their most telling terms, the commonest
of these first, and shards are stretches of that order. So similar documents meet
wherever they came from. A term of many documents is divided by the next terms, and
a group of copies by the row numbers. The terms' weights count all documents.
"""

from __future__ import annotations

import zlib

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revlake.llm.storage import stored
from revlake.llm.tokens import END_OF_DOCUMENT, share_tokenizer, shared_encoder, slices

_PIECES = ("doc_id long, start long, length long, {} {}, doc_tokens long, "
           "sequence_id long, offset long")
# What a piece can carry of its ids, given as little-endian bytes, 32 bits each.
_CONTENTS = {"ids": ("binary", bytes), "ids_crc32": ("long", zlib.crc32)}
# BM25's bound on what repeats of a term add.
K1 = 1.2
# Terms by which a rest finds its shard.
ROUTE_TERMS = 8
# Neighbours that are ranked first; all others only if these don't fill a window.
BEST = 32
# Beyond so many tasks, each one fills several shards.
MOST_TASKS = 10_000
# Sequences of rests are numbered from here, those of whole windows from 0.
_FIRST_OF_RESTS = 1 << 60


def pack(docs: DataFrame, tokenizer_path: str, window: int = 1024,
         shard_tokens: int = 1 << 20, content: str = "ids") -> DataFrame:
    """One row per piece of a document (`doc_id`, `text`): where it starts in the
    document, its `ids` (little-endian, 32 bits each) or their checksum `ids_crc32`,
    and its sequence and place there.

    Each document ends with the end id; a null or empty text is that id alone.
    Rows are independent, so null or repeated ids and other columns do no harm.
    Shards hold about `shard_tokens` tokens, and at most about twice as many.
    """
    pieces = _PIECES.format(content, _CONTENTS[content][0])
    cut = stored(_cut(docs, tokenizer_path, window, content, pieces), "cut")
    frequency = _document_frequencies(cut)
    rarity = _rarity(frequency)
    waiting = cut.where("rest IS NOT NULL").agg(F.sum(F.col("doc_tokens") - F.col("start"))).first()[0] or 0
    tasks = min(waiting // shard_tokens + 1, MOST_TASKS)

    def fill(batches):
        packer = _Packer(window, _FIRST_OF_RESTS + (TaskContext.get().partitionId() << 36), content, rarity)
        for batch in batches:
            for row in batch.to_pylist():
                packer.add_rest(row["doc_id"], row["start"], _numbers(
                    row["rest"], row["doc_tokens"] - row["start"]), row["doc_tokens"])
                if packer.waiting >= 2 * shard_tokens:
                    packer.close_shard()
            yield packer.take()
        packer.close_shard()
        yield packer.take()

    windows = cut.where("sequence_id IS NOT NULL").select(*_names(pieces))
    shards = _routed(cut, frequency).repartitionByRange(tasks, "route", "row").sortWithinPartitions("route", "row")
    return windows.unionAll(shards.mapInArrow(fill, pieces))


def _names(schema: str) -> list[str]:
    return [column.split()[0] for column in schema.split(", ")]


def _cut(docs: DataFrame, tokenizer_path: str, window: int, content: str, pieces: str) -> DataFrame:
    """The whole windows of each document as finished pieces, and what is left of it as a row with
    a number and the `rest` of its ids, in as few bytes as the vocabulary allows. Each task's last
    row holds the number of its documents with each term, as `terms`."""
    tokenizer = share_tokenizer(docs.sparkSession, tokenizer_path)
    schema = f"{pieces}, row long, rest binary, terms binary"

    def run(batches):
        encoder, row = shared_encoder(tokenizer), TaskContext.get().partitionId() << 36
        packer, seen = _Packer(window, row, content), np.zeros(1 << 16, np.int64)
        for batch in slices(batches):
            ids, ends = encoder.encode(batch.column("text"))
            counts = _holders(ids, ends, len(seen))
            counts[:len(seen)] += seen
            seen, rests = counts, []
            for doc_id, own in zip(batch.column("doc_id").to_pylist(), np.split(ids, ends[:-1])):
                packer.add_windows(doc_id, own)
                if start := len(own) % window:
                    rests.append((doc_id, len(own) - start, len(own), row, own[-start:].tobytes()))
                row += 1
            yield _filled(packer.take(), schema)
            columns = [pa.array(c, k) for c, k in zip(zip(*rests), [pa.int64()] * 4 + [pa.binary()])]
            if rests:
                yield _filled(pa.record_batch(columns, ["doc_id", "start", "doc_tokens", "row", "rest"]), schema)
        if row & ((1 << 36) - 1):
            yield _filled(pa.record_batch([pa.array([seen.tobytes()], pa.binary())], ["terms"]), schema)

    return docs.select("doc_id", "text").mapInArrow(run, schema)


def _holders(ids: np.ndarray, ends: np.ndarray, size: int) -> np.ndarray:
    """How many of the documents, given by where their ids end, hold each term. There are at least `size` counts."""
    # A stable order keeps a document's equal ids together.
    order = np.argsort(ids, kind="stable")
    terms, owner = ids[order], np.repeat(np.arange(len(ends), dtype=np.int32), np.diff(ends, prepend=0))[order]
    fresh = np.ones(len(ids), bool)
    fresh[1:] = (terms[1:] != terms[:-1]) | (owner[1:] != owner[:-1])
    return np.bincount(terms[fresh], minlength=size)


def _filled(batch: pa.RecordBatch, schema: str) -> pa.RecordBatch:
    """The batch with all columns of the schema, null where it has none."""
    kinds = {"long": pa.int64(), "binary": pa.binary()}
    fields = [column.split() for column in schema.split(", ")]
    return pa.record_batch([batch.column(name) if name in batch.schema.names else pa.nulls(len(batch), kinds[kind])
                            for name, kind in fields], [name for name, _ in fields])


def _numbers(data: bytes, count: int) -> np.ndarray:
    return np.frombuffer(data, f"<u{len(data) // count}")


def _document_frequencies(cut: DataFrame) -> np.ndarray:
    """How many documents hold each term."""
    def run(batches):
        for batch in batches:
            for data in batch.column("terms").to_pylist():
                seen = np.frombuffer(data, np.int64)
                terms = np.flatnonzero(seen)
                yield pa.record_batch([pa.array(terms, pa.int64()), pa.array(seen[terms])], ["term", "n"])

    # One row per term of the vocabulary.
    counted = cut.select("terms").where("terms IS NOT NULL").mapInArrow(run, "term long, n long").groupBy("term").agg(
        F.sum("n").alias("n")).collect()
    frequency = np.zeros(max([END_OF_DOCUMENT, *[row["term"] for row in counted]]) + 1, np.int64)
    for row in counted:
        frequency[row["term"]] = row["n"]
    return frequency


def _rarity(frequency: np.ndarray) -> np.ndarray:
    """BM25's weight of each term. Terms of more than half of the documents tell nothing
    apart: their weight is 0."""
    # Every document has the end id.
    total = frequency[END_OF_DOCUMENT]
    return np.maximum(np.log((total - frequency + 0.5) / (frequency + 0.5)), 0)


def _routed(cut: DataFrame, frequency: np.ndarray) -> DataFrame:
    """What is left of each document after its whole windows, with a `route` to sort it by."""
    # A term of a single document leads to no other.
    telling = np.where(frequency > 1, _rarity(frequency), 0)
    places = np.empty(len(frequency), ">u4")
    places[np.argsort(-frequency, kind="stable")] = np.arange(len(frequency))

    def route(ids: np.ndarray) -> bytes:
        terms, counts = np.unique(ids, return_counts=True)
        weights = telling[terms] * counts / (counts + K1)
        best = np.argsort(-weights, kind="stable")[:ROUTE_TERMS]
        return np.sort(places[terms[best[weights[best] > 0]]]).tobytes()

    def run(batches):
        for batch in batches:
            sizes = (batch.column("doc_tokens").to_numpy() - batch.column("start").to_numpy()).tolist()
            routes = [route(_numbers(data, size)) for data, size in zip(batch.column("rest").to_pylist(), sizes)]
            yield pa.record_batch([*batch.columns, pa.array(routes, pa.binary())], [*batch.schema.names, "route"])

    return cut.where("rest IS NOT NULL").select("doc_id", "row", "start", "doc_tokens", "rest").mapInArrow(
        run, "doc_id long, row long, start long, doc_tokens long, rest binary, route binary")


class _Packer:
    def __init__(self, window: int, first_sequence: int, content: str, rarity: np.ndarray | None = None):
        self.window, self.sequence, self.rarity = window, first_sequence, rarity
        self.content, self.read = content, _CONTENTS[content][1]
        self.waiting, self.rests, self.rows = 0, [], []

    def add_windows(self, doc_id: int | None, ids: np.ndarray) -> None:
        for start in range(0, len(ids) - self.window + 1, self.window):
            self.put([(doc_id, start, ids[start:start + self.window], len(ids))])

    def add_rest(self, doc_id: int | None, start: int, ids: np.ndarray, total: int) -> None:
        self.rests.append((doc_id, start, ids, total))
        self.waiting += len(ids)

    def put(self, pieces: list[tuple]) -> None:
        """One sequence of pieces (doc_id, start, ids, tokens of the document)."""
        offset = 0
        for doc_id, start, ids, total in pieces:
            self.rows.append((doc_id, start, len(ids), self.read(ids.astype("<u4")), total,
                              self.sequence, offset))
            offset += len(ids)
        self.sequence += 1

    def take(self) -> pa.RecordBatch:
        rows, self.rows = self.rows, []
        columns = list(zip(*rows)) or [()] * 7
        kinds = [pa.int64()] * 3 + [pa.binary() if self.content == "ids" else pa.int64()] + [pa.int64()] * 3
        names = _names(_PIECES.format(self.content, ""))
        return pa.record_batch([pa.array(c, k) for c, k in zip(columns, kinds)], names)

    def close_shard(self) -> None:
        rests, self.rests, self.waiting = self.rests, [], 0
        if not rests:
            return
        index = Bm25([ids for _, _, ids, _ in rests], self.rarity)
        unused = np.ones(len(rests), bool)
        pieces, room, carried, seed = [], self.window, None, 0
        while carried is not None or unused.any():
            if carried is None:
                seed += int(np.argmax(unused[seed:]))
                carried, unused[seed] = (seed, 0), False
            # The seed opens the window, then its best unused neighbours follow.
            queue = [carried[0]]
            first, at = carried
            carried = None
            queue += index.neighbours(first, unused, self.window - len(rests[first][2]) + at)
            for item in queue:
                doc_id, start, ids, total = rests[item]
                unused[item] = False
                part = ids[at:at + room]
                pieces.append((doc_id, start + at, part, total))
                room -= len(part)
                rest, at = at + len(part), 0
                if not room:
                    self.put(pieces)
                    pieces, room = [], self.window
                    carried = (item, rest) if rest < len(ids) else None
                    break
            # A window still open here has used up the shard.
        if pieces:
            self._put_end(pieces, self.window - room)

    def _put_end(self, pieces: list[tuple], left: int) -> None:
        while left:
            room, own = 1 << (left.bit_length() - 1), []
            left -= room
            while room:
                doc_id, start, ids, total = pieces.pop(0)
                own.append((doc_id, start, ids[:room], total))
                if len(ids) > room:
                    pieces.insert(0, (doc_id, start + room, ids[room:], total))
                room -= len(own[-1][2])
            self.put(own)


class Bm25:
    """An inverted index over the token ids of a shard's texts, with the terms' `rarity`."""

    def __init__(self, texts: list[np.ndarray], rarity: np.ndarray, k1: float = K1, b: float = 0.75):
        self.sizes = np.array([len(ids) for ids in texts])
        pairs, counts = np.unique(
            (np.repeat(np.arange(len(texts)), self.sizes) << 32)
            | np.concatenate(texts).astype(np.int64), return_counts=True)
        items, terms = pairs >> 32, pairs & 0xFFFFFFFF
        rarity = rarity[terms]
        useful = rarity > 0
        items, terms, counts, rarity = (x[useful] for x in (items, terms, counts, rarity))
        norm = k1 * (1 - b + b * self.sizes[items] / self.sizes.mean())
        order = np.argsort(terms, kind="stable")
        self._items = items[order]
        self._weights = (rarity * counts * (k1 + 1) / (counts + norm))[order]
        self._first = np.searchsorted(terms[order], np.arange(terms.max(initial=0) + 2))
        self._terms, self._of = terms, np.searchsorted(items, np.arange(len(texts) + 1))

    def neighbours(self, item: int, unused: np.ndarray, room: int) -> list[int]:
        """Unused texts by falling score, as many as fill the room, or all."""
        terms = self._terms[self._of[item]:self._of[item + 1]]
        first, size = self._first[terms], self._first[terms + 1] - self._first[terms]
        at = np.arange(size.sum()) + np.repeat(first - np.cumsum(size) + size, size)
        scores = np.bincount(self._items[at], self._weights[at], len(unused))
        free = np.flatnonzero(unused)
        scores = -scores[free]
        if len(free) > BEST:
            # Mostly the best few fill the room, and the others need no order.
            best = np.flatnonzero(scores <= np.partition(scores, BEST - 1)[BEST - 1])
            if self.sizes[free[best]].sum() >= room:
                free, scores = free[best], scores[best]
        ranked = free[np.argsort(scores, kind="stable")]
        enough = int(np.searchsorted(np.cumsum(self.sizes[ranked]), room)) + 1
        return ranked[:enough].tolist()
