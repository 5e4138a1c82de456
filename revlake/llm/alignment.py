"""Align the tokens of two tokenizers, and count which tokens stand for each other.

A byte-level tokenizer (A) and a piece tokenizer (B) cut the same text at different bytes.
Where both end a token, a group ends. Two tokens are linked where they share bytes, and the
number of links a pair of ids has in the whole corpus tells how usual the pair is.

The pairs that occur are few beside the texts: the vocabularies bound them. Each task counts
the links of its texts by pair. The distinct pairs get a minimal perfect hash, so the counts
become dense vectors over its slots, which are added up in a tree. A second pass aligns the
documents again and looks their links up; a slot also holds its pair, to verify the hit.

Neither tokenizer joins anything across a single space between visible characters, so texts
are aligned a word at a time, and a word that recurs in a batch of texts is aligned once.
"""

from __future__ import annotations

import hashlib
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revlake.llm import perfect_hash
from revlake.llm.storage import stored
from revlake.llm.tokens import WHITE, Encoder, slices

PAIRS_PER_BUCKET = 20_000
# Counts of one block, and vectors that one step of the tree adds up.
_BLOCK = 1 << 16
_FAN_IN = 32
_MOST_VECTORS = 1024
_SPACE = "▁"
_REPORT = ("doc_id long, n_a long, n_b long, n_groups long, n_links long, n_best long, count_sum long, "
           "groups_sha256 string")


@dataclass
class Aligned:
    """The distinct words of some texts, and which words each text has, in order."""

    words: np.ndarray  # one word's number for each word of the texts
    ends: np.ndarray  # where each text's words end
    usable: np.ndarray  # texts of which both tokenizers give the bytes back
    sizes: np.ndarray  # by distinct word: A tokens, B tokens, groups, links
    pairs: np.ndarray  # the links' pairs of ids, by distinct word
    groups: pa.Array | None  # the groups as text, by distinct word


class Aligner:
    def __init__(self, definition: str, pieces: bytes):
        import sentencepiece

        self._a = Encoder(definition, plain_specials=True)
        self._b = sentencepiece.SentencePieceProcessor(model_proto=pieces)
        self._bytes_a = _byte_level(definition)
        self._bytes_b = _pieces(self._b)
        self._long_a, self._long_b = (pc.binary_length(cells).to_numpy().astype(np.int64)
                                      for cells in (self._bytes_a, self._bytes_b))
        self.names = pa.array([str(k) for k in range(max(len(self._bytes_a), len(self._bytes_b)))])

    @property
    def n_b(self) -> int:
        return len(self._bytes_b)

    def align(self, texts: pa.Array, written: bool) -> Aligned:
        """Align texts, null ones as empty; `written` asks for the groups as text, too."""
        texts = pc.fill_null(texts.cast(pa.string()), "")
        words = _words(texts)
        coded = words.flatten().dictionary_encode()
        distinct = coded.dictionary
        codes, ends = coded.indices.to_numpy(), words.offsets.to_numpy()[1:] - words.offsets[0].as_py()
        a, b, ends_a, ends_b = self._encode(distinct)
        same = pc.and_(*(pc.equal(distinct.cast(pa.binary()), _joined(cells, ids, stops)) for cells, ids, stops in
                         ((self._bytes_a, a, ends_a), (self._bytes_b, b, ends_b)))).to_numpy(zero_copy_only=False)
        wrong = np.append(0, np.cumsum(~same[codes]))
        usable = (np.diff(wrong[np.append(0, ends)]) == 0) & (pc.binary_length(texts).to_numpy() > 0)
        # Words with other bytes are left out, so that what remains lines up.
        a, ends_a = _only(a, ends_a, same)
        b, ends_b = _only(b, ends_b, same)
        stops_a, stops_b = np.cumsum(self._long_a[a]), np.cumsum(self._long_b[b])
        first = np.searchsorted(stops_b, stops_a - self._long_a[a], "right")
        linked = np.searchsorted(stops_b - self._long_b[b], stops_a, "left") - first
        running = np.append(0, np.cumsum(linked))
        at = np.arange(running[-1]) + np.repeat(first - running[:-1], linked)
        pairs = np.repeat(a.astype(np.int64), linked) * self.n_b + b[at]
        last_a, last_b = np.isin(stops_a, stops_b), np.isin(stops_b, stops_a)
        groups = np.append(0, np.cumsum(last_a))[ends_a]
        sizes = np.stack([np.diff(x, prepend=0) for x in (ends_a, ends_b, groups, running[ends_a])], axis=1)
        text = self._write(a, b, last_a, last_b, groups) if written else None
        return Aligned(codes, ends, usable, sizes, pairs, text)

    def _encode(self, words: pa.Array):
        """Both tokenizers' ids of all words in a row, and where each word's ids end."""
        ids, ends = self._a.encode(words)
        a = np.delete(ids, ends - 1).astype(np.int64)
        # This tokenizer puts the space before a word itself.
        found = self._b.encode([word[1:] for word in words.to_numpy(zero_copy_only=False)], num_threads=1)
        b = np.array([piece for pieces in found for piece in pieces], np.int64)
        return a, b, ends - np.arange(1, len(ends) + 1), np.cumsum([len(pieces) for pieces in found], dtype=np.int64)

    def _write(self, a, b, last_a, last_b, groups) -> pa.Array:
        sides = [pc.binary_join(_lists(self.names.take(pa.array(ids)), np.flatnonzero(last) + 1), ",")
                 for ids, last in ((a, last_a), (b, last_b))]
        return pc.binary_join(_lists(pc.binary_join_element_wise(*sides, "|"), groups), ";")


def _lists(values: pa.Array, ends: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(np.append(0, ends), pa.int32()), values)


def _joined(cells: pa.Array, ids: np.ndarray, ends: np.ndarray) -> pa.Array:
    return pc.binary_join(_lists(cells.take(pa.array(ids)), ends), b"")


def _only(ids: np.ndarray, ends: np.ndarray, kept: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    sizes = np.diff(ends, prepend=0)
    return ids[np.repeat(kept, sizes)], np.cumsum(np.where(kept, sizes, 0))


def _words(texts: pa.Array) -> pa.Array:
    """A space and each text, cut before every single space between visible characters."""
    odd = pc.match_substring_regex(texts, f"[{WHITE}][{WHITE}]|^[{WHITE}]|[{WHITE}]$")
    # Any sign that no text holds can mark the cuts.
    free = (chr(c) for c in range(0x20) if not pc.any(pc.match_substring(texts, chr(c))).as_py())
    mark = next(free, None)
    if mark is None:
        return _lists(pc.binary_join_element_wise(" ", texts, ""), np.arange(1, len(texts) + 1))
    cut = pc.replace_substring(texts, " ", mark + " ")
    if pc.any(odd).as_py():
        cut = pc.replace_with_mask(cut, odd, pc.replace_substring_regex(
            texts.filter(odd), f"([^{WHITE}]) ([^{WHITE}])", rf"\1{mark} \2"))
    return pc.split_pattern(pc.binary_join_element_wise(" ", cut, ""), mark)


def _byte_level(definition: str) -> pa.Array:
    """The bytes of each id of a byte-level vocabulary, whose entries spell a byte as a character."""
    from tokenizers import Tokenizer

    # Printable bytes spell themselves, the others follow from 256 on.
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [byte for byte in range(256) if byte not in printable]
    byte_of = {chr(byte): byte for byte in printable} | {chr(256 + k): byte for k, byte in enumerate(others)}
    vocabulary = Tokenizer.from_str(definition).get_vocab()
    cells = [b""] * (max(vocabulary.values()) + 1)
    for entry, number in vocabulary.items():
        cells[number] = bytes(byte_of[sign] for sign in entry)
    return pa.array(cells, pa.binary())


def _pieces(model) -> pa.Array:
    return pa.array([bytes([int(model.id_to_piece(k)[1:-1], 16)]) if model.is_byte(k)
                     else model.id_to_piece(k).replace(_SPACE, " ").encode() for k in range(model.vocab_size())],
                    pa.binary())


def _shared(tokenizers: Broadcast) -> Aligner:
    """This worker process's aligner."""
    if "aligner" not in tokenizers.value:
        tokenizers.value["aligner"] = Aligner(tokenizers.value["a"], tokenizers.value["b"])
    return tokenizers.value["aligner"]


def _link_counts(docs: DataFrame, tokenizers: Broadcast) -> DataFrame:
    """How many links of each `pair` the texts of a task have, as `n`."""
    def run(batches):
        pairs, counts, waiting = [], [], 0
        for batch in slices(batches):
            found = _shared(tokenizers).align(batch.column("text"), False)
            texts = np.repeat(found.usable, np.diff(found.ends, prepend=0))
            times = np.bincount(found.words[texts], minlength=len(found.sizes))
            distinct, which = np.unique(found.pairs, return_inverse=True)
            pairs.append(distinct)
            counts.append(np.bincount(which, np.repeat(times, found.sizes[:, 3]), len(distinct)).astype(np.int64))
            waiting += len(distinct)
            if waiting > 4_000_000:
                pairs, counts = ([part] for part in _added(pairs, counts))
                waiting = len(pairs[0])
        if pairs:
            distinct, total = _added(pairs, counts)
            yield pa.record_batch([distinct[total > 0], total[total > 0]], ["pair", "n"])

    return docs.select("text").mapInArrow(run, "pair long, n long")


def _added(pairs: list[np.ndarray], counts: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    distinct, which = np.unique(np.concatenate(pairs), return_inverse=True)
    total = np.zeros(len(distinct), np.int64)
    np.add.at(total, which, np.concatenate(counts))
    return distinct, total


class PairTable:
    """Counts by pair of ids, in the slots of a minimal perfect hash."""

    def __init__(self, buckets: list[tuple[np.ndarray, np.ndarray]]):
        """Each bucket's seeds, and its pairs in the order of their slots."""
        self.first_seed, self.first = (np.cumsum([0, *[len(bucket[k]) for bucket in buckets]]) for k in (0, 1))
        self.seeds = np.concatenate([np.zeros(0, np.uint32), *[seeds for seeds, _ in buckets]])
        self.pairs = np.concatenate([np.zeros(0, np.int64), *[pairs for _, pairs in buckets]])
        self.counts = self.best = None

    def slots(self, pairs: np.ndarray) -> np.ndarray:
        """The slots of counted pairs, which are verified."""
        found = np.zeros(len(pairs), np.int64)
        bucket = _bucket(pairs, len(self.first) - 1)
        order = np.argsort(bucket, kind="stable")
        bounds = np.searchsorted(bucket[order], np.arange(len(self.first)))
        for k in np.flatnonzero(np.diff(bounds)):
            members = order[bounds[k]:bounds[k + 1]]
            seeds = self.seeds[self.first_seed[k]:self.first_seed[k + 1]]
            found[members] = self.first[k] + perfect_hash.find(pairs[members], seeds, self.first[k + 1] - self.first[k])
        if not np.array_equal(self.pairs[found], pairs):
            raise KeyError("a pair of tokens that was never counted")
        return found

    def filled(self, counts: np.ndarray, n_b: int) -> PairTable:
        """With the counts by slot, and which of them are the highest of their B id."""
        highest = np.zeros(n_b, np.int64)
        np.maximum.at(highest, self.pairs % n_b, counts)
        self.counts, self.best = counts, counts == highest[self.pairs % n_b]
        return self


def _bucket(pairs: np.ndarray, buckets: int) -> np.ndarray:
    return (perfect_hash.mix(pairs, 0xB) % np.uint64(buckets)).astype(np.int64)


def _hashed(counts: DataFrame) -> PairTable:
    """A table for the distinct pairs, whose buckets are built apart."""
    distinct = stored(counts.select("pair").distinct(), "pairs")
    buckets = distinct.count() // PAIRS_PER_BUCKET + 1

    def place(batches):
        for batch in batches:
            pairs = batch.column("pair")
            yield pa.record_batch([pairs, _bucket(pairs.to_numpy(), buckets)], ["pair", "bucket"])

    def build(table: pa.Table) -> pa.Table:
        pairs = np.sort(table["pair"].to_numpy())
        seeds, slots = perfect_hash.build(pairs)
        return pa.table([table["bucket"][:1], [seeds.tobytes()], [pairs[np.argsort(slots)].tobytes()]],
                        ["bucket", "seeds", "pairs"])

    built = (distinct.mapInArrow(place, "pair long, bucket long").groupBy("bucket")
             .applyInArrow(build, "bucket long, seeds binary, pairs binary"))
    # Bounded by the vocabularies: ten bytes a pair.
    cells = {row["bucket"]: (np.frombuffer(row["seeds"], "<u4"), np.frombuffer(row["pairs"], "<i8"))
             for row in built.collect()}
    empty = (np.zeros(1, np.uint32), np.zeros(0, np.int64))
    return PairTable([cells.get(k, empty) for k in range(buckets)])


def _summed(counts: DataFrame, table: PairTable) -> np.ndarray:
    """Each slot's count: every task fills a dense vector, and a tree adds the vectors up."""
    shared, schema = counts.sparkSession.sparkContext.broadcast(table), "block long, source long, counts binary"

    def dense(batches):
        table = shared.value
        total = np.zeros(len(table.pairs), np.int64)
        for batch in batches:
            np.add.at(total, table.slots(batch.column("pair").to_numpy()), batch.column("n").to_numpy())
        for start in range(0, len(total), _BLOCK):
            part = total[start:start + _BLOCK]
            if part.any():
                yield pa.record_batch([[start // _BLOCK], [TaskContext.get().partitionId()], [part.tobytes()]],
                                      ["block", "source", "counts"])

    def add(rows: pa.Table) -> pa.Table:
        total = sum(np.frombuffer(cell.as_py(), "<i8") for cell in rows["counts"])
        return pa.table([rows["block"][:1], rows["source"][:1], [total.tobytes()]], ["block", "source", "counts"])

    vectors = counts.coalesce(_MOST_VECTORS).mapInArrow(dense, schema)
    width = _MOST_VECTORS
    while width > 1:
        width //= _FAN_IN
        vectors = (vectors.withColumn("source", F.col("source") % width).groupBy("block", "source")
                   .applyInArrow(add, schema))
    total = np.zeros(len(table.pairs), np.int64)
    for row in vectors.collect():
        part = np.frombuffer(row["counts"], "<i8")
        total[row["block"] * _BLOCK:][:len(part)] = part
    return total


def align(docs: DataFrame, byte_level_path: str, pieces_path: str) -> DataFrame:
    """Per document (`doc_id`, `text`): its tokens by both tokenizers, groups and links, how
    many links are of the most usual pair of their B id, the sum of the links' counts in the
    corpus, and a digest of the groups, written `a1,a2|b1;a3|b2,b3` in decimal ids.

    Special tokens' strings are plain text. Texts that are null or empty, or that a
    tokenizer changes, have no tokens: their numbers are 0 and the digest is empty. Rows are
    independent: null and repeated ids and other columns do no harm, and repeated texts count
    as often as they occur.
    """
    with open(byte_level_path, encoding="utf-8") as a, open(pieces_path, "rb") as b:
        tokenizers = docs.sparkSession.sparkContext.broadcast({"a": a.read(), "b": b.read()})
    counts = stored(_link_counts(docs, tokenizers), "links")
    table = _hashed(counts)
    shared = docs.sparkSession.sparkContext.broadcast(
        table.filled(_summed(counts, table), _shared(tokenizers).n_b))

    def run(batches):
        table, names = shared.value, [column.split()[0] for column in _REPORT.split(", ")]
        for batch in slices(batches):
            found = _shared(tokenizers).align(batch.column("text"), True)
            yield pa.record_batch([batch.column("doc_id").cast(pa.int64()), *_described(found, table)], names)

    return docs.select("doc_id", "text").mapInArrow(run, _REPORT)


def _described(found: Aligned, table: PairTable) -> list:
    # Words of unusable texts alone were never counted.
    texts = np.repeat(found.usable, np.diff(found.ends, prepend=0))
    used = np.zeros(len(found.sizes), bool)
    used[found.words[texts]] = True
    links = found.sizes[:, 3]
    slots = table.slots(found.pairs[np.repeat(used, links)])
    ends = np.cumsum(np.where(used, links, 0))
    known = [np.diff(np.append(0, np.cumsum(values[slots]))[ends], prepend=0) for values in (table.best, table.counts)]
    by_word = np.column_stack([found.sizes, *known])
    running = np.concatenate([np.zeros((1, by_word.shape[1]), np.int64), np.cumsum(by_word[found.words], axis=0)])
    bounds = np.append(0, found.ends)
    numbers = np.where(found.usable[:, None], running[bounds[1:]] - running[bounds[:-1]], 0)
    texts = pc.binary_join(_lists(found.groups.take(pa.array(found.words)), found.ends), ";")
    digests = [hashlib.sha256(text.as_buffer()).hexdigest() if usable else ""
               for text, usable in zip(texts.cast(pa.binary()), found.usable)]
    return [*np.ascontiguousarray(numbers.T), digests]
