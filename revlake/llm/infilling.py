"""Rearrange documents so that a model learns to fill in their middles.

A document is cut twice, into prefix, middle and suffix, and put together in another order
behind marks. This is done with a piece table: a document is a row of descriptors (buffer,
start, end) over two buffers that never change, its text and the marks. A cut splits a
descriptor, an arrangement permutes them, and texts and checksums are streamed from the
buffers in the descriptors' order. The inverse permutation gives the document back.
"""

from __future__ import annotations

import hashlib
import re

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from revlake.llm.tokens import slices

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
MARKS = (PREFIX + SUFFIX + MIDDLE).encode()
PLAIN, PREFIX_FIRST, SUFFIX_FIRST = "plain", "psm", "spm"
# Which part (0 prefix, 1 middle, 2 suffix) stands behind which mark, in the order of the form.
ORDERS = {PREFIX_FIRST: ((PREFIX, 0), (SUFFIX, 2), (MIDDLE, 1)),
          SUFFIX_FIRST: ((SUFFIX, 2), (PREFIX, 0), (MIDDLE, 1))}
_TEXT, _MARK = 0, 1
_SOME_MARK = re.compile(b"|".join(mark.encode() for mark in (PREFIX, SUFFIX, MIDDLE)))
_LETTER = np.zeros(256, bool)
_LETTER[[*range(ord("A"), ord("Z") + 1), *range(ord("a"), ord("z") + 1)]] = True
_PLACES = "doc_id long, n long, form string, prefix_chars long, middle_chars long"


class PieceTable:
    """A document as descriptors (buffer, start, end) over a text and the marks, in bytes."""

    def __init__(self, text: memoryview, pieces: list[tuple[int, int, int]] | None = None):
        self.buffers = (text, memoryview(MARKS))
        self.pieces = [(_TEXT, 0, len(text))] if pieces is None else pieces

    def cut(self, at: int) -> None:
        """Split the last descriptor at a place in its buffer."""
        buffer, start, end = self.pieces.pop()
        self.pieces += [(buffer, start, at), (buffer, at, end)]

    def arranged(self, form: str) -> PieceTable:
        """Prefix, middle and suffix in the order of the form, each behind its mark."""
        pieces = []
        for mark, part in ORDERS[form]:
            place = MARKS.index(mark.encode())
            pieces += [(_MARK, place, place + len(mark)), self.pieces[part]]
        return PieceTable(self.buffers[_TEXT], pieces)

    def stream(self):
        for buffer, start, end in self.pieces:
            yield self.buffers[buffer][start:end]

    def digest(self) -> str:
        done = hashlib.sha256()
        for part in self.stream():
            done.update(part)
        return done.hexdigest()


def restored(output: memoryview, form: str) -> PieceTable:
    """The document that an output in this form was made of, as descriptors over the output."""
    if form == PLAIN:
        return PieceTable(output)
    marks = list(_SOME_MARK.finditer(output))
    ends = [mark.start() for mark in marks[1:]] + [len(output)]
    parts = [(part, (_TEXT, mark.end(), end)) for (_, part), mark, end in zip(ORDERS[form], marks, ends)]
    return PieceTable(output, [piece for _, piece in sorted(parts)])


def _form(n_bytes: int, marked: bool, plain_draw: int, order_draw: int, plain: int, suffix_first: int) -> str:
    if not n_bytes or marked or plain_draw % 100 >= 100 - plain:
        return PLAIN
    return SUFFIX_FIRST if order_draw % 100 < suffix_first else PREFIX_FIRST


def _rearranged(batch: pa.RecordBatch, seed: str, plain: int, suffix_first: int):
    """For each row its places (the columns of _PLACES) and the rearranged document."""
    texts = batch.column("text").fill_null("").cast(pa.large_string())
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, np.int64, len(texts) + 1, texts.offset * 8)
    body = memoryview(data)[bounds[0]:bounds[-1]] if data else memoryview(b"")
    bounds = bounds - bounds[0]
    signs = np.frombuffer(body, np.uint8)
    # A unit begins at each character but a letter that follows a letter.
    letters, heads = _LETTER[signs], (signs & 0xC0) != 0x80
    begins = heads.copy()
    begins[1:] &= ~(letters[1:] & letters[:-1])
    begins[bounds[:-1][np.diff(bounds) > 0]] = True
    units = np.flatnonzero(begins)
    first = np.searchsorted(units, bounds)
    for k, doc_id in enumerate(batch.column("doc_id").to_pylist()):
        start, end, n = int(bounds[k]), int(bounds[k + 1]), int(first[k + 1] - first[k])
        document = PieceTable(body[start:end])
        drawn = hashlib.sha256(f"{seed}:{'' if doc_id is None else doc_id}".encode()).digest()
        one, other, plain_draw, order_draw = (int.from_bytes(drawn[i:i + 4]) for i in range(0, 16, 4))
        marked = _SOME_MARK.search(body[start:end]) is not None
        form = _form(end - start, marked, plain_draw, order_draw, plain, suffix_first)
        if form == PLAIN:
            yield (doc_id, n, form, None, None), document
            continue
        cuts = sorted((one % (n + 1), other % (n + 1)))
        places = [int(units[first[k] + cut]) if cut < n else end for cut in cuts]
        for place in places:
            document.cut(place - start)
        chars = [int(np.count_nonzero(heads[a:b])) for a, b in ((start, places[0]), places)]
        yield (doc_id, n, form, *chars), document.arranged(form)


def _run(docs: DataFrame, made, columns: str, seed, plain: int, suffix_first: int) -> DataFrame:
    schema = f"{_PLACES}, {columns}"
    names = [column.split()[0] for column in schema.split(", ")]
    kinds = [pa.int64() if column.endswith("long") else pa.string() for column in schema.split(", ")]

    def run(batches):
        for batch in slices(batches):
            rows = [(*places, *made(document, places[2]))
                    for places, document in _rearranged(batch, str(seed), plain, suffix_first)]
            yield pa.record_batch([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names)

    return docs.select("doc_id", "text").mapInArrow(run, schema)


def fill_in_middle(docs: DataFrame, seed=1, plain_percent: int = 10, suffix_first_percent: int = 20) -> DataFrame:
    """Rearrange every document (`doc_id`, `text`): `output`, its `form`, the number `n` of its
    units (a run of ASCII letters, or any other character), where both cuts lie, and the
    characters of prefix and middle.

    The cuts fall between units and depend on the seed and the id alone. A null text is empty.
    Empty texts, texts that hold a mark and the given share of the others stay plain, without
    character counts. Rows are independent: null and repeated ids and other columns do no harm.
    """
    def made(document: PieceTable, form: str):
        return [b"".join(document.stream()).decode()]

    return _run(docs, made, "output string", seed, plain_percent, suffix_first_percent)


def restore(rearranged: DataFrame) -> DataFrame:
    """The documents (`doc_id`, `text`) that the outputs (`doc_id`, `form`, `output`) were made of."""
    def run(batches):
        for batch in slices(batches, column="output"):
            outputs, forms = batch.column("output").to_pylist(), batch.column("form").to_pylist()
            texts = [b"".join(restored(memoryview(output.encode()), form).stream()).decode()
                     for output, form in zip(outputs, forms)]
            yield pa.record_batch([batch.column("doc_id"), pa.array(texts, pa.string())], ["doc_id", "text"])

    return rearranged.select("doc_id", "form", "output").mapInArrow(run, "doc_id long, text string")


def fingerprints(docs: DataFrame, seed=1, plain_percent: int = 10, suffix_first_percent: int = 20) -> DataFrame:
    """As `fill_in_middle`, with SHA-256 digests in the place of texts: `output_sha256`, and
    `restored_sha256` of the document that is rebuilt from the output and the form."""
    def made(document: PieceTable, form: str):
        output = memoryview(b"".join(document.stream()))
        return document.digest(), restored(output, form).digest()

    return _run(docs, made, "output_sha256 string, restored_sha256 string", seed, plain_percent, suffix_first_percent)
