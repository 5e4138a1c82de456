"""A factorisation machine that scores text quality.

Features are hashed words and binned statistics of the text's structure; the model
weighs each of them and, through low-rank factors, each pair. All pairs together cost
linear time: half of the squared sum minus the sum of squares, for each factor.
"""

from __future__ import annotations

import zlib
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revlake.llm.tokens import slices

WORD_BUCKETS = 1 << 15
_BINS = 16
_COUNTED = (r"[#*$%&|<>]", r"\p{Lu}", "!", "[0-9]", "\n")
FEATURES = WORD_BUCKETS + _BINS * (len(_COUNTED) + 3)


def features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Sparse rows for whole texts: feature numbers, values, and each row's first entry.

    A null text is an empty one; an empty text still has its structure features.
    """
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    n = len(texts)
    words = pc.split_pattern_regex(texts, r"[\t-\r ]+")
    coded = words.flatten().dictionary_encode()
    distinct = coded.dictionary.to_pylist()
    buckets = np.array([zlib.crc32(w.encode()) % WORD_BUCKETS if w else -1 for w in distinct], np.int64)
    owner = np.repeat(np.arange(n), np.diff(words.offsets.to_numpy()))
    bucket = buckets[coded.indices.to_numpy()]
    owner, bucket = owner[bucket >= 0], bucket[bucket >= 0]
    pairs, counts = np.unique(owner * WORD_BUCKETS + bucket, return_counts=True)
    rows, columns = pairs // WORD_BUCKETS, pairs % WORD_BUCKETS
    values = 1 + np.log(counts)
    norm = np.sqrt(np.bincount(rows, values ** 2, n))
    values = values / norm[rows]

    n_words = np.maximum(1, np.bincount(owner, minlength=n))
    n_chars = np.maximum(1, pc.utf8_length(texts).to_numpy())
    shares = [pc.count_substring_regex(texts, p).to_numpy() / n_words for p in _COUNTED]
    shares += [np.bincount(rows, minlength=n) / n_words, n_words / n_chars, n_words / 1e4]
    structure = np.stack([np.clip(_BINS + np.floor(np.log2(s + 2.0 ** -_BINS) * 1.5), 0, _BINS - 1)
                          for s in shares], axis=1).astype(np.int64)
    structure += WORD_BUCKETS + _BINS * np.arange(len(shares))
    rows = np.concatenate([np.repeat(np.arange(n), len(shares)), rows])
    order = np.argsort(rows, kind="stable")
    columns = np.concatenate([structure.ravel(), columns])[order]
    values = np.concatenate([np.ones(structure.size), values])[order]
    return columns, values, np.searchsorted(rows[order], np.arange(n))


@dataclass
class FactorizationMachine:
    bias: float
    weights: np.ndarray
    factors: np.ndarray

    def margin(self, columns, values, first) -> tuple[np.ndarray, np.ndarray]:
        """The rows' log-odds, and the factor sums that its gradient needs."""
        own = self.factors[columns] * values[:, None]
        sums = np.add.reduceat(own, first)
        pairs = 0.5 * (sums ** 2 - np.add.reduceat(own ** 2, first)).sum(axis=1)
        return self.bias + np.add.reduceat(self.weights[columns] * values, first) + pairs, sums


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def fit(columns, values, first, labels, rank: int = 8, epochs: int = 15,
        rate: float = 0.1, decay: float = 1e-4, seed: int = 7) -> FactorizationMachine:
    """Logistic loss, minimised by AdaGrad over small batches."""
    random = np.random.default_rng(seed)
    model = FactorizationMachine(0.0, np.zeros(FEATURES), random.normal(0, 0.02, (FEATURES, rank)))
    seen_w, seen_v, seen_b = np.full(FEATURES, 1e-6), np.full((FEATURES, rank), 1e-6), 1e-6
    ends = np.append(first[1:], len(columns))
    for _ in range(epochs):
        order = random.permutation(len(labels))
        for at in range(0, len(order), 64):
            chosen = order[at:at + 64]
            sizes = ends[chosen] - first[chosen]
            starts = np.cumsum(sizes) - sizes
            entries = np.arange(sizes.sum()) + np.repeat(first[chosen] - starts, sizes)
            c, x = columns[entries], values[entries]
            margin, sums = model.margin(c, x, starts)
            error = np.repeat((sigmoid(margin) - labels[chosen]) / len(chosen), sizes)
            used, where = np.unique(c, return_inverse=True)
            grad_w = np.bincount(where, error * x) + decay * model.weights[used]
            rows = (error * x)[:, None] * (np.repeat(sums, sizes, axis=0) - model.factors[c] * x[:, None])
            grad_v = np.stack([np.bincount(where, column) for column in rows.T], axis=1)
            grad_v += decay * model.factors[used]
            grad_b = error[starts].sum()
            seen_w[used] += grad_w ** 2
            seen_v[used] += grad_v ** 2
            seen_b += grad_b ** 2
            model.weights[used] -= rate * grad_w / np.sqrt(seen_w[used])
            model.factors[used] -= 0.2 * rate * grad_v / np.sqrt(seen_v[used])
            model.bias -= rate * grad_b / np.sqrt(seen_b)
    return model


def train(docs: DataFrame, labels: DataFrame, most_rows: int = 8000) -> FactorizationMachine:
    """Fit on at most so many labelled documents, chosen by a hash of `doc_id`.

    labels: `doc_id`, `label` (0 or 1). Null labels are left out, and of several labels of
    one document the lowest counts. Without labels every score is one half.
    """
    chosen = (labels.where("doc_id IS NOT NULL AND label IS NOT NULL").groupBy("doc_id")
              .agg(F.min("label").cast("int").alias("label"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(most_rows))
    texts = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("text", "label")

    def run(batches):
        for batch in slices(batches):
            columns, values, first = features(batch.column("text"))
            ends = np.append(first[1:], len(columns))
            yield pa.record_batch([
                [columns[a:b].astype("<i4").tobytes() for a, b in zip(first, ends)],
                [values[a:b].astype("<f4").tobytes() for a, b in zip(first, ends)],
                batch.column("label")], ["columns", "values", "label"])

    rows = texts.mapInArrow(run, "columns binary, values binary, label int").toArrow()
    if not len(rows):
        return FactorizationMachine(0.0, np.zeros(FEATURES), np.zeros((FEATURES, 1)))
    columns = [np.frombuffer(x, "<i4") for x in rows["columns"].to_pylist()]
    values = np.concatenate([np.frombuffer(x, "<f4") for x in rows["values"].to_pylist()])
    first = np.cumsum([0] + [len(x) for x in columns[:-1]])
    return fit(np.concatenate(columns), values, first, rows["label"].to_numpy())


def score(docs: DataFrame, model: FactorizationMachine) -> DataFrame:
    """`doc_id` and `score`, the probability of label 1, for every row and its whole text."""
    shared = docs.sparkSession.sparkContext.broadcast(
        (model.bias, model.weights.astype(np.float32), model.factors.astype(np.float32)))

    def run(batches):
        own = FactorizationMachine(*shared.value)
        for batch in slices(batches):
            margin, _ = own.margin(*features(batch.column("text")))
            yield pa.record_batch([batch.column("doc_id"), sigmoid(margin)], ["doc_id", "score"])

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, score double")
