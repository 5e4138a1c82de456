"""Tell the language of a text with a bidirectional recurrent network over bytes.

Two gated recurrent networks read each word's bytes, one from either end. At every byte
both states together label it: they give a probability for each language. A document's
probability is the geometric mean over all its bytes. Sequences are words, without the
punctuation around them, so a word that recurs in a batch of texts is read once.

The network is trained in numpy by backpropagation through time, on words of labelled
documents with the languages they occur in as their labels.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revlake.llm.tokens import slices

UNDETERMINED = "und"
# Bytes of one sequence; a longer word is several.
LONGEST = 24
_ROWS_AT_ONCE = 4096
_EDGES = " .,;:!?\"'()[]{}<>#*$%&|-+/\\=_~`^@0123456789"


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * np.tanh(0.5 * x) + 0.5


class Reader:
    """A gated recurrent network that reads byte sequences of one length in one direction."""

    def __init__(self, weights: dict[str, np.ndarray], name: str):
        self.inputs, self.states, self.bias = (weights[f"{name}_{part}"] for part in ("inputs", "states", "bias"))
        self.size = len(self.bias)

    def read(self, codes: np.ndarray, steps: list | None = None) -> np.ndarray:
        """The state after each byte, by place and sequence; what training needs goes to `steps`."""
        size, state = self.size, np.zeros((len(codes), self.size), np.float32)
        found = np.empty((codes.shape[1], *state.shape), np.float32)
        for at in range(codes.shape[1]):
            given, kept = self.inputs[codes[:, at]], state @ self.states
            gates = _sigmoid(given[:, :2 * size] + kept[:, :2 * size])
            reset, update = gates[:, :size], gates[:, size:]
            recalled = kept[:, 2 * size:] + self.bias
            fresh = np.tanh(given[:, 2 * size:] + reset * recalled)
            if steps is not None:
                steps.append((state, reset, update, recalled, fresh))
            state = found[at] = fresh + update * (state - fresh)
        return found

    def learn(self, codes: np.ndarray, steps: list, slopes: np.ndarray) -> tuple[np.ndarray, ...]:
        """The loss's slopes by the inputs, states and bias, from those by each place's state."""
        onward = np.zeros_like(slopes[0])
        by_input = np.empty((len(steps), len(codes), 3 * self.size), np.float32)
        by_states, by_bias = np.zeros_like(self.states), np.zeros_like(self.bias)
        for at in reversed(range(len(steps))):
            before, reset, update, recalled, fresh = steps[at]
            onward = onward + slopes[at]
            by_fresh = onward * (1 - update) * (1 - fresh * fresh)
            by_update = onward * (before - fresh) * update * (1 - update)
            by_reset = by_fresh * recalled * reset * (1 - reset)
            by_recalled = by_fresh * reset
            by_input[at] = np.concatenate([by_reset, by_update, by_fresh], axis=1)
            by_kept = np.concatenate([by_reset, by_update, by_recalled], axis=1)
            by_states += before.T @ by_kept
            by_bias += by_recalled.sum(axis=0)
            onward = onward * update + by_kept @ self.states.T
        which = np.eye(256, dtype=np.float32)[codes.T.ravel()]
        return which.T @ by_input.reshape(-1, 3 * self.size), by_states, by_bias


@dataclass(frozen=True)
class Network:
    languages: list[str]
    weights: dict[str, np.ndarray]

    def label(self, codes: np.ndarray, seen: dict | None = None) -> np.ndarray:
        """Log-probabilities of the languages, by place, sequence and language."""
        ahead, back = Reader(self.weights, "ahead"), Reader(self.weights, "back")
        steps = ([], []) if seen is not None else (None, None)
        states = np.concatenate([ahead.read(codes, steps[0]), back.read(codes[:, ::-1], steps[1])[::-1]], axis=2)
        if seen is not None:
            seen.update(ahead=ahead, back=back, steps=steps, states=states)
        logits = states @ self.weights["labels"] + self.weights["offset"]
        logits -= logits.max(axis=2, keepdims=True)
        return logits - np.log(np.exp(logits).sum(axis=2, keepdims=True))

    def slopes(self, codes: np.ndarray, wanted: np.ndarray) -> tuple[float, dict[str, np.ndarray]]:
        """The mean loss over all places of the sequences, and its slopes by the weights."""
        seen: dict = {}
        found = self.label(codes, seen)
        loss = -float((found * wanted).sum()) / found[..., 0].size
        by_logits = (np.exp(found) - wanted) / found[..., 0].size
        states, size = seen["states"], seen["ahead"].size
        by_states = by_logits @ self.weights["labels"].T
        flat = by_logits.reshape(-1, by_logits.shape[2])
        result = {"labels": states.reshape(-1, states.shape[2]).T @ flat, "offset": flat.sum(axis=0)}
        for name, steps, view, part in (("ahead", seen["steps"][0], codes, by_states[..., :size]),
                                        ("back", seen["steps"][1], codes[:, ::-1], by_states[::-1, :, size:])):
            found = seen[name].learn(view, steps, part)
            result.update(zip((f"{name}_inputs", f"{name}_states", f"{name}_bias"), found))
        return loss, result


def new_network(languages: list[str], size: int, seed: int) -> Network:
    chance = np.random.default_rng(seed)
    draw = lambda *shape: (chance.standard_normal(shape) / np.sqrt(shape[0])).astype(np.float32)
    weights = {"labels": draw(2 * size, len(languages)), "offset": np.zeros(len(languages), np.float32)}
    for name in ("ahead", "back"):
        weights |= {f"{name}_inputs": draw(256, 3 * size) * 4, f"{name}_states": draw(size, 3 * size),
                    f"{name}_bias": np.zeros(size, np.float32)}
    return Network(languages, weights)


def _sequences(words: list[bytes]):
    """All words, cut into sequences and grouped by length: which word each is of, and the bytes."""
    by_length: dict[int, tuple[list, list]] = {}
    for number, word in enumerate(words):
        for start in range(0, len(word), LONGEST):
            part = word[start:start + LONGEST]
            of, parts = by_length.setdefault(len(part), ([], []))
            of.append(number)
            parts.append(part)
    for length, (of, parts) in by_length.items():
        yield np.array(of), np.frombuffer(b"".join(parts), np.uint8).reshape(-1, length)


def train(docs: DataFrame, most_documents: int = 3000, most_words: int = 60_000, size: int = 16,
          steps: int = 1500, batch: int = 512, seed: int = 3) -> Network:
    """Learn from the texts and languages of labelled documents (`text`, `lang`).

    The network learns from at most so many different documents, chosen by a hash of their texts, and
    at most so many of their words, chosen by a hash likewise. Rows without text or language teach
    nothing; without any others, the network knows no language. All languages count alike,
    however many documents they have.
    """
    known = docs.select("text", "lang").where("text IS NOT NULL AND lang IS NOT NULL")
    # About twice as many are drawn first, so that no task has to rank whole tables.
    share = min(1.0, 2 * most_documents / max(1, docs.where("lang IS NOT NULL").count()))
    drawn = F.pmod(F.xxhash64("text"), F.lit(1 << 30)) < F.lit(int(share * (1 << 30)) + 1)
    chosen = known.where(drawn).dropDuplicates(["text", "lang"]).orderBy(F.xxhash64("text"), "lang").limit(most_documents)
    words = chosen.select("lang", F.explode(F.split("text", r"\s+")).alias("word"))
    bare = F.btrim("word", F.lit(_EDGES)).alias("word")
    counted = words.select("lang", bare).where("word != ''").groupBy("word", "lang").count()
    rows = counted.orderBy(F.xxhash64("word"), "lang").limit(most_words).collect()
    languages = sorted({row["lang"] for row in rows})
    network = new_network(languages, size, seed)
    if not rows:
        return network
    words = sorted({row["word"] for row in rows})
    place, column = {word: k for k, word in enumerate(words)}, {lang: k for k, lang in enumerate(languages)}
    uses = np.zeros((len(words), len(languages)))
    for row in rows:
        uses[place[row["word"]], column[row["lang"]]] = row["count"]
    # Each language's words make up the same share of what is learned.
    uses /= uses.sum(axis=0)
    groups = [(codes, uses[of]) for of, codes in _sequences([word.encode() for word in words])]
    shares = np.array([weight.sum() * codes.shape[1] for codes, weight in groups])
    chance = np.random.default_rng(seed)
    drift = {name: np.zeros_like(value) for name, value in network.weights.items()}
    spread = {name: np.zeros_like(value) for name, value in network.weights.items()}
    for step in range(1, steps + 1):
        codes, weight = groups[chance.choice(len(groups), p=shares / shares.sum())]
        total = weight.sum(axis=1)
        drawn = chance.choice(len(codes), batch, p=total / total.sum())
        wanted = (weight[drawn] / total[drawn, None]).astype(np.float32)
        _, slopes = network.slopes(codes[drawn], wanted)
        rate = 0.01 * (1 - step / (steps + 1))
        for name, slope in slopes.items():  # Adam
            drift[name] += 0.1 * (slope - drift[name])
            spread[name] += 0.01 * (slope * slope - spread[name])
            network.weights[name] -= rate * (drift[name] / (1 - 0.9 ** step)) / (
                np.sqrt(spread[name] / (1 - 0.99 ** step)) + 1e-8)
    return network


def _pooled(network: Network, texts: pa.Array) -> np.ndarray:
    """Each text's mean log-probabilities, with a last column for its number of bytes read."""
    words = pc.utf8_split_whitespace(texts)
    coded = pc.utf8_trim(words.flatten(), _EDGES).dictionary_encode()
    distinct = coded.dictionary.cast(pa.large_binary()).to_numpy(zero_copy_only=False).tolist()
    sums = np.zeros((len(distinct), len(network.languages) + 1))
    for of, codes in _sequences(distinct):
        for start in range(0, len(codes), _ROWS_AT_ONCE):
            part = slice(start, start + _ROWS_AT_ONCE)
            np.add.at(sums, of[part], np.append(
                network.label(codes[part]).sum(axis=0), np.full((len(codes[part]), 1), codes.shape[1]), axis=1))
    ends = words.offsets.to_numpy() - words.offsets[0].as_py()
    running = np.concatenate([np.zeros((1, sums.shape[1])), np.cumsum(sums[coded.indices.to_numpy()], axis=0)])
    return running[ends[1:]] - running[ends[:-1]]


def predict(docs: DataFrame, network: Network) -> DataFrame:
    """Every document's `doc_id`, most probable language `lang_pred` and its probability `score`.

    A text that is null or has no letter is of language `und`, with score 0, and so is every
    text if the network knows no language. Of equally probable languages the first by name
    counts. Rows are independent: null and repeated ids and other columns do no harm.
    """
    shared = docs.sparkSession.sparkContext.broadcast(network)

    def run(batches):
        network = shared.value
        names = np.array([*network.languages, UNDETERMINED], object)
        for batch in slices(batches):
            texts = batch.column("text").fill_null("").cast(pa.large_string())
            lettered = pc.match_substring_regex(texts, r"\pL").to_numpy(zero_copy_only=False)
            best, score = np.full(len(texts), len(names) - 1), np.zeros(len(texts))
            if network.languages:
                pooled = _pooled(network, texts)
                means = pooled[:, :-1] / np.maximum(pooled[:, -1:], 1)
                odds = np.exp(means - means.max(axis=1, keepdims=True))
                best = np.where(lettered, odds.argmax(axis=1), best)
                score = np.where(lettered, 1 / odds.sum(axis=1), 0.0)
            yield pa.record_batch([batch.column("doc_id").cast(pa.int64()), pa.array(names[best], pa.string()), score],
                                  ["doc_id", "lang_pred", "score"])

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, lang_pred string, score double")
