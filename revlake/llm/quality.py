"""Quality rules that vote, weighted by accuracies learned without labels.

Each rule votes for (1) or against (-1) a document or abstains (0).
Expectation-maximisation over the counts of vote patterns estimates how telling
each vote is, and a document's posterior probability of being good decides,
so that no single rule can reject it.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_SPACE = r"[\x20\x09-\x0D]+"


def measure(docs: DataFrame) -> DataFrame:
    """The documents with a struct `measured` about the whole of each text.

    n_words, word_chars (characters in words), n_symbols, n_lines (lines with a word),
    n_dup_lines (those equal to an earlier one), n_repeat_words (words in three-word
    windows that occur twice or more), n_capitals and n_exclaims. A null text has no
    words, and all are 0. Rows are independent of each other.
    """
    text = F.coalesce("text", F.lit(""))
    own = F.struct(*[F.col(f"`{name}`") for name in docs.columns]).alias("doc")
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    words = docs.select(own, F.array_remove(F.split(text, _SPACE), "").alias("words"),
                        lines.alias("lines"),
                        *[(F.length(text) - F.length(F.regexp_replace(text, drop, ""))).alias(name)
                          for name, drop in (("n_symbols", r"[#*$%&|<>]+"),
                                             ("n_capitals", r"\p{Lu}+"), ("n_exclaims", "!+"))])
    # Windows sorted by hash: equal ones are neighbours.
    window = lambda _, i: F.struct(
        F.xxhash64(*[F.get("words", i + k) for k in range(3)]).alias("hash"), i.alias("at"))
    windows = words.withColumn("windows", F.sort_array(F.slice(
        F.transform("words", window), F.lit(1), F.greatest(F.size("words") - 2, F.lit(0)))))
    twice = F.filter("windows", lambda w, k: F.coalesce(
        (w.hash == F.get("windows", k - 1).hash), F.lit(False)) | F.coalesce(
        (w.hash == F.get("windows", k + 1).hash), F.lit(False)))
    found = windows.withColumn("at", F.sort_array(F.transform(twice, lambda w: w["at"])))
    covered = F.transform("at", lambda at, k: F.least(
        F.lit(3), F.coalesce(F.get("at", k + 1) - at, F.lit(3))))
    measured = F.struct(
        F.size("words").cast("long").alias("n_words"),
        F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
        F.col("n_symbols").cast("long").alias("n_symbols"),
        F.size("lines").cast("long").alias("n_lines"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        F.aggregate(covered, F.lit(0), lambda a, b: a + b).cast("long").alias("n_repeat_words"),
        F.col("n_capitals").cast("long").alias("n_capitals"), F.col("n_exclaims").cast("long").alias("n_exclaims"))
    columns = [F.col("doc").getField(name).alias(name) for name in docs.columns if name != "measured"]
    return found.select(*columns, measured.alias("measured"))


def base_failed() -> Column:
    """Too short, or mostly repeated phrases."""
    m = F.col("measured")
    return (m.n_words < 50) | (100 * m.n_repeat_words > 50 * m.n_words)


def votes() -> dict[str, Column]:
    """A rule for each fault votes against a document that has it and abstains
    otherwise; one more votes for texts that are far from every fault."""
    m = F.col("measured")
    words, letters = F.greatest(m.n_words, F.lit(1)), F.greatest(m.word_chars, F.lit(1))
    length = m.word_chars / words
    faults = {  # a share, up to what it is normal, and from what it is a fault
        "symbols": (m.n_symbols / words, 0.05, 0.25),
        "repeated_phrases": (m.n_repeat_words / words, 0.15, 0.35),
        "repeated_lines": (m.n_dup_lines / F.greatest(m.n_lines, F.lit(1)), 0.1, 0.4),
        "capitals": (m.n_capitals / letters, 0.15, 0.4),
        "exclamations": (m.n_exclaims / words, 0.05, 0.25),
    }
    against = {name: share >= fault for name, (share, _, fault) in faults.items()}
    against["word_length"] = ~length.between(2, 14)
    prose = length.between(3, 10)
    for share, normal, _ in faults.values():
        prose = prose & (share <= normal)
    return {**{name: F.when(fault, -1).otherwise(0) for name, fault in against.items()},
            "prose": F.when(prose, 1).otherwise(0)}


@dataclass(frozen=True)
class VoteModel:
    """prior: the share of good documents. rates: how often each rule votes, on good and
    on bad documents."""

    prior: float
    rates: dict[str, tuple[float, float]]

    def weight(self, name: str) -> float:
        """What a vote of this rule adds to the log-odds of a good document."""
        good, bad = self.rates[name]
        return math.log(good / bad)

    def posterior(self) -> Column:
        """The probability that a document is good, given its votes."""
        odds = F.lit(math.log(self.prior / (1 - self.prior)))
        for name, vote in votes().items():
            odds = odds + F.when(vote != 0, self.weight(name)).otherwise(0.0)
        return 1 / (1 + F.exp(-odds))


FIRST_GUESS = {-1: (0.02, 0.3), 1: (0.7, 0.1)}


def fit_votes(measured: DataFrame, rounds: int = 50) -> VoteModel:
    """Learn how telling each rule's vote is from how all documents' votes agree.

    Only the counts of vote patterns reach the driver, at most two to the power of the
    number of rules. Without documents the first guess stands.
    """
    names = list(votes())
    patterns = measured.groupBy(*[v.alias(k) for k, v in votes().items()]).count().collect()
    counted = [([row[name] for name in names], row["count"]) for row in patterns]
    total = sum(count for _, count in counted)
    guess = {name: FIRST_GUESS[1 if name == "prose" else -1] for name in names}
    model = VoteModel(0.8, guess)
    for _ in range(rounds if total else 0):
        weights = [model.weight(name) for name in names]
        sizes, voted = [0.0, 0.0], {name: [0.0, 0.0] for name in names}
        for pattern, count in counted:
            odds = math.log(model.prior / (1 - model.prior)) + sum(
                weight for weight, vote in zip(weights, pattern) if vote)
            good = count / (1 + math.exp(-odds))
            for side, part in enumerate((good, count - good)):
                sizes[side] += part
                for name, vote in zip(names, pattern):
                    voted[name][side] += part * abs(vote)
        # The first guess counts as much as a tenth of the documents.
        trust = 0.1 * total
        model = VoteModel(
            (0.8 * trust + sizes[0]) / (trust + total),
            {name: tuple((share * trust + n) / (trust + size) for share, n, size in
                         zip(guess[name], voted[name], sizes)) for name in names})
    return model


def judge(measured: DataFrame, threshold: float = 0.5) -> DataFrame:
    """Measured documents with `base_failed`, `quality` (the posterior) and `kept`."""
    model = fit_votes(measured)
    return (measured.withColumn("base_failed", base_failed())
            .withColumn("quality", model.posterior())
            .withColumn("kept", ~F.col("base_failed") & (F.col("quality") >= threshold)))
