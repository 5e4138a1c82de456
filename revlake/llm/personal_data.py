"""Find and redact e-mail and IP addresses, card and phone numbers.

Strict patterns with checks (checksums, ranges, numbers of digits) give spans that always
count. Looser patterns propose more, also overlapping ones and other spellings, such as
`name (at) host (dot) org`. Boosted trees score the proposals by their format and surroundings.
They learn from evidence that doesn't depend on the strict patterns: whether the plain
spelling of a proposal is valid, and what stands around it. Each kind has its own threshold.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from revlake.llm.storage import stored

KINDS = ("email", "ip", "card", "phone")

# Possessive quantifiers: nothing that follows could need what they took. A match begins where a
# run of its characters does, or where the last match ended; a later start would fail likewise.
STRICT = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?:\G|(?<![0-9]))[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
_AT, _DOT = r" ?[(\[](?:at|@)[)\]] ?", r" ?[(\[](?:dot|\.)[)\]] ?"
LOOSE = {
    "email": rf"(?<![\w.%+-])[\w.%+-]{{1,64}}+(?:{_AT}|@)[\w-]{{1,63}}+(?:(?:\.|{_DOT})[\w-]{{1,63}}+){{1,8}}+",
    "ip": r"(?<![0-9.])[0-9]{1,3}(?:\.[0-9]{1,3}){3}(?![0-9])",
    "card": r"(?<![0-9])[0-9]{4}([\x20-]?)[0-9]{4}\1[0-9]{4}\1[0-9]{2,7}(?![0-9])",
    "phone": r"(?<![0-9])\+?[0-9]{1,3}[\x20.-]\(?[0-9]{3}\)?[\x20.-][0-9]{3}[\x20.-]?[0-9]{3,4}(?![0-9])",
}
# Words before a number that tell what it is, in several languages.
_CALLING = r"(?i)(?:tel|phone|call|fax|mobil|cell|whatsapp|llam|appel)[a-zé]*\W*$"
_VERSION = r"(?i)(?:version|release|section|chapter|\bv)\W*$"
# What a text must hold for any match, tested before the patterns.
_NEEDS = {"email": r"@|\(at\)|\[at\]", "ip": r"[0-9]\.[0-9]", "card": "[0-9]", "phone": "[0-9]"}
_AROUND = 16
# The trees try every value as a split while there are no more formats than the square of this,
# and only the values of a sample beyond. It is the largest whose square is a 32-bit integer.
MOST_BINS = 46_340


def _running_ends(sizes: Column) -> Column:
    """Running sums, in blocks, so that long arrays stay cheap."""
    def sums(values: Column, start: Column) -> Column:
        return F.aggregate(values, F.array(start), lambda done, value: F.concat(
            done, F.array(F.element_at(done, -1) + value)))

    blocks = F.transform(F.sequence(F.lit(0), F.floor((F.size(sizes) - 1) / 500).cast("int")),
                         lambda k: F.slice(sizes, k * 500 + 1, F.lit(500)))
    totals = F.transform(blocks, lambda b: F.aggregate(b, F.lit(0), lambda x, y: x + y))
    starts = F.slice(sums(totals, F.lit(0)), F.lit(1), F.size(blocks))
    return F.flatten(F.zip_with(blocks, starts, lambda b, s: F.slice(sums(b, s), F.lit(2), F.size(b))))


def _matches(text: Column, kind: str, pattern: str) -> Column:
    """All matches with places in characters and what stands around them."""
    found, gaps = F.regexp_extract_all(text, F.lit(pattern), F.lit(0)), F.split(text, pattern)

    def placed(parts: Column) -> Column:
        found, gaps, ends = parts.found, parts.gaps, parts.ends
        return F.transform(found, lambda match, k: F.struct(
            (F.get(ends, k) - F.length(match)).alias("start"),
            F.lit(KINDS.index(kind)).alias("kind"), F.get(ends, k).alias("end"),
            match.alias("match"), F.right(F.get(gaps, k), F.lit(_AROUND)).alias("before"),
            F.left(F.get(gaps, k + 1), F.lit(_AROUND)).alias("after")))

    # One-element arrays hold each step's value, so that it is computed once.
    parts = F.transform(F.array(F.struct(found.alias("found"), gaps.alias("gaps"))), lambda p: F.struct(
        p.found.alias("found"), p.gaps.alias("gaps"), F.zip_with(
            p.found, F.slice(p.gaps, F.lit(1), F.size(p.found)),
            lambda a, b: F.length(a) + F.length(b)).alias("sizes")))
    parts = F.transform(parts, lambda p: F.struct(
        p.found.alias("found"), p.gaps.alias("gaps"),
        F.when(F.size(p.sizes) > 0, _running_ends(p.sizes)).alias("ends")))
    return F.flatten(F.transform(parts, placed))


def _digits(match: Column) -> Column:
    return F.regexp_replace(match, "[^0-9]+", "")


def _luhn(digits: Column) -> Column:
    back = F.reverse(digits)

    def worth(i: Column) -> Column:
        digit = F.substr(back, i, F.lit(1)).cast("int")
        return F.when(i % 2 == 1, digit).when(digit > 4, 2 * digit - 9).otherwise(2 * digit)

    return F.aggregate(F.sequence(F.lit(1), F.length(digits)), F.lit(0), lambda s, i: s + worth(i)) % 10 == 0


def _confirmed(kind: str, match: Column) -> Column:
    size = F.length(_digits(match))
    if kind == "ip":
        return ~match.rlike(r"(?:^|\.)0*+(?:[1-9][0-9]{3,}|[3-9][0-9]{2}|2[6-9][0-9]|25[6-9])(?:\.|$)")
    if kind == "card":
        return F.when(size.between(14, 19), _luhn(_digits(match))).otherwise(False)
    return size.between(10, 15) if kind == "phone" else F.lit(True)


def _spans(text: Column, patterns: dict[str, str], strict: bool) -> Column:
    none = F.expr("array()").cast("array<struct<start:int,kind:int,end:int,match:string,before:string,after:string>>")
    of_kind = []
    for kind, pattern in patterns.items():
        found = _matches(text, kind, pattern)
        if strict:
            found = F.filter(found, lambda span: _confirmed(kind, span.match))
        of_kind.append(F.when(text.rlike(_NEEDS[kind]), found).otherwise(none))
    return F.sort_array(F.concat(*of_kind))


def _plain(match: Column) -> Column:
    """An e-mail address in its usual spelling."""
    return F.regexp_replace(F.regexp_replace(match, _AT, "@"), _DOT, ".")


def _evident(s: Column) -> Column:
    """Whether a proposal is valid in its usual spelling and nothing around it speaks against it."""
    digits, alone = F.length(_digits(s.match)), ~s.before.rlike(r"[\w.-]$") & ~s.after.rlike(r"^[\w-]")
    return (F.when(s.kind == 0, _plain(s.match).rlike(r"^[A-Za-z0-9][^@]*@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)*\.[A-Za-z]{2,}$"))
            .when(s.kind == 1, _confirmed("ip", s.match) & ~s.before.rlike(_VERSION))
            .when(s.kind == 2, _confirmed("card", s.match))
            .otherwise(digits.between(10, 15) & (alone | s.before.rlike(_CALLING))))


def _formats(spans: Column) -> Column:
    """Proposals with what the trees look at, and whether they are evident."""
    def described(s: Column) -> Column:
        digits = F.length(_digits(s.match))
        values = {
            "digits": digits, "size": F.length(s.match),
            "marks": F.length(F.regexp_replace(s.match, r"[\w]+", "")),
            "checked": F.when(s.kind == 1, _confirmed("ip", s.match)).when(s.kind == 2, _confirmed("card", s.match))
                        .otherwise(True).cast("int"),
            "ending": F.length(F.regexp_extract(_plain(s.match), r"\.([A-Za-z]+)$", 1)),
            "plus": s.match.startswith("+").cast("int"),
            "joined_before": s.before.rlike(r"[\w.\-]$").cast("int"),
            "joined_after": s.after.rlike(r"^[\w\-]").cast("int"),
            "calling": s.before.rlike(_CALLING).cast("int"), "version": s.before.rlike(_VERSION).cast("int"),
            "number_near": F.concat(s.before, s.after).rlike("[0-9]").cast("int"),
        }
        return F.struct(s.start.alias("start"), s.kind.alias("kind"), s.end.alias("end"), _evident(s).alias("evident"),
                        *[value.cast("double").alias(name) for name, value in values.items()])

    return F.transform(spans, described)


_FORMAT = ("kind", "digits", "size", "marks", "checked", "ending", "plus", "joined_before", "joined_after", "calling",
           "version", "number_near")


def propose(docs: DataFrame) -> DataFrame:
    """The documents with `strict` spans and scored-to-be `proposals`."""
    text = F.coalesce("text", F.lit(""))
    return docs.withColumns({"strict": _spans(text, STRICT, True), "proposals": _formats(_spans(text, LOOSE, False))})


@dataclass(frozen=True)
class SpanModel:
    """Trees as (feature, threshold, left, right) or leaf values, with the weights of the
    trees and each kind's lowest accepted margin. A kind without one accepts no proposals."""

    trees: tuple
    thresholds: dict[int, float]

    def margin(self, span: Column) -> Column:
        def value(node) -> Column:
            if not isinstance(node, tuple):
                return F.lit(float(node))
            feature, threshold, left, right = node
            return F.when(span[_FORMAT[feature]] <= threshold, value(left)).otherwise(value(right))

        return sum((value(tree) * weight for weight, tree in self.trees), F.lit(0.0))

    def accepts(self, span: Column) -> Column:
        least = F.coalesce(*[F.when(span.kind == k, t) for k, t in self.thresholds.items()], F.lit(None)) \
            if self.thresholds else F.lit(None).cast("double")
        return F.coalesce(self.margin(span) >= least, F.lit(False))


def _tree(node):
    if node.getClass().getSimpleName() == "LeafNode":
        return node.prediction()
    split = node.split()
    return split.featureIndex(), split.threshold(), _tree(node.leftChild()), _tree(node.rightChild())


def fit_spans(proposed: DataFrame, recall: float = 0.98) -> SpanModel:
    """Fit the trees on all proposals and set each kind's threshold.

    Proposals that look the same to the trees are one row, weighted by their number. A
    threshold lets the given share of a kind's evident proposals pass, or fewer where more than
    the rest of the others would. A kind without evident proposals accepts none. If all are evident,
    there is nothing to tell apart, and all are accepted.
    """
    formats = proposed.select(F.explode("proposals").alias("span")).groupBy(
        F.col("span.evident").cast("double").alias("label"),
        *[F.col(f"span.{name}").cast("double").alias(name) for name in _FORMAT]).agg(F.count("*").alias("n"))
    # In a fixed order, so that another fit adds up the same way.
    formats = stored(formats.sortWithinPartitions("label", *_FORMAT), "formats")
    found = {(row["kind"], row["label"]) for row in formats.select("kind", "label").distinct().collect()}
    if len({label for _, label in found}) < 2:
        return SpanModel((), {int(kind): 0.0 for kind, label in found if label})
    vectors = VectorAssembler(inputCols=list(_FORMAT), outputCol="format").transform(formats)
    fitted = GBTClassifier(featuresCol="format", labelCol="label", weightCol="n", maxIter=10, maxDepth=4,
                           maxBins=MOST_BINS, seed=7).fit(vectors)
    trees = tuple((weight, _tree(tree._java_obj.rootNode())) for weight, tree in
                  zip(fitted.treeWeights, fitted.trees))
    margin = SpanModel(trees, {}).margin(F.struct(*_FORMAT)).alias("margin")
    of = lambda label, share: F.percentile(F.when(F.col("label") == label, F.col("margin")), F.lit(share), F.col("n"))
    least = formats.select("kind", "label", "n", margin).groupBy("kind").agg(
        of(1, 1 - recall).alias("evident"), of(0, recall).alias("others")).where("evident IS NOT NULL").collect()
    return SpanModel(trees, {int(row["kind"]): max(row["evident"], row["others"] or row["evident"]) for row in least})


def find_personal_data(docs: DataFrame) -> DataFrame:
    """The documents with `strict` and `spans`, both arrays of (start, kind, end, ...), by start.

    Places are in characters, the end exclusive, and kinds are numbered as in KINDS. A null
    text has no spans. Every row is searched by itself, and columns named `strict` or `spans`
    are replaced.
    """
    proposed = propose(docs.drop("strict", "spans", "proposals"))
    model = fit_spans(proposed)
    bare = lambda s: F.struct(s.start.alias("start"), s.kind.alias("kind"), s.end.alias("end"))
    added = F.transform(F.filter("proposals", model.accepts), bare)
    return proposed.withColumn("strict", F.transform("strict", bare)).withColumn(
        "spans", _distinct(F.sort_array(F.concat(F.transform("strict", bare), added)))).drop("proposals")


def _distinct(spans: Column) -> Column:
    """Sorted spans, each once."""
    # In a one-element array they are computed once, not for each of them.
    return F.flatten(F.transform(F.array(spans), lambda own: F.filter(
        own, lambda s, k: (k == 0) | (s != F.get(own, k - 1)))))


def redact(found: DataFrame) -> DataFrame:
    """Put a mark such as `[EMAIL]` in the place of each span; overlapping ones get one mark."""
    def step(done: Column, s: Column) -> Column:
        fresh = s.start >= done.at
        between = F.substr("text", done.at + 1, F.greatest(s.start - done.at, F.lit(0)))
        mark = F.element_at(F.array(*[F.lit(f"[{kind.upper()}]") for kind in KINDS]), s.kind + 1)
        return F.struct(F.greatest(done.at, s.end).alias("at"), F.when(
            fresh, F.concat(done.parts, F.array(between, mark))).otherwise(done.parts).alias("parts"))

    start = F.struct(F.lit(0).alias("at"), F.expr("array()").cast("array<string>").alias("parts"))
    text = F.aggregate("spans", start, step, lambda done: F.concat(
        F.array_join(done.parts, ""), F.substr("text", done.at + 1, F.length("text"))))
    return found.withColumn("text", F.when(F.size("spans") > 0, text).otherwise(F.col("text")))


def describe(spans: str) -> Column:
    """Spans as `kind:start:end`, comma-joined."""
    names = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(
        ":", F.element_at(names, s.kind + 1), s.start, s.end)), ",")
