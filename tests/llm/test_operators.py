"""The corpus operators on small rows, against plain statements of what they return."""

import math
import os
import re
import time
import tracemalloc
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from revlake.llm import (
    chat, classifier, decontamination, language_model, near_duplicates, packing, passages, personal_data,
    quality, token_store,
)

TOKENIZER = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
PROSE = " ".join(f"word{i} of text{i * 7 % 50}" for i in range(40))
# Made up for the tests: odd texts, copies, and columns named like the operators' own.
TEXTS = [PROSE, PROSE, PROSE + " end", None, "", " ", "a", "one two  three\n\n\nfour", "Ünï\x00códe " * 30,
         "x " * 5000, "mail a.b@c.de or 10.0.0.1", "\n".join(["same line here"] * 9),
         "two <|endoftext|> ends\n\nhere"]
SCHEMA = "doc_id long, text string, found string, measured string, spans string, label string"


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, text, "x", "y", "z", "l") for i, text in enumerate(TEXTS)]
    return spark.createDataFrame(rows + [rows[0], (None, PROSE, None, None, None, None)], SCHEMA)


@pytest.fixture(scope="module")
def none(spark):
    return spark.createDataFrame([], SCHEMA)


def token_ids(text):
    tokenizer = Tokenizer.from_file(TOKENIZER)
    return tokenizer.encode(text or "", add_special_tokens=False).ids + [0]


def test_packing_places_every_token_once(docs, none):
    pieces = packing.pack(docs, TOKENIZER).collect()
    stored = Counter()
    for p in pieces:
        ids = np.frombuffer(p.ids, "<u4").tolist()
        assert len(ids) == p.length
        stored.update((p.doc_id, p.start + k, i) for k, i in enumerate(ids))
    assert stored == Counter((row.doc_id, k, i) for row in docs.collect() for k, i in enumerate(token_ids(row.text)))
    sequences = {}
    for p in sorted(pieces, key=lambda p: (p.sequence_id, p.offset)):
        assert p.offset == sequences.get(p.sequence_id, 0)
        sequences[p.sequence_id] = p.offset + p.length
    assert all(n == 1024 or (n < 1024 and n & (n - 1) == 0) for n in sequences.values())
    assert packing.pack(none, TOKENIZER).count() == 0


def test_packing_joins_similar_documents_from_all_over_the_table(spark):
    topics = ["harbour pilot anchor tide vessel", "oven flour yeast dough crust", "goal referee penalty striker league",
              "violin sonata tempo chord opera"]
    # Neighbouring rows are of different topics; each shard has room for one topic's rows.
    rows = [(i, " ".join(np.random.default_rng(i).choice(topics[i % 4].split(), 100))) for i in range(160)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(8)
    together = {}
    for piece in packing.pack(docs, TOKENIZER, 256, 5000).collect():
        together.setdefault(piece.sequence_id, []).append(piece.doc_id % 4)
    mixed = sum(len(set(found)) > 1 for found in together.values())
    assert mixed <= len(together) / 10


def test_packing_counts_the_terms_of_many_short_documents_at_once(spark):
    texts = spark.range(0, 200_000, 1, 1).select(F.col("id").alias("doc_id"), F.lit("a few words").alias("text"))
    cut = packing._cut(texts, TOKENIZER, 1024, "ids", packing._PIECES.format("ids", "binary"))
    started = time.monotonic()
    frequency = packing._document_frequencies(cut)
    took = time.monotonic() - started
    assert {k: int(frequency[k]) for k in np.flatnonzero(frequency)} == dict.fromkeys(token_ids("a few words"), 200_000)
    assert took < 12, took


def test_packing_ranks_the_best_neighbours_like_all():
    draw = np.random.default_rng(2)
    texts = [draw.integers(1, 60, draw.integers(1, 30)) for _ in range(300)]
    index, unused = packing.Bm25(texts, draw.random(60)), draw.random(300) < 0.7
    terms = [set(ids.tolist()) for ids in texts]
    everyone = index.neighbours(0, unused, 10 ** 6)
    assert sorted(everyone) == np.flatnonzero(unused).tolist()
    assert terms[everyone[0]] & terms[0]
    for room in (0, 1, 40, 200, 450, 2000):
        enough = next(n for n in range(1, 301) if sum(len(texts[k]) for k in everyone[:n]) >= room)
        assert index.neighbours(0, unused, room) == everyone[:enough]


def test_token_store_round_trip(spark, docs):
    store = token_store.write_store(docs, TOKENIZER)
    read = token_store.fetch(spark, store, docs).orderBy("shard", "offset").collect()
    assert [r.doc_id for r in read] == [None, 0, 0, *range(1, len(TEXTS))]
    texts = {None: PROSE, **dict(enumerate(TEXTS))}
    for r in read:
        assert np.frombuffer(r.ids, "<u4").tolist() == token_ids(texts[r.doc_id])
    missing = spark.createDataFrame([(99,), (3,)], "doc_id long")
    assert [r.doc_id for r in token_store.fetch(spark, store, missing).collect()] == [3]


def test_chats_are_read_back(spark):
    # Made up for the test: turns that quote control strings.
    texts = [r"<|end|> <\|text|> \ <\\|", "", None, "<|turn|>assistant<|text|>no", "### </turn>"]
    rows = [(1, i, ("user", "assistant")[i % 2], t) for i, t in enumerate(texts + ["ok"])]
    rows += [(2, 0, "assistant", "first"), (3, None, None, None), (None, 1, "user", "a")]
    made = chat.format_chats(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string"))
    got = {r.conv_id: r for r in made.select("conv_id", "in_order", chat.read_turns(F.col("formatted")).alias("turns"),
                                             chat.read_learned(F.col("segments")).alias("learned")).collect()}
    assert [tuple(t) for t in got[1].turns] == [(role, text or "") for _, _, role, text in rows[:6]]
    assert got[1].learned == ["", texts[3], "ok"]
    assert [got[k].in_order for k in (1, 2, 3, None)] == [True, False, False, False]


def test_quality_measures_and_votes(docs, none):
    judged = quality.judge(quality.measure(docs)).collect()
    assert len(judged) == len(TEXTS) + 2
    by_id = {r.doc_id: r for r in judged}
    assert by_id[0].kept and not by_id[3].kept and by_id[9].base_failed
    lines = by_id[11].measured
    assert (lines.n_words, lines.n_dup_lines, lines.n_repeat_words) == (27, 8, 27)
    assert quality.judge(quality.measure(none)).count() == 0


def test_near_duplicates_and_copies(docs, none):
    groups = {r.doc_id: r for r in near_duplicates.find_groups(docs).collect()}
    assert [groups[i].component_id for i in range(len(TEXTS))] == [0, 0, 0, *range(3, len(TEXTS))]
    assert groups[None].component_id == 0 and not groups[None].kept
    assert groups[6].n_shingles == 1 and groups[3].n_shingles == groups[5].n_shingles == 0
    assert near_duplicates.find_groups(none).count() == 0


def test_one_near_copy_stays_without_usable_ids(spark):
    texts = [f"{PROSE} {PROSE.replace('word', 'term')} ending {k}" for k in range(3)]
    for doc_id in (None, 7):
        rows = [(doc_id, text) for text in texts + texts[:1]] + [(doc_id, "quite another text of its own")]
        kept = corpus_pipeline.keep_one_of_each_group(spark, spark.createDataFrame(rows, "doc_id long, text string"), "")
        found = [r.text for r in kept.collect()]
        assert len(found) == 2 and rows[-1][1] in found


def test_benchmark_passages(spark, docs, none):
    words = PROSE.split()
    items = [(7, " ".join(words[5:20]).upper()), (8, "three FOUR"), (9, None), (None, "zz"), (8, "three four")]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    found = {r.doc_id: r.found for r in decontamination.find_contamination(docs, benchmark).collect()}
    assert found[0].hits == list(range(5, 20)) and found[0]["items"] == ["7"]
    assert found[7].hits == [2, 3] and found[7]["items"] == ["8"]
    assert found[3].hits == found[8].hits == []
    assert decontamination.find_contamination(none, benchmark).count() == 0


def test_short_benchmark_items_delete_no_document(spark, scratch_dir):
    passage = "ten words in a row are enough to tell this"
    spark.createDataFrame([(1, "Yes"), (2, passage)], "item_id long, text string").write.parquet(
        f"{scratch_dir}/benchmark.parquet")
    docs = spark.createDataFrame([(1, "yes it rains"), (2, f"so {passage} apart")], "doc_id long, text string")
    assert [r.doc_id for r in corpus_pipeline.drop_contaminated(spark, docs, scratch_dir).collect()] == [1]


def test_personal_data_is_found_and_redacted(docs, none):
    found = personal_data.redact(personal_data.find_personal_data(docs))
    texts = {r.doc_id: r.text for r in found.collect()}
    assert texts[10] == "mail [EMAIL] or [IP]"
    assert all(texts[i] == text for i, text in enumerate(TEXTS) if i != 10)
    assert personal_data.find_personal_data(none).count() == 0


def test_personal_data_in_other_spellings(spark):
    # Made up for the test: addresses and numbers that avoid the usual forms, and things like them.
    rows = [(k, f"Write to name{k} (at) host (dot) org, or 1-555-123-{4000 + k}.") for k in range(100)]
    clean = [(k, f"In version 4.{k}.12 we (at last) saw 300.1.2.{k} and 1234 5678 9012 34{k:02d} {k}") for k in range(100, 150)]
    found = personal_data.find_personal_data(spark.createDataFrame(rows + clean, "doc_id long, text string"))
    kinds = {r.doc_id: [personal_data.KINDS[s.kind] for s in r.spans] for r in found.collect()}
    assert all(kinds[k] == ["email", "phone"] for k, _ in rows)
    assert sum(map(len, (kinds[k] for k, _ in clean))) <= 5


def test_a_single_phone_number_among_many_addresses(spark):
    # Made up for the test: the model must learn from the one number, too.
    rows = [(k, " ".join(f"10.{k}.0.{i}" for i in range(200))) for k in range(200)]
    table = spark.createDataFrame(rows + [(200, "Call 1-555-123-4567.")], "doc_id long, text string")
    found = personal_data.find_personal_data(table).where("doc_id = 200").first()
    assert [(s.start, s.end, personal_data.KINDS[s.kind]) for s in found.spans] == [(5, 19, "phone")]


def test_rare_formats_among_very_many(spark):
    # Made up for the test: four evident proposals, each with a mark of its own, among 1.5 million formats.
    marks = ["plus", "joined_before", "calling", "version"]
    values = {name: F.lit(0.0) for name in personal_data._FORMAT} | {
        "size": F.col("id") % 120, "digits": F.floor(F.col("id") / 120) % 120, "marks": F.floor(F.col("id") / 14_400),
        **{name: (F.col("id") == 300_000 * k + 7_260).cast("int") for k, name in enumerate(marks)}}
    evident = F.col("id").isin([300_000 * k + 7_260 for k in range(len(marks))])
    span = F.struct(evident.alias("evident"), *[value.cast("double").alias(name) for name, value in values.items()])
    proposed = spark.range(1_500_000).select(F.array(span).alias("proposals"))
    model = personal_data.fit_spans(proposed)
    accepted = proposed.select(F.explode("proposals").alias("span")).where(model.accepts(F.col("span")))
    assert accepted.groupBy("span.evident").count().collect() == [(True, len(marks))]


def test_personal_data_in_long_texts(spark):
    # Made up for the test: an endless word, and very many addresses.
    addresses = " ".join(f"10.0.{k % 250}.{k // 250}" for k in range(10_000))
    rows = [(1, "x" * 1_000_000 + " a.b@c.de"), (2, addresses), (3, "a@b.c_d@e.f")]
    started = time.monotonic()
    found = personal_data.redact(personal_data.find_personal_data(spark.createDataFrame(rows, "doc_id long, text string")))
    texts = {r.doc_id: (len(r.strict), r.text) for r in found.collect()}
    assert time.monotonic() - started < 60
    assert texts == {1: (1, "x" * 1_000_000 + " [EMAIL]"), 2: (10_000, " ".join(["[IP]"] * 10_000)), 3: (2, "[EMAIL][EMAIL]")}


def test_classifier_tells_held_out_texts(spark):
    # Made up for the test: shouted texts are the bad ones.
    rows = [(i, (PROSE.upper() + "!!!" * 9) if i % 3 == 0 else f"{PROSE} {i}", int(i % 3 > 0)) for i in range(150)]
    table = spark.createDataFrame(rows + [(200, None, None), (201, "", None)], "doc_id long, text string, label int")
    model = classifier.train(table, table.where("doc_id < 100"))
    scores = {r.doc_id: r.score for r in classifier.score(table, model).collect()}
    assert len(scores) == 152 and all(0 <= s <= 1 for s in scores.values())
    assert all((scores[i] >= 0.5) == (i % 3 > 0) for i in range(100, 150))


def test_repeated_passages(spark, none):
    passage = "It was a cold day in the old town. Nobody had seen the river so still before that night. " \
              "The lamps along the bridge burned low and blue."
    rows = [(1, f"Start here. {passage} More follows."), (2, f"Something else. {passage} Other end."), (3, "Short one."), (4, None)]
    found = passages.repeated_passages(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert [(r.doc_id, r.first_doc_id) for r in found] == [(2, 1)]
    assert rows[1][1][found[0].start:found[0].end].strip() == passage
    assert passages.repeated_passages(none).count() == 0


def test_passages_inside_sentences_and_short_lines(spark):
    passage = " ".join(f"step{k}" + "." * (k == 14) for k in range(30))
    rows = [(1, f"We saw {passage} here\nShare this page\nold"), (2, f"They heard  {passage} there\nnew"),
            (3, "News\nshare  this page\nmore"), (4, f"only {passage[:90]} in part")]
    found = passages.repeated_passages(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    texts = dict(rows)
    assert sorted((r.doc_id, texts[r.doc_id][r.start:r.end], r.n_words, r.first_doc_id) for r in found) == [
        (2, passage, 30, 1), (3, "share  this page", 3, 1)]


def test_a_text_that_repeats_itself_keeps_one_occurrence(spark):
    # Made up for the test: three words in a cycle.
    text = " ".join(["round", "and", "about"] * 30)
    table = spark.createDataFrame([(1, text)], "doc_id long, text string")
    found = passages.repeated_passages(table).collect()
    assert [(r.start, r.end) for r in found] == [(len(" ".join(text.split()[:27])) + 1, len(text))]


def plain_passages(rows, least_words):
    """Spans of words in windows or lines that stand at a lower place, too, by comparing words."""
    units, words = [], []
    for row, (doc_id, text) in enumerate(rows):
        found = list(re.finditer(r"\S+", text or ""))
        own = [match.group().lower() for match in found]
        line = [text[:match.start()].count("\n") for match in found]
        words.append(found)
        rank = (doc_id is not None, doc_id or 0)
        for n in range(len(own) - least_words + 1):
            units.append((("window", *own[n:n + least_words]), rank, n, least_words, row))
        for n in (n for n in range(len(own)) if n == 0 or line[n] > line[n - 1]):
            size = line.count(line[n])
            units.append((("line", *own[n:n + size]), rank, n, size, row))
    lowest = {}
    for key, rank, n, *_ in units:
        lowest[key] = min(lowest.get(key, (rank, n)), (rank, n))
    spans = set()
    for row, (doc_id, _) in enumerate(rows):
        later = sorted((n, n + size) for key, rank, n, size, at in units
                       if at == row and (rank != lowest[key][0] or n >= lowest[key][1] + size))
        runs = []
        for n, stop in later:
            if runs and n <= runs[-1][1]:
                runs[-1][1] = max(runs[-1][1], stop)
            else:
                runs.append([n, stop])
        spans |= {(doc_id, words[row][n].start(), words[row][stop - 1].end(), stop - n) for n, stop in runs}
    return spans


def test_repeated_passages_equal_a_plain_search(spark):
    # Made up for the test: few different words, so passages and lines repeat at all lengths.
    random = np.random.default_rng(3)
    pieces = [" ".join(random.choice(list("abcdefgh"), 9)) for _ in range(12)]
    rows = [(int(k) if k % 9 else None, "".join(
        str(random.choice(pieces))[:random.integers(1, 18)] + random.choice([" ", "  ", "\n", " \n\n"])
        for _ in range(random.integers(0, 9)))) for k in random.integers(0, 60, 80)]
    rows += [rows[5], (3, None), (4, " \n ")]
    found = passages.repeated_passages(spark.createDataFrame(rows, "doc_id long, text string").repartition(5), 6)
    assert {(r.doc_id, r.start, r.end, r.n_words) for r in found.collect()} == plain_passages(rows, 6)


def test_language_model_prefers_usual_pairs(spark, none):
    rows = [(i, "the cat sat on the mat") for i in range(5)] + [(9, "mat the on sat cat the"), (10, None)]
    scores = {r.doc_id: r.score for r in language_model.score(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert scores[0] > scores[9] and scores[10] is None
    assert language_model.score(none).count() == 0


def test_language_model_scores_equal_plain_counts(docs):
    rows = [(row.doc_id, re.findall(r"[^\x20\x09-\x0D]+", (row.text or "").lower())) for row in docs.collect()]
    seen = Counter(word for _, words in rows for word in words)
    together = Counter(gram for _, words in rows for gram in [*zip(words, words[1:]), *zip(words, words[1:], words[2:])])

    def value(words, i):
        a, b, cost = words[i - 1], words[i], 1
        if i > 1:
            if together[words[i - 2], a, b] > 1:
                return (together[words[i - 2], a, b] - 1) / (together[words[i - 2], a] - 1)
            cost = 0.4
        if together[a, b] > 1:
            return cost * (together[a, b] - 1) / max(seen[a] - 1, 1)
        return cost * 0.4 * max(seen[b] - 1, 0.5) / seen.total()

    expected = Counter()
    for doc_id, words in rows:
        scores = [math.log10(value(words, i)) for i in range(1, len(words))]
        expected[doc_id, len(scores), round(sum(scores) / len(scores), 9) if scores else None] += 1
    found = language_model.score(docs.repartition(3)).collect()
    assert Counter((r.doc_id, r.n_pairs, None if r.score is None else round(r.score, 9)) for r in found) == expected


def test_language_model_needs_little_memory_for_a_block():
    # Made up for the test: a block of two documents with random words.
    size, parts = 400_000, 40
    draw = np.random.default_rng(1)
    codes = (draw.random(size) ** 4 * 20_000).astype(np.int32)
    hashes = draw.integers(-1 << 63, (1 << 63) - 1, 20_000)
    block = pa.RecordBatch.from_pylist([{
        "block": "b", "doc_ids": [1, 2], "ends": [size // 3, size], "vocabulary": hashes.tolist(),
        "codes": pa.compress(codes, "zstd", asbytes=True), "n_words": size}])

    def bytes_a_word(work):
        tracemalloc.start()
        result = work()
        peak = tracemalloc.get_traced_memory()[1]
        tracemalloc.stop()
        return result, peak / size

    asked, _ = bytes_a_word(lambda: list(language_model._ask(parts)(iter([block]))))
    _, asking = bytes_a_word(lambda: sum(len(part) for part in language_model._ask(parts)(iter([block]))))
    parts_asked = pa.Table.from_batches(asked)
    answers = pa.concat_tables([language_model._count(parts_asked.slice(k, 1)) for k in range(len(parts_asked))])
    scores, scoring = bytes_a_word(lambda: language_model._score(size, parts)(pa.Table.from_batches([block]), answers))
    assert scores["n_pairs"].to_pylist() == [size // 3 - 1, size - size // 3 - 1]
    assert asking < 80 and scoring < 110


def test_shingle_sketches_fill_every_coordinate():
    for n in (1, 3, 500):
        cells = near_duplicates.sketch(np.arange(n, dtype=np.uint64) + np.uint64(5), np.zeros(n, np.int64), 1)
        assert (cells < np.iinfo(np.uint64).max).all()
