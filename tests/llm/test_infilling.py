"""Rearranged documents against a plain statement of the rules, and back."""

import hashlib
import re

from revlake.llm import infilling

SCHEMA = "doc_id long, text string, form string, output string"
# Made up for the test: empty, marked, repeated, long and non-Latin texts.
TEXTS = [None, "", "a", "two words", "Größe über 12 €\n\n日本語 text", "holds <S> itself", "<P", "x" * 9000, "é" * 50,
         "\x00 zero", "end<"] + [f"Document {k}: some words, and more." for k in range(200)]


def plain_version(doc_id, text):
    text = text or ""
    units = re.findall("[A-Za-z]+|[^A-Za-z]", text)
    n, digest = len(units), hashlib.sha256(f"1:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    h = [int(digest[i:i + 8], 16) for i in range(0, 32, 8)]
    if not text or re.search("<[PSM]>", text) or h[2] % 100 >= 90:
        return n, "plain", None, None, text
    a, b = sorted((h[0] % (n + 1), h[1] % (n + 1)))
    prefix, middle, suffix = "".join(units[:a]), "".join(units[a:b]), "".join(units[b:])
    if h[3] % 100 < 20:
        return n, "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return n, "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


def test_documents_are_rearranged_and_restored(spark):
    rows = [(k, text, "f", "o") for k, text in enumerate(TEXTS)]
    rows += [rows[4], (None, "without an id", None, None), (-3, "below zero", None, None)]
    docs = spark.createDataFrame(rows, SCHEMA)
    expected = sorted((str(row[0]), *plain_version(*row[:2])) for row in rows)
    made = infilling.fill_in_middle(docs)
    assert sorted((str(r.doc_id), *r[1:]) for r in made.collect()) == expected
    assert {row[2] for row in expected} == {"plain", "psm", "spm"}
    back = infilling.restore(made).collect()
    assert sorted((str(r.doc_id), r.text) for r in back) == sorted((str(row[0]), row[1] or "") for row in rows)
    sha = lambda text: hashlib.sha256((text or "").encode()).hexdigest()
    digests = {(r.doc_id, r.output_sha256, r.restored_sha256) for r in infilling.fingerprints(docs).collect()}
    assert digests == {(row[0], sha(plain_version(*row[:2])[-1]), sha(row[1])) for row in rows}


def test_no_documents(spark):
    assert infilling.fill_in_middle(spark.createDataFrame([], SCHEMA)).count() == 0
    assert infilling.fingerprints(spark.createDataFrame([], SCHEMA)).count() == 0
