"""The whole pipeline over documents whose other columns are named like the operators' own."""

import corpus_pipeline

# Made up for the test: good texts, junk, a near copy, a benchmark passage and an address.
PASSAGE = "the quick brown fox jumps over the lazy dog near the old mill"
OWN = ["measured", "quality", "found", "kept_id", "kept_key", "strict", "spans", "proposals", "row", "label"]


def prose(seed, words=120):
    return " ".join(f"w{seed * 7 + k * k % 97}x{k}" for k in range(words)) + "."


def test_pipeline_with_clashing_columns(spark, scratch_dir):
    texts = {1: prose(1), 2: prose(2), 3: prose(1) + " end", 4: prose(4) + f" {PASSAGE} " + prose(5), 5: "# * $ %",
             6: prose(6) + " write to a.b@c.de", 7: None, 8: ""}
    columns = ["doc_id long", "text string", "lang string", "source string", "n_chars long", *[f"{c} string" for c in OWN]]
    rows = [(k, text, "en", "s", len(text or ""), *OWN) for k, text in texts.items()]
    docs = spark.createDataFrame(rows, ", ".join(columns))
    spark.createDataFrame([(1, PASSAGE)], "item_id long, text string").write.parquet(f"{scratch_dir}/benchmark.parquet")
    kept = {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = corpus_pipeline.stored(stage(spark, docs, scratch_dir), "stage")
        found = docs.collect()
        kept[name] = {r.doc_id for r in found}
        assert docs.columns == [c.split()[0] for c in columns] and all(r[5:] == tuple(OWN) for r in found)
    assert kept == {"quality rules": {1, 2, 3, 4, 6}, "near duplicates": {1, 2, 4, 6},
                    "benchmark decontamination": {1, 2, 6}, "personal data": {1, 2, 6}}
    last = next(r for r in found if r.doc_id == 6)
    assert last.text.endswith("write to [EMAIL].") or last.text.endswith("write to [EMAIL]")
    assert last.n_chars == len(last.text)
    docs.write.parquet(f"{scratch_dir}/documents.parquet")
    assert {r.doc_id for r in corpus_pipeline.run(spark, scratch_dir).collect()} == {1, 2, 6}


def test_redaction_learns_from_every_document(spark, scratch_dir):
    # Made up for the test: one phone number among very many addresses.
    rows = [(k, " ".join(f"10.{k}.0.{i}" for i in range(200))) for k in range(200)]
    docs = spark.createDataFrame(rows + [(200, "Call 1-555-123-4567.")], "doc_id long, text string")
    redacted = corpus_pipeline.redact_personal_data(spark, docs, scratch_dir)
    assert redacted.where("doc_id = 200").first().text == "Call [PHONE]."
