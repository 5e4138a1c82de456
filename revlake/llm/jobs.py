"""Jobs over a folder of corpus tables; each returns the full result for its table."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import Window
from pyspark.sql import functions as F

from revlake.llm import (
    alignment, classifier, decontamination, infilling, language_id, language_model, near_duplicates, packing,
    passages, personal_data, quality, token_store,
)
from revlake.llm.storage import documents, stored


def tokenizer_path(name: str = "byte_bpe_50k.json") -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The pieces of all documents in sequences of 1024 tokens, with a checksum of their ids."""
    return packing.pack(documents(spark, folder), tokenizer_path(), content="ids_crc32")


def token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's place and checksum in the token files, fetched by key after writing."""
    docs = documents(spark, folder)
    store = token_store.write_store(docs, tokenizer_path())
    found = token_store.fetch(spark, store, docs, "ids_crc32")
    # One row per file: small enough to add up in one task.
    before = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    sizes = (token_store.read_sizes(spark, store)
             .withColumn("base", F.coalesce(F.sum("size").over(before), F.lit(0))))
    return found.join(sizes, "shard").select(
        "doc_id", (F.col("base") + F.col("offset")).alias("start"), "n_tokens", "ids_crc32")


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """What the quality rules measured in every document, and whether it is kept."""
    measured = quality.measure(documents(spark, folder).select("doc_id", "text")).drop("text")
    judged = quality.judge(stored(measured, "quality"))
    return judged.select("doc_id", "measured.n_words", "measured.word_chars", "measured.n_symbols",
                         "measured.n_dup_lines", "measured.n_repeat_words", "base_failed", "kept",
                         "quality")


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """How much of each document lies in benchmark passages, and of which items."""
    found = decontamination.find_contamination(
        documents(spark, folder), spark.read.parquet(f"{folder}/benchmark.parquet"), ["doc_id"])
    n_hit = F.size("found.hits").cast("long")
    return found.select("doc_id", "found.n_words", n_hit.alias("n_hit"),
                        F.size("found.items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("found.items", ","), 256).alias("items_sha256"),
                        (n_hit > 0).alias("contaminated"))


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Quality scores of all documents, learned from the labels outside the held-out fifth."""
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    labels = spark.read.parquet(f"{folder}/labels.parquet").where(~held_out)
    docs = documents(spark, folder)
    model = classifier.train(docs, labels.select("doc_id", F.col("quality").alias("label")))
    return classifier.score(docs, model).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))


def personal_data_spans(spark: SparkSession, folder: str) -> DataFrame:
    """The personal data in every document: strict finds by kind, and all spans."""
    found = personal_data.find_personal_data(documents(spark, folder).select("doc_id", "text"))
    counts = [F.size(F.filter("strict", lambda s: s.kind == k)).cast("long").alias(f"n_{kind}")
              for k, kind in enumerate(personal_data.KINDS)]
    return found.select("doc_id", *counts, F.sha2(personal_data.describe("strict"), 256).alias("base_sha256"),
                        personal_data.describe("spans").alias("spans"))


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's group of near duplicates, linked where sets share 85 % of their union."""
    return near_duplicates.find_groups(documents(spark, folder), 85).drop("text_key", "component_key")


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Passages of the documents that repeat an earlier one, to be removed."""
    return passages.repeated_passages(documents(spark, folder))


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """How usual each document's word pairs are in the rest of the corpus."""
    return language_model.score(documents(spark, folder))


def infilling_documents(spark: SparkSession, folder: str) -> DataFrame:
    """How each document is rearranged to learn filling in, with digests of the output and
    of the document rebuilt from it."""
    return infilling.fingerprints(documents(spark, folder))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's language, learned from the documents outside the held-out quarter."""
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2
    docs = documents(spark, folder)
    network = language_id.train(docs.where(~held_out))
    return language_id.predict(docs, network).select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def aligned_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """How two tokenizers' tokens of each document line up, and how usual their pairs are."""
    return alignment.align(documents(spark, folder), tokenizer_path(), tokenizer_path("piece_bpe_32k.model"))
