"""From raw documents to packed training sequences, in five stages.

Each stage takes (spark, docs, folder) and returns the documents it keeps; the last returns
the pieces of packed sequences. The stages' results are written as Parquet between them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revlake.llm import decontamination, near_duplicates, packing, personal_data, quality
from revlake.llm.jobs import tokenizer_path
from revlake.llm.storage import documents, stored


def _apart(docs: DataFrame) -> DataFrame:
    """Id and text, with all else in `row`, so that no other column meets the operators' own."""
    others = [F.col(f"`{name}`") for name in docs.columns if name not in ("doc_id", "text")]
    return docs.select("doc_id", "text", F.struct(F.lit(0).alias("_"), *others).alias("row"))


def _whole(apart: DataFrame, docs: DataFrame) -> DataFrame:
    """The rows with the columns of `docs` again."""
    return apart.select(*[name if name in ("doc_id", "text") else F.col(f"row.`{name}`") for name in docs.columns])


def keep_good(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that the quality rules reject."""
    judged = quality.judge(stored(quality.measure(_apart(docs)), "measured"))
    return _whole(judged.where("kept"), docs)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near duplicates: the smallest id's, then the smallest key's."""
    first = F.col("kept") & (F.col("text_key") == F.col("component_key"))
    groups = near_duplicates.find_groups(docs.select("doc_id", "text")).where(first).select(
        F.col("doc_id").alias("kept_id"), F.col("text_key").alias("kept_key")).distinct()
    same = F.col("doc_id").eqNullSafe(F.col("kept_id")) & (F.xxhash64("text") == F.col("kept_key"))
    # Copies of a row share its id, and one of them stays.
    return _whole(_apart(docs).join(groups, same, "left_semi").dropDuplicates(["doc_id", "text"]), docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that hold ten words in a row of a benchmark item."""
    benchmark = decontamination.full_length(spark.read.parquet(f"{folder}/benchmark.parquet"))
    found = decontamination.find_contamination(_apart(docs), benchmark)
    return _whole(found.where(F.size("found.hits") == 0), docs)


def redact_personal_data(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Put marks in the place of personal data."""
    redacted = _whole(personal_data.redact(personal_data.find_personal_data(_apart(docs))), docs)
    return redacted.withColumn("n_chars", F.length("text").cast("long")) if "n_chars" in docs.columns else redacted


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Pack what is left into sequences of 1024 tokens."""
    return packing.pack(docs, tokenizer_path())


STAGES = [
    ("quality rules", keep_good),
    ("near duplicates", keep_one_of_each_group),
    ("benchmark decontamination", drop_contaminated),
    ("personal data", redact_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    docs = documents(spark, folder)
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, folder), "stage")
    return docs
