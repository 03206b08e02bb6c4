"""Prepare a text corpus for language-model training: clean, deduplicate, decontaminate, redact and pack.

Each stage takes (spark, docs, folder) and returns a DataFrame. All but the
last return the columns of ``documents``; the last returns token pieces in
training sequences. A runner may store each stage's result and pass the stored
table on, which also lets a stopped run resume at a stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dashcart.llm import decontamination, line_quality, near_duplicates, packing, personal_data


def clean_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop failing lines, and the documents that fail the text rules or lose too much."""
    # The whole row travels as one column, so that no column of the corpus meets one of the statistics.
    rows = docs.select("text", F.struct("*").alias("document"))
    kept = line_quality.score_lines(rows).where("kept")
    new = {"text": F.col("clean_text"), "n_chars": F.length("clean_text").cast("long")}
    return kept.select(*[new.get(c, F.col("document")[c]).alias(c) for c in docs.columns])


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of every group of near copies."""
    return near_duplicates.keep_one_per_group(docs)


def drop_benchmark_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that hold a benchmark item."""
    return decontamination.without_benchmark_copies(docs, spark.read.parquet(f"{folder}/benchmark.parquet"))


def redact_personal_data(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Replace personal data by its kind in square brackets."""
    return personal_data.redact(docs).withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Tokenise and pack into sequences of at most 2048 tokens."""
    return packing.pack_documents(docs)


STAGES = [
    ("quality rules", clean_lines),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_copies),
    ("personal data", redact_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the ``documents`` table in ``folder``."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for _, stage in STAGES:
        docs = stage(spark, docs, folder)
    return docs
