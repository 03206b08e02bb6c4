"""One function per query over the corpus tables; each takes (spark, folder) and returns a DataFrame."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from . import (collocations, decontamination, hilbert, html_text, importance, language, licenses, line_quality, near_duplicates,
               packing, personal_data, quality_model, toxicity)


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def find_personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in every document: counts per base kind, a digest of the base spans, and all spans."""
    found = personal_data.find_personal_data(_table(spark, folder, "documents"))
    counts = [personal_data.count_kind(F.col("pii_base"), n).alias(f"n_{kind}") for n, kind in enumerate(personal_data.KINDS)]
    return found.select("doc_id", *counts, F.sha2(personal_data.span_list(F.col("pii_base")), 256).alias("base_sha256"),
                        personal_data.span_list(F.col("pii_spans")).alias("spans"))


def shard_by_curve(spark: SparkSession, folder: str) -> DataFrame:
    """All documents in 24 shards along a Hilbert curve over source, language and length, with equal row counts."""
    placed = hilbert.shard_by_curve(_table(spark, folder, "documents"), 24)
    return placed.select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
                         F.lit(None).cast("int").alias("grown_shard"), "curve")


def clean_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Text statistics and the line-first verdict for every document."""
    return line_quality.score_lines(_table(spark, folder, "documents")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "lost_share")


def find_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """Licence notices found in the documents, one row per document and licence."""
    return licenses.find_licenses(_table(spark, folder, "documents"))


def group_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """The near-duplicate group of every document, and whether it is the one that stays."""
    return near_duplicates.group_near_duplicates(_table(spark, folder, "documents"))


def find_benchmark_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that hold a benchmark item, exact or edited, with the item and the alignment score."""
    return decontamination.find_benchmark_copies(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))


def pack_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents in sequences of at most 2048 tokens, one row per piece."""
    return packing.pack_documents(_table(spark, folder, "documents"))


def extract_page_text(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every page, and its length in code points."""
    found = html_text.extract_text(_table(spark, folder, "pages").select("page_id", "url", "html"))
    return found.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))


def _held_out() -> Column:
    """A fifth of the documents, by a checksum of their id, never takes part in training."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0


def score_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document, from a model trained on the labels outside the held-out fifth."""
    docs, labels = _table(spark, folder, "documents"), _table(spark, folder, "labels").where(~_held_out())
    model = toxicity.fit(*toxicity.training_sample(docs, labels))
    scored = toxicity.score_documents(docs, model)
    return scored.select("doc_id", _held_out().alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"),
                         F.size("spans").alias("n_spans"), "spans")


def score_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of every document, from a model trained on the labels outside the held-out fifth."""
    scored = quality_model.score_quality(_table(spark, folder, "documents"), _table(spark, folder, "labels").where(~_held_out()))
    return scored.select("doc_id", _held_out().alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))


def mine_phrases(spark: SparkSession, folder: str) -> DataFrame:
    """The 2,000 phrases of two to four words per language whose words most belong together."""
    return collocations.mine_collocations(_table(spark, folder, "documents"))


def predict_language(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document, from a model trained on two thirds of them, chosen by a checksum of their id."""
    docs = _table(spark, folder, "documents")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1, F.lit(False))
    predicted = language.predict_language(docs, language.fit(docs.where(~held_out)))
    return predicted.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def draw_like_benchmark(spark: SparkSession, folder: str) -> DataFrame:
    """A tenth of the documents of 20 words or more, drawn in proportion to how much they resemble the benchmark's texts."""
    return importance.resample(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))
