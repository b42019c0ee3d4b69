"""Ready queries over a folder of tables: ``documents``, ``labels``, ``benchmark`` and ``pages``.

Each takes the session and the folder, reads its tables whole and returns the operator's full result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from alertflow.llm import (
    chunked_bpe,
    decontaminate,
    divergence,
    length_buckets,
    line_rules,
    packing,
    simhash,
    substring_dedup,
    toxicity,
    url_rules,
    weak_quality,
)
from alertflow.sources.tables import table_path


def table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(base_dir, name))


def near_duplicate_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each document's fingerprint and the smallest id among its near-duplicates."""
    return simhash.near_duplicates(table(spark, base_dir, "documents"))


def packed_token_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """All documents as rows of 4,096 token ids."""
    return packing.pack(table(spark, base_dir, "documents"))


def document_toxicity(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each document's expected severity of abuse."""
    return toxicity.severity(table(spark, base_dir, "documents"), table(spark, base_dir, "labels"))


def document_quality(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each document's quality, learnt without labels, and whether to keep it."""
    return weak_quality.quality(table(spark, base_dir, "documents"))


def line_cleaning_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each document's counts and whether it survives cleaning by lines."""
    return line_rules.clean_lines(table(spark, base_dir, "documents")).drop("clean_text")


def repeated_text_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """How much of each document earlier documents hold already, and a digest of the rest."""
    cut = substring_dedup.without_repeats(table(spark, base_dir, "documents"))
    return cut.select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.octet_length("kept")).alias("n_removed"),
        F.size("span_starts").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def benchmark_leaks(spark: SparkSession, base_dir: str) -> DataFrame:
    """The documents that hold a benchmark item, with the item and how much of it they cover."""
    return decontaminate.contaminated(table(spark, base_dir, "documents"), table(spark, base_dir, "benchmark"))


def page_verdicts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each page's host and path, and whether to fetch it."""
    return url_rules.judge_urls(table(spark, base_dir, "pages"))


def batches_by_length(spark: SparkSession, base_dir: str) -> DataFrame:
    """All documents in training batches of similar length."""
    return length_buckets.length_batches(table(spark, base_dir, "documents"))


def source_divergence(spark: SparkSession, base_dir: str) -> DataFrame:
    """How far the sources of each language are from each other, and their typical terms."""
    return divergence.divergences(table(spark, base_dir, "documents"))


def encoded_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Digests of every document's token ids and of the text that they decode to."""
    return chunked_bpe.digests(chunked_bpe.encode_documents(table(spark, base_dir, "documents")))
