"""From raw documents to training batches.

Each stage takes the session, the documents that the one before kept and the folder with the other tables, and
returns documents with the same columns; the last returns batches of texts.  Rows are told apart by id and text, so
null or repeated ids do no harm: of rows that are equal in both, one is left after the near-duplicate stage.
Null texts count as empty, texts of any length are read whole, and every stage of an empty table gives an empty one.
"""

from __future__ import annotations

from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from alertflow.llm.decontaminate import contaminated
from alertflow.llm.length_buckets import length_batches
from alertflow.llm.queries import table
from alertflow.llm.simhash import near_duplicates
from alertflow.llm.substring_dedup import without_repeats
from alertflow.llm.weak_quality import quality
from alertflow.session import shared_work_dir



def _keyed(docs: DataFrame) -> tuple[DataFrame, str]:
    """The documents with a key of their id and text, and its name, which no other column has."""
    key = max(docs.columns, key=len) + "_key"
    return docs.withColumn(key, F.struct(F.col("doc_id").alias("id"), F.xxhash64("text").alias("text"))), key


def good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality classifier keeps."""
    docs, key = _keyed(docs)
    kept = quality(docs, id_col=key).where("kept").select(key)
    return docs.join(kept, key, "left_semi").drop(key)


def one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The document with the smallest id of each group of near-duplicates."""
    docs, key = _keyed(docs)
    first = near_duplicates(docs, id_col=key).select(F.col("component_id").alias(key)).distinct()
    return docs.join(first, key, "left_semi").dropDuplicates([key]).drop(key)


def without_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without the passages that earlier ones hold; those of which nothing but white space is left go."""
    others = [c for c in docs.columns if c != "text"]
    cut = without_repeats(docs, whole_characters=True, carry=others)
    text = F.decode("kept", "UTF-8")
    emptied = (F.octet_length("kept") < F.col("n_bytes")) & ~text.rlike(r"\S")
    columns = {c: F.col(f"carried.`{c}`") for c in others} | {"text": text}
    if "n_chars" in others:
        columns["n_chars"] = F.char_length(text).cast(docs.schema["n_chars"].dataType)
    return cut.where(~emptied).select(*(columns[c].alias(c) for c in docs.columns))


def without_benchmark(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no item of the benchmark."""
    docs, key = _keyed(docs)
    leaks = contaminated(docs, table(spark, sf_dir, "benchmark"), id_col=key).select(F.col("doc_id").alias(key)).distinct()
    return docs.join(leaks, key, "left_anti").drop(key)


def batches(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Training batches of documents of similar length, with their texts in the order of ``doc_ids``."""
    docs, key = _keyed(docs)
    planned = length_batches(docs, id_col=key)
    columns = [c for c in planned.columns if c not in ("doc_ids", "lengths")]
    members = planned.select(*columns, F.posexplode(F.arrays_zip("doc_ids", "lengths")).alias("place", "member"))
    texts = docs.select(F.col(key).alias("key"), F.coalesce("text", F.lit("")).alias("text")).dropDuplicates(["key"])
    found = members.join(texts, F.col("member.doc_ids") == F.col("key")).groupBy(*columns)
    in_order = F.array_sort(F.collect_list(F.struct("place", "member", "text"))).alias("m")
    return found.agg(in_order).select(
        *columns, F.col("m.member.doc_ids.id").alias("doc_ids"), F.col("m.member.lengths").alias("lengths"), F.col("m.text").alias("texts")
    )


STAGES = [
    ("quality classifier", good_quality),
    ("near-duplicates", one_of_each_group),
    ("repeated passages", without_repeated_passages),
    ("benchmark decontamination", without_benchmark),
    ("length buckets", batches),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The last stage's result over ``documents``; each stage's is kept in a new folder of the shared scratch folder."""
    folder = f"{shared_work_dir(spark)}/corpus-{uuid4().hex}"
    docs = table(spark, sf_dir, "documents")
    for i, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{i}")
        docs = spark.read.parquet(f"{folder}/{i}")
    return docs
