"""Batches of documents of similar length, with the least padding.

A batch is padded to the longest length of its bucket.  Which lengths should end a bucket is decided
over the histogram of all documents' token counts by dynamic programming: the best cut into *k*
buckets extends a best cut of a shorter range into *k - 1*.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from alertflow.llm.tokens import default_rank_file, encode
from alertflow.session import materialize

#: Batches that are cut from one run of documents; only its last batch may be part empty.
BATCHES_PER_RUN = 256


def token_counts(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", rank_file: str | None = None) -> DataFrame:
    """(id, n_tokens) of every row; a null text has no token."""
    rank_file = rank_file or default_rank_file()

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = [len(encode(x.as_py(), rank_file)) for x in batch.column(1)]
            yield pa.record_batch([batch.column(0), pa.array(sizes, pa.int64())], [id_col, "n_tokens"])

    kind = docs.schema[id_col].dataType.simpleString()
    return docs.select(F.col(id_col), F.col(text_col)).mapInArrow(count, f"`{id_col}` {kind}, n_tokens long")


def rounded(length: Column) -> Column:
    """The length rounded up by a 32nd at most: a histogram has 32 bars for each doubling then, however long texts get."""
    step = F.greatest(F.lit(8.0), F.pow(F.lit(2.0), F.floor(F.log2(F.greatest(length, F.lit(1)).cast("double"))) - 5))
    return (F.ceil(length / step) * step).cast("long")


def best_bounds(lengths: np.ndarray, counts: np.ndarray, tokens: np.ndarray, buckets: int) -> list[int]:
    """Upper bounds of ``buckets`` buckets at most that need the least padding.

    ``lengths`` ascend; ``counts`` and ``tokens`` are the documents of each length and the tokens they have.
    """
    n = len(lengths)
    docs, held = (np.concatenate(([0], np.cumsum(x))).astype(float) for x in (counts, tokens))
    # padding[i, j]: of one bucket that takes the lengths i to j
    padding = lengths[None, :] * (docs[None, 1:] - docs[:n, None]) - (held[None, 1:] - held[:n, None])
    padding[np.tril_indices(n, -1)] = np.inf
    best, cuts = padding[0], []
    for _ in range(min(buckets, n) - 1):
        total = np.concatenate(([0.0], best[:-1]))[:, None] + padding
        cuts.append(total.argmin(0))
        best = total.min(0)
    bounds, at = [], n - 1
    for cut in [*reversed(cuts), np.zeros(n, int)]:
        bounds.append(int(lengths[at]))
        at = cut[at] - 1
        if at < 0:
            break
    return bounds[::-1]


def length_batches(
    docs: DataFrame,
    buckets: int = 16,
    batch_tokens: int = 131_072,
    id_col: str = "doc_id",
    text_col: str = "text",
    rank_file: str | None = None,
) -> DataFrame:
    """One row per batch: bucket_length, batch_id, doc_ids, lengths, n_tokens, n_padding.

    A batch's documents, padded to ``bucket_length``, take ``batch_tokens`` at most; a document longer than
    that is a batch of its own.  Every row of ``docs`` is in one batch: repeated rows as often as they occur,
    null texts with length 0 and null ids as null.  An empty table gives no batch, and other columns aren't read.
    """
    sizes = materialize(token_counts(docs, id_col, text_col, rank_file))
    bars = sizes.groupBy(rounded(F.col("n_tokens")).alias("length")).agg(F.count(F.lit(1)).alias("n"), F.sum("n_tokens").alias("tokens"))
    bars = np.array(bars.orderBy("length").collect(), np.int64).reshape(-1, 3)
    bounds = best_bounds(*bars.T, buckets) if len(bars) else [0]
    filled = [int(bars[np.searchsorted(bounds, bars[:, 0]) == i, 1].sum()) for i in range(len(bounds))]
    per_batch = [max(1, batch_tokens // max(1, b)) for b in bounds]
    runs = [-(-n // (size * BATCHES_PER_RUN)) or 1 for n, size in zip(filled, per_batch)]

    def of_bucket(values: list[int]) -> Column:
        return F.element_at(F.array(*map(F.lit, values)), F.col("bucket"))

    bucket = sum((F.when(F.col("n_tokens") > b, 1).otherwise(0) for b in bounds[:-1]), F.lit(1))
    spread = F.xxhash64(F.col(id_col), F.col("n_tokens"))
    run = Window.partitionBy("bucket", "run").orderBy(spread, id_col)
    placed = (
        sizes.withColumn("bucket", bucket)
        .withColumn("run", F.pmod(spread, of_bucket(runs)))
        .withColumn("batch", F.floor((F.row_number().over(run) - 1) / of_bucket(per_batch)))
    )
    batch_id = F.concat_ws("-", of_bucket(bounds), "run", "batch").alias("batch_id")
    members = F.collect_list(F.struct(F.col(id_col).alias("id"), "n_tokens"))
    return (
        placed.groupBy(of_bucket(bounds).cast("long").alias("bucket_length"), batch_id)
        .agg(members.alias("m"), F.sum("n_tokens").alias("n_tokens"))
        .select(
            "bucket_length",
            "batch_id",
            F.col("m.id").alias("doc_ids"),
            F.col("m.n_tokens").alias("lengths"),
            "n_tokens",
            (F.col("bucket_length") * F.size("m") - F.col("n_tokens")).alias("n_padding"),
        )
    )
