"""How severe a document's abuse is, by ordinal regression.

Severity has ordered grades, 0 for none.  One set of weights over the text's features gives a score, and ordered
thresholds cut it: the chance of a grade above *k* is the logistic function of the score less the *k*-th threshold.

Features are the beginnings of a document's words, so that endings added to a term don't hide it.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, DoubleType, StructField, StructType

from alertflow.llm.decontaminate import words
from alertflow.llm.rows import hash_sample, record_batch

#: Lengths in bytes of the word beginnings that are features; shorter words are features as they are.
STEMS = (5, 8)
GRADES = 3
#: Partitions of the training sample.
SAMPLE_PARTS = 32


def stems(text: bytes | None) -> set[bytes]:
    """The text's features."""
    distinct = set(words(text))
    return {w[:size] for size in STEMS for w in distinct}


@dataclass
class Severity:
    """Weights by feature, and the ascending thresholds between grades."""

    weights: dict[bytes, float]
    thresholds: np.ndarray

    def above(self, text: bytes | None) -> np.ndarray:
        """The chances of a grade above 0, 1, ..."""
        score = sum(self.weights[x] for x in stems(text) & self.weights.keys())
        return 1 / (1 + np.exp(np.clip(self.thresholds - score, -50, 50)))


def grade(found: list[set[bytes]], abusive: np.ndarray, typical: set[bytes]) -> np.ndarray:
    """Grades for rows that are only known to be abusive or not: abusive ones by how many typical features they have."""
    n = np.array([len(x & typical) for x in found], float)
    cuts = np.quantile(n[abusive], np.arange(1, GRADES) / GRADES) if abusive.any() else np.zeros(GRADES - 1)
    return np.where(abusive, 1 + (n[:, None] > cuts).sum(1), 0)


def fit(found: list[set[bytes]], abusive: np.ndarray, least_rows: int = 10, rounds: int = 2_000) -> Severity:
    """Learn from rows' features and whether each is abusive."""
    total, hits = Counter(), Counter()
    for row, bad in zip(found, abusive):
        total.update(row)
        hits.update(row if bad else ())
    rate = abusive.mean() if len(abusive) else 0.0
    # Features whose share of abusive rows is far from chance.
    apart = {x: (hits[x] - n * rate) / (n * rate * (1 - rate) + 1e-9) ** 0.5 for x, n in total.items() if n >= least_rows}
    chosen = {x: i for i, x in enumerate(sorted(x for x, z in apart.items() if abs(z) > 6))}
    grades = grade(found, abusive, {x for x in chosen if apart[x] > 0 and hits[x] > 0.5 * total[x]})
    at = np.array([(i, chosen[x]) for i, row in enumerate(found) for x in row & chosen.keys()], np.int64).reshape(-1, 2)
    above = (grades[:, None] > np.arange(GRADES)).astype(float)
    weights, thresholds = np.zeros(len(chosen)), np.arange(1.0, GRADES + 1)
    past = np.full(len(chosen) + GRADES, 1e-8)
    for _ in range(rounds if len(found) else 0):
        score = np.bincount(at[:, 0], weights[at[:, 1]], len(found))
        error = (1 / (1 + np.exp(np.clip(thresholds - score[:, None], -50, 50))) - above) / len(found)
        slope = np.bincount(at[:, 1], error.sum(1)[at[:, 0]], len(chosen)) + 1e-5 * weights
        slope = np.concatenate((slope, -error.sum(0)))
        past += slope**2
        step = slope / np.sqrt(past)
        weights, thresholds = weights - step[: len(chosen)], np.sort(thresholds - step[len(chosen) :])
    return Severity({x: float(weights[i]) for x, i in chosen.items()}, thresholds)


def severity(
    docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "toxic", training_rows: int = 12_000
) -> DataFrame:
    """(doc_id, expected_severity, toxic) of every row of ``docs``.

    The model is fitted on ``training_rows`` labelled documents at most, taken by hash; a
    label of 1 is abusive, and null labels are left out.  ``expected_severity`` runs from 0 to 3, and ``toxic`` tells if any
    abuse is more likely than none.  Null and empty texts have no feature.  Without labels nothing is toxic.
    Repeated rows stay, and other columns aren't read.
    """
    rows = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).cast("binary").alias("text"))
    known = labels.where(F.col(label_col).isNotNull()).select(F.col(id_col).alias("doc_id"), F.col(label_col).cast("int").alias("label"))
    known = hash_sample(known, training_rows, "doc_id", "label")
    # Dealing the sample out anew lets all tasks search for it at once; the driver then reads few partitions.
    sample = rows.join(F.broadcast(known), "doc_id").select("text", "label").repartition(SAMPLE_PARTS)
    found, abusive = [], []
    for text, label in sample.toLocalIterator():
        found.append(stems(text and bytes(text)))
        abusive.append(label == 1)
    model = fit(found, np.array(abusive, bool))
    schema = StructType(
        [StructField(id_col, docs.schema[id_col].dataType), StructField("expected_severity", DoubleType()), StructField("toxic", BooleanType())]
    )

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            above = np.array([model.above(x.as_py()) for x in batch.column(1)]).reshape(-1, GRADES)
            yield record_batch([batch.column(0).to_pylist(), above.sum(1), above[:, 0] > 0.5], schema)

    return rows.mapInArrow(score, schema)
