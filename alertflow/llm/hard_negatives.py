"""Hard negatives for contrastive training: rows of other labels that score almost as high as a positive.

Every anchor is scored against all rows, but few scores have to be computed where anchors are alike:

1. Anchors that lie near each other are put into groups, and each group is joined into a minimum spanning tree.
2. All rows are dealt into parts of a bounded size, and the trees pass through each part.  Only the first anchor of a
   tree is scored against the whole part.  From a parent to its child a row's score changes by no more than
   the length of the edge times the row's norm, so each row has a range in which the child's score lies.
3. Only rows whose range meets the scores that are asked for are scored again.

Two passes are made: the first finds each anchor's best rows of its own label, the second what lies in the window
below each of them.  Scores are inner products of whole numbers, exact up to 2^53.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, IntegerType, LongType, StructField, StructType

from alertflow.llm.rows import record_batch
from alertflow.session import materialize

#: Rows of a part, and anchors of a tree.
PART_ROWS, TREE_ANCHORS = 8_192, 256
#: First components whose signs tell which anchors lie near each other.
SIGNS = 16
ROW = StructType().add("id", "long").add("label", "long").add("vector", "binary")
TREE = StructType().add("tree", "long").add("ids", ArrayType(LongType())).add("labels", ArrayType(LongType())).add("vectors", "binary")
TREE = TREE.add("parents", ArrayType(IntegerType())).add("edges", ArrayType(DoubleType()))
WINDOWS = "array<struct<anchor: long, positive: long, score: long>>"
FOUND = StructType([StructField(x, LongType()) for x in ("anchor", "positive", "positive_score", "other", "score")])


def whole_vectors(rows: DataFrame, id_col: str, label_col: str, vector_col: str, scale: int) -> DataFrame:
    """(id, label, vector) with components as whole numbers, without rows that lack a part or have one that isn't finite."""
    vector = F.col(vector_col).cast("array<double>")
    whole = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    known = rows.where(F.col(id_col).isNotNull() & F.col(label_col).isNotNull() & F.col(vector_col).isNotNull() & whole)

    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, labels, vectors = (c.to_pylist() for c in batch.columns)
            yield record_batch([ids, labels, [np.floor(scale * np.array(v, "<f8")).tobytes() for v in vectors]], ROW)

    return known.select(F.col(id_col).cast("long"), F.col(label_col).cast("long"), vector).mapInArrow(packed, ROW)


def matrix(vectors: list[bytes], width: int = 0) -> np.ndarray:
    """One vector a row; shorter ones are filled up with zeros."""
    width = max([width, *(len(v) // 8 for v in vectors)])
    return np.frombuffer(b"".join(v.ljust(8 * width, b"\0") for v in vectors), "<f8").reshape(len(vectors), width)


def spanning_tree(points: np.ndarray) -> tuple[list[int], list[int], list[float]]:
    """(order, parents, edge lengths) of the points' minimum spanning tree; parents are places in the order, which they lead."""
    order, parents, edges = [0], [-1], [0.0]
    length = np.linalg.norm(points - points[0], axis=1)
    nearest, length[0] = np.zeros(len(points), int), np.inf
    while len(order) < len(points):
        new = int(np.argmin(length))
        parents.append(int(nearest[new]))
        edges.append(float(length[new]))
        far = np.linalg.norm(points - points[new], axis=1)
        closer = (far < length) & np.isfinite(length)
        nearest[closer], length[closer] = len(order), far[closer]
        order.append(new)
        length[new] = np.inf
    return order, parents, edges


def anchor_trees(anchors: DataFrame) -> DataFrame:
    """Rows of TREE that hold all anchors; of several with one id, the smallest counts."""

    def trees(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[tuple] = []
        for batch in batches:
            held += zip(*(c.to_pylist() for c in batch.columns))
            while len(held) >= TREE_ANCHORS:
                yield tree(held[:TREE_ANCHORS])
                held = held[TREE_ANCHORS:]
        if held:
            yield tree(held)

    def tree(rows: list[tuple]) -> pa.RecordBatch:
        points = matrix([vector for _, _, vector in rows])
        order, parents, edges = spanning_tree(points)
        ids, labels = ([rows[i][c] for i in order] for c in (0, 1))
        return record_batch([[min(ids)], [ids], [labels], [points[order].tobytes()], [parents], [edges]], TREE)

    # The highest bytes of the first components, of which the first bit is the sign.
    signs = F.transform(F.sequence(F.lit(0), F.lit(SIGNS - 1)), lambda i: F.hex(F.substring("vector", 8 * i + 8, F.lit(1))) >= "80")
    once = anchors.groupBy("id").agg(F.min(F.struct("label", "vector")).alias("row")).select("id", "row.*")
    near = once.withColumn("signs", signs).repartitionByRange("signs", "id").sortWithinPartitions("signs", "id")
    return near.select(*ROW.names).mapInArrow(trees, TREE)


class Part:
    """The rows of one part, in order of their ids."""

    def __init__(self, rows: list[tuple]):
        first: dict[int, tuple] = {}
        for row in sorted(rows):
            first.setdefault(row[0], row)
        self.ids, self.labels = (np.array([r[c] for r in first.values()], np.int64) for c in (0, 1))
        self.vectors = matrix([r[2] for r in first.values()])
        self.norms = np.linalg.norm(self.vectors, axis=1)

    def scored(self, tree: dict, wanted) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """(anchor's place, rows, their scores) for the rows whose range ``wanted`` picks, given the lowest and highest scores."""
        count = len(tree["ids"])
        anchors = np.frombuffer(tree["vectors"], "<f8").reshape(count, len(tree["vectors"]) // 8 // count)
        width = max(anchors.shape[1], self.vectors.shape[1])
        anchors, vectors = (np.pad(x, ((0, 0), (0, width - x.shape[1]))) for x in (anchors, self.vectors))
        ranges: list[tuple[np.ndarray, np.ndarray]] = []
        for i, (parent, edge) in enumerate(zip(tree["parents"], tree["edges"])):
            if parent < 0:
                low = high = vectors @ anchors[i]
            else:
                reach = edge * self.norms * (1 + 1e-9) + 0.5  # a little more, for what rounding takes
                low, high = ranges[parent][0] - reach, ranges[parent][1] + reach
            rows = np.flatnonzero(wanted(i, low, high))
            scores = vectors[rows] @ anchors[i]
            low, high = low.copy(), high.copy()
            low[rows] = high[rows] = scores
            ranges.append((low, high))
            yield i, rows, scores.astype(np.int64)

    def positives(self, tree: dict, top: int) -> Iterator[tuple]:
        """Each anchor's ``top`` best rows of its own label."""

        def wanted(i: int, low: np.ndarray, high: np.ndarray) -> np.ndarray:
            own = (self.labels == tree["labels"][i]) & (self.ids != tree["ids"][i])
            if own.sum() > top:
                own &= high >= np.partition(low[own], -top)[-top]
            return own

        for i, rows, scores in self.scored(tree, wanted):
            for j in np.argsort(-scores, kind="stable")[:top]:
                yield tree["ids"][i], None, None, int(self.ids[rows[j]]), int(scores[j])

    def negatives(self, tree: dict, top: int, percent: tuple[int, int]) -> Iterator[tuple]:
        """For each anchor and positive, the ``top`` best rows of other labels within the window."""
        windows: dict[int, list[tuple[int, int, int, int]]] = {}
        for w in tree["windows"] or ():
            least, most = -(-percent[0] * w["score"] // 100), percent[1] * w["score"] // 100
            if least <= most:
                windows.setdefault(w["anchor"], []).append((w["positive"], w["score"], least, most))

        def wanted(i: int, low: np.ndarray, high: np.ndarray) -> np.ndarray:
            met = np.zeros(len(self.ids), bool)
            for _, _, least, most in windows.get(tree["ids"][i], ()):
                met |= (high >= least) & (low <= most)
            return met & (self.labels != tree["labels"][i])

        for i, rows, scores in self.scored(tree, wanted):
            order = np.argsort(-scores, kind="stable")
            falling = -scores[order]
            for positive, score, least, most in windows.get(tree["ids"][i], ()):
                start = np.searchsorted(falling, -most)
                for j in order[start : min(start + top, np.searchsorted(falling, -least, "right"))]:
                    yield tree["ids"][i], positive, score, int(self.ids[rows[j]]), int(scores[j])


def _visit(rows: DataFrame, trees: DataFrame, parts: int, find) -> DataFrame:
    """What ``find(part, tree)`` gives for every part of the rows and every tree."""
    part = F.pmod(F.xxhash64("id"), F.lit(parts)).alias("part")
    lacking = [F.lit(None).cast(f.dataType).alias(f.name) for f in trees.schema]
    visited = rows.select(part, *ROW.names, *lacking)
    visitors = trees.withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(parts - 1)))).select(
        F.col("part").cast("long").alias("part"),
        *(F.lit(None).cast(f.dataType).alias(f.name) for f in ROW),
        *trees.columns,
    )
    both = visited.unionByName(visitors).repartition("part").sortWithinPartitions("part", F.col("tree").asc_nulls_first())

    def visit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        at, held, current = None, [], None
        for batch in batches:
            found = []
            for row in batch.to_pylist():
                if row["part"] != at:
                    at, held, current = row["part"], [], None
                if row["tree"] is None:
                    held.append(tuple(row[c] for c in ROW.names))
                elif held:
                    current = current or Part(held)
                    found += find(current, row)
            if found:
                yield record_batch(list(zip(*found)), FOUND)

    return both.mapInArrow(visit, FOUND)


def hard_negatives(
    rows: DataFrame,
    is_anchor: Column,
    positives: int = 5,
    negatives: int = 3,
    percent: tuple[int, int] = (50, 95),
    scale: int = 256,
    id_col: str = "vec_id",
    label_col: str = "label",
    vector_col: str = "embedding",
) -> DataFrame:
    """(anchor_id, positive_id, rank, negative_id, positive_score, negative_score), for the rows that ``is_anchor`` picks.

    A score is the inner product of two vectors, whose components become ``floor(scale * x)``.  An anchor's positives are its
    ``positives`` best other rows of the same label.  For each, the ``negatives`` best rows of other labels are returned whose
    score is ``percent`` of the positive's, both ends included.  Equal scores are ordered by id.

    Rows with a null id, label, vector or component, or one that isn't finite, take no part.  Shorter vectors are
    filled up with zeros.  Of rows with the same id the one with the smallest label and vector counts.  Without anchors,
    positives or negatives there is no row; other columns are only read by ``is_anchor``.
    """
    known = whole_vectors(rows, id_col, label_col, vector_col, scale)
    anchors = whole_vectors(rows.where(is_anchor), id_col, label_col, vector_col, scale)
    parts = -(-rows.count() // PART_ROWS) or 1
    trees = materialize(anchor_trees(anchors))

    def best(found: DataFrame, *by: str, top: int) -> DataFrame:
        rank = F.row_number().over(Window.partitionBy(*by).orderBy(F.desc("score"), "other"))
        return found.withColumn("rank", rank).where(F.col("rank") <= top)

    no_windows = trees.withColumn("windows", F.lit(None).cast(WINDOWS))
    own = best(_visit(known, no_windows, parts, lambda part, tree: part.positives(tree, positives)), "anchor", top=positives)
    members = trees.select("tree", F.explode("ids").alias("anchor"))
    window = F.struct("anchor", F.col("other").alias("positive"), "score")
    windows = own.join(members, "anchor").groupBy("tree").agg(F.collect_list(window).cast(WINDOWS).alias("windows"))
    with_windows = materialize(trees.join(windows, "tree"))
    found = _visit(known, with_windows, parts, lambda part, tree: part.negatives(tree, negatives, percent))
    return best(found, "anchor", "positive", top=negatives).select(
        F.col("anchor").alias("anchor_id"),
        F.col("positive").alias("positive_id"),
        "rank",
        F.col("other").alias("negative_id"),
        "positive_score",
        F.col("score").alias("negative_score"),
    )
