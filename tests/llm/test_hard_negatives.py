"""Hard negatives against a search over all pairs, on small, invented vectors."""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import functions as F

from alertflow.llm import hard_negatives as H
from alertflow.llm.hard_negatives import Part, hard_negatives, spanning_tree

SCHEMA = "vec_id long, embedding array<float>, label int, tree string"  # a further column whose name the operator uses inside


def _plain(rows, positives=5, negatives=3):
    known = {}
    for i, v, label, _ in rows:
        if i is not None and v is not None and label is not None and all(x is not None and math.isfinite(x) for x in v):
            known.setdefault(i, (label, [math.floor(256 * float(np.float32(x))) for x in v]))
    out = []
    for a, (label, v) in known.items():
        if a % 5:
            continue
        scores = sorted((-sum(x * y for x, y in zip(v, w)), i) for i, (_, w) in known.items() if i != a)
        for p, i in [x for x in scores if known[x[1]][0] == label][:positives]:
            fit = [(n, j) for n, j in scores if known[j][0] != label and 50 * -p <= 100 * -n <= 95 * -p][:negatives]
            out += [(a, i, k + 1, j, -p, -n) for k, (n, j) in enumerate(fit)]
    return sorted(out)


def _rows(n):
    rng = np.random.default_rng(4)
    centres = rng.normal(size=(6, 8))
    rows = []
    for i in range(n):
        v = (centres[i % 6] + rng.normal(scale=0.4, size=8)) / 3
        rows.append((i, [float(x) for x in (centres[0] if i % 4 == 0 else v)], int(rng.integers(3)), "x"))
    return rows


def test_negatives_equal_a_search_over_all_pairs(spark):
    rows = _rows(400)
    rows += [rows[10], rows[11], (None, [1.0] * 8, 1, "x"), (1000, None, 1, "x"), (1005, [1.0] * 8, None, "x")]
    rows += [(1010, [float("nan")] * 8, 1, "x"), (1015, [None] * 8, 1, "x"), (1020, [0.0] * 8, 2, "x"), (1025, [1.0, 2.0], 2, "x"), (1030, [], 2, "x")]
    found = hard_negatives(spark.createDataFrame(rows, SCHEMA), F.col("vec_id") % 5 == 0)
    assert sorted(tuple(r) for r in found.select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score").collect()) == _plain(rows)
    assert hard_negatives(spark.createDataFrame([], SCHEMA), F.col("vec_id") % 5 == 0).count() == 0


def test_rows_spread_over_parts_give_the_same(spark, monkeypatch):
    rows = _rows(300)
    monkeypatch.setattr(H, "PART_ROWS", 40)
    found = hard_negatives(spark.createDataFrame(rows, SCHEMA), F.col("vec_id") % 5 == 0)
    assert sorted((r.anchor_id, r.positive_id, r["rank"], r.negative_id, r.positive_score, r.negative_score) for r in found.collect()) == _plain(rows)


def test_close_anchors_spare_scores():
    rng = np.random.default_rng(5)
    points = np.floor(rng.normal(size=(2_000, 16)) * 100)
    anchors = points[0] + np.floor(rng.normal(size=(20, 16)))
    order, parents, edges = spanning_tree(anchors)
    assert sorted(order) == list(range(20)) and all(p < i for i, p in enumerate(parents))
    tree = {"ids": list(range(-20, 0)), "labels": [0] * 20, "vectors": anchors[order].tobytes(), "parents": parents, "edges": edges}
    part, scored = Part([(i, 0, v.tobytes()) for i, v in enumerate(points)]), 0

    def wanted(i, low, high):
        return high >= np.sort(low)[-5]

    for i, rows, scores in part.scored(tree, wanted):
        exact = points @ anchors[order][i]
        assert (scores == exact[rows]).all() and set(np.argsort(-exact)[:5]) <= set(rows.tolist())
        scored += len(rows)
    assert scored < 20 * 2_000 / 4
