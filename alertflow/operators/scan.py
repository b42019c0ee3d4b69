"""Ordered per-key scans that stay parallel when one key is hot.

A running value per key (the last row meeting a condition, a running count)
is naturally a window partitioned by key.  That puts every row of a key in
one task, and a single key may carry a large share of the feed.  Here each
key's rows are cut into *chunks*: contiguous runs in the global order, each
bounded in size (one file, or a fixed number of its lines).  A scan then runs
in three set-based steps:

1. a window partitioned by ``(key, chunk)`` computes the value inside each chunk;
2. a group-by on ``(key, chunk)`` summarises each chunk, and a window over the
   (few) summaries of each key carries the value in from earlier chunks;
3. an equi-join on ``(key, chunk)`` combines the two.

Rows must carry ``chunk`` and ``pos`` (orderable structs); the order of a row
is ``(chunk, pos)``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def in_chunk(key: str, inclusive: bool = True) -> Window:
    end = Window.currentRow if inclusive else -1
    return Window.partitionBy(key, "chunk").orderBy("pos").rowsBetween(Window.unboundedPreceding, end)


def before_chunk(key: str) -> Window:
    return Window.partitionBy(key).orderBy("chunk").rowsBetween(Window.unboundedPreceding, -1)


def running(
    df: DataFrame,
    key: str,
    lasts: dict[str, tuple[Column, Column]] | None = None,
    counts: dict[str, Column] | None = None,
    inclusive: bool = True,
    before: tuple[str, ...] = (),
) -> DataFrame:
    """Add running columns per key in ``(chunk, pos)`` order.

    ``lasts[name] = (cond, value)`` gives the value of the latest row meeting
    ``cond``; ``counts[name] = cond`` counts rows meeting ``cond``.  With
    ``inclusive`` the current row is part of its own prefix, else only rows
    strictly before it are.  For each name of ``lasts`` in ``before``, the column
    ``<name>_before`` leaves the current row out in any case.
    """
    lasts = lasts or {}
    counts = counts or {}
    w = in_chunk(key, inclusive)
    local = df
    aggs = []
    for name, (cond, value) in lasts.items():
        local = local.withColumn(f"_l_{name}", F.last(F.when(cond, value), ignorenulls=True).over(w))
        aggs.append(F.max_by(value, F.when(cond, F.col("pos"))).alias(f"_s_{name}"))
    for name in before:
        cond, value = lasts[name]
        earlier = F.last(F.when(cond, value), ignorenulls=True).over(in_chunk(key, inclusive=False))
        local = local.withColumn(f"_b_{name}", earlier)
    for name, cond in counts.items():
        local = local.withColumn(f"_l_{name}", F.count(F.when(cond, F.lit(1))).over(w))
        aggs.append(F.count(F.when(cond, F.lit(1))).alias(f"_s_{name}"))
    summary = df.groupBy(key, "chunk").agg(*aggs)
    carried = summary.select(
        key,
        "chunk",
        *[F.last(f"_s_{n}", ignorenulls=True).over(before_chunk(key)).alias(f"_c_{n}") for n in lasts],
        *[F.sum(f"_s_{n}").over(before_chunk(key)).alias(f"_c_{n}") for n in counts],
    )
    out = local.join(carried, [key, "chunk"])
    for n in lasts:
        out = out.withColumn(n, F.coalesce(F.col(f"_l_{n}"), F.col(f"_c_{n}")))
    for n in before:
        out = out.withColumn(f"{n}_before", F.coalesce(F.col(f"_b_{n}"), F.col(f"_c_{n}")))
    for n in counts:
        out = out.withColumn(n, F.col(f"_l_{n}") + F.coalesce(F.col(f"_c_{n}"), F.lit(0)))
    return out.drop(*[f"_l_{n}" for n in [*lasts, *counts]], *[f"_b_{n}" for n in before], *[f"_c_{n}" for n in [*lasts, *counts]])
