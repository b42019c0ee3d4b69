"""Values of whole groups beside each of their rows, however large a group is."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Parts that a group is dealt out to.
SLICES = 64


def with_group_value(rows: DataFrame, group: str, member: str, name: str, partial: Column, combine: Callable[[str], Column]) -> DataFrame:
    """Add ``name``, an aggregate over all rows that share ``group``, which isn't null.

    A group is dealt out to slices by its ``member`` column.  ``partial`` aggregates each slice, ``combine`` the slices' values, and
    rows are joined with their slice's copy of the result.  So no task gathers a group that holds a large part of all rows.
    """
    sliced = rows.withColumn("_slice", F.pmod(F.xxhash64(member), F.lit(SLICES)))
    parts = sliced.groupBy(group, "_slice").agg(partial.alias(name))
    values = parts.withColumn(name, combine(name).over(Window.partitionBy(group)))
    return sliced.join(values, [group, "_slice"]).select(*rows.columns, name)
