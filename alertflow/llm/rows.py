"""Arrow batches with the types of a Spark schema, and samples of rows."""

from __future__ import annotations

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType


def record_batch(columns: Sequence[Sequence], schema: StructType) -> pa.RecordBatch:
    """The columns' values as a batch of the schema's types."""
    arrow = to_arrow_schema(schema)
    return pa.RecordBatch.from_arrays([pa.array(values, field.type) for values, field in zip(columns, arrow)], schema=arrow)


def hash_sample(rows: DataFrame, size: int, *columns: str) -> DataFrame:
    """``size`` rows at most, those with the lowest hashes of ``columns``; all rows if there are no more.

    A cut at a hash value comes first.  It leaves little more than ``size`` rows of the whole table, so what the
    final sort gathers doesn't grow with the number of tasks.
    """
    mark = F.xxhash64(*columns)
    share = (size + 10 * size**0.5 + 100) / max(1, rows.count())
    low = rows if share >= 1 else rows.where(mark < int((share - 0.5) * 2**64))
    return low.orderBy(mark).limit(size)
