"""Readers for the job's input tables.

The job's raw inputs are four tables: the broker's file-landed messages
(``landing_notices``), the object store's listing (``landed_objects``), the
lines inside each object (``landed_lines``) and the current-state table as it
stood before the run (``alert_state``).  Each is stored as Parquet under a base
folder, one ``<name>.parquet`` per table.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import TimestampNTZType

FEED_TABLES = ("landing_notices", "landed_objects", "landed_lines", "alert_state")


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def utc_instant(ntz: Column) -> Column:
    """A zone-less timestamp read as UTC wall-clock time, as a TIMESTAMP (an instant).

    Independent of the session time zone: the value's microseconds since the
    epoch are taken as a difference of zone-less timestamps.
    """
    epoch = F.expr("TIMESTAMP_NTZ'1970-01-01 00:00:00'")
    return F.timestamp_micros(F.timestamp_diff("MICROSECOND", epoch, ntz))


def as_instants(df: DataFrame) -> DataFrame:
    """Turn every zone-less timestamp column into a UTC instant; other columns are untouched."""
    ntz = [f.name for f in df.schema.fields if isinstance(f.dataType, TimestampNTZType)]
    if not ntz:
        return df
    return df.select(*[utc_instant(F.col(c)).alias(c) if c in ntz else F.col(c) for c in df.columns])


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    return as_instants(spark.read.parquet(table_path(base_dir, name)))


@dataclass(frozen=True)
class FeedTables:
    notices: DataFrame
    objects: DataFrame
    lines: DataFrame
    state: DataFrame


def load_feed_tables(spark: SparkSession, base_dir: str) -> FeedTables:
    """Lazily bind the four input tables under ``base_dir``; nothing is read yet."""
    return FeedTables(
        notices=read_table(spark, base_dir, "landing_notices"),
        objects=read_table(spark, base_dir, "landed_objects"),
        lines=read_table(spark, base_dir, "landed_lines"),
        state=read_table(spark, base_dir, "alert_state"),
    )
