"""Notices pulled from a numbered log, such as a broker's partitions, as a stream with its own offsets.

The caller supplies the log's client.  Spark's checkpoint keeps how far each partition was read, so a restarted query goes
on after the last complete micro-batch, and a repeated batch reads the same notices again.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.datasource import DataSource, DataSourceStreamReader, InputPartition

from alertflow.schemas import NOTICE_SCHEMA


class NoticeLog(Protocol):
    """A log's client.  It is pickled and sent to the executors, so it connects when a method is called."""

    def ends(self) -> dict[str, int]:
        """For each partition, the number after its last notice."""

    def read(self, partition: str, start: int, end: int) -> Iterator[tuple]:
        """The notices numbered from ``start`` to before ``end``, with the columns of ``NOTICE_SCHEMA``."""


class _Slice(InputPartition):
    def __init__(self, partition: str, start: int, end: int):
        self.partition, self.start, self.end = partition, start, end


class _Reader(DataSourceStreamReader):
    def __init__(self, log: NoticeLog, slice_size: int):
        self.log, self.slice_size = log, slice_size

    def initialOffset(self) -> dict:
        return {}

    def latestOffset(self) -> dict:
        return self.log.ends()

    def partitions(self, start: dict, end: dict) -> list[_Slice]:
        """Slices of every partition, so that a long one is read by several tasks; new partitions begin at 0."""
        size = self.slice_size
        return [_Slice(name, at, min(at + size, last)) for name, last in end.items() for at in range(start.get(name, 0), last, size)]

    def read(self, partition: _Slice) -> Iterator[tuple]:
        return self.log.read(partition.partition, partition.start, partition.end)


def pulled_notices(spark: SparkSession, log: NoticeLog, slice_size: int = 100_000) -> DataFrame:
    """A stream of the notices in ``log``; each task reads ``slice_size`` of them at most."""

    class PulledNotices(DataSource):
        @classmethod
        def name(cls) -> str:
            return "pulled_notices"

        def schema(self):
            return NOTICE_SCHEMA

        def streamReader(self, schema) -> DataSourceStreamReader:
            return _Reader(log, slice_size)

    spark.dataSource.register(PulledNotices)
    return spark.readStream.format("pulled_notices").load()
