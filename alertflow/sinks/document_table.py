"""One table of all valid documents, so that reports need not parse the feed again.

Documents are kept as ``VARIANT``, which Parquet stores shredded: a report reads only the fields that it uses.  The table is
extended file by file; a file that it holds already is left out.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from alertflow.config import DEFAULT_CONFIG, JobConfig
from alertflow.functions import json as J
from alertflow.operators.documents import has_other_values, listed_entities
from alertflow.operators.validation import validate
from alertflow.sources.files import routed_lines

SCHEMA = (
    "object_uri string, line_no long, feed string, created_at timestamp, clock long, identifiers array<string>, "
    "doc variant, text string"
)


def documents(validated: DataFrame) -> DataFrame:
    """The rows of the table: the valid ones of ``validated``.

    ``clock`` is an arrival's version time or a status's update time.  The line's text is only kept where a document holds
    values of another type in fields that are usually text, as these are published as they were written.
    """
    doc = F.col("doc")
    clock = F.when(F.col("feed") == "arrival", J.child(doc, "versionTimestamp")).otherwise(J.child(doc, "updatedAt"))
    return validated.where("valid").select(
        "object_uri",
        "line_no",
        "feed",
        "created_at",
        J.as_bigint_if_integer(clock).alias("clock"),
        F.transform(listed_entities(), lambda e: J.as_string(J.child(e, "identifier"))).alias("identifiers"),
        "doc",
        F.when(has_other_values(F.col("text")), F.col("text")).alias("text"),
    )


class DocumentTable:
    """Valid documents under ``path``; one writer at a time."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path

    def read(self) -> DataFrame:
        """All documents, in the form that ``validate`` gives valid lines."""
        return self.spark.read.schema(SCHEMA).parquet(self.path).withColumn("valid", F.lit(True))

    def _files(self) -> DataFrame | None:
        try:
            return self.read().select("object_uri").distinct()
        except AnalysisException as missing:
            if missing.getCondition() == "PATH_NOT_FOUND":
                return None
            raise

    def add(self, objects: DataFrame, lines: DataFrame, cfg: JobConfig = DEFAULT_CONFIG) -> None:
        """Add the documents of those feed files of ``objects`` that the table doesn't hold."""
        held = self._files()
        new = objects if held is None else objects.join(held, "object_uri", "left_anti")
        found = documents(validate(routed_lines(new, lines, cfg)))
        found.write.mode("append").option("parquet.bloom.filter.enabled#object_uri", "true").parquet(self.path)
