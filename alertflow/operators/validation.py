"""Line validation and quarantine of rejected lines.

Each line is parsed once into a VARIANT document and checked against its
feed's contract.  The verdict rides along as columns, so one pass over the
lines feeds both the error table and the mutation projections.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from alertflow.config import DEFAULT_CONFIG, JobConfig
from alertflow.functions import json as J
from alertflow.functions.text import strip_one_cr
from alertflow.operators.contracts import CONTRACTS, Node, check
from alertflow.schemas import KEY

PARSE_ERROR = "parse: line is not a single JSON document"


def validate(lines: DataFrame, contracts: dict[str, Node] = CONTRACTS) -> DataFrame:
    """Add ``doc`` (the parsed document), ``error`` and ``valid`` to feed lines.

    Input needs ``feed`` ('arrival' or 'status') and ``line``; ``text`` (the line
    without one trailing carriage return) is added when absent.  ``contracts`` gives
    each feed's contract.
    """
    if "text" not in lines.columns:
        lines = lines.withColumn("text", strip_one_cr(F.col("line")))
    # A generated column, so that Spark parses a line once: it would repeat a plain expression in every filter on its results.
    parsed = lines.select("*", F.explode(F.array(J.parse_document(F.col("text")))).alias("doc"))
    doc = F.col("doc")
    error = F.when(doc.isNull(), F.lit(PARSE_ERROR)).otherwise(
        F.when(F.col("feed") == "arrival", check(contracts["arrival"], doc)).otherwise(
            check(contracts["status"], doc)
        )
    )
    return parsed.withColumn("error", error).withColumn("valid", F.col("error").isNull())


def verdicts(validated: DataFrame) -> DataFrame:
    """object_uri, line_no, line, valid, error: one row per line."""
    return validated.select("object_uri", "line_no", "line", "valid", "error")


def keyless_mutations(muts: DataFrame, cfg: JobConfig = DEFAULT_CONFIG) -> DataFrame:
    """One error record per mutation without a key; ``muts`` carries ``text`` and ``feed``."""
    return muts.where(F.col(KEY).isNull()).select(
        F.col("object_uri").alias("input_file_name"),
        F.lit(cfg.state_table_name).alias("target_table_name"),
        F.lit("required: entity identifier is null").alias("error_message"),
        F.col("text").alias("event_data"),
        F.col("feed").alias("contract"),
    )


def quarantine_records(
    validated: DataFrame, cfg: JobConfig = DEFAULT_CONFIG, file_column: str = "object_uri"
) -> DataFrame:
    """One error record per rejected line, carrying its file, the raw line and the first failure."""
    return validated.where(F.col("error").isNotNull()).select(
        F.col(file_column).alias("input_file_name"),
        F.lit(cfg.state_table_name).alias("target_table_name"),
        F.col("error").alias("error_message"),
        F.col("text").alias("event_data"),
        F.col("feed").alias("contract"),
    )
