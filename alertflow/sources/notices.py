"""File-landed notices: the unbounded source, path decoding and notice quarantine.

A notice body must be one JSON object with string keys ``bucket`` and ``name``;
the object's path is ``<scheme><bucket>/<name>``.  Every other key is ignored,
so metadata-update notices yield paths too.  A body that does not qualify is
turned into an error record instead of failing the job.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from alertflow.config import DEFAULT_CONFIG, JobConfig
from alertflow.functions import json as J
from alertflow.schemas import NOTICE_SCHEMA
from alertflow.sources.files import route


def notification_stream(
    spark: SparkSession, source_dir: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Read delivered notices as a stream from a folder of Parquet files.

    Each file the broker's sink lands in ``source_dir`` becomes part of a
    micro-batch; progress is tracked by the checkpoint of the query that
    consumes the stream.  Nothing is filtered or deduplicated.
    """
    reader = spark.readStream.schema(NOTICE_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(source_dir)


def notices_from_records(records: DataFrame) -> DataFrame:
    """Notices from broker records: ``value`` holds the body as UTF-8 bytes, other columns stay.

    A body that is not UTF-8 becomes null, which the job quarantines like any other unreadable notice.
    """
    return records.withColumn("data", F.try_validate_utf8(F.col("value").cast("string"))).drop("value")


def numbered_copies(notices: DataFrame) -> DataFrame:
    """Add ``copy``, which numbers equal rows from 0, so that each delivery of a notice has its own place in the order."""
    counted = notices.groupBy(*notices.columns).agg(F.count(F.lit(1)).alias("_copies"))
    return counted.select(*notices.columns, F.explode(F.sequence(F.lit(0), F.col("_copies") - 1)).alias("copy"))


def decode_notices(notices: DataFrame, cfg: JobConfig = DEFAULT_CONFIG) -> DataFrame:
    """Add ``path`` (NULL when the body does not qualify), ``notice_error`` and ``feed``."""
    doc = J.parse_document(F.col("data"))
    bucket = J.child(doc, "bucket")
    name = J.child(doc, "name")
    error = F.coalesce(
        F.when(doc.isNull(), F.lit("parse: data is not a single JSON document")),
        F.when(~J.is_object(doc), F.lit("type: $ must be an object")),
        F.when(~J.is_string(bucket), F.lit("required: $.bucket must be a string")),
        F.when(~J.is_string(name), F.lit("required: $.name must be a string")),
    )
    path = F.when(
        error.isNull(),
        F.concat(F.lit(cfg.uri_scheme), J.as_string(bucket), F.lit("/"), J.as_string(name)),
    )
    return (
        notices.withColumn("notice_error", error)
        .withColumn("path", path)
        .withColumn("feed", F.when(F.col("path").isNotNull(), route(F.col("path"), cfg)))
    )


def notification_paths(notices: DataFrame, cfg: JobConfig = DEFAULT_CONFIG) -> DataFrame:
    """notice_id, publish_time, path for every notice whose body qualifies."""
    return (
        decode_notices(notices, cfg)
        .where(F.col("path").isNotNull())
        .select("notice_id", "publish_time", "path")
    )


def routed_paths(notices: DataFrame, cfg: JobConfig = DEFAULT_CONFIG) -> DataFrame:
    """Decoded notices with a path, tagged by feed; other notice columns pass through."""
    return decode_notices(notices, cfg).where(F.col("path").isNotNull()).drop("notice_error")


def quarantine_notices(notices: DataFrame, cfg: JobConfig = DEFAULT_CONFIG) -> DataFrame:
    """One error record per notice whose body does not qualify."""
    return notice_errors(decode_notices(notices, cfg), cfg)


def notice_errors(decoded: DataFrame, cfg: JobConfig = DEFAULT_CONFIG) -> DataFrame:
    """Error records for already decoded notices whose body does not qualify."""
    return (
        decoded.where(F.col("notice_error").isNotNull())
        .select(
            F.lit(None).cast("string").alias("input_file_name"),
            F.lit(cfg.state_table_name).alias("target_table_name"),
            F.col("notice_error").alias("error_message"),
            F.col("data").alias("event_data"),
            F.lit("notification").alias("contract"),
        )
    )
