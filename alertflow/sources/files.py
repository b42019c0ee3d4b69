"""File routing and line scans.

A landed object belongs to the arrival feed when its file name (the text after
the last ``/``) contains the arrival pattern, else to the status feed when it
contains the status pattern, else to neither.  Only the file name counts, so a
pattern in a folder name does not route a file.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from alertflow.config import DEFAULT_CONFIG, UNMATCHED_FILE_MESSAGE, JobConfig
from alertflow.functions.text import file_name, strip_one_cr
from alertflow.schemas import ERROR_COLUMNS


def route(path: Column, cfg: JobConfig = DEFAULT_CONFIG) -> Column:
    """'arrival', 'status' or 'unmatched' for a path; the arrival pattern wins when both match."""
    name = file_name(path)
    return (
        F.when(name.contains(cfg.arrival_pattern), F.lit("arrival"))
        .when(name.contains(cfg.status_pattern), F.lit("status"))
        .otherwise(F.lit("unmatched"))
    )


def spread(lines: DataFrame, cfg: JobConfig) -> DataFrame:
    """Deal the lines out to ``cfg.line_partitions`` tasks, or leave them as they are stored if it is 0."""
    return lines.repartition(cfg.line_partitions) if cfg.line_partitions else lines


def routed_objects(objects: DataFrame, cfg: JobConfig = DEFAULT_CONFIG) -> DataFrame:
    """Listed objects whose name routes to a feed: object_uri, feed, created_at."""
    return (
        objects.select("object_uri", "created_at", route(F.col("name"), cfg).alias("feed"))
        .where(F.col("feed") != "unmatched")
    )


def routed_lines(objects: DataFrame, lines: DataFrame, cfg: JobConfig = DEFAULT_CONFIG) -> DataFrame:
    """Every line of every routed object, once.

    Columns: object_uri, line_no, line (as stored), text (one trailing carriage
    return removed), feed, created_at.  The object listing is one row per file,
    far smaller than the lines; adaptive execution broadcasts it when its
    measured size allows and shuffles otherwise.
    """
    return spread(lines, cfg).join(routed_objects(objects, cfg), "object_uri").select(
        "object_uri",
        "line_no",
        "line",
        strip_one_cr(F.col("line")).alias("text"),
        "feed",
        "created_at",
    )


def scan_notified_lines(
    paths: DataFrame, objects: DataFrame, lines: DataFrame, cfg: JobConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Expand routed notice paths into their lines (a notice repeated yields the lines again).

    ``paths`` carries at least ``path`` and ``feed``; its other columns pass
    through.  Paths naming no listed object, and empty objects, give no rows.
    """
    existing = objects.select(F.col("object_uri").alias("path"))
    routed = paths.where(F.col("feed") != "unmatched").join(existing, "path", "left_semi")
    return routed.join(
        spread(lines, cfg).select(F.col("object_uri").alias("path"), "line_no", "line"), "path"
    ).withColumn("text", strip_one_cr(F.col("line")))


def quarantine_files(paths: DataFrame, cfg: JobConfig = DEFAULT_CONFIG) -> DataFrame:
    """One error record per notice whose file name matches neither feed pattern."""
    return paths.where(F.col("feed") == "unmatched").select(
        F.col("path").alias("input_file_name"),
        F.lit(cfg.state_table_name).alias("target_table_name"),
        F.lit(UNMATCHED_FILE_MESSAGE).alias("error_message"),
        F.lit(UNMATCHED_FILE_MESSAGE).alias("event_data"),
        F.lit("file").alias("contract"),
    )


def quarantine_missing_files(
    paths: DataFrame, objects: DataFrame, cfg: JobConfig = DEFAULT_CONFIG
) -> DataFrame:
    """One error record per routed notice whose object is not in the listing."""
    existing = objects.select(F.col("object_uri").alias("path"))
    return (
        paths.where(F.col("feed") != "unmatched")
        .join(existing, "path", "left_anti")
        .select(
            F.col("path").alias("input_file_name"),
            F.lit(cfg.state_table_name).alias("target_table_name"),
            F.lit("missing: object not found").alias("error_message"),
            F.lit(None).cast("string").alias("event_data"),
            F.col("feed").alias("contract"),
        )
        .select(*ERROR_COLUMNS)
    )
