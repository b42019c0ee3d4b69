"""End-to-end jobs over the input tables: streaming runs, a bounded backfill,
single-file jobs, the serving-table merge and streaming reports.

Runs write their state, messages and errors under a fresh folder inside the
session's shared scratch folder (``spark.checkpoint.dir``) and return what
they wrote, read back as a DataFrame.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from alertflow.config import DEFAULT_CONFIG, JobConfig
from alertflow.functions.text import utc_date_of_ts
from alertflow.operators import fold
from alertflow.operators.documents import mutations
from alertflow.operators.messages import alert_messages
from alertflow.operators.validation import quarantine_records, validate
from alertflow.plans.common import new_error_table, object_order, only_kind, run_folder, tables
from alertflow.plans.state import state_changes
from alertflow.schemas import KEY
from alertflow.sinks import outputs
from alertflow.sinks.document_table import DocumentTable
from alertflow.sources import files as S
from alertflow.sources import notices as N
from alertflow.sources.objects import lines_of_files
from alertflow.sources.tables import FeedTables, as_instants, table_path
from alertflow.streaming.pipeline import AlertJob, JobOutputs, LandingOrderJob, ReportingJob


def notice_glob(base_dir: str) -> str:
    """The notices table as a file-stream source path (a glob, as the source needs)."""
    return table_path(base_dir, "landing_notices").replace("landing_notices.parquet", "landing_notices*.parquet")


def make_job(
    spark: SparkSession,
    base_dir: str,
    root: str,
    cfg: JobConfig = DEFAULT_CONFIG,
    error_table: str | None = None,
    between_sinks=None,
    state: DataFrame | None = None,
    kind: type[AlertJob] = AlertJob,
    parsed: DataFrame | None = None,
) -> AlertJob:
    """A job over the tables of ``base_dir`` that writes under ``root``; it starts from ``state``, or the stored one."""
    t = tables(spark, base_dir)
    outs = JobOutputs(
        state_root=f"{root}/state",
        messages_root=f"{root}/messages",
        error_table=error_table,
        errors_root=None if error_table else f"{root}/errors",
    )
    start = t.state if state is None else state
    return kind(spark, t.objects, t.lines, start, outs, cfg, between_sinks=between_sinks, parsed=parsed)


# ---- streaming and bounded runs -----------------------------------------------------------


def notification_stream(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every delivered notice, read as a stream into a Parquet sink with a checkpoint, read back."""
    root = run_folder(spark, "notices")
    stream = N.notification_stream(spark, notice_glob(base_dir))
    query = (
        stream.writeStream.format("parquet")
        .option("path", f"{root}/out")
        .option("checkpointLocation", f"{root}/checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return as_instants(spark.read.parquet(f"{root}/out"))


def alert_stream_job(
    spark: SparkSession, base_dir: str, cfg: JobConfig = DEFAULT_CONFIG, parsed: DataFrame | None = None
) -> DataFrame:
    """Follow the notices as a stream to completion; return the final current-state table.

    With ``parsed``, the ``common.parsed_files``, the job doesn't parse the files again.
    """
    root = run_folder(spark, "stream")
    job = make_job(spark, base_dir, root, cfg, new_error_table(spark, root), parsed=parsed)
    job.run_stream(notice_glob(base_dir), f"{root}/checkpoint")
    return job.state.current()


def landing_order_job(spark: SparkSession, base_dir: str, cfg: JobConfig = DEFAULT_CONFIG) -> DataFrame:
    """Follow the notices, but count each file once and at its landing place; return the final current-state table."""
    root = run_folder(spark, "landing-order")
    job = make_job(spark, base_dir, root, cfg, new_error_table(spark, root), kind=LandingOrderJob)
    job.run_stream(notice_glob(base_dir), f"{root}/checkpoint")
    return job.state.current()


def alert_backfill_job(
    spark: SparkSession, base_dir: str, batches: int = 1, cfg: JobConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Run the job once over every delivered notice as a bounded run, in ``batches`` slices of publish time.

    Slices are cut at approximate publish-time quantiles (a few scalars); each
    slice is one distributed batch, applied in order, so the final state does
    not depend on how the run is cut.
    """
    root = run_folder(spark, "backfill")
    job = make_job(spark, base_dir, root, cfg, new_error_table(spark, root))
    notices = tables(spark, base_dir).notices
    order = F.unix_micros("publish_time").cast("double")
    if batches <= 1:
        job.run_bounded(notices, 0)
    else:
        cuts = notices.select(order.alias("t")).approxQuantile("t", [i / batches for i in range(1, batches)], 0.001)
        bounds = [None, *sorted(set(cuts)), None]
        for i in range(len(bounds) - 1):
            lo, hi = bounds[i], bounds[i + 1]
            part = notices
            if lo is not None:
                part = part.where(order > F.lit(lo))
            if hi is not None:
                part = part.where(order <= F.lit(hi))
            job.run_bounded(part, i)
    return job.state.current()


def daily_batch_job(spark: SparkSession, base_dir: str, cfg: JobConfig = DEFAULT_CONFIG) -> DataFrame:
    """Run the job with one batch per UTC day of notices; return what each day took in and put out."""
    root = run_folder(spark, "daily")
    job = make_job(spark, base_dir, root, cfg, new_error_table(spark, root), kind=ReportingJob)
    notices = tables(spark, base_dir).notices.withColumn("day", utc_date_of_ts(F.col("publish_time")))
    days = sorted(day for (day,) in notices.select("day").distinct().collect())
    batches = spark.createDataFrame(list(enumerate(days)), "batch_id long, day date")
    job.run_batches(notices.join(F.broadcast(batches), "day").drop("day"))
    return batches.join(job.report(), "batch_id").drop("batch_id")


def publish_messages(spark: SparkSession, base_dir: str, cfg: JobConfig = DEFAULT_CONFIG) -> DataFrame:
    """Run the stream job and return every message it published (one row per message, ``value``)."""
    root = run_folder(spark, "publish")
    job = make_job(spark, base_dir, root, cfg)
    job.run_stream(notice_glob(base_dir), f"{root}/checkpoint")
    return spark.read.text(job.outputs.messages_root).select("value")


def append_errors(spark: SparkSession, base_dir: str, cfg: JobConfig = DEFAULT_CONFIG) -> DataFrame:
    """Run the stream job against an (initially empty) error table and return the table's content."""
    root = run_folder(spark, "errors")
    table = new_error_table(spark, root)
    job = make_job(spark, base_dir, root, cfg, error_table=table)
    job.run_stream(notice_glob(base_dir), f"{root}/checkpoint")
    return spark.table(table)


def document_table_job(spark: SparkSession, base_dir: str, cfg: JobConfig = DEFAULT_CONFIG) -> DataFrame:
    """Build the table of valid documents, first from the arrival files and then from the status files, and read it."""
    table = DocumentTable(spark, f"{run_folder(spark, 'documents')}/table")
    t = tables(spark, base_dir)
    for feed in ("arrival", "status"):
        table.add(only_kind(t, feed, cfg).objects, t.lines, cfg)
    return table.read().select("object_uri", "line_no", "feed", "clock", "identifiers", F.to_json("doc").alias("document"))


# ---- one file at a time -------------------------------------------------------------------


def _first_object(spark: SparkSession, base_dir: str, feed: str, cfg: JobConfig) -> str:
    t = tables(spark, base_dir)
    routed = S.routed_objects(t.objects, cfg).where(F.col("feed") == feed)
    row = routed.orderBy("created_at", "object_uri").select("object_uri").first()
    if row is None:
        raise ValueError(f"no {feed} object is listed")
    return row[0]


def _file_job(spark: SparkSession, base_dir: str, object_uri: str, cfg: JobConfig) -> tuple[DataFrame, DataFrame, DataFrame]:
    t = tables(spark, base_dir)
    objects = S.routed_objects(t.objects, cfg).where(F.col("object_uri") == object_uri)
    lines = t.lines.where(F.col("object_uri") == object_uri)
    validated = validate(
        lines.join(objects, "object_uri").select("object_uri", "line_no", "line", "feed", "created_at")
    )
    muts = mutations(validated, cfg, keep=["created_at"])
    errors = quarantine_records(validated, cfg)
    state = fold.current_state(t.state, object_order(muts, cfg))
    return state, alert_messages(muts), errors


def arrival_file_job(
    spark: SparkSession, base_dir: str, object_uri: str | None = None, cfg: JobConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Apply one arrival file (default: the first landed) to the state; quarantine and messages are written too."""
    uri = object_uri or _first_object(spark, base_dir, "arrival", cfg)
    return _run_file_job(spark, base_dir, uri, "arrival-file", cfg)


def status_file_job(
    spark: SparkSession, base_dir: str, object_uri: str | None = None, cfg: JobConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Apply one status file (default: the first landed) to the state; quarantine and messages are written too."""
    uri = object_uri or _first_object(spark, base_dir, "status", cfg)
    return _run_file_job(spark, base_dir, uri, "status-file", cfg)


def _run_file_job(spark: SparkSession, base_dir: str, uri: str, name: str, cfg: JobConfig) -> DataFrame:
    root = run_folder(spark, name)
    state, messages, errors = _file_job(spark, base_dir, uri, cfg)
    errors.write.mode("overwrite").parquet(f"{root}/errors")
    outputs.publish_messages_to_files(messages, f"{root}/messages", 0)
    state.write.mode("overwrite").parquet(f"{root}/state")
    return spark.read.parquet(f"{root}/state")


def write_serving_table(spark: SparkSession, base_dir: str, batch_id: int = 0, cfg: JobConfig = DEFAULT_CONFIG) -> DataFrame:
    """Merge the run's changed rows into a serving table that starts as the stored state; return the table."""
    root = run_folder(spark, "serving")
    served = outputs.serving_table(spark, root, cfg)
    served.create(tables(spark, base_dir).state)
    changed = state_changes(spark, base_dir, cfg).drop("change").withColumn("updatedtimestamp", F.current_timestamp())
    served.merge(batch_id, changed)
    return served.read()


# ---- streaming reports --------------------------------------------------------------------


def _by_batch(
    spark: SparkSession, base_dir: str, name: str, summary: Callable[[DataFrame, FeedTables], DataFrame], cfg: JobConfig
) -> DataFrame:
    """Follow the notices to the end; keep each micro-batch's ``summary`` of its routed paths, and read all of them.

    A summary reads the lines of its own batch's files only, and a repeated batch replaces what it wrote before.
    """
    root, t = run_folder(spark, name), tables(spark, base_dir)

    def sink(notices: DataFrame, batch_id: int) -> None:
        paths = N.routed_paths(as_instants(notices), cfg).persist(StorageLevel.MEMORY_AND_DISK)
        try:
            summary(paths, t).write.mode("overwrite").parquet(f"{root}/batches/batch_id={batch_id}")
        finally:
            paths.unpersist()

    writer = N.notification_stream(spark, notice_glob(base_dir)).writeStream.foreachBatch(sink)
    writer.option("checkpointLocation", f"{root}/checkpoint").trigger(availableNow=True).start().awaitTermination()
    return spark.read.parquet(f"{root}/batches")


def feed_volume_windows(spark: SparkSession, base_dir: str, cfg: JobConfig = DEFAULT_CONFIG) -> DataFrame:
    """Hourly tumbling counts of notices and notified lines per feed, computed as a stream (no lateness cut-off)."""
    groups = ["window_start", "feed"]

    def volume(paths: DataFrame, t: FeedTables) -> DataFrame:
        lines = lines_of_files(t.lines, paths.select("path").distinct())
        sizes = lines.groupBy(F.col("object_uri").alias("path")).agg(F.count(F.lit(1)).alias("n"))
        hours = paths.join(sizes, "path", "left").withColumn("window_start", F.window("publish_time", "1 hour")["start"])
        return hours.groupBy(*groups).agg(F.count(F.lit(1)).alias("notices"), F.sum(F.coalesce("n", F.lit(0))).alias("lines"))

    batches = _by_batch(spark, base_dir, "feed-volume", volume, cfg)
    return batches.groupBy(*groups).agg(F.sum("notices").alias("notices"), F.sum("lines").alias("lines"))


def decision_sla_stream(spark: SparkSession, base_dir: str, hours: int = 24, cfg: JobConfig = DEFAULT_CONFIG) -> DataFrame:
    """Per alerted (entity, alert id): first arrival notice, first fraud decision notice, and whether it came within ``hours``."""
    alert = [KEY, "alert_id"]

    def firsts(paths: DataFrame, t: FeedTables) -> DataFrame:
        lines = lines_of_files(t.lines, paths.where(F.col("feed") != "unmatched").select("path").distinct())
        notified = S.scan_notified_lines(paths, t.objects, lines, cfg).withColumnRenamed("path", "object_uri")
        muts = mutations(validate(notified), cfg, keep=["publish_time"]).where(F.col(KEY).isNotNull())
        return muts.groupBy(*alert).agg(
            F.min(F.when(F.col("kind") == "arrival", F.col("publish_time"))).alias("arrived"),
            F.min(F.when(F.col("kind") == "fraud", F.col("publish_time"))).alias("decided"),
        )

    batches = _by_batch(spark, base_dir, "decision-sla", firsts, cfg)
    result = batches.groupBy(*alert).agg(F.min("arrived").alias("arrived"), F.min("decided").alias("decided"))
    within = F.unix_micros("decided") - F.unix_micros("arrived") <= F.lit(hours * 3_600_000_000)
    return result.where(F.col("arrived").isNotNull()).withColumn("within_sla", F.coalesce(within, F.lit(False)))


# ---- the same results in DuckDB SQL -------------------------------------------------------

DELIVERED_NOTICES_SQL = """
SELECT notice_id, publish_time, event_type, data FROM landing_notices
"""

HOURLY_FEED_VOLUME_SQL = """
WITH decoded AS (
  SELECT publish_time,
         CASE WHEN json_valid(data) AND json_type(data) = 'OBJECT'
                   AND json_type(data, '$.bucket') = 'VARCHAR' AND json_type(data, '$.name') = 'VARCHAR'
              THEN 'gs://' || (data ->> '$.bucket') || '/' || (data ->> '$.name') END AS path
  FROM landing_notices),
routed AS (
  SELECT publish_time, path,
         CASE WHEN strpos(regexp_extract(path, '[^/]*$'), 'CM_UPDATES_EVENTS-EVENT') > 0 THEN 'arrival'
              WHEN strpos(regexp_extract(path, '[^/]*$'), 'CM_UPDATES_EVENTS-STATUS') > 0 THEN 'status'
              ELSE 'unmatched' END AS feed
  FROM decoded WHERE path IS NOT NULL),
line_counts AS (SELECT object_uri, count(*) AS n FROM landed_lines GROUP BY object_uri)
SELECT date_trunc('hour', r.publish_time) AS window_start, r.feed, count(*) AS notices,
       CAST(coalesce(sum(lc.n), 0) AS BIGINT) AS lines
FROM routed r LEFT JOIN line_counts lc ON lc.object_uri = r.path
GROUP BY 1, 2
"""
