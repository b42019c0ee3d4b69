"""Batch plans for the ingest side: notices, routing, scans, validation and projections.

Each function takes a SparkSession and the folder holding the input tables
and returns a lazy DataFrame with the columns its docstring names.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from alertflow.config import DEFAULT_CONFIG, JobConfig
from alertflow.operators import documents as D
from alertflow.operators import validation as V
from alertflow.operators.messages import alert_messages as wrap_messages
from alertflow.plans.common import all_mutations as _all_mutations
from alertflow.plans.common import new_error_table, only_kind, run_folder, tables, validated_lines
from alertflow.schemas import ERROR_COLUMNS, KEY, MUTATION_OUTPUT_COLUMNS
from alertflow.sinks import outputs
from alertflow.sources import files as S
from alertflow.sources import notices as N


# ---- notices and files --------------------------------------------------------------------


def notification_paths(spark: SparkSession, base_dir: str, cfg: JobConfig = DEFAULT_CONFIG) -> DataFrame:
    """notice_id, publish_time, path for every notice whose body names a bucket and an object."""
    return N.notification_paths(tables(spark, base_dir).notices, cfg)


def route_files(spark: SparkSession, base_dir: str, cfg: JobConfig = DEFAULT_CONFIG) -> DataFrame:
    """notice_id, path, feed ('arrival', 'status' or 'unmatched') for every notice with a path."""
    return N.routed_paths(tables(spark, base_dir).notices, cfg).select("notice_id", "path", "feed")


def scan_notified_files(spark: SparkSession, base_dir: str, cfg: JobConfig = DEFAULT_CONFIG) -> DataFrame:
    """notice_id, path, feed, line_no, line: the lines of every routed, existing, notified object."""
    t = tables(spark, base_dir)
    paths = N.routed_paths(t.notices, cfg)
    return S.scan_notified_lines(paths, t.objects, t.lines).select(
        "notice_id", "path", "feed", "line_no", F.col("text").alias("line")
    )


def quarantine_notices(spark: SparkSession, base_dir: str, cfg: JobConfig = DEFAULT_CONFIG) -> DataFrame:
    """Error records for notices whose body does not name a bucket and an object."""
    return N.quarantine_notices(tables(spark, base_dir).notices, cfg)


def quarantine_files(spark: SparkSession, base_dir: str, cfg: JobConfig = DEFAULT_CONFIG) -> DataFrame:
    """Error records for notified files whose name matches neither feed pattern."""
    return S.quarantine_files(N.routed_paths(tables(spark, base_dir).notices, cfg), cfg)


def quarantine_missing_files(spark: SparkSession, base_dir: str, cfg: JobConfig = DEFAULT_CONFIG) -> DataFrame:
    """Error records for routed notices naming an object that is not in the listing."""
    t = tables(spark, base_dir)
    return S.quarantine_missing_files(N.routed_paths(t.notices, cfg), t.objects, cfg)


# ---- validation ---------------------------------------------------------------------------


def _verdicts(spark: SparkSession, base_dir: str, feed: str, cfg: JobConfig) -> DataFrame:
    return V.verdicts(validated_lines(tables(spark, base_dir), cfg).where(F.col("feed") == feed))


def validate_arrivals(spark: SparkSession, base_dir: str, cfg: JobConfig = DEFAULT_CONFIG) -> DataFrame:
    """object_uri, line_no, line, valid, error for every arrival-feed line."""
    return _verdicts(spark, base_dir, "arrival", cfg)


def validate_status(spark: SparkSession, base_dir: str, cfg: JobConfig = DEFAULT_CONFIG) -> DataFrame:
    """object_uri, line_no, line, valid, error for every status-feed line."""
    return _verdicts(spark, base_dir, "status", cfg)


def quarantine_records(spark: SparkSession, base_dir: str, cfg: JobConfig = DEFAULT_CONFIG) -> DataFrame:
    """One error record per line that fails its feed's contract, appended to a new error table."""
    table = new_error_table(spark, run_folder(spark, "quarantine"))
    outputs.append_errors(V.quarantine_records(validated_lines(tables(spark, base_dir), cfg), cfg), table)
    return spark.table(table)


# ---- projections --------------------------------------------------------------------------


def _valid(spark: SparkSession, base_dir: str, cfg: JobConfig) -> DataFrame:
    return validated_lines(tables(spark, base_dir), cfg)


def parse_arrival_documents(spark: SparkSession, base_dir: str, cfg: JobConfig = DEFAULT_CONFIG) -> DataFrame:
    """Typed rows of every valid arrival document."""
    return D.parse_arrival_documents(_valid(spark, base_dir, cfg))


def alerted_arrivals(spark: SparkSession, base_dir: str, cfg: JobConfig = DEFAULT_CONFIG) -> DataFrame:
    """object_uri, line_no, line of valid arrivals flagged as alerts with a non-blank alert id."""
    return D.alerted_arrivals(_valid(spark, base_dir, cfg))


def all_mutations(spark: SparkSession, base_dir: str, cfg: JobConfig = DEFAULT_CONFIG) -> DataFrame:
    """Every mutation of every routed line, null keys included."""
    return _all_mutations(tables(spark, base_dir), cfg).select(*MUTATION_OUTPUT_COLUMNS)


def _kind(spark: SparkSession, base_dir: str, kind: str, cfg: JobConfig) -> DataFrame:
    t = only_kind(tables(spark, base_dir), kind, cfg)
    return _all_mutations(t, cfg).where(F.col("kind") == kind).select(*MUTATION_OUTPUT_COLUMNS)


def flatten_arrivals(spark: SparkSession, base_dir: str, cfg: JobConfig = DEFAULT_CONFIG) -> DataFrame:
    """One arrival mutation per alerted arrival line."""
    return _kind(spark, base_dir, "arrival", cfg)


def fraud_transitions(spark: SparkSession, base_dir: str, cfg: JobConfig = DEFAULT_CONFIG) -> DataFrame:
    """One fraud mutation per alerted entity of a fraud decision."""
    return _kind(spark, base_dir, "fraud", cfg)


def operational_transitions(spark: SparkSession, base_dir: str, cfg: JobConfig = DEFAULT_CONFIG) -> DataFrame:
    """One operational mutation per alerted entity of an operational change."""
    return _kind(spark, base_dir, "operational", cfg)


def route_state_machines(spark: SparkSession, base_dir: str, cfg: JobConfig = DEFAULT_CONFIG) -> DataFrame:
    """object_uri, line_no, kind for valid status lines of a handled state machine."""
    return D.route_state_machines(_valid(spark, base_dir, cfg), cfg)


def first_reason(spark: SparkSession, base_dir: str, cfg: JobConfig = DEFAULT_CONFIG) -> DataFrame:
    """object_uri, line_no, reason for every valid status line."""
    return D.first_reason(_valid(spark, base_dir, cfg))


def explode_entities(spark: SparkSession, base_dir: str, cfg: JobConfig = DEFAULT_CONFIG) -> DataFrame:
    """One row per entity of every routed status line."""
    return D.explode_entities(_valid(spark, base_dir, cfg), cfg)


def alerted_entities(spark: SparkSession, base_dir: str, cfg: JobConfig = DEFAULT_CONFIG) -> DataFrame:
    """Exploded status entities with a non-blank alert id."""
    return D.alerted_entities(_valid(spark, base_dir, cfg), cfg)


def quarantine_null_keys(spark: SparkSession, base_dir: str, cfg: JobConfig = DEFAULT_CONFIG) -> DataFrame:
    """Error records for mutations without an entity identifier: published, never stored."""
    t = tables(spark, base_dir)
    muts = D.mutations(validated_lines(t, cfg), cfg, keep=["text", "feed"])
    return (
        muts.where(F.col(KEY).isNull())
        .select(
            F.col("object_uri").alias("input_file_name"),
            F.lit(cfg.state_table_name).alias("target_table_name"),
            F.lit("required: entity identifier is null").alias("error_message"),
            F.col("text").alias("event_data"),
            F.col("feed").alias("contract"),
        )
        .select(*ERROR_COLUMNS)
    )


def alert_messages(spark: SparkSession, base_dir: str, cfg: JobConfig = DEFAULT_CONFIG) -> DataFrame:
    """object_uri, line_no, entity_pos, value: one outbound JSON message per mutation."""
    return wrap_messages(all_mutations(spark, base_dir, cfg)).select("object_uri", "line_no", "entity_pos", "value")


# ---- the same results in DuckDB SQL--------------------------------------------------------
# The same notice-level results stated in DuckDB SQL over the input tables, used by the
# tests as an independent statement of what these plans return.

DECODED_NOTICES_SQL = """
SELECT notice_id, publish_time, event_type, data,
       CASE WHEN json_valid(data) AND json_type(data) = 'OBJECT'
                 AND json_type(data, '$.bucket') = 'VARCHAR' AND json_type(data, '$.name') = 'VARCHAR'
            THEN 'gs://' || (data ->> '$.bucket') || '/' || (data ->> '$.name') END AS path
FROM landing_notices
"""

ROUTE_BY_FILE_NAME_SQL = """
CASE WHEN strpos(regexp_extract(path, '[^/]*$'), 'CM_UPDATES_EVENTS-EVENT') > 0 THEN 'arrival'
     WHEN strpos(regexp_extract(path, '[^/]*$'), 'CM_UPDATES_EVENTS-STATUS') > 0 THEN 'status'
     ELSE 'unmatched' END
"""

NOTIFICATION_PATHS_SQL = f"""
WITH decoded AS ({DECODED_NOTICES_SQL})
SELECT notice_id, publish_time, path FROM decoded WHERE path IS NOT NULL
"""

ROUTE_FILES_SQL = f"""
WITH decoded AS ({DECODED_NOTICES_SQL})
SELECT notice_id, path, {ROUTE_BY_FILE_NAME_SQL} AS feed FROM decoded WHERE path IS NOT NULL
"""

UNMATCHED_FILE_ERRORS_SQL = f"""
WITH routed AS ({ROUTE_FILES_SQL})
SELECT path AS input_file_name, 'alert_current_state' AS target_table_name,
       'FILE NAME NOT MATCHING PATTERN' AS error_message, 'FILE NAME NOT MATCHING PATTERN' AS event_data,
       'file' AS contract
FROM routed WHERE feed = 'unmatched'
"""

NOTIFIED_LINES_SQL = f"""
WITH routed AS ({ROUTE_FILES_SQL})
SELECT r.notice_id, r.path, r.feed, l.line_no,
       CASE WHEN ends_with(l.line, chr(13)) THEN left(l.line, length(l.line) - 1) ELSE l.line END AS line
FROM routed r
JOIN landed_objects o ON o.object_uri = r.path
JOIN landed_lines l ON l.object_uri = r.path
WHERE r.feed <> 'unmatched'
"""

MISSING_FILE_ERRORS_SQL = f"""
WITH routed AS ({ROUTE_FILES_SQL})
SELECT r.path AS input_file_name, 'alert_current_state' AS target_table_name,
       'missing: object not found' AS error_message, CAST(NULL AS VARCHAR) AS event_data, r.feed AS contract
FROM routed r
WHERE r.feed <> 'unmatched' AND NOT EXISTS (SELECT 1 FROM landed_objects o WHERE o.object_uri = r.path)
"""

NOTICE_ERRORS_SQL = """
WITH typed AS (
  SELECT data,
         CASE WHEN json_valid(data) THEN json_type(data) END AS doc_type,
         CASE WHEN json_valid(data) THEN json_type(data, '$.bucket') END AS bucket_type,
         CASE WHEN json_valid(data) THEN json_type(data, '$.name') END AS name_type
  FROM landing_notices),
judged AS (
  SELECT data,
         CASE WHEN doc_type IS NULL THEN 'parse: data is not a single JSON document'
              WHEN doc_type <> 'OBJECT' THEN 'type: $ must be an object'
              WHEN bucket_type IS DISTINCT FROM 'VARCHAR' THEN 'required: $.bucket must be a string'
              WHEN name_type IS DISTINCT FROM 'VARCHAR' THEN 'required: $.name must be a string' END AS error_message
  FROM typed)
SELECT CAST(NULL AS VARCHAR) AS input_file_name, 'alert_current_state' AS target_table_name,
       error_message, data AS event_data, 'notification' AS contract
FROM judged WHERE error_message IS NOT NULL
"""
