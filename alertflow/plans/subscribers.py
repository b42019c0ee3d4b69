"""The outbound messages: publishing each exactly once, and what a subscriber can make of them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from alertflow.config import DEFAULT_CONFIG, MESSAGE_KEYS, JobConfig
from alertflow.operators.documents import mutations
from alertflow.operators.messages import alert_messages
from alertflow.operators.validation import validate
from alertflow.plans.common import run_folder, tables
from alertflow.plans.jobs import make_job, notice_glob
from alertflow.schemas import KEY, MUTATION_ID_COLUMNS
from alertflow.sinks.keyed_table import KeyedTable
from alertflow.sources import files as S
from alertflow.sources import notices as N
from alertflow.sources.tables import FeedTables

# ---- exactly once -------------------------------------------------------------------------


def message_stream(notices: DataFrame, t: FeedTables, cfg: JobConfig = DEFAULT_CONFIG) -> DataFrame:
    """One row per notice and mutation of its file: notice_id, object_uri, line_no, entity_pos, value.

    Copies of a notice count once, whichever batches bring them.  Spark keeps the ids that it has seen in the query's state.
    """
    paths = N.routed_paths(notices.dropDuplicates(["notice_id"]), cfg)
    lines = S.scan_notified_lines(paths, t.objects, t.lines, cfg).withColumnRenamed("path", "object_uri")
    return alert_messages(mutations(validate(lines), cfg, keep=["notice_id"])).select("notice_id", *MUTATION_ID_COLUMNS, "value")


def publish_exactly_once(messages: DataFrame, path: str, checkpoint: str) -> None:
    """Write a stream of messages to ``path`` until its source is read up.

    Spark's file sink lists a batch's files in its log when all are written.  Readers go by that log, so what a failed batch left
    behind never shows, and a batch that is repeated replaces it.
    """
    writer = messages.writeStream.format("parquet").option("path", path).option("checkpointLocation", checkpoint)
    writer.trigger(availableNow=True).start().awaitTermination()


def exactly_once_publish_job(spark: SparkSession, base_dir: str, cfg: JobConfig = DEFAULT_CONFIG) -> DataFrame:
    """Every message of the feed, published once for each distinct notice."""
    root = run_folder(spark, "exactly-once")
    notices = N.notification_stream(spark, notice_glob(base_dir))
    publish_exactly_once(message_stream(notices, tables(spark, base_dir), cfg), f"{root}/topic", f"{root}/checkpoint")
    return spark.read.parquet(f"{root}/topic")


# ---- a subscriber's view ------------------------------------------------------------------

#: Per kind of message, the fields that a view takes, after the clock by which the newest message is found.
VIEWED = {
    "arrival": ["alert_create_timestamp", "alert_id", "customer_id"],
    "fraud": ["alert_update_timestamp", "alert_fraud_state", "alert_state_reason"],
    "operational": ["alert_update_timestamp", "alert_operational_state", "alert_state_reason"],
}


def _view_type(kind: str) -> str:
    return "struct<" + ", ".join(f"{c}: {'bigint' if c.endswith('timestamp') else 'string'}" for c in VIEWED[kind]) + ">"


def _newest(name: str) -> Column:
    # Structs compare field by field with null lowest, which is the order by which messages are newer.
    return F.max(name).alias(name)


def views(messages: DataFrame) -> DataFrame:
    """Per entity, the newest message of each kind, from message texts (``value``) in any order and number."""
    fields = {kind: f"{MESSAGE_KEYS[kind]} struct<{KEY}: string, {_view_type(kind).removeprefix('struct<')}" for kind in VIEWED}
    parsed = messages.select(F.from_json("value", ", ".join(fields.values())).alias("m"))
    body = {kind: F.col(f"m.{MESSAGE_KEYS[kind]}") for kind in VIEWED}
    seen = [F.when(b.isNotNull(), F.struct(*(b[c].alias(c) for c in VIEWED[kind]))).alias(kind) for kind, b in body.items()]
    rows = parsed.select(F.coalesce(*(b[KEY] for b in body.values())).alias(KEY), *seen)
    return rows.where(F.col(KEY).isNotNull()).groupBy(KEY).agg(*map(_newest, VIEWED))


def merged_views(a: DataFrame, b: DataFrame) -> DataFrame:
    """The views of all messages, from the views of two parts of them."""
    return a.unionByName(b).groupBy(KEY).agg(*map(_newest, VIEWED))


class SubscriberView:
    """The views of all messages of a stream, kept current from batch to batch."""

    def __init__(self, spark: SparkSession, root: str, cfg: JobConfig = DEFAULT_CONFIG):
        schema = StructType.fromDDL(", ".join([f"{KEY} string", *(f"{kind} {_view_type(kind)}" for kind in VIEWED)]))
        self.table = KeyedTable(spark, root, schema, KEY, cfg.state_buckets)
        if not self.table.exists():
            self.table.create(spark.createDataFrame([], schema))

    def update(self, messages: DataFrame, batch_id: int) -> None:
        new = views(messages).persist()
        try:
            buckets = self.table.buckets_of(new)
            if buckets:
                self.table.write(batch_id, merged_views(self.table.read(batch_id, buckets), new), buckets)
        finally:
            new.unpersist()

    def read(self) -> DataFrame:
        arrival, fraud, operational = (F.col(kind) for kind in VIEWED)
        return self.table.read().select(
            KEY,
            arrival["alert_id"].alias("alert_id"),
            arrival["customer_id"].alias("customer_id"),
            arrival["alert_create_timestamp"].alias("created"),
            fraud["alert_fraud_state"].alias("fraud_state"),
            fraud["alert_state_reason"].alias("fraud_reason"),
            fraud["alert_update_timestamp"].alias("fraud_clock"),
            operational["alert_operational_state"].alias("operational_state"),
            operational["alert_state_reason"].alias("operational_reason"),
            operational["alert_update_timestamp"].alias("operational_clock"),
        )


def subscriber_state_job(spark: SparkSession, base_dir: str, files_per_batch: int = 8, cfg: JobConfig = DEFAULT_CONFIG) -> DataFrame:
    """Publish the feed's messages, follow them as a stream, and return what a subscriber knows of each entity."""
    root = run_folder(spark, "subscriber")
    make_job(spark, base_dir, root, cfg).run_stream(notice_glob(base_dir), f"{root}/checkpoint")
    view = SubscriberView(spark, f"{root}/view", cfg)
    messages = spark.readStream.option("maxFilesPerTrigger", files_per_batch).text(f"{root}/messages/*")
    query = messages.writeStream.foreachBatch(view.update).option("checkpointLocation", f"{root}/view-checkpoint")
    query.trigger(availableNow=True).start().awaitTermination()
    return view.read()
