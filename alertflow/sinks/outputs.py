"""Sinks: outbound messages, the error table and the keyed serving table.

Every writer is idempotent per batch id where the target allows it: a retried
micro-batch overwrites its own output folder instead of adding a second copy.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from alertflow.config import DEFAULT_CONFIG, JobConfig
from alertflow.schemas import ERROR_SCHEMA, KEY, STATE_COLUMNS, STATE_SCHEMA
from alertflow.sinks.keyed_table import KeyedTable


def publish_messages_to_files(messages: DataFrame, root: str, batch_id: int) -> None:
    """Write each message's ``value`` as one UTF-8 line of a gzip file under ``root/batch_id=<n>`` (offline topic)."""
    messages.select("value").write.mode("overwrite").text(f"{root}/batch_id={batch_id}", compression="gzip")


def publish_batches_to_files(messages: DataFrame, root: str) -> None:
    """The same for the messages of several batches, which ``batch_id`` tells apart."""
    writer = messages.select("batch_id", "value").write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
    writer.partitionBy("batch_id").text(root, compression="gzip")


def publish_messages_to_kafka(messages: DataFrame, servers: str, topic: str) -> None:
    """Send each message's ``value`` as UTF-8 bytes to a Kafka topic (needs the Kafka connector on the classpath).

    Delivery is at least once: a retried batch sends its messages again.
    """
    (
        messages.select(F.encode(F.col("value"), "UTF-8").alias("value"))
        .write.format("kafka")
        .option("kafka.bootstrap.servers", servers)
        .option("topic", topic)
        .save()
    )


def create_error_table(spark: SparkSession, name: str, location: str) -> None:
    """Create an empty Parquet error table with the five error columns (setup helper)."""
    spark.createDataFrame([], ERROR_SCHEMA).write.format("parquet").option("path", location).saveAsTable(name)


def append_errors(errors: DataFrame, table: str) -> None:
    """Append error records to an existing catalog table; never create it.

    Columns the target lacks are dropped and target columns the records lack
    are written as null, so the error schema can grow on either side.
    """
    spark = errors.sparkSession
    if not spark.catalog.tableExists(table):
        raise ValueError(f"error table {table!r} does not exist")
    target = spark.table(table).schema
    have = set(errors.columns)
    aligned = errors.select(
        *[
            (F.col(f.name) if f.name in have else F.lit(None)).cast(f.dataType).alias(f.name)
            for f in target.fields
        ]
    )
    aligned.write.insertInto(table)


def serving_table(spark: SparkSession, root: str, cfg: JobConfig = DEFAULT_CONFIG) -> KeyedTable:
    """The keyed table that serves current-state rows to readers."""
    return KeyedTable(spark, root, STATE_SCHEMA, KEY, cfg.state_buckets)


def merge_statement(table: str, staging: str) -> str:
    """Standard SQL that upserts the rows of ``staging`` into ``table`` by key and deletes nothing.

    Names may have a schema before a dot; every part is quoted, so letters keep their case.
    """

    def quoted(name: str) -> str:
        return ".".join('"' + part.replace('"', '""') + '"' for part in name.split("."))

    columns = [quoted(c) for c in STATE_COLUMNS]
    changed = ", ".join(f"{c} = s.{c}" for c in columns if c != quoted(KEY))
    return (
        f"MERGE INTO {quoted(table)} AS t USING {quoted(staging)} AS s ON t.{quoted(KEY)} = s.{quoted(KEY)} "
        f"WHEN MATCHED THEN UPDATE SET {changed} "
        f"WHEN NOT MATCHED THEN INSERT ({', '.join(columns)}) VALUES ({', '.join(f's.{c}' for c in columns)})"
    )


def write_jdbc_merge(changed: DataFrame, url: str, table: str, staging: str, properties: dict) -> str:
    """Write changed rows to a staging table over JDBC and return the statement that merges them into ``table``.

    The caller runs the statement on its own connection to the database, in one transaction.
    """
    changed.select(*STATE_COLUMNS).write.mode("overwrite").jdbc(url, staging, properties=properties)
    return merge_statement(table, staging)
