"""Column lists and Spark schemas of the tables the job reads and writes."""

from __future__ import annotations

from pyspark.sql.types import (
    BooleanType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
)

KEY = "alert_entity_value"

PORTFOLIO = [
    "customer_portfolio_region",
    "customer_portfolio_product",
    "customer_portfolio_channel",
    "customer_portfolio_country",
    "customer_portfolio_type",
    "customer_portfolio_class",
]

# Columns every mutation carries, in message order (key included).
MUTATION_COLUMNS = [
    "source",
    "alert_id",
    "alert_type",
    "customer_id",
    KEY,
    *PORTFOLIO,
    "alert_create_timestamp",
    "alert_fraud_state",
    "alert_operational_state",
    "alert_state_reason",
    "alert_update_timestamp",
]

LONG_COLUMNS = {"alert_create_timestamp", "alert_update_timestamp"}

# Current-state table: key first, then the other mutation columns, then the write time.
STATE_COLUMNS = [KEY] + [c for c in MUTATION_COLUMNS if c != KEY] + ["updatedtimestamp"]
STATE_VALUE_COLUMNS = [c for c in STATE_COLUMNS if c not in (KEY, "updatedtimestamp")]

STATE_SCHEMA = StructType(
    [
        StructField(c, LongType() if c in LONG_COLUMNS else StringType())
        for c in STATE_COLUMNS
        if c != "updatedtimestamp"
    ]
    + [StructField("updatedtimestamp", TimestampType())]
)

MUTATION_ID_COLUMNS = ["object_uri", "line_no", "entity_pos"]
MUTATION_OUTPUT_COLUMNS = ["object_uri", "line_no", "entity_pos", "kind", *MUTATION_COLUMNS]

ERROR_COLUMNS = ["input_file_name", "target_table_name", "error_message", "event_data", "contract"]
ERROR_SCHEMA = StructType([StructField(c, StringType()) for c in ERROR_COLUMNS])

# As delivered: publish times are zone-less UTC wall-clock values (readers turn them into instants).
NOTICE_SCHEMA = StructType(
    [
        StructField("notice_id", LongType()),
        StructField("publish_time", TimestampNTZType()),
        StructField("event_type", StringType()),
        StructField("data", StringType()),
    ]
)

VERDICT_SCHEMA = StructType(
    [
        StructField("object_uri", StringType()),
        StructField("line_no", LongType()),
        StructField("line", StringType()),
        StructField("valid", BooleanType()),
        StructField("error", StringType()),
    ]
)

ENTITY_POS_TYPE = IntegerType()
