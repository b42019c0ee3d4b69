"""Outbound messages: each mutation wrapped as a single-key JSON object.

The envelope key names the mutation kind; the object holds the identity and
portfolio fields, then the creation time for arrivals or the state, reason
and clock for status changes.  Nulls are written as JSON null; the internal
``kind`` is never published.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from alertflow.config import MESSAGE_KEYS
from alertflow.schemas import KEY, PORTFOLIO

COMMON_FIELDS = ["source", "alert_id", "alert_type", "customer_id", KEY, *PORTFOLIO]
KIND_FIELDS = {
    "arrival": ["alert_create_timestamp"],
    "fraud": ["alert_fraud_state", "alert_state_reason", "alert_update_timestamp"],
    "operational": ["alert_operational_state", "alert_state_reason", "alert_update_timestamp"],
}
ALL_FIELDS = {kind: [*COMMON_FIELDS, *fields] for kind, fields in KIND_FIELDS.items()}
# The shorter messages that subscribers of the broker's topics expect.
SUBSCRIBER_FIELDS = {
    "arrival": ALL_FIELDS["arrival"],
    "fraud": [*COMMON_FIELDS[:5], *KIND_FIELDS["fraud"]],
    "operational": [*COMMON_FIELDS[:5], *PORTFOLIO[:4]],
}
_KEEP_NULLS = {"ignoreNullFields": "false"}


def message_value(kind: str, fields: list[str]):
    body = F.struct(*fields)
    return F.to_json(F.struct(body.alias(MESSAGE_KEYS[kind])), _KEEP_NULLS)


def alert_messages(muts: DataFrame, fields: dict[str, list[str]] = ALL_FIELDS) -> DataFrame:
    """Add ``value``, the outbound JSON text of each mutation, with the ``fields`` listed for its kind."""
    value = F.when(F.col("kind") == "arrival", message_value("arrival", fields["arrival"]))
    for kind in ("fraud", "operational"):
        value = value.when(F.col("kind") == kind, message_value(kind, fields[kind]))
    return muts.withColumn("value", value)
