"""Job settings: routing rules, labels and sink names.

Every operator takes a :class:`JobConfig`; the defaults describe the alert
feeds, but the same operators serve any keyed change feed routed by file name.
"""

from __future__ import annotations

from dataclasses import dataclass

# File-name patterns that route a landed object to a feed (case and hyphens matter).
ARRIVAL_PATTERN = "CM_UPDATES_EVENTS-EVENT"
STATUS_PATTERN = "CM_UPDATES_EVENTS-STATUS"

# stateMachineId values handled by the job, and the mutation kind each gives.
FRAUD_MACHINE = "status"
OPERATIONAL_MACHINE = "operational_status"

# Outbound message envelope key per mutation kind.
MESSAGE_KEYS = {
    "arrival": "event_arrival",
    "fraud": "event_state_updates_status_transfers",
    "operational": "event_state_updates_operational_status",
}

UNMATCHED_FILE_MESSAGE = "FILE NAME NOT MATCHING PATTERN"


@dataclass(frozen=True)
class JobConfig:
    """Settings shared by batch and streaming runs."""

    source_label: str = "alerts"
    state_table_name: str = "alert_current_state"
    uri_scheme: str = "gs://"
    arrival_pattern: str = ARRIVAL_PATTERN
    status_pattern: str = STATUS_PATTERN
    fraud_machine: str = FRAUD_MACHINE
    operational_machine: str = OPERATIONAL_MACHINE
    # Lines per ordering chunk: bounds how many mutations of one hot key a
    # single task scans in order (see operators.scan).
    chunk_lines: int = 50_000
    # Tasks that lines are dealt out to before they are parsed; 0 leaves them as they are
    # stored.  Useful where a table comes as a few large row groups.
    line_partitions: int = 0

    # Buckets of the tables that are updated by key; a batch rewrites those that its keys fall into.
    state_buckets: int = 32
    # Folder of a table of valid documents (see sinks.document_table); reports read it instead of parsing lines.
    document_table: str | None = None


DEFAULT_CONFIG = JobConfig()
