"""alertflow: alert-feed ingestion and current-state maintenance on Spark.

Landed JSON-lines files are routed by name, every line is checked against its
feed's contract (failures go to an error table), alert arrivals and status
changes are flattened into mutations, and the mutations are folded per entity
into a current-state table that rejects stale updates.  The same DataFrame
operators run in batch and inside a Structured Streaming job.
"""

from alertflow.config import DEFAULT_CONFIG, JobConfig

__all__ = ["DEFAULT_CONFIG", "JobConfig"]
