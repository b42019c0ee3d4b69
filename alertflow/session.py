"""Session helpers."""

from __future__ import annotations

import re
import tempfile

from pyspark.sql import DataFrame, SparkSession


def build_session(
    master: str = "local[*]", shuffle_partitions: int = 8, app: str = "alertflow", checkpoint_dir: str | None = None
) -> SparkSession:
    """A session with the settings the job assumes: UTC, adaptive execution, no UI.

    Spark deletes a checkpoint's files once nothing refers to the result any more.

    ``checkpoint_dir`` names the shared scratch folder (``spark.checkpoint.dir``);
    it can only be given when the session is created.
    """
    builder = SparkSession.builder
    if checkpoint_dir:
        builder = builder.config("spark.checkpoint.dir", checkpoint_dir)
    return (
        builder.master(master)
        .appName(app)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.cleaner.referenceTracking.cleanCheckpoints", "true")
        .getOrCreate()
    )


def shared_work_dir(spark: SparkSession) -> str:
    """The cluster-wide scratch folder named by ``spark.checkpoint.dir``.

    Jobs that cut lineage or keep state between micro-batches write under it.
    On a cluster it must be on storage every executor can reach and must be
    set; only a local-mode session, where one machine runs every task, falls
    back to a temporary folder of its own.
    """
    sc = spark.sparkContext
    path = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not path and re.fullmatch(r"local(\[.*\])?", sc.master):
        # One machine runs every task in local mode, so its own temporary folder is shared.
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="alertflow-local-"))
        path = sc.getCheckpointDir()
    if not path:
        raise ValueError("spark.checkpoint.dir is not set; point it at storage every executor can reach")
    return path.rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Make ``DataFrame.checkpoint()`` write under the session's ``spark.checkpoint.dir``."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    path = shared_work_dir(spark)
    sc.setCheckpointDir(path)
    return path


def materialize(df: DataFrame) -> DataFrame:
    """Compute ``df`` once and cut its lineage with a reliable checkpoint in the shared folder.

    Used where one intermediate result feeds several branches of a plan
    (validated lines, ordered mutations), so the expensive parse is not
    repeated per branch and a lost executor does not force a recompute from
    the raw files.
    """
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def default_checkpoint_dir(spark: SparkSession, path: str) -> str:
    """Use ``path`` as the checkpoint folder only when the session names none (local runs and tests)."""
    sc = spark.sparkContext
    if not sc.getCheckpointDir() and not spark.conf.get("spark.checkpoint.dir", None):
        sc.setCheckpointDir(path)
    return shared_work_dir(spark)
