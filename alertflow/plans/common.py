"""Shared steps of the batch plans over the landed tables.

Batch plans read every routed object once and order mutations by the
object's creation time, its uri, the line number and the entity position.
"""

from __future__ import annotations

import uuid
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from alertflow.config import DEFAULT_CONFIG, JobConfig
from alertflow.operators.documents import mutations, mutations_and_rejects
from alertflow.operators.fold import ordered_mutations
from alertflow.operators.validation import validate
from alertflow.session import materialize, shared_work_dir
from alertflow.sinks import outputs
from alertflow.sinks.document_table import DocumentTable
from alertflow.sources.files import route, routed_lines, spread
from alertflow.sources.tables import FeedTables, load_feed_tables


def tables(spark: SparkSession, base_dir: str) -> FeedTables:
    return load_feed_tables(spark, base_dir)


def run_folder(spark: SparkSession, name: str) -> str:
    """A new, unique folder for one run under the shared scratch folder."""
    return f"{shared_work_dir(spark)}/alertflow-runs/{name}-{uuid.uuid4().hex[:12]}"


def new_error_table(spark: SparkSession, root: str) -> str:
    """The name of a new, empty error table kept under ``root``."""
    table = "alert_errors_" + root.rsplit("-", 1)[-1]
    outputs.create_error_table(spark, table, f"{root}/error_table")
    return table


def only_kind(t: FeedTables, kind: str, cfg: JobConfig = DEFAULT_CONFIG) -> FeedTables:
    """The tables with only the files that can give mutations of ``kind``, so that no other line is parsed."""
    feed = "arrival" if kind == "arrival" else "status"
    return replace(t, objects=t.objects.where(route(F.col("name"), cfg) == feed))


def validated_lines(t: FeedTables, cfg: JobConfig = DEFAULT_CONFIG, reuse: bool = False) -> DataFrame:
    """Every line of every routed object, once, with its parsed document and verdict.

    Parsing and checking is the costliest step.  A plan that reads the result
    in more than one branch passes ``reuse=True`` so it is computed once and
    checkpointed; a plan that reads it once streams it straight through.
    """
    validated = validate(routed_lines(t.objects, t.lines, cfg))
    return materialize(validated) if reuse else validated


def parsed_files(t: FeedTables, cfg: JobConfig = DEFAULT_CONFIG) -> DataFrame:
    """Mutations and rejected lines of all landed feed files, checkpointed, for plans that run a job and also rebuild the state.

    A job routes a file by its path, and the batch plans by its listed name; where these differ, the file is parsed for both feeds.
    ``landings`` has the ``created_at`` of each listing whose name routes the file to the row's feed.
    """
    by_name = route(F.col("name"), cfg)
    feeds = F.explode(F.array_distinct(F.array(by_name, route(F.col("object_uri"), cfg)))).alias("feed")
    listed = t.objects.select("object_uri", F.struct("created_at").alias("landing"), by_name.alias("by_name"), feeds)
    landings = F.collect_list(F.when(F.col("by_name") == F.col("feed"), F.col("landing"))).alias("landings")
    files = listed.where(F.col("feed") != "unmatched").groupBy("object_uri", "feed").agg(landings)
    return materialize(mutations_and_rejects(validate(spread(t.lines, cfg).join(files, "object_uri")), cfg, keep=["landings"]))


def valid_documents(t: FeedTables, cfg: JobConfig = DEFAULT_CONFIG) -> DataFrame:
    """The valid lines with their documents: from ``cfg.document_table`` if it is set, else parsed."""
    if cfg.document_table:
        return DocumentTable(t.lines.sparkSession, cfg.document_table).read()
    return validated_lines(t, cfg).where(F.col("valid"))


def all_mutations(t: FeedTables, cfg: JobConfig = DEFAULT_CONFIG, reuse: bool = False) -> DataFrame:
    """All mutations (null keys included), with the object's ``created_at``; checkpointed with ``reuse``."""
    valid = valid_documents(t, cfg)
    if cfg.document_table:  # which may hold more files than the listing
        valid = valid.join(t.objects.select("object_uri"), "object_uri", "left_semi")
    muts = mutations(valid, cfg, keep=["created_at"])
    return materialize(muts) if reuse else muts


def object_order(muts: DataFrame, cfg: JobConfig = DEFAULT_CONFIG) -> DataFrame:
    """Mutations with a key, ordered by (created_at, object_uri, line_no, entity_pos).

    A chunk is one slice of ``cfg.chunk_lines`` lines of one object, so no
    task scans more than that many rows of a single key in order.
    """
    chunk = F.struct(
        F.col("created_at").alias("t"),
        F.col("object_uri").alias("u"),
        F.floor(F.col("line_no") / F.lit(cfg.chunk_lines)).alias("b"),
    )
    pos = F.struct(F.col("line_no").alias("l"), F.col("entity_pos").alias("e"))
    return ordered_mutations(muts, chunk, pos)


def keyed_mutations(t: FeedTables, cfg: JobConfig = DEFAULT_CONFIG, parsed: DataFrame | None = None) -> DataFrame:
    """Keyed mutations in landing order, checkpointed: the fold reads them in several branches.

    They are taken from ``parsed``, the :func:`parsed_files`, if it is given.
    """
    if parsed is not None:
        muts = parsed.where(F.col("kind").isNotNull()).select("*", F.inline("landings")).drop("landings", "feed", "text", "error")
        return object_order(muts, cfg)
    return materialize(object_order(all_mutations(t, cfg), cfg))
