"""Jobs that put the state right afterwards: missed files, quarantined lines and a serving table that went wrong.

Each writes its results under a new folder of the shared scratch folder and returns what it wrote.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from alertflow.config import DEFAULT_CONFIG, JobConfig
from alertflow.operators import fold
from alertflow.operators.contracts import ARRIVAL_CONTRACT, CONTRACTS, contract_from_schema, with_optional
from alertflow.operators.documents import mutations
from alertflow.operators.messages import alert_messages
from alertflow.operators.validation import keyless_mutations, quarantine_records, validate
from alertflow.plans.common import all_mutations, new_error_table, object_order, parsed_files, run_folder, tables, validated_lines
from alertflow.plans.jobs import alert_stream_job, make_job, notice_glob
from alertflow.plans.state import alert_current_state
from alertflow.schemas import ERROR_COLUMNS, KEY, STATE_VALUE_COLUMNS
from alertflow.session import materialize
from alertflow.sinks import outputs
from alertflow.sources.files import route


def missed_file_sweep(spark: SparkSession, base_dir: str, cfg: JobConfig = DEFAULT_CONFIG) -> DataFrame:
    """The state after the continuous job and then every feed file that landed but was never notified."""
    root = run_folder(spark, "sweep")
    job = make_job(spark, base_dir, root, cfg, new_error_table(spark, root))
    job.run_stream(notice_glob(base_dir), f"{root}/checkpoint")
    job.sweep(tables(spark, base_dir).notices)  # takes the id of the stream's next batch, so the stream can't go on from here
    return job.state.current()


def corrections(right: DataFrame, served: DataFrame) -> DataFrame:
    """Rows of ``right`` that ``served`` lacks ('insert') or holds otherwise ('update'), with the columns that differ."""
    old = served.select(KEY, F.struct(*STATE_VALUE_COLUMNS).alias("old"))
    differing = F.array(
        *[F.when(~F.col(c).eqNullSafe(F.col(f"old.{c}")), F.lit(c)) for c in sorted(STATE_VALUE_COLUMNS)]
    )
    absent = F.col("old").isNull()
    return (
        right.join(old, KEY, "left")
        .withColumn("changed_columns", F.when(~absent, F.array_compact(differing)))
        .where(absent | (F.size("changed_columns") > 0))
        .select(
            KEY, *STATE_VALUE_COLUMNS, F.when(absent, F.lit("insert")).otherwise(F.lit("update")).alias("change"), "changed_columns"
        )
    )


def serving_table_repair(spark: SparkSession, base_dir: str, cfg: JobConfig = DEFAULT_CONFIG) -> DataFrame:
    """What the continuous job's table has wrong compared with all landed files; merged into the serving table."""
    root = run_folder(spark, "repair")
    served = outputs.serving_table(spark, root, cfg)
    # Both the job and the rebuilt state need the files' mutations, unless the state is made from stored documents.
    parsed = None if cfg.document_table else parsed_files(tables(spark, base_dir), cfg)
    served.create(alert_stream_job(spark, base_dir, cfg, parsed))
    wrong = corrections(alert_current_state(spark, base_dir, cfg, parsed), served.read())
    wrong.write.parquet(f"{root}/corrections")
    wrong = spark.read.parquet(f"{root}/corrections")
    served.merge(0, wrong.withColumn("updatedtimestamp", F.current_timestamp()))
    return wrong


def quarantine_replay_job(
    spark: SparkSession, base_dir: str, contract: dict | None = None, cfg: JobConfig = DEFAULT_CONFIG
) -> DataFrame:
    """The state after applying the rejected arrival lines that pass ``contract``, a JSON Schema.

    By default that is the arrival contract with ``customer_portfolio_class`` optional.  Messages of the replayed
    arrivals and errors of the lines that fail again are written beside the state.
    """
    root = run_folder(spark, "replay")
    node = with_optional(ARRIVAL_CONTRACT, "customer_portfolio_class") if contract is None else contract_from_schema(contract)
    rejected = validated_lines(tables(spark, base_dir), cfg).where((F.col("feed") == "arrival") & ~F.col("valid"))
    again = materialize(validate(rejected.drop("doc", "error", "valid"), CONTRACTS | {"arrival": node}))
    muts = materialize(mutations(again, cfg, keep=["created_at", "text", "feed"]))
    errors = quarantine_records(again, cfg).select(*ERROR_COLUMNS)
    errors.unionByName(keyless_mutations(muts, cfg)).write.parquet(f"{root}/errors")
    outputs.publish_messages_to_files(alert_messages(muts), f"{root}/messages", 0)
    current = materialize(alert_current_state(spark, base_dir, cfg))
    fold.current_state(current, object_order(muts, cfg)).write.parquet(f"{root}/state")
    return spark.read.parquet(f"{root}/state")


def unrouted_file_job(spark: SparkSession, base_dir: str, cfg: JobConfig = DEFAULT_CONFIG) -> DataFrame:
    """The state with the updates of misnamed files in their place; each of their lines goes to the feed whose contract it passes.

    Messages of the recovered updates, and errors of the lines that pass neither contract, are written beside the state.
    """
    root = run_folder(spark, "unrouted")
    t = tables(spark, base_dir)
    misnamed = t.objects.where(route(F.col("name"), cfg) == "unmatched").select("object_uri", "created_at")
    lines = t.lines.join(misnamed, "object_uri")
    arrivals = materialize(validate(lines.withColumn("feed", F.lit("arrival"))))
    others = arrivals.where(~F.col("valid")).drop("doc", "error", "valid").withColumn("feed", F.lit("status"))
    judged = materialize(arrivals.where("valid").unionByName(validate(others)))
    found = materialize(mutations(judged, cfg, keep=["created_at", "text", "feed"]))
    errors = new_error_table(spark, root)
    outputs.append_errors(quarantine_records(judged, cfg).unionByName(keyless_mutations(found, cfg)), errors)
    outputs.publish_messages_to_files(alert_messages(found), f"{root}/messages", 0)
    both = materialize(object_order(all_mutations(t, cfg).unionByName(found.drop("text", "feed")), cfg))
    served = outputs.serving_table(spark, root, cfg)
    served.create(t.state)
    served.merge(0, fold.current_state(t.state.join(both.select(KEY).distinct(), KEY, "left_semi"), both))
    return served.read()
