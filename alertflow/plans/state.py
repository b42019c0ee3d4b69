"""Batch plans over the keyed fold: current state, guard verdicts, history and change feeds.

Each function takes a SparkSession and the folder holding the input tables
and returns a lazy DataFrame.
"""

from __future__ import annotations

import datetime as _dt
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from alertflow.config import DEFAULT_CONFIG, JobConfig
from alertflow.functions.text import clock_gap, utc_date_of_ts
from alertflow.operators import fold, scan
from alertflow.plans.common import all_mutations, keyed_mutations, object_order, only_kind, run_folder, tables
from alertflow.schemas import KEY, MUTATION_COLUMNS, STATE_COLUMNS, STATE_VALUE_COLUMNS
from alertflow.session import materialize


def alert_current_state(
    spark: SparkSession, base_dir: str, cfg: JobConfig = DEFAULT_CONFIG, parsed: DataFrame | None = None
) -> DataFrame:
    """One current row per entity after applying every routed line to the stored state; ``parsed`` has the lines' mutations, if known."""
    t = tables(spark, base_dir)
    return fold.current_state(t.state, keyed_mutations(t, cfg, parsed))


def _only(kind: str):
    def plan(spark: SparkSession, base_dir: str, cfg: JobConfig = DEFAULT_CONFIG) -> DataFrame:
        t = tables(spark, base_dir)
        muts = all_mutations(only_kind(t, kind, cfg), cfg).where(F.col("kind") == kind)
        return fold.current_state(t.state, materialize(object_order(muts, cfg)))

    return plan


def upsert_arrivals(spark: SparkSession, base_dir: str, cfg: JobConfig = DEFAULT_CONFIG) -> DataFrame:
    """State after arrival mutations only: the last arrival per key wins; status columns stay."""
    return _only("arrival")(spark, base_dir, cfg)


def upsert_fraud_state(spark: SparkSession, base_dir: str, cfg: JobConfig = DEFAULT_CONFIG) -> DataFrame:
    """State after fresh fraud decisions only."""
    return _only("fraud")(spark, base_dir, cfg)


def upsert_operational_state(
    spark: SparkSession, base_dir: str, cfg: JobConfig = DEFAULT_CONFIG
) -> DataFrame:
    """State after fresh operational changes only."""
    return _only("operational")(spark, base_dir, cfg)


def judged_mutations(spark: SparkSession, base_dir: str, cfg: JobConfig = DEFAULT_CONFIG) -> DataFrame:
    """Every mutation with its fold verdict (stored rows excluded)."""
    t = tables(spark, base_dir)
    return fold.judge(t.state, keyed_mutations(t, cfg)).where(F.col("kind") != "seed")


def freshness_guard(spark: SparkSession, base_dir: str, cfg: JobConfig = DEFAULT_CONFIG) -> DataFrame:
    """Per status mutation: the key's clock just before it and whether it was accepted."""
    return (
        judged_mutations(spark, base_dir, cfg)
        .where(F.col("kind").isin(*fold.STATUS_KINDS))
        .select(*fold.ROW_REF, "kind", KEY, "clock", "prior_clock", "accepted")
    )


def mutation_log(spark: SparkSession, base_dir: str, cfg: JobConfig = DEFAULT_CONFIG) -> DataFrame:
    """Every keyed mutation in applied order with its 1-based position and the fold's verdict.

    The position is the rank inside a chunk plus the mutations of earlier chunks
    of the same hour plus those of earlier hours.  Only the last sum runs in one
    task, over one row per hour of the feed.
    """
    judged = materialize(judged_mutations(spark, base_dir, cfg))
    hour = F.floor(F.unix_seconds("chunk.c.t") / 3600).alias("hour")
    counts = judged.groupBy("chunk", hour).agg(F.count(F.lit(1)).alias("n"))

    def earlier(window):
        return F.coalesce(F.sum("n").over(window.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))

    hours = counts.groupBy("hour").agg(F.sum("n").alias("n")).select("hour", earlier(Window.orderBy("hour")).alias("before"))
    in_hour = counts.select("chunk", "hour", earlier(Window.partitionBy("hour").orderBy("chunk")).alias("within"))
    offsets = in_hour.join(hours, "hour").select("chunk", (F.col("before") + F.col("within")).alias("offset"))
    ranked = judged.withColumn("rank", F.row_number().over(Window.partitionBy("chunk").orderBy("pos")))
    return ranked.join(offsets, "chunk").select(
        *fold.ROW_REF,
        "kind",
        KEY,
        *[c for c in MUTATION_COLUMNS if c != KEY],
        (F.col("offset") + F.col("rank")).cast("bigint").alias("position"),
        "accepted",
    )


def stale_update_report(spark: SparkSession, base_dir: str, cfg: JobConfig = DEFAULT_CONFIG) -> DataFrame:
    """Per entity with a rejected status update: rejected, ties, null clocks and the largest gap."""
    g = freshness_guard(spark, base_dir, cfg)
    return (
        g.groupBy(KEY)
        .agg(
            F.count(F.when(~F.col("accepted"), 1)).alias("rejected"),
            F.count(F.when(F.col("accepted") & (F.col("prior_clock") == F.col("clock")), 1)).alias("ties"),
            F.count(F.when(F.col("clock").isNull(), 1)).alias("null_clocks"),
            F.max(F.when(~F.col("accepted"), clock_gap(F.col("clock"), F.col("prior_clock")))).alias("max_gap_ms"),
        )
        .where(F.col("rejected") > 0)
    )


def cross_machine_blocks(spark: SparkSession, base_dir: str, cfg: JobConfig = DEFAULT_CONFIG) -> DataFrame:
    """Rejections counted by the machine whose accepted update set the blocking clock ('prior' = stored row)."""
    t = tables(spark, base_dir)
    judged = fold.judge(t.state, keyed_mutations(t, cfg))
    blocked = scan.running(
        judged,
        KEY,
        lasts={
            "blocker": (
                (F.col("accepted") & F.col("kind").isin(*fold.STATUS_KINDS)) | (F.col("kind") == "seed"),
                F.when(F.col("kind") == "seed", F.lit("prior")).otherwise(F.col("kind")),
            )
        },
        inclusive=False,
    )
    return (
        blocked.where(~F.col("accepted"))
        .groupBy("kind", F.coalesce(F.col("blocker"), F.lit("prior")).alias("blocker"))
        .agg(F.count(F.lit(1)).alias("rejected"), F.countDistinct(KEY).alias("entities"))
    )


def alert_state_history(spark: SparkSession, base_dir: str, cfg: JobConfig = DEFAULT_CONFIG) -> DataFrame:
    """One row per (entity, version): the stored row as version 0, then the row after each accepted mutation.

    Keys no mutation touches keep only their version 0.
    """
    t = tables(spark, base_dir)
    return versions(t.state, keyed_mutations(t, cfg))


def versions(stored: DataFrame, muts: DataFrame) -> DataFrame:
    """The versions of every key of ``stored`` or ``muts``, with the place of the mutation that made each."""
    hist = fold.history(stored, muts)
    untouched = stored.join(muts.select(KEY).distinct(), KEY, "left_anti").select(
        KEY,
        *STATE_VALUE_COLUMNS,
        F.lit(0).cast("bigint").alias("version"),
        F.lit(None).cast("string").alias("kind"),
        F.lit(None).cast("string").alias("object_uri"),
        F.lit(None).cast("bigint").alias("line_no"),
        F.lit(None).cast("int").alias("entity_pos"),
    )
    cols = [KEY, *STATE_VALUE_COLUMNS, "version", "kind", *fold.ROW_REF]
    return untouched.select(*cols).unionByName(hist.select(*cols))


def alert_state_as_of(
    spark: SparkSession,
    base_dir: str,
    as_of: _dt.datetime | str | None = None,
    cfg: JobConfig = DEFAULT_CONFIG,
) -> DataFrame:
    """The state as it stood at ``as_of`` (UTC): only objects created by then are applied.

    Without ``as_of`` the middle of the landed span is used (one scalar read
    from the listing), so the result is a real partial state.
    """
    t = tables(spark, base_dir)
    if as_of is None:
        lo, hi = t.objects.agg(F.unix_micros(F.min("created_at")), F.unix_micros(F.max("created_at"))).first()
        micros = 0 if lo is None else (lo + hi) // 2
    else:
        moment = _dt.datetime.fromisoformat(as_of) if isinstance(as_of, str) else as_of
        moment = moment if moment.tzinfo else moment.replace(tzinfo=_dt.timezone.utc)
        micros = (moment - _dt.datetime(1970, 1, 1, tzinfo=_dt.timezone.utc)) // _dt.timedelta(microseconds=1)
    # Later files are left out before their lines are read.
    landed = replace(t, objects=t.objects.where(F.col("created_at") <= F.timestamp_micros(F.lit(micros))))
    return fold.current_state(t.state, keyed_mutations(landed, cfg))


def state_changes(spark: SparkSession, base_dir: str, cfg: JobConfig = DEFAULT_CONFIG) -> DataFrame:
    """Keys that are new ('insert') or differ in any value column ('update') after the run, written to a new folder."""
    t = tables(spark, base_dir)
    after = fold.current_state(t.state, keyed_mutations(t, cfg))
    before = t.state.select(KEY, F.struct(*STATE_VALUE_COLUMNS).alias("old"))
    joined = after.join(before, KEY, "left")
    changed = ~F.struct(*STATE_VALUE_COLUMNS).eqNullSafe(F.col("old"))
    rows = joined.where(F.col("old").isNull() | changed).select(
        KEY,
        *STATE_VALUE_COLUMNS,
        F.when(F.col("old").isNull(), F.lit("insert")).otherwise(F.lit("update")).alias("change"),
    )
    folder = run_folder(spark, "changes")
    rows.write.parquet(folder)
    return spark.read.schema(rows.schema).parquet(folder)


def keys_created_by_status(spark: SparkSession, base_dir: str, cfg: JobConfig = DEFAULT_CONFIG) -> DataFrame:
    """New keys whose first mutation is a status update, and whether an arrival follows."""
    t = tables(spark, base_dir)
    muts = keyed_mutations(t, cfg).join(t.state.select(KEY), KEY, "left_anti")
    order = F.struct("chunk", "pos")
    per_key = muts.groupBy(KEY).agg(
        F.min_by(F.struct("kind", *fold.ROW_REF), order).alias("first"),
        F.min(order).alias("first_order"),
        F.max(F.when(F.col("kind") == "arrival", order)).alias("last_arrival"),
    )
    return per_key.where(F.col("first.kind") != "arrival").select(
        KEY,
        F.col("first.kind").alias("kind"),
        *[F.col(f"first.{c}").alias(c) for c in fold.ROW_REF],
        F.coalesce(F.col("last_arrival") > F.col("first_order"), F.lit(False)).alias("has_arrival_later"),
    )


def state_daily_snapshots(spark: SparkSession, base_dir: str, cfg: JobConfig = DEFAULT_CONFIG) -> DataFrame:
    """End-of-day state for every UTC day of the feed, from the versioned history, written as one folder per day.

    The last version of each key and day holds until the key's next changed
    day; each such row is expanded to the days it covers with a generator, so
    the work is proportional to the output and no join fans rows out.
    """
    t = tables(spark, base_dir)
    muts = keyed_mutations(t, cfg)
    hist = fold.history(t.state, muts)
    first_day, last_day = t.objects.agg(
        utc_date_of_ts(F.min("created_at")), utc_date_of_ts(F.max("created_at"))
    ).first()
    d0, d1 = F.lit(first_day), F.lit(last_day)
    versions = hist.select(
        KEY,
        *STATE_VALUE_COLUMNS,
        F.when(F.col("version") > 0, utc_date_of_ts(F.col("chunk.c.t"))).otherwise(d0).alias("day"),
        F.struct("chunk", "pos").alias("ord"),
    )
    daily = versions.groupBy(KEY, "day").agg(
        F.max_by(F.struct(*STATE_VALUE_COLUMNS), F.col("ord")).alias("row")
    )
    until = F.lead("day").over(Window.partitionBy(KEY).orderBy("day"))
    daily = daily.withColumn("last", F.coalesce(F.date_sub(until, 1), d1))
    changed = daily.select(
        KEY,
        *[F.col(f"row.{c}").alias(c) for c in STATE_VALUE_COLUMNS],
        F.explode(F.sequence(F.col("day"), F.col("last"))).alias("snapshot_date"),
    )
    untouched = t.state.join(muts.select(KEY).distinct(), KEY, "left_anti").select(
        KEY, *STATE_VALUE_COLUMNS, F.explode(F.sequence(d0, d1)).alias("snapshot_date")
    )
    rows = untouched.unionByName(changed)
    folder = run_folder(spark, "snapshots")
    rows.write.partitionBy("snapshot_date").parquet(folder)
    return spark.read.schema(rows.schema).parquet(folder)
