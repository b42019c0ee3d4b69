"""Operational and analytic reports over the feed, its mutations and the state table.

Each function takes a SparkSession and the folder holding the input tables
(plus optional parameters) and returns a lazy DataFrame.  Aggregations are
plain group-bys, which Spark combines partially before the shuffle, so a hot
key or customer does not end up as one oversized task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from alertflow.config import DEFAULT_CONFIG, JobConfig
from alertflow.functions import json as J
from alertflow.functions.text import MS_PER_DAY, clock_gap, is_blank, ms_to_timestamp, utc_date_of_ms, utc_date_of_ts
from alertflow.operators import documents as D
from alertflow.operators import fold, scan
from alertflow.operators.contracts import ARRIVAL_CONTRACT, STATUS_CONTRACT, Arr, Obj
from alertflow.plans import state as S
from alertflow.plans.common import all_mutations, keyed_mutations, tables, valid_documents, validated_lines
from alertflow.schemas import KEY, PORTFOLIO
from alertflow.session import materialize
from alertflow.sources import files as FS
from alertflow.sources import notices as N

STATUS_KINDS = ("fraud", "operational")


def _current(spark: SparkSession, base_dir: str, cfg: JobConfig) -> DataFrame:
    return S.alert_current_state(spark, base_dir, cfg)


def _muts(spark: SparkSession, base_dir: str, cfg: JobConfig, reuse: bool = False) -> DataFrame:
    return all_mutations(tables(spark, base_dir), cfg, reuse)


# ---- from the current state ---------------------------------------------------------------


def fraud_state_counts_by_portfolio(
    spark: SparkSession, base_dir: str, cfg: JobConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Entity counts by (region, product, fraud state) with subtotals and a grand total."""
    cur = _current(spark, base_dir, cfg).select(
        F.col("customer_portfolio_region").alias("region"),
        F.col("customer_portfolio_product").alias("product"),
        F.col("alert_fraud_state").alias("fraud_state"),
    )
    sets = [["region", "product", "fraud_state"], ["region", "fraud_state"], ["fraud_state"], []]
    rolled = cur.groupingSets(sets, "region", "product", "fraud_state").agg(
        F.count(F.lit(1)).alias("keys"),
        F.grouping_id("region", "product", "fraud_state").alias("gid"),
    )
    # grouping_id bits are (region, product, fraud_state): 0, 2 (product rolled up),
    # 6 (region and product rolled up) and 7 (grand total) are levels 0 to 3.
    level = F.when(F.col("gid") == 0, 0).when(F.col("gid") == 2, 1).when(F.col("gid") == 6, 2).otherwise(3)
    return rolled.select(level.cast("int").alias("level"), "region", "product", "fraud_state", "keys")


def customer_alert_summary(spark: SparkSession, base_dir: str, cfg: JobConfig = DEFAULT_CONFIG) -> DataFrame:
    """Per customer: entities, confirmed-fraud entities, open cases, channels and last update."""
    cur = _current(spark, base_dir, cfg)
    return cur.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("entities"),
        F.count(F.when(F.col("alert_fraud_state") == "fraud", 1)).alias("fraud_entities"),
        F.count(F.when(~F.coalesce(F.col("alert_operational_state") == "closed", F.lit(False)), 1)).alias(
            "open_entities"
        ),
        F.countDistinct("alert_type").alias("channels"),
        F.max("alert_update_timestamp").alias("last_update"),
    )


def undecided_alerts(
    spark: SparkSession, base_dir: str, as_of_ms: int | None = None, cfg: JobConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Entities with a creation time but no fraud decision, with their age in whole days at ``as_of_ms``.

    Without ``as_of_ms`` the latest object creation time is used.
    """
    t = tables(spark, base_dir)
    if as_of_ms is None:
        as_of_ms = t.objects.agg(F.unix_millis(F.max("created_at"))).first()[0]
    cur = _current(spark, base_dir, cfg)
    return cur.where(F.col("alert_create_timestamp").isNotNull() & F.col("alert_fraud_state").isNull()).select(
        KEY,
        "alert_id",
        "customer_id",
        "alert_create_timestamp",
        # Clocks may be any 64-bit numbers, so the age is taken as a decimal.
        F.floor((F.lit(as_of_ms).cast("decimal(20,0)") - F.col("alert_create_timestamp")) / F.lit(MS_PER_DAY)).cast("bigint").alias("age_days"),
    )


def open_alert_aging(
    spark: SparkSession, base_dir: str, as_of_ms: int | None = None, cfg: JobConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Open cases by workflow state and age bucket since the last accepted status update."""
    t = tables(spark, base_dir)
    if as_of_ms is None:
        as_of_ms = t.objects.agg(F.unix_millis(F.max("created_at"))).first()[0]
    cur = _current(spark, base_dir, cfg).where(
        ~F.coalesce(F.col("alert_operational_state") == "closed", F.lit(False))
    )
    # Clocks may be any 64-bit numbers, so the age is taken as a decimal.
    age = F.lit(as_of_ms).cast("decimal(20,0)") - F.col("alert_update_timestamp").cast("decimal(20,0)")
    bucket = (
        F.when(F.col("alert_update_timestamp").isNull(), "unknown")
        .when(age < MS_PER_DAY, "<1d")
        .when(age < 3 * MS_PER_DAY, "1-3d")
        .when(age < 7 * MS_PER_DAY, "3-7d")
        .otherwise(">=7d")
    )
    return cur.groupBy("alert_operational_state", bucket.alias("age_bucket")).agg(F.count(F.lit(1)).alias("cases"))


# ---- from mutations -----------------------------------------------------------------------


def top_entities_by_updates(
    spark: SparkSession, base_dir: str, k: int = 100, cfg: JobConfig = DEFAULT_CONFIG
) -> DataFrame:
    """The ``k`` entities with the most status updates (stale ones included); ties by key."""
    muts = _muts(spark, base_dir, cfg).where(F.col("kind").isin(*STATUS_KINDS) & F.col(KEY).isNotNull())
    counts = muts.groupBy(KEY).agg(
        F.count(F.lit(1)).alias("updates"), F.count(F.when(F.col("kind") == "fraud", 1)).alias("fraud_updates")
    )
    # A top-k report: Spark plans orderBy + limit as a per-partition top-k, then a merge of k rows each.
    top = counts.orderBy(F.desc("updates"), F.col(KEY).asc()).limit(k)
    return top.select(
        F.row_number().over(Window.orderBy(F.desc("updates"), F.col(KEY).asc())).cast("int").alias("rank"),
        KEY,
        "updates",
        "fraud_updates",
    )


def reason_frequency(spark: SparkSession, base_dir: str, cfg: JobConfig = DEFAULT_CONFIG) -> DataFrame:
    """Mutations and distinct entities per (machine kind, state, reason)."""
    muts = _muts(spark, base_dir, cfg).where(F.col("kind").isin(*STATUS_KINDS))
    st = F.when(F.col("kind") == "fraud", F.col("alert_fraud_state")).otherwise(F.col("alert_operational_state"))
    return muts.groupBy("kind", st.alias("state"), F.col("alert_state_reason").alias("reason")).agg(
        F.count(F.lit(1)).alias("mutations"), F.countDistinct(KEY).alias("entities")
    )


def _created(muts: DataFrame) -> DataFrame:
    return (
        muts.where((F.col("kind") == "arrival") & F.col(KEY).isNotNull() & F.col("alert_create_timestamp").isNotNull())
        .groupBy(KEY, "alert_id")
        .agg(F.min("alert_create_timestamp").alias("created"))
    )


def _first_after(muts: DataFrame, created: DataFrame, cond: Column, cols: list[str]) -> DataFrame:
    """Per (key, alert_id): the earliest matching mutation with clock >= created (by clock, then order).

    ``created`` has one row per (key, alert_id), so this is an equi-join that
    never pairs mutations with each other.
    """
    order = F.struct(
        F.col("alert_update_timestamp"), F.col("created_at"), F.col("object_uri"), F.col("line_no"), F.col("entity_pos")
    )
    cand = muts.where(cond & F.col(KEY).isNotNull() & F.col("alert_update_timestamp").isNotNull())
    matched = cand.join(created, [KEY, "alert_id"]).where(F.col("alert_update_timestamp") >= F.col("created"))
    firsts = matched.groupBy(KEY, "alert_id").agg(F.min_by(F.struct(*cols), order).alias("hit"))
    return created.join(firsts, [KEY, "alert_id"], "left")


def time_to_decision(spark: SparkSession, base_dir: str, cfg: JobConfig = DEFAULT_CONFIG) -> DataFrame:
    """Per alert: creation time, first fraud decision at or after it, its state and the latency."""
    return _time_to_decision(_muts(spark, base_dir, cfg, reuse=True))


def _time_to_decision(muts: DataFrame) -> DataFrame:
    out = _first_after(muts, _created(muts), F.col("kind") == "fraud", ["alert_update_timestamp", "alert_fraud_state"])
    return out.select(
        KEY,
        "alert_id",
        "created",
        F.col("hit.alert_update_timestamp").alias("decided"),
        F.col("hit.alert_fraud_state").alias("first_state"),
        clock_gap(F.col("created"), F.col("hit.alert_update_timestamp")).alias("latency_ms"),
    )


def time_to_close(spark: SparkSession, base_dir: str, cfg: JobConfig = DEFAULT_CONFIG) -> DataFrame:
    """Per alert: creation time, first close of its case at or after it, and the latency."""
    muts = _muts(spark, base_dir, cfg, reuse=True)
    cond = (F.col("kind") == "operational") & (F.col("alert_operational_state") == "closed")
    out = _first_after(muts, _created(muts), cond, ["alert_update_timestamp"])
    return out.select(
        KEY,
        "alert_id",
        "created",
        F.col("hit.alert_update_timestamp").alias("closed"),
        clock_gap(F.col("created"), F.col("hit.alert_update_timestamp")).alias("latency_ms"),
    )


def fraud_rate_by_channel_week(spark: SparkSession, base_dir: str, cfg: JobConfig = DEFAULT_CONFIG) -> DataFrame:
    """Weekly (Monday-based, UTC) share of fraud decisions confirming fraud, per channel."""
    muts = _muts(spark, base_dir, cfg).where((F.col("kind") == "fraud") & F.col("alert_update_timestamp").isNotNull())
    week = F.date_trunc("week", utc_date_of_ms(F.col("alert_update_timestamp")).cast("timestamp")).cast("date")
    return (
        muts.groupBy(F.col("alert_type").alias("channel"), week.alias("week"))
        .agg(
            F.count(F.lit(1)).alias("decisions"),
            F.count(F.when(F.col("alert_fraud_state") == "fraud", 1)).alias("fraud_decisions"),
        )
        .withColumn("fraud_rate", (F.col("fraud_decisions") / F.col("decisions")).cast("double"))
    )


def alert_id_reuse(spark: SparkSession, base_dir: str, cfg: JobConfig = DEFAULT_CONFIG) -> DataFrame:
    """Alert ids seen on two or more entities."""
    muts = _muts(spark, base_dir, cfg).where(F.col(KEY).isNotNull())
    return (
        muts.groupBy("alert_id")
        .agg(
            F.countDistinct(KEY).alias("entities"),
            F.count(F.lit(1)).alias("mutations"),
            F.array_sort(F.collect_set("kind")).alias("kinds"),
        )
        .where(F.col("entities") >= 2)
    )


def portfolio_drift(spark: SparkSession, base_dir: str, cfg: JobConfig = DEFAULT_CONFIG) -> DataFrame:
    """Entities whose portfolio attributes take more than one value across their mutations."""
    muts = _muts(spark, base_dir, cfg).where(F.col(KEY).isNotNull())
    pairs = ", ".join(f"'{p}', {p}" for p in PORTFOLIO)
    long = muts.select(KEY, F.expr(f"stack({len(PORTFOLIO)}, {pairs}) as (attribute, value)")).where(
        F.col("value").isNotNull()
    )
    return (
        long.groupBy(KEY, "attribute")
        .agg(F.countDistinct("value").alias("distinct_values"), F.count(F.lit(1)).alias("mutations"))
        .where(F.col("distinct_values") > 1)
    )


def sliding_alert_rate_per_customer(
    spark: SparkSession, base_dir: str, cfg: JobConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Arrivals and distinct entities per customer in one-hour windows sliding every 15 minutes.

    Arrivals whose creation clock has no calendar date (beyond year 9999) are in no window.
    """
    muts = _muts(spark, base_dir, cfg).where(
        (F.col("kind") == "arrival") & F.col("customer_id").isNotNull() & F.col("alert_create_timestamp").isNotNull()
    )
    ts = ms_to_timestamp(F.col("alert_create_timestamp"))
    return (
        muts.groupBy("customer_id", F.window(ts, "1 hour", "15 minutes").alias("w"))
        .agg(F.count(F.lit(1)).alias("arrivals"), F.countDistinct(KEY).alias("entities"))
        .select("customer_id", F.col("w.start").alias("window_start"), "arrivals", "entities")
    )


def status_sessions(
    spark: SparkSession, base_dir: str, gap_ms: int = 1_800_000, cfg: JobConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Bursts of status updates per entity, split by gaps of at least ``gap_ms``.

    Updates with the same clock are counted first, so ten minutes of clock time
    hold at most 600,000 rows of an entity.  Those are the chunks of the scans
    that follow, which spread a hot entity over many tasks.
    """
    muts = _muts(spark, base_dir, cfg).where(
        F.col("kind").isin(*STATUS_KINDS) & F.col(KEY).isNotNull() & F.col("alert_update_timestamp").isNotNull()
    )
    clocks = muts.groupBy(KEY, F.col("alert_update_timestamp").alias("clock")).agg(
        F.count(F.lit(1)).alias("updates"), F.count(F.when(F.col("kind") == "fraud", 1)).alias("fraud_updates")
    )
    # The scans read their input more than once.
    rows = materialize(clocks).select(
        "*", F.struct(F.floor(F.col("clock") / F.lit(600_000)).alias("m")).alias("chunk"), F.struct("clock").alias("pos")
    )
    with_prev = scan.running(rows, KEY, lasts={"prev": (F.lit(True), F.col("clock"))}, inclusive=False)
    gap = F.col("clock").cast("decimal(20,0)") - F.col("prev").cast("decimal(20,0)")
    starts = with_prev.withColumn("starts", F.col("prev").isNull() | (gap >= F.lit(gap_ms)))
    numbered = scan.running(starts, KEY, counts={"session": F.col("starts")})
    return numbered.groupBy(KEY, "session").agg(
        F.min("clock").alias("session_start"),
        F.max("clock").alias("session_end"),
        F.sum("updates").alias("updates"),
        F.sum("fraud_updates").alias("fraud_updates"),
    ).drop("session")


def approx_distinct_customers(spark: SparkSession, base_dir: str, cfg: JobConfig = DEFAULT_CONFIG) -> DataFrame:
    """Distinct alerted customers per (UTC day, region).

    The promise is 5% on every row, small groups included, which a cardinality
    sketch cannot give for a handful of customers (one register collision is
    already 25% of four).  The count is therefore exact: distinct (day, region,
    customer) triples first, combined per task before the shuffle, then a count.
    """
    muts = _muts(spark, base_dir, cfg).where(
        (F.col("kind") == "arrival") & F.col("customer_id").isNotNull() & F.col("alert_create_timestamp").isNotNull()
    )
    triples = muts.select(
        utc_date_of_ms(F.col("alert_create_timestamp")).alias("day"),
        F.col("customer_portfolio_region").alias("region"),
        "customer_id",
    ).distinct()
    return triples.groupBy("day", "region").agg(F.count(F.lit(1)).cast("double").alias("customers"))


def approx_latency_quantiles(spark: SparkSession, base_dir: str, cfg: JobConfig = DEFAULT_CONFIG) -> DataFrame:
    """Approximate p50, p90 and p99 of time to first fraud decision, per channel of the first arrival."""
    muts = _muts(spark, base_dir, cfg, reuse=True)
    ttd = _time_to_decision(muts).where(F.col("latency_ms").isNotNull())
    arrivals = muts.where((F.col("kind") == "arrival") & F.col(KEY).isNotNull())
    channel = arrivals.groupBy(KEY, "alert_id").agg(
        F.min_by("alert_type", F.struct("created_at", "object_uri", "line_no", "entity_pos")).alias("alert_type")
    )
    q = F.percentile_approx("latency_ms", [0.5, 0.9, 0.99], 100_000)
    return (
        ttd.join(channel, [KEY, "alert_id"])
        .groupBy("alert_type")
        .agg(F.count(F.lit(1)).alias("n"), q.alias("q"))
        .select(
            "alert_type",
            "n",
            F.col("q")[0].cast("double").alias("p50"),
            F.col("q")[1].cast("double").alias("p90"),
            F.col("q")[2].cast("double").alias("p99"),
        )
    )


def heavy_hitter_entities(
    spark: SparkSession, base_dir: str, share: float = 0.01, cfg: JobConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Entities carrying at least ``share`` of all status traffic.

    Counts are combined per task before the shuffle, so memory per task is
    bounded by the keys it sees, and only keys above the threshold are kept.
    """
    muts = _muts(spark, base_dir, cfg).where(F.col("kind").isin(*STATUS_KINDS) & F.col(KEY).isNotNull())
    counts = materialize(muts.groupBy(KEY).agg(F.count(F.lit(1)).alias("n")))
    total = counts.agg(F.sum("n")).first()[0] or 0
    return counts.where(F.col("n") >= F.lit(total * share)).select(
        KEY,
        F.col("n").cast("double").alias("estimate"),
        (F.col("n") / F.lit(max(total, 1))).cast("double").alias("share"),
    )


# ---- from lines and documents -------------------------------------------------------------


def analyst_workload(spark: SparkSession, base_dir: str, cfg: JobConfig = DEFAULT_CONFIG) -> DataFrame:
    """Per analyst and UTC day of ``updatedAt``: fraud lines, operational lines and alerted entities."""
    v = valid_documents(tables(spark, base_dir), cfg)
    docs = D.status_documents(v, cfg).where(F.col("clock").isNotNull())
    ids = J.as_array(J.child(F.col("doc"), "ids"))
    alerted = F.size(
        F.filter(
            ids,
            lambda e: ~is_blank(D.typed_entity(e)["payload"]["schema"]["alert_id"]),
        )
    )
    return docs.groupBy("username", utc_date_of_ms(F.col("clock")).alias("day")).agg(
        F.count(F.when(F.col("kind") == "fraud", 1)).alias("fraud_lines"),
        F.count(F.when(F.col("kind") == "operational", 1)).alias("operational_lines"),
        F.sum(alerted).cast("bigint").alias("entities"),
    )


def unknown_machine_report(spark: SparkSession, base_dir: str, cfg: JobConfig = DEFAULT_CONFIG) -> DataFrame:
    """Valid status lines dropped for an unhandled state machine, by the value they carried."""
    v = valid_documents(tables(spark, base_dir), cfg).where(F.col("feed") == "status")
    sm = J.child(F.col("doc"), "stateMachineId")
    value = J.as_string(sm)
    return (
        v.where(~F.coalesce(value.isin(cfg.fraud_machine, cfg.operational_machine), F.lit(False)))
        .groupBy(value.alias("state_machine_id"), sm.isNotNull().alias("present"))
        .agg(F.count(F.lit(1)).alias("lines"))
    )


def _undeclared(node: Obj, v: Column, prefix: str) -> list[Column]:
    """Arrays of undeclared key paths inside ``v`` (an object of contract ``node``)."""
    declared = F.array(*[F.lit(p.name) for p in node.props])
    keys = J.object_keys(v)
    here = F.transform(F.array_except(F.coalesce(keys, F.array().cast("array<string>")), declared), lambda k: F.concat(F.lit(prefix), k))
    out = [here]
    for p in node.props:
        child = J.child(v, p.name)
        if isinstance(p.node, Obj):
            out += _undeclared(p.node, child, f"{prefix}{p.name}.")
        elif isinstance(p.node, Arr) and isinstance(p.node.items, Obj):
            items: Obj = p.node.items
            nested = F.transform(
                F.coalesce(J.as_array(child), F.array().cast("array<variant>")),
                lambda e: F.flatten(F.array(*_undeclared(items, e, f"{prefix}{p.name}[]."))),
            )
            out.append(F.flatten(nested))
    return out


def contract_drift_report(spark: SparkSession, base_dir: str, cfg: JobConfig = DEFAULT_CONFIG) -> DataFrame:
    """Undeclared keys carried by valid documents, by feed and dotted path, with the lines carrying them."""
    v = valid_documents(tables(spark, base_dir), cfg)
    doc = F.col("doc")
    paths = F.when(
        F.col("feed") == "arrival", F.flatten(F.array(*_undeclared(ARRIVAL_CONTRACT, doc, "")))
    ).otherwise(F.flatten(F.array(*_undeclared(STATUS_CONTRACT, doc, ""))))
    per_line = v.select("feed", "object_uri", "line_no", F.explode(F.array_distinct(paths)).alias("path"))
    return per_line.groupBy("feed", "path").agg(F.count(F.lit(1)).alias("lines"))


def file_ingest_summary(spark: SparkSession, base_dir: str, cfg: JobConfig = DEFAULT_CONFIG) -> DataFrame:
    """Per routed landed file: lines, rejected lines and mutations of each kind."""
    t = tables(spark, base_dir)
    kinds = ("arrival", "fraud", "operational")
    lines = validated_lines(t, cfg).select(
        "object_uri", "valid", F.when(F.col("valid"), F.struct(D.mutation_kind(cfg).alias("kind"), D.mutation_count().alias("n"))).alias("m")
    )
    per_file = lines.groupBy("object_uri").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count(F.when(~F.col("valid"), 1)).alias("invalid_lines"),
        *[F.sum(F.when(F.col("m.kind") == k, F.col("m.n"))).alias(f"{k}_mutations") for k in kinds],
    )
    counts = ["lines", "invalid_lines", *[f"{k}_mutations" for k in kinds]]
    return FS.routed_objects(t.objects, cfg).join(per_file, "object_uri", "left").select(
        "object_uri", "feed", *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in counts]
    )


def daily_feed_volume(spark: SparkSession, base_dir: str, cfg: JobConfig = DEFAULT_CONFIG) -> DataFrame:
    """Per UTC day of landing and feed: files, lines, rejected lines, mutations and the rejection rate."""
    t = tables(spark, base_dir)
    summary = file_ingest_summary(spark, base_dir, cfg).join(t.objects.select("object_uri", "created_at"), "object_uri")
    return (
        summary.groupBy(utc_date_of_ts(F.col("created_at")).alias("day"), "feed")
        .agg(
            F.count(F.lit(1)).alias("files"),
            F.sum("lines").alias("lines"),
            F.sum("invalid_lines").alias("invalid_lines"),
            F.sum(F.col("arrival_mutations") + F.col("fraud_mutations") + F.col("operational_mutations")).alias(
                "mutations"
            ),
        )
        .withColumn(
            "invalid_rate",
            F.when(F.col("lines") > 0, (F.col("invalid_lines") / F.col("lines")).cast("double")),
        )
    )


def duplicate_lines(spark: SparkSession, base_dir: str, cfg: JobConfig = DEFAULT_CONFIG) -> DataFrame:
    """Feed lines repeated verbatim (non-blank), with their count and first occurrence in landing order."""
    t = tables(spark, base_dir)
    lines = FS.routed_lines(t.objects, t.lines, cfg).where(~is_blank(F.col("text")))
    return (
        lines.groupBy(F.col("text").alias("line"))
        .agg(
            F.count(F.lit(1)).alias("copies"),
            F.min(F.struct("created_at", "object_uri", "line_no")).alias("first"),
        )
        .where(F.col("copies") > 1)
        .select("line", "copies", F.col("first.object_uri").alias("first_object_uri"), F.col("first.line_no").alias("first_line_no"))
    )


def sampled_line_audit(
    spark: SparkSession, base_dir: str, k: int = 5, seed: int = 17, cfg: JobConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Up to ``k`` distinct lines drawn uniformly at random from every routed file; a seed fixes the draw.

    Each line gets a pseudo-random score from a hash of the seed and its
    position, and the ``k`` lowest scores per file are kept.  That top-k runs in
    two exact levels: the ``k`` lowest per slice of ``cfg.chunk_lines`` lines,
    then the ``k`` lowest of those candidates per file, so even a file holding a
    large share of all lines is ranked by many tasks.
    """
    t = tables(spark, base_dir)
    lines = t.lines.join(FS.routed_objects(t.objects, cfg).select("object_uri"), "object_uri", "left_semi")
    scored = lines.withColumn("score", F.xxhash64(F.lit(seed), F.col("object_uri"), F.col("line_no"))).withColumn(
        "slice", F.floor(F.col("line_no") / F.lit(cfg.chunk_lines))
    )
    in_slice = Window.partitionBy("object_uri", "slice").orderBy("score", "line_no")
    candidates = scored.withColumn("r", F.row_number().over(in_slice)).where(F.col("r") <= k)
    in_file = Window.partitionBy("object_uri").orderBy("score", "line_no")
    chosen = candidates.withColumn("r", F.row_number().over(in_file)).where(F.col("r") <= k)
    return chosen.select("object_uri", "line_no", "line")


# ---- from notices -------------------------------------------------------------------------


def notice_latency(spark: SparkSession, base_dir: str, cfg: JobConfig = DEFAULT_CONFIG) -> DataFrame:
    """Per landed object: how many notices named it, the first one, and its delay after landing."""
    t = tables(spark, base_dir)
    paths = N.notification_paths(t.notices, cfg)
    per_path = paths.groupBy(F.col("path").alias("object_uri")).agg(
        F.count(F.lit(1)).alias("notices"), F.min("publish_time").alias("first_publish")
    )
    return t.objects.select("object_uri", "created_at").join(per_path, "object_uri", "left").select(
        "object_uri",
        F.coalesce(F.col("notices"), F.lit(0)).cast("bigint").alias("notices"),
        "first_publish",
        (F.unix_millis("first_publish") - F.unix_millis("created_at")).alias("latency_ms"),
        F.coalesce(F.col("notices") > 0, F.lit(False)).alias("notified"),
    )


def repeated_file_notices(spark: SparkSession, base_dir: str, cfg: JobConfig = DEFAULT_CONFIG) -> DataFrame:
    """Paths named by two or more notice rows: counts, event types and first and last publish times."""
    t = tables(spark, base_dir)
    paths = N.decode_notices(t.notices, cfg).where(F.col("path").isNotNull())
    return (
        paths.groupBy("path")
        .agg(
            F.count(F.lit(1)).alias("notice_rows"),
            F.countDistinct("notice_id").alias("distinct_notices"),
            F.array_sort(F.collect_set("event_type")).alias("event_types"),
            F.min("publish_time").alias("first_publish"),
            F.max("publish_time").alias("last_publish"),
        )
        .where(F.col("notice_rows") >= 2)
    )


# ---- from the versioned history -----------------------------------------------------------


def _history(spark: SparkSession, base_dir: str, cfg: JobConfig) -> DataFrame:
    t = tables(spark, base_dir)
    return fold.history(t.state, keyed_mutations(t, cfg))


def state_transition_matrix(spark: SparkSession, base_dir: str, cfg: JobConfig = DEFAULT_CONFIG) -> DataFrame:
    """Counts of fraud-state transitions (previous to new) as the state table applied them."""
    h = _history(spark, base_dir, cfg).where(F.col("kind") == "fraud")
    return h.groupBy(
        F.col("previous_fraud_state").alias("from_state"), F.col("alert_fraud_state").alias("to_state")
    ).agg(F.count(F.lit(1)).alias("transitions"), F.countDistinct(KEY).alias("entities"))


def reopened_cases(spark: SparkSession, base_dir: str, cfg: JobConfig = DEFAULT_CONFIG) -> DataFrame:
    """Cases moved from 'closed' back to any other workflow state, with the current state."""
    h = _history(spark, base_dir, cfg)
    reopen = (
        (F.col("kind") == "operational")
        & (F.col("previous_operational_state") == "closed")
        & ~F.coalesce(F.col("alert_operational_state") == "closed", F.lit(False))
    )
    order = F.struct("chunk", "pos")
    per_key = h.groupBy(KEY).agg(
        F.count(F.when(reopen, 1)).alias("reopens"),
        F.min(F.when(reopen, F.col("version"))).alias("first_reopen_version"),
        F.max_by("alert_operational_state", order).alias("current_state"),
    )
    return per_key.where(F.col("reopens") > 0)


# ---- the same results in DuckDB SQL --------------------------------------------------------

_NOTICE_PATHS_SQL = """
SELECT notice_id, publish_time, event_type,
       CASE WHEN json_valid(data) AND json_type(data) = 'OBJECT'
                 AND json_type(data, '$.bucket') = 'VARCHAR' AND json_type(data, '$.name') = 'VARCHAR'
            THEN 'gs://' || (data ->> '$.bucket') || '/' || (data ->> '$.name') END AS path
FROM landing_notices
"""

NOTICE_LATENCY_SQL = f"""
WITH p AS ({_NOTICE_PATHS_SQL}),
per_path AS (SELECT path, count(*) AS notices, min(publish_time) AS first_publish FROM p
             WHERE path IS NOT NULL GROUP BY path)
SELECT o.object_uri, coalesce(pp.notices, 0) AS notices, pp.first_publish,
       epoch_ms(pp.first_publish) - epoch_ms(o.created_at) AS latency_ms,
       coalesce(pp.notices, 0) > 0 AS notified
FROM landed_objects o LEFT JOIN per_path pp ON pp.path = o.object_uri
"""

REPEATED_FILE_NOTICES_SQL = f"""
WITH p AS ({_NOTICE_PATHS_SQL})
SELECT path, count(*) AS notice_rows, count(DISTINCT notice_id) AS distinct_notices,
       list_sort(list(DISTINCT event_type) FILTER (WHERE event_type IS NOT NULL)) AS event_types,
       min(publish_time) AS first_publish, max(publish_time) AS last_publish
FROM p WHERE path IS NOT NULL GROUP BY path HAVING count(*) >= 2
"""

# Non-blank: a character outside Unicode white space and the separators U+001C-U+001F.
REPEATED_FEED_LINES_SQL = r"""
WITH routed AS (
  SELECT object_uri, created_at FROM landed_objects
  WHERE strpos(regexp_extract(name, '[^/]*$'), 'CM_UPDATES_EVENTS-EVENT') > 0
     OR strpos(regexp_extract(name, '[^/]*$'), 'CM_UPDATES_EVENTS-STATUS') > 0),
texts AS (
  SELECT l.object_uri, l.line_no, o.created_at,
         CASE WHEN ends_with(l.line, chr(13)) THEN left(l.line, length(l.line) - 1) ELSE l.line END AS text
  FROM landed_lines l JOIN routed o ON o.object_uri = l.object_uri),
grouped AS (
  SELECT text, count(*) AS copies, min(struct_pack(c := created_at, u := object_uri, l := line_no)) AS f
  FROM texts WHERE regexp_matches(text, '[^\t\n\x0b\f\r \x{1c}-\x{1f}\x{85}\pZ]')
  GROUP BY text HAVING count(*) > 1)
SELECT text AS line, copies, f.u AS first_object_uri, f.l AS first_line_no FROM grouped
"""
