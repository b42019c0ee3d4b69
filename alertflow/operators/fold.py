"""The keyed fold: mutations applied in order to the current-state table.

Rules, per key and in the given order, starting from the stored row:

* an arrival writes identity (alert_id, alert_type, customer_id), portfolio and
  creation time, and is never rejected;
* a status mutation (fraud or operational) is rejected whole when the key's
  clock (``alert_update_timestamp``) is greater than its own; a null on either
  side, or a tie, accepts;
* an accepted fraud decision writes identity, fraud state, reason and clock; an
  accepted operational change writes operational state, reason and clock; both
  write portfolio, and operational changes identity, only when they create the
  row;
* both machines share one clock and one reason; an accepted null clock resets
  the clock, letting older updates in afterwards;
* every applied mutation sets ``source`` and the write time; nulls overwrite.

The result depends on order, so the fold is expressed as set operations
rather than a loop:

* The clock before each row is a prefix scan: within a stretch without null
  clocks it only rises, and a rejected row never raises it, so it is the
  maximum clock over earlier rows since the last null clock (or the stored
  clock).  That is computed per chunk and carried across chunks, so a hot key
  is spread over many tasks (see :mod:`alertflow.operators.scan`).
* The final row takes, per column group, the latest accepted row that writes
  the group, or the key's first row (the stored row, or the mutation that
  created it, which covers "insert only").  That is ``max_by`` per group in one
  group-by.

Keys the mutations do not touch skip the fold and keep their stored row.

Where only the final rows are asked for, hot keys are first thinned out to the
mutations that can still matter.  Then all rows of a key fit one task, and the
state is found with one shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from alertflow.operators import scan
from alertflow.schemas import KEY, PORTFOLIO, STATE_COLUMNS, STATE_VALUE_COLUMNS
from alertflow.session import materialize

STATUS_KINDS = ("fraud", "operational")

# Column groups and the mutation kinds that write them on an accepted mutation.
# Any group is also taken from a key's first row (stored or creating row).
WRITE_GROUPS: dict[str, tuple[list[str], tuple[str, ...]]] = {
    "written": (["source", "updatedtimestamp"], ("arrival", "fraud", "operational")),
    "identity": (["alert_id", "alert_type", "customer_id"], ("arrival", "fraud")),
    "portfolio": (list(PORTFOLIO), ("arrival",)),
    "created": (["alert_create_timestamp"], ("arrival",)),
    "fraud_state": (["alert_fraud_state"], ("fraud",)),
    "operational_state": (["alert_operational_state"], ("operational",)),
    "status": (["alert_state_reason", "alert_update_timestamp"], STATUS_KINDS),
}

#: Keys with more mutations than this are thinned out before their rows come together in one task.
HOT_KEY = 100_000

ROW_REF = ["object_uri", "line_no", "entity_pos"]


def ordered_mutations(muts: DataFrame, chunk: Column, pos: Column) -> DataFrame:
    """Attach the fold order to mutations with a non-null key.

    ``chunk`` must be an orderable struct naming a bounded run of the order
    (e.g. one file, or a slice of its lines) and ``pos`` the order within it.
    """
    return muts.where(F.col(KEY).isNotNull()).withColumn("chunk", chunk).withColumn("pos", pos)


def _fold_input(state: DataFrame, muts: DataFrame, write_time: Column | None) -> DataFrame:
    """The rows of ``state`` as kind 'seed', then the mutations, with the columns that tell which are accepted."""
    write_time = write_time if write_time is not None else F.current_timestamp()
    chunk_type = muts.schema["chunk"].dataType
    pos_type = muts.schema["pos"].dataType
    seeds = state.select(
        *STATE_COLUMNS,
        F.lit("seed").alias("kind"),
        *[F.lit(None).cast(muts.schema[c].dataType).alias(c) for c in ROW_REF],
        F.struct(F.lit(0).alias("tier"), F.lit(None).cast(chunk_type).alias("c")).alias("chunk"),
        # A non-null position (with null fields) so ordered aggregates do not skip the stored row.
        F.struct(*[F.lit(None).cast(f.dataType).alias(f.name) for f in pos_type.fields]).alias("pos"),
    )
    applied = muts.select(
        *[c for c in STATE_COLUMNS if c != "updatedtimestamp"],
        write_time.cast("timestamp").alias("updatedtimestamp"),
        "kind",
        *ROW_REF,
        F.struct(F.lit(1).alias("tier"), F.col("chunk").alias("c")).alias("chunk"),
        "pos",
    )
    clock = F.col("alert_update_timestamp")
    reset = (F.col("kind").isin(*STATUS_KINDS) & clock.isNull()).cast("int")
    return seeds.unionByName(applied).withColumn("clock", clock).withColumn("reset", reset)


def _with_clocks(rows: DataFrame, run: list[str], order: list[str]) -> DataFrame:
    """Number the rows of each ``run`` and find the clock before each, from the run's rows alone.

    Adds ``rn``, ``seg`` (null clocks strictly before the row) and ``local_prior`` (the highest clock since the last of them).
    Both windows have the same order, so rows are sorted once.
    """
    ordered = Window.partitionBy(*run).orderBy(*order)
    before = ordered.rowsBetween(Window.unboundedPreceding, -1)
    rows = rows.select("*", F.row_number().over(ordered).alias("rn"), F.coalesce(F.sum("reset").over(before), F.lit(0)).alias("seg"))
    rows = rows.withColumn("highest", F.max(F.struct("seg", "clock")).over(before))
    return rows.withColumn("local_prior", F.when(F.col("highest.seg") == F.col("seg"), F.col("highest.clock"))).drop("highest")


def _accepted(prior: Column) -> Column:
    outdated = F.col("kind").isin(*STATUS_KINDS) & (prior > F.col("clock"))
    return ~F.coalesce(outdated, F.lit(False))


def judge(state: DataFrame, muts: DataFrame, write_time: Column | None = None) -> DataFrame:
    """Every row of the fold (stored rows of touched keys as kind 'seed', then mutations).

    Adds ``clock`` (the row's clock), ``prior_clock`` (the key's clock just
    before the row), ``accepted`` and ``is_first`` (the key's first row).
    """
    touched = state.join(muts.select(KEY).distinct(), KEY, "left_semi")
    rows = _with_clocks(_fold_input(touched, muts, write_time), [KEY, "chunk"], ["pos"])
    # Per chunk: does it reset the clock, and the highest clock after its last reset.
    summary = rows.groupBy(KEY, "chunk").agg(
        F.max("reset").alias("has_reset"),
        F.max(F.struct((F.col("seg") + F.col("reset")).alias("s"), F.col("clock").alias("c")))["c"].alias(
            "tail"
        ),
    )
    by_key = Window.partitionBy(KEY).orderBy("chunk")
    summary = summary.withColumn(
        "cseg", F.sum("has_reset").over(by_key.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    )
    summary = summary.withColumn(
        "running_max",
        F.max("tail").over(
            Window.partitionBy(KEY, "cseg").orderBy("chunk").rowsBetween(Window.unboundedPreceding, 0)
        ),
    )
    carried = summary.select(
        KEY,
        "chunk",
        F.lag("running_max").over(by_key).alias("carry"),
        F.lag("chunk").over(by_key).isNull().alias("first_chunk"),
    )
    out = rows.join(carried, [KEY, "chunk"])
    prior = F.when(F.col("seg") == 0, F.greatest(F.col("local_prior"), F.col("carry"))).otherwise(
        F.col("local_prior")
    )
    return (
        out.withColumn("prior_clock", prior)
        .withColumn("accepted", _accepted(F.col("prior_clock")))
        .withColumn("is_first", F.col("first_chunk") & (F.col("rn") == 1))
        .drop("reset", "seg", "local_prior", "rn", "carry", "first_chunk")
    )


def writes(group: str) -> Column:
    """Does this row set ``group``: accepted and of a writing kind, or the key's first row."""
    kinds = WRITE_GROUPS[group][1]
    return (F.col("accepted") & F.col("kind").isin(*kinds)) | F.col("is_first")


def _latest(order: Column) -> list[Column]:
    """Aggregates that give each column group as the last row in ``order`` that writes it has it; NULL if none does."""
    return [F.max_by(F.struct(*cols), F.when(writes(g), order)).alias(g) for g, (cols, _) in WRITE_GROUPS.items()]


def _ungrouped() -> list[Column]:
    """The state's columns except the key, from the column groups."""
    return [F.col(f"{g}.{c}").alias(c) for g, (cols, _) in WRITE_GROUPS.items() for c in cols]


def states_by_batch(state: DataFrame, muts: DataFrame, write_time: Column | None = None) -> DataFrame:
    """Each touched key's row after every batch that touched it, for all batches in one pass.

    The mutations' ``chunk`` begins with the ``batch_id``.  Adds ``batch_id``, ``stale`` (how many of the key's mutations the batch
    rejected), ``inserted`` (the key is new) and ``updated`` (it was there, and its values changed).
    """
    judged = judge(state, muts, write_time).withColumn("batch_id", F.col("chunk.c.batch_id"))  # NULL for stored rows
    written = judged.groupBy(KEY, "batch_id").agg(F.count_if(~F.col("accepted")).alias("stale"), *_latest(F.struct("chunk", "pos")))
    by_key = Window.partitionBy(KEY).orderBy("batch_id")
    so_far = by_key.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    rows = written.select(KEY, "batch_id", "stale", *(F.last(g, ignorenulls=True).over(so_far).alias(g) for g in WRITE_GROUPS))
    rows = rows.select(KEY, "batch_id", "stale", *_ungrouped())
    values = F.struct(*STATE_VALUE_COLUMNS)
    rows = rows.withColumn("new", values).withColumn("old", F.lag("new").over(by_key)).where(F.col("batch_id").isNotNull())
    known = F.col("old").isNotNull()
    changed = known & ~F.col("old").eqNullSafe(F.col("new"))
    return rows.select(*STATE_COLUMNS, "batch_id", "stale", (~known).alias("inserted"), changed.alias("updated"))


def current_state(
    state: DataFrame,
    muts: DataFrame,
    write_time: Column | None = None,
    start: DataFrame | None = None,
    keys: DataFrame | None = None,
) -> DataFrame:
    """The state table after applying ordered mutations: one row per key.

    They are applied to their keys' rows in ``state``, or in ``start`` if it is given, which then replace those in ``state``.
    ``keys`` are the mutations' distinct keys, if they are known.
    """
    keys = muts.select(KEY).distinct() if keys is None else keys
    untouched = state.join(keys, KEY, "left_anti").select(*STATE_COLUMNS)
    # A key's rows come together once, and stay where they are for the group-by.
    touched = (state if start is None else start).join(keys, KEY, "left_semi")
    rows = _fold_input(touched, thinned(muts), write_time)
    rows = _with_clocks(rows, [KEY], ["chunk", "pos"])
    judged = rows.withColumn("accepted", _accepted(F.col("local_prior"))).withColumn("is_first", F.col("rn") == 1)
    folded = judged.groupBy(KEY).agg(*_latest(F.col("rn"))).select(KEY, *_ungrouped())
    return untouched.unionByName(folded.select(*STATE_COLUMNS))


def thinned(muts: DataFrame, most: int = HOT_KEY) -> DataFrame:
    """The mutations, but of keys with more than ``most`` only the :func:`lasting` ones, so that no task gets a hot key whole."""
    hot = F.broadcast(muts.groupBy(KEY).agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > most).select(KEY))
    return muts.join(hot, KEY, "left_anti").unionByName(lasting(muts.join(hot, KEY, "left_semi").select(*muts.columns)))


def lasting(muts: DataFrame) -> DataFrame:
    """Of each key's mutations in a chunk, the few that can still matter, whatever came before the chunk.

    A later arrival hides earlier ones.  An accepted status hides earlier ones of its kind, and of those that no earlier
    status of the chunk outdates, the last has the highest clock: if the stored clock rejects it, it rejects them all.
    So these are kept: the first mutation, which may create the row, the last arrival, the last such status
    of each kind, and the null clocks right before them and at the end.  Folding what is kept, in the old order and
    with anything between the chunks, gives the same state.
    """
    status, clock = F.col("kind").isin(*STATUS_KINDS), F.col("alert_update_timestamp")
    reset = status & clock.isNull()
    before, all_rows = scan.in_chunk(KEY, inclusive=False), Window.partitionBy(KEY, "chunk")
    rows = muts.select(
        "*",
        F.coalesce(F.count(F.when(reset, 1)).over(before), F.lit(0)).alias("_seg"),
        F.max(F.when(reset, F.col("pos"))).over(before).alias("_reset"),
        F.row_number().over(all_rows.orderBy("pos")).alias("_place"),
    )
    prior = F.max(clock).over(Window.partitionBy(KEY, "chunk", "_seg").orderBy("pos").rowsBetween(Window.unboundedPreceding, -1))
    rows = rows.withColumn("_current", status & ~F.coalesce(prior > clock, F.lit(False)))
    place = F.struct("pos", "_reset")
    last = {kind: F.max(F.when(F.col("_current") & (F.col("kind") == kind), place)).over(all_rows) for kind in STATUS_KINDS}
    last |= {"arrival": F.max(F.when(F.col("kind") == "arrival", place)).over(all_rows), "reset": F.max(F.when(reset, place)).over(all_rows)}
    rows = rows.select("*", *(column.alias(f"_last_{name}") for name, column in last.items()))
    kept = F.col("_place") == 1
    for name in last:
        kept = kept | F.col("pos").eqNullSafe(F.col(f"_last_{name}.pos"))
    for kind in STATUS_KINDS:
        kept = kept | F.col("pos").eqNullSafe(F.col(f"_last_{kind}._reset"))
    return rows.where(kept).select(*muts.columns)


def history(state: DataFrame, muts: DataFrame, write_time: Column | None = None) -> DataFrame:
    """Versions of each touched key: version 0 is the stored row, then one per accepted mutation.

    Each version carries the key's full row right after it, the fraud and
    operational state of the version before (``previous_*``), and the
    mutation's position and kind (NULL for version 0).
    """
    judged = materialize(judge(state, muts, write_time))  # read for the rows and for their summaries
    lasts = {g: (writes(g), F.struct(*cols)) for g, (cols, _) in WRITE_GROUPS.items()}
    versioned = scan.running(
        judged,
        KEY,
        lasts=lasts,
        counts={"version": F.col("accepted") & (F.col("kind") != "seed")},
        before=("fraud_state", "operational_state"),
    )
    kept = versioned.where(F.col("accepted"))
    return kept.select(
        KEY,
        *[F.col(f"{g}.{c}").alias(c) for g, (cols, _) in WRITE_GROUPS.items() for c in cols],
        F.col("version").cast("bigint").alias("version"),
        F.when(F.col("kind") != "seed", F.col("kind")).alias("kind"),
        F.col("fraud_state_before.alert_fraud_state").alias("previous_fraud_state"),
        F.col("operational_state_before.alert_operational_state").alias("previous_operational_state"),
        *ROW_REF,
        "chunk",
        "pos",
    )
