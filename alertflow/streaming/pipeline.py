"""The continuous job: notices in, state, messages and errors out.

Each micro-batch of notices is processed by :func:`process_batch`:

1. decode notices, route paths by file name, quarantine bad notices,
   unmatched files and files missing from the store;
2. read the lines of the routed files, validate each once and derive its
   mutations; these and the rejected lines are persisted, because three
   outputs read them, and all other text is left behind;
3. quarantine invalid lines and mutations without a key;
4. publish one message per mutation (stale ones included);
5. fold the batch's keyed mutations into the state committed before this
   batch and commit the changed rows under the batch id.

Mutations are ordered by notice publish time, notice id, line number and
entity position; every notice row counts, so a redelivered notice processes
its whole file again, after the first copy's.  Batches are applied in batch-id order, and a retried batch
restarts from the state committed before it (see :class:`StateTable`).
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, field
from functools import reduce

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from alertflow.config import DEFAULT_CONFIG, JobConfig
from alertflow.operators import fold
from alertflow.operators.documents import mutations_and_rejects
from alertflow.operators.messages import ALL_FIELDS, alert_messages
from alertflow.operators.validation import keyless_mutations, quarantine_records, validate
from alertflow.plans.common import object_order
from alertflow.schemas import ERROR_COLUMNS, KEY, MUTATION_COLUMNS, STATE_SCHEMA
from alertflow.sinks import outputs
from alertflow.sinks.keyed_table import KeyedTable
from alertflow.sources import files as S
from alertflow.sources import notices as N
from alertflow.sources.objects import for_every_task, lines_of_files, read_object_lines
from alertflow.sources.tables import as_instants
from alertflow.streaming.state_table import StateTable


# Puts mutations in the order in which they are applied.
Order = Callable[[DataFrame, JobConfig], DataFrame]


@dataclass
class JobOutputs:
    """Where a run writes: state root, message folder and error table (or error folder)."""

    state_root: str
    messages_root: str
    error_table: str | None = None
    errors_root: str | None = None


@dataclass
class AlertJob:
    """One configured job: store tables, initial state, outputs and settings."""

    spark: SparkSession
    objects: DataFrame
    lines: DataFrame
    initial_state: DataFrame
    outputs: JobOutputs
    cfg: JobConfig = DEFAULT_CONFIG
    # Called after messages are published and before state is committed; for
    # monitoring and for fault-injection tests of the retry path.
    between_sinks: Callable[[int], None] | None = None
    # Read line content from the objects themselves (paths of the batch only)
    # instead of from the ``lines`` table.
    read_store: bool = False
    # Mutations and rejected lines of all feed files (see ``plans.common.parsed_files``), if they
    # were parsed before; notified files are then looked up here.
    parsed: DataFrame | None = None
    # Fields of each kind's messages, and where messages go: called with a batch's messages
    # (``value``, UTF-8 bytes) and its id.  Without it they are written as files.
    message_fields: dict[str, list[str]] = field(default_factory=lambda: ALL_FIELDS)
    publish: Callable[[DataFrame, int], None] | None = None
    state: StateTable = field(init=False)
    # A notice's place in the order of notices.
    PLACE = ("notice_id", "publish_time", "copy")

    def __post_init__(self) -> None:
        self.state = StateTable(self.spark, self.outputs.state_root, self.initial_state, self.cfg.state_buckets)

    # ---- one micro-batch --------------------------------------------------------------------

    def process_batch(self, notices: DataFrame, batch_id: int) -> None:
        notices = N.numbered_copies(as_instants(notices))
        decoded = N.decode_notices(notices, self.cfg).persist(StorageLevel.MEMORY_AND_DISK)
        try:
            self._process(decoded, batch_id)
        finally:
            decoded.unpersist()

    def _notice_errors(self, decoded: DataFrame) -> list[DataFrame]:
        """Errors of notices that name no file of a feed."""
        paths = decoded.where(F.col("path").isNotNull())
        return [
            N.notice_errors(decoded, self.cfg),
            S.quarantine_files(paths, self.cfg),
            S.quarantine_missing_files(paths, self.objects, self.cfg),
        ]

    def _process(self, decoded: DataFrame, batch_id: int) -> None:
        """Process the file of every decoded notice."""
        self._emit(self._results(self._named(decoded), decoded.count()), self._notice_errors(decoded), batch_id, notice_order)

    def _named(self, decoded: DataFrame) -> DataFrame:
        """The notices that name a listed file of a feed: the file's ``object_uri``, and the notice's place in the order."""
        named = decoded.where(F.col("feed") != "unmatched").select(F.col("path").alias("object_uri"), *self.PLACE)
        return named.join(self.objects.select("object_uri"), "object_uri", "left_semi")

    def _results(self, named: DataFrame, n: int) -> DataFrame:
        """Mutations and rejected lines of the files that at most ``n`` notices name, again for each notice.

        A file is parsed once, however often it was notified, and its lines aren't moved: only what they gave meets the notices.
        """
        feed = S.route(F.col("object_uri"), self.cfg)
        if self.parsed is not None:
            results = self.parsed.where(F.col("feed") == feed).drop("landings")
        else:
            lines = S.spread(self._lines_of(named.select("object_uri").distinct()), self.cfg)
            results = mutations_and_rejects(validate(lines.withColumn("feed", feed)), self.cfg)
        return results.join(for_every_task(named, n), "object_uri")

    def _process_files(self, files: DataFrame, errors: list[DataFrame], batch_id: int) -> None:
        """Process listed feed files (``object_uri``), each once and in landing order."""
        objects = self.objects.join(files, "object_uri", "left_semi")
        names = S.routed_objects(objects, self.cfg).select("object_uri")
        lines = S.routed_lines(objects, self._lines_of(names), self.cfg)
        self._emit(mutations_and_rejects(validate(lines), self.cfg, keep=["created_at"]), errors, batch_id, object_order)

    def sweep(self, notices: DataFrame) -> None:
        """Process, once and in landing order, every feed file that neither ``notices`` nor an earlier sweep named."""
        batch_id = self.state.next_batch()
        named = N.notification_paths(as_instants(notices), self.cfg).select(F.col("path").alias("object_uri"))
        missed = S.routed_objects(self.objects, self.cfg).join(named, "object_uri", "left_anti").select("object_uri")
        self._process_files(self._noted_once("swept", missed, batch_id), [], batch_id)

    def _noted_once(self, name: str, files: DataFrame, batch_id: int) -> DataFrame:
        """Those of ``files`` that no earlier batch noted under ``name``; they are noted with this one."""
        earlier = self.state.notes(name, batch_id)
        self.state.note(name, batch_id, files if earlier is None else files.join(earlier, "object_uri", "left_anti"))
        return self.state.noted_with(name, batch_id)

    def _lines_of(self, files: DataFrame) -> DataFrame:
        """Lines of the batch's ``files`` (distinct names of listed feed files): from the table, or read from the store."""
        if not self.read_store:
            return lines_of_files(self.lines, files)
        # One row per file of this micro-batch; its size is bounded by the trigger.
        names = [name for (name,) in files.collect()]
        if not names:
            return self.lines.limit(0)
        return read_object_lines(self.spark, names)

    def _emit(self, results: DataFrame, errors: list[DataFrame], batch_id: int, order: Order) -> None:
        """Write a batch's errors, messages and state from its mutations and rejected lines; ``order`` orders the mutations."""
        # Read by the error, message and state sinks, and twice inside the fold.
        results = results.persist(StorageLevel.MEMORY_AND_DISK)
        try:
            results.count()  # else the first sinks to read them, which run side by side, would each parse the lines
            self._emit_results(results, errors, batch_id, order)
        finally:
            results.unpersist()

    def _emit_results(self, results: DataFrame, errors: list[DataFrame], batch_id: int, order: Order) -> None:
        muts = results.where(F.col("kind").isNotNull())
        errors = [*errors, quarantine_records(results, self.cfg), keyless_mutations(muts, self.cfg)]
        self._write_errors(reduce(DataFrame.unionByName, (e.select(*ERROR_COLUMNS) for e in errors)), batch_id)
        self._publish(alert_messages(muts, self.message_fields), batch_id)
        self._fold(order(muts.drop("feed", "text", "error"), self.cfg), batch_id)

    def _publish(self, messages: DataFrame, batch_id: int) -> None:
        if self.publish is None:
            outputs.publish_messages_to_files(messages, self.outputs.messages_root, batch_id)
        else:
            self.publish(messages.select(F.col("value").cast("binary").alias("value")), batch_id)
        if self.between_sinks is not None:
            self.between_sinks(batch_id)

    def _fold(self, keyed: DataFrame, batch_id: int) -> None:
        """Apply a batch's ordered mutations to the state before it."""
        rows, buckets, slots = self.state.buckets_before(batch_id, keyed)
        self.state.commit(batch_id, fold.current_state(rows, keyed), buckets, slots)

    def _write_errors(self, errors: DataFrame, batch_id: int) -> None:
        if self.outputs.error_table:
            outputs.append_errors(errors, self.outputs.error_table)
        if self.outputs.errors_root:
            errors.write.mode("overwrite").parquet(f"{self.outputs.errors_root}/batch_id={batch_id}")

    # ---- runs ---------------------------------------------------------------------------------

    def run_stream(self, notice_source: str | DataFrame, checkpoint: str, available_now: bool = True,
                   max_files_per_trigger: int | None = None):
        """Follow ``notice_source`` with a checkpointed query.

        The source is a folder or glob of Parquet notices, or any streaming DataFrame of notices.

        With ``available_now`` the query processes what has landed and stops;
        otherwise it keeps running and the caller owns the returned query.
        """
        stream = notice_source
        if isinstance(notice_source, str):
            stream = N.notification_stream(self.spark, notice_source, max_files_per_trigger)
        writer = stream.writeStream.foreachBatch(self.process_batch).option("checkpointLocation", checkpoint)
        writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
        query = writer.start()
        if available_now:
            query.awaitTermination()
        return query

    def run_bounded(self, notices: DataFrame, batch_id: int = 0) -> None:
        """Process already-delivered notices as one bounded batch."""
        self.process_batch(notices, batch_id)


class LandingOrderJob(AlertJob):
    """The same job, but each file counts once, at its landing place, however late, often or out of order its notices come.

    Beside the state it keeps, for each key and file, the few mutations that can still matter (see ``fold.lasting``).  A late file
    joins them, and only its keys are folded again, from the initial state on.
    """

    LOGGED = [*fold.ROW_REF, "kind", *MUTATION_COLUMNS, "chunk", "pos"]

    def _process(self, decoded: DataFrame, batch_id: int) -> None:
        self.state.begin()
        named = decoded.where(F.col("feed") != "unmatched").select(F.col("path").alias("object_uri")).distinct()
        listed = named.join(self.objects.select("object_uri"), "object_uri", "left_semi")
        self._process_files(self._noted_once("applied", listed, batch_id), self._notice_errors(decoded), batch_id)

    def _kept(self, name: str, schema: StructType, first_rows: DataFrame) -> KeyedTable:
        """A table beside the state, which begins with ``first_rows``."""
        table = KeyedTable(self.spark, f"{self.outputs.state_root}/{name}", schema, KEY, self.cfg.state_buckets)
        if not table.exists():
            table.create(first_rows)
        return table

    def _fold(self, keyed: DataFrame, batch_id: int) -> None:
        new = fold.lasting(keyed).select(*self.LOGGED)
        log = self._kept("mutations", new.schema, self.spark.createDataFrame([], new.schema))
        initial = self._kept("initial", STATE_SCHEMA, self.initial_state)
        rows, buckets, slots = self.state.buckets_before(batch_id, keyed)
        logged = log.newest(batch_id, buckets)
        if buckets:
            logged = log.write(batch_id, log.live(*logged).unionByName(new), buckets, logged)
        keys = keyed.select(KEY).distinct()
        again = log.live(*logged).join(keys, KEY, "left_semi")
        state = fold.current_state(rows, again, start=initial.read(buckets=buckets), keys=keys)
        self.state.commit(batch_id, state, buckets, slots)


class ReportingJob(AlertJob):
    """The same job, which also keeps what each batch took in and put out, and can run many batches over delivered notices.

    Batches that are given together are parsed, judged and published in one pass; the state is then written after each of them in
    turn.  So a small batch costs little more than its write.  The counts are stored before a batch is complete: a batch that failed
    or is repeated is reported once.
    """

    COUNTS = ("notices", "bad_notices", "lines", "invalid_lines", "null_keys", "messages", "stale", "inserted", "updated")
    PLACE = (*AlertJob.PLACE, "batch_id")

    def process_batch(self, notices: DataFrame, batch_id: int) -> None:
        super().process_batch(notices.withColumn("batch_id", F.lit(batch_id).cast("long")), batch_id)

    def run_batches(self, notices: DataFrame) -> None:
        """Process delivered notices in the order of their ``batch_id``; after a failure, go on from the first incomplete batch."""
        first = notices.agg(F.min("batch_id")).first()[0]
        if first is not None:
            super().process_batch(notices, first)

    def _process(self, decoded: DataFrame, batch_id: int) -> None:
        self._batches = sorted(b for (b,) in decoded.select("batch_id").distinct().collect())
        named = self._named(decoded)
        sizes = self._lines_of(named.select("object_uri").distinct()).groupBy("object_uri").agg(F.count(F.lit(1)).alias("n"))
        self._counts = [
            self._sums(decoded, notices=F.lit(1), bad_notices=F.lit(1)),
            self._sums(named.join(sizes, "object_uri", "left"), bad_notices=F.lit(-1), lines=F.col("n")),
        ]
        super()._process(decoded, batch_id)

    def _sums(self, rows: DataFrame, **amounts: Column) -> DataFrame:
        """Each amount added up over the rows of every batch; a condition counts the rows that meet it."""
        sums = {name: F.sum(amounts[name].cast("long")) if name in amounts else F.lit(0).cast("long") for name in self.COUNTS}
        return rows.groupBy("batch_id").agg(*(amount.alias(name) for name, amount in sums.items()))

    def _emit_results(self, results: DataFrame, errors: list[DataFrame], batch_id: int, order: Order) -> None:
        mutation = F.col("kind").isNotNull()
        keyless = mutation & F.col(KEY).isNull()
        self._counts.append(self._sums(results, invalid_lines=F.col("error").isNotNull(), messages=mutation, null_keys=keyless))
        super()._emit_results(results, errors, batch_id, order)

    def _publish(self, messages: DataFrame, batch_id: int) -> None:
        if self.publish is None and self.between_sinks is None:
            outputs.publish_batches_to_files(messages, self.outputs.messages_root)
            return
        for batch in self._batches:
            super()._publish(messages.where(F.col("batch_id") == batch), batch)

    def _fold(self, keyed: DataFrame, batch_id: int) -> None:
        self.state.begin()
        keyed = keyed.withColumn("chunk", F.struct("batch_id", F.col("chunk").alias("place")))
        self.state.note_each("changed", fold.states_by_batch(self.state.table.read(batch_id), keyed))
        changed, buckets = self.state.noted("changed"), {}
        if changed is not None:
            changed = changed.where(F.col("batch_id").isin(self._batches))
            self._counts.append(self._sums(changed, stale=F.col("stale"), inserted=F.col("inserted"), updated=F.col("updated")))
            buckets = dict(changed.groupBy("batch_id").agg(F.collect_set(self.state.table.bucket())).collect())
        counts = reduce(DataFrame.unionByName, self._counts).groupBy("batch_id")
        self.state.note_each("counts", counts.agg(*(F.coalesce(F.sum(name), F.lit(0)).alias(name) for name in self.COUNTS)))
        for batch in self._batches:
            rows = changed.where(F.col("batch_id") == batch).drop("batch_id") if batch in buckets else None
            self.state.merge(batch, rows, buckets.get(batch, []))

    def report(self) -> DataFrame:
        """One row per complete batch: ``batch_id`` and its counts."""
        self.state.begin()
        kept = self.state.notes("counts", self.state.next_batch())
        if kept is None:
            return self.spark.createDataFrame([], ", ".join(f"{name} long" for name in ("batch_id", *self.COUNTS)))
        return kept.select("batch_id", *self.COUNTS)


def notice_order(muts: DataFrame, cfg: JobConfig = DEFAULT_CONFIG) -> DataFrame:
    """Keyed mutations ordered by (publish_time, notice_id, copy, line_no, entity_pos).

    A chunk is one slice of ``cfg.chunk_lines`` lines of one notice's file.
    """
    chunk = F.struct(
        F.col("publish_time").alias("t"),
        F.col("notice_id").alias("n"),
        F.col("copy").alias("k"),
        F.floor(F.col("line_no") / F.lit(cfg.chunk_lines)).alias("b"),
    )
    pos = F.struct(F.col("line_no").alias("l"), F.col("entity_pos").alias("e"))
    return fold.ordered_mutations(muts, chunk, pos)
