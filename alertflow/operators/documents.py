"""From valid documents to mutations.

Arrival documents name one entity under ``id``; status documents name any
number under ``ids``.  Both are handled by one explode: an arrival's entity is
treated as a one-element list.  A mutation is a flat row with the state
table's columns plus ``kind`` ('arrival', 'fraud' or 'operational') and its
position (``object_uri``, ``line_no``, ``entity_pos``).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from alertflow.config import DEFAULT_CONFIG, JobConfig
from alertflow.functions import json as J
from alertflow.functions.text import is_blank
from alertflow.schemas import KEY, MUTATION_COLUMNS, PORTFOLIO


def _doc() -> Column:
    return F.col("doc")


def _entity() -> Column:
    return F.col("entity")


def _at(v: Column, *keys: str) -> Column:
    return F.try_variant_get(v, J.path_of(*keys), "variant")


def alert_flag(doc: Column) -> Column:
    """``alert`` is present and is JSON true or a number equal to 1 (1 and 1.0 pass; "true" and 2 do not)."""
    a = J.child(doc, "alert")
    t = J.json_type(a)
    is_true = (t == "BOOLEAN") & (F.try_variant_get(a, "$", "boolean") == F.lit(True))
    is_one = (
        (t.isin(*J.INTEGER_TYPES) | t.startswith("DECIMAL(") | t.isin("DOUBLE", "FLOAT"))
        & (F.try_variant_get(a, "$", "double") == F.lit(1.0))
    )
    return F.coalesce(is_true | is_one, F.lit(False))


def machine_kind(doc: Column, cfg: JobConfig = DEFAULT_CONFIG) -> Column:
    """'fraud' or 'operational' by exact ``stateMachineId``; NULL for anything else."""
    sm = J.as_string(J.child(doc, "stateMachineId"))
    return F.when(sm == cfg.fraud_machine, F.lit("fraud")).when(
        sm == cfg.operational_machine, F.lit("operational")
    )


def first_reason_of(doc: Column) -> Column:
    """Name of element 0 of ``reasons``; NULL when absent, empty or unnamed. Later elements are ignored."""
    first = F.get(J.as_array(J.child(doc, "reasons")), 0)
    return J.as_string(J.child(first, "name"))


def document_clock(doc: Column) -> Column:
    return J.as_bigint_if_integer(J.child(doc, "updatedAt"))


def state_id(doc: Column) -> Column:
    return J.as_string(_at(doc, "state", "id"))


_PORTFOLIO_FIELDS = ", ".join(f"{p}: variant" for p in PORTFOLIO)
# Typed view of one entity.  Lines are validated first, so declared string
# fields hold strings or null; free-typed values stay VARIANT.
ENTITY_TYPE = (
    "struct<channelId: string, identifier: string, timestamp: variant, payload: struct<schema: "
    f"struct<alert_id: string, event_type: string, customer_id: variant, {_PORTFOLIO_FIELDS}>>>"
)


def typed_entity(e: Column) -> Column:
    """Cast a validated entity once into a struct; nested fields are then plain struct reads."""
    return F.try_variant_get(e, "$", ENTITY_TYPE)


# The fields that may hold any JSON value, read as the text they are written with.
_WRITTEN_FIELDS = ", ".join(f"{c}: string" for c in ["customer_id", *PORTFOLIO])
_WRITTEN_ENTITY = f"struct<payload: struct<schema: struct<{_WRITTEN_FIELDS}>>>"
# Such a field with a value that is neither a string nor null.
_OTHER_VALUE = r'"customer_(id|portfolio_\w+)"\s*:\s*[^\s"n]'


def has_other_values(text: Column) -> Column:
    """May the line hold a free-typed value that is neither a string nor null?"""
    return text.contains("\\u") | text.rlike(_OTHER_VALUE)  # a key might be written with escapes


def written_entities(text: Column, feed: Column) -> Column:
    """Per entity of a line, its free-typed values as written; NULL for lines where all are strings or null."""
    doc = F.from_json(text, f"id {_WRITTEN_ENTITY}, ids array<{_WRITTEN_ENTITY}>")
    return F.when(has_other_values(text), F.when(feed == "arrival", F.array(doc["id"])).otherwise(doc["ids"]))


def typed_entity_fields(t: Column, written: Column) -> dict[str, Column]:
    """Columns taken from one entity cast by :func:`typed_entity`, and its element of :func:`written_entities`."""
    s = t["payload"]["schema"]
    fields = {
        "alert_id": s["alert_id"],
        "alert_type": t["channelId"],
        "customer_id": J.as_text(s["customer_id"], written["payload"]["schema"]["customer_id"]),
        KEY: t["identifier"],
    }
    for p in PORTFOLIO:
        fields[p] = J.as_text(s[p], written["payload"]["schema"][p])
    return fields


def mutation_kind(cfg: JobConfig = DEFAULT_CONFIG) -> Column:
    """What a valid line's mutations are: 'arrival' if alerted, 'fraud' or 'operational' by machine; NULL if it gives none."""
    return F.when(F.col("feed") == "arrival", F.when(alert_flag(_doc()), F.lit("arrival"))).otherwise(machine_kind(_doc(), cfg))


def listed_entities() -> Column:
    """The entities that a valid line names, as an array."""
    return F.when(F.col("feed") == "arrival", F.array(J.child(_doc(), "id"))).otherwise(J.as_array(J.child(_doc(), "ids")))


def typed_entities() -> Column:
    """The entities that a valid line names, each cast as by :func:`typed_entity`."""
    one = F.try_variant_get(_doc(), J.path_of("id"), ENTITY_TYPE)
    return F.when(F.col("feed") == "arrival", F.array(one)).otherwise(
        F.try_variant_get(_doc(), J.path_of("ids"), f"array<{ENTITY_TYPE}>")
    )


def mutation_count() -> Column:
    """How many mutations a valid line of a known :func:`mutation_kind` gives: one per entity with a non-blank alert id."""
    return F.size(F.filter(listed_entities(), lambda e: ~is_blank(typed_entity(e)["payload"]["schema"]["alert_id"])))


def tolerant_mutation_count(cfg: JobConfig = DEFAULT_CONFIG) -> Column:
    """How many mutations a parsed line would give if it passed its contract; absent or wrongly typed parts are null."""
    named = F.filter(listed_entities(), lambda e: ~is_blank(J.as_string(_at(e, "payload", "schema", "alert_id"))))
    return F.when(mutation_kind(cfg).isNotNull() & named.isNotNull(), F.size(named)).otherwise(0)


def entities(
    validated: DataFrame, cfg: JobConfig = DEFAULT_CONFIG, keep: list[str] | None = None, rejected: bool = False
) -> DataFrame:
    """One row per entity of every valid, routed document: adds ``kind``, ``entity_pos``, ``entity``, ``written``.

    Each row also has its document's ``created``, ``state_id``, ``reason`` and ``clock``, read once per document.
    Arrivals keep only alerted documents; statuses keep the two handled
    machines.  An empty ``ids`` gives no rows; repeated entities stay.
    With ``rejected``, each invalid line gives one row too, without a kind and an entity; ``error`` says what is wrong with it.
    """
    carried = dict.fromkeys(["object_uri", "line_no", "feed", *(keep or [])])
    is_status = F.col("feed") == "status"
    kind = mutation_kind(cfg)
    if rejected:
        carried |= dict.fromkeys(["text", "error"])
        kind = F.when(F.col("error").isNull(), kind)
    else:
        validated = validated.where(F.col("valid"))
    documents = validated.select(
        *carried,
        "doc",
        kind.alias("kind"),
        written_entities(F.col("text"), F.col("feed")).alias("written"),
        F.when(~is_status, J.as_bigint_if_integer(J.child(_doc(), "versionTimestamp"))).alias("created"),
        F.when(is_status, state_id(_doc())).alias("state_id"),
        F.when(is_status, first_reason_of(_doc())).alias("reason"),
        F.when(is_status, document_clock(_doc())).alias("clock"),
    )
    # Other documents give no rows here; a filter on ``kind`` would find it out twice.
    named = F.when(F.col("kind").isNotNull(), typed_entities())
    if rejected:
        named = F.when(F.col("error").isNotNull(), F.array(F.lit(None).cast(ENTITY_TYPE))).otherwise(named)
    return (
        documents.select("*", F.posexplode(named).alias("entity_pos", "entity"))
        .drop("doc")
        .withColumn("entity_pos", F.col("entity_pos").cast("int"))
        .withColumn("written", F.get("written", F.col("entity_pos")))
    )


def to_mutations(
    ents: DataFrame, cfg: JobConfig = DEFAULT_CONFIG, keep: list[str] | None = None, rejected: bool = False
) -> DataFrame:
    """Project entity rows with a non-blank alert id into mutations.

    Output: ``keep`` columns (passed through), object_uri, line_no, entity_pos,
    kind, then the 16 mutation columns.  Text is kept exactly as sent;
    non-string customer and portfolio values become their JSON text.
    With ``rejected``, rows with an ``error`` stay.
    """
    keep = keep or []
    f = typed_entity_fields(_entity(), F.col("written"))
    kind = F.col("kind")
    cols = {
        "source": F.lit(cfg.source_label),
        **f,
        "alert_create_timestamp": F.col("created"),
        "alert_fraud_state": F.when(kind == "fraud", F.col("state_id")),
        "alert_operational_state": F.when(kind == "operational", F.col("state_id")),
        "alert_state_reason": F.col("reason"),
        "alert_update_timestamp": F.col("clock"),
    }
    stays = ~is_blank(f["alert_id"])
    if rejected:
        stays = stays | F.col("error").isNotNull()
    return (
        ents.where(stays)
        .select(
            *keep,
            "object_uri",
            "line_no",
            "entity_pos",
            "kind",
            *[cols[c].alias(c) for c in MUTATION_COLUMNS],
        )
    )


def mutations_and_rejects(validated: DataFrame, cfg: JobConfig = DEFAULT_CONFIG, keep: list[str] | None = None) -> DataFrame:
    """All mutations, and a row for each invalid line, in one pass that leaves the texts of all other lines behind.

    Mutations have a ``kind``, invalid lines an ``error``.  Both have their ``feed``; only invalid lines and mutations without a
    key, which are reported, have their ``text``.
    """
    named = entities(validated, cfg, keep, rejected=True)
    reported = F.col("error").isNotNull() | F.col("entity.identifier").isNull()
    named = named.withColumn("text", F.when(reported, F.col("text")))
    return to_mutations(named, cfg, [*(keep or []), "feed", "text", "error"], rejected=True)


def mutations(validated: DataFrame, cfg: JobConfig = DEFAULT_CONFIG, keep: list[str] | None = None) -> DataFrame:
    """All mutations of all valid lines (null keys included), in one pass."""
    return to_mutations(entities(validated, cfg, keep), cfg, keep)


# ---- per-step views used by reports and tests -------------------------------------------


def alerted_arrivals(validated: DataFrame) -> DataFrame:
    """Valid arrival lines flagged as alerts with a non-blank alert id: object_uri, line_no, line."""
    alert_id = J.as_string(_at(_doc(), "id", "payload", "schema", "alert_id"))
    return validated.where(
        F.col("valid") & (F.col("feed") == "arrival") & alert_flag(_doc()) & ~is_blank(alert_id)
    ).select("object_uri", "line_no", "line")


def parse_arrival_documents(validated: DataFrame) -> DataFrame:
    """Typed view of every valid arrival document."""
    e = J.child(_doc(), "id")
    f = typed_entity_fields(typed_entity(e), F.get(written_entities(F.col("text"), F.col("feed")), F.lit(0)))
    alert = J.child(_doc(), "alert")
    return validated.where(F.col("valid") & (F.col("feed") == "arrival")).select(
        "object_uri",
        "line_no",
        F.when(alert.isNotNull(), F.to_json(alert)).alias("alert_json"),
        J.as_bigint_if_integer(J.child(_doc(), "versionTimestamp")).alias("version_timestamp"),
        f["alert_type"].alias("channel_id"),
        f[KEY].alias("identifier"),
        J.as_bigint_if_integer(typed_entity(e)["timestamp"]).alias("entity_timestamp"),
        f["alert_id"].alias("alert_id"),
        typed_entity(e)["payload"]["schema"]["event_type"].alias("event_type"),
        f["customer_id"].alias("customer_id"),
        *[f[p].alias(p) for p in PORTFOLIO],
    )


def route_state_machines(validated: DataFrame, cfg: JobConfig = DEFAULT_CONFIG) -> DataFrame:
    """Valid status lines of a handled machine: object_uri, line_no, kind."""
    return (
        validated.where(F.col("valid") & (F.col("feed") == "status"))
        .select("object_uri", "line_no", machine_kind(_doc(), cfg).alias("kind"))
        .where(F.col("kind").isNotNull())
    )


def first_reason(validated: DataFrame) -> DataFrame:
    """object_uri, line_no, reason for every valid status line."""
    return validated.where(F.col("valid") & (F.col("feed") == "status")).select(
        "object_uri", "line_no", first_reason_of(_doc()).alias("reason")
    )


def explode_entities(validated: DataFrame, cfg: JobConfig = DEFAULT_CONFIG) -> DataFrame:
    """One row per entity of each routed status line, with the document's state, reason and clock."""
    ents = entities(validated.where(F.col("feed") == "status"), cfg)
    f = typed_entity_fields(_entity(), F.col("written"))
    return ents.select(
        "object_uri",
        "line_no",
        "entity_pos",
        "kind",
        f["alert_type"].alias("channel_id"),
        f[KEY].alias("identifier"),
        f["alert_id"].alias("alert_id"),
        "state_id",
        "reason",
        "clock",
    )


def alerted_entities(validated: DataFrame, cfg: JobConfig = DEFAULT_CONFIG) -> DataFrame:
    """Exploded status entities with a non-blank alert id (no alert-flag test for statuses)."""
    return explode_entities(validated, cfg).where(~is_blank(F.col("alert_id")))


def status_documents(validated: DataFrame, cfg: JobConfig = DEFAULT_CONFIG) -> DataFrame:
    """Valid status lines of a handled machine with document-level fields for reporting."""
    return (
        validated.where(F.col("valid") & (F.col("feed") == "status"))
        .withColumn("kind", machine_kind(_doc(), cfg))
        .where(F.col("kind").isNotNull())
        .withColumn("username", J.as_string(J.child(_doc(), "username")))
        .withColumn("clock", document_clock(_doc()))
    )
