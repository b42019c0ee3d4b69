"""Investigations and repairs against the one-at-a-time Python model."""

from __future__ import annotations

import json
from collections import Counter

import pytest
from pyspark.sql import functions as F

from alertflow.operators.contracts import contract_from_schema
from alertflow.operators.validation import validate
from alertflow.plans import common, jobs, repairs, state
from alertflow.sources.tables import FEED_TABLES
from alertflow.streaming import pipeline
from tests import brute_force as bf
from tests.test_jobs import model_stream_state, model_visits

KEY = bf.KEY


def _state(df) -> dict:
    return {r[KEY]: {c: r[c] for c in bf.STATE_VALUES} for r in df.collect()}


def test_missed_files_are_swept_once(spark, sf001, model):
    streamed = model_stream_state(sf001)
    named = {path for _, path, _ in model_visits(sf001)[1]}
    missed = [m for m in model["keyed"] if m["object_uri"] not in named]
    want, _ = bf.fold(streamed, missed)
    assert _state(repairs.missed_file_sweep(spark, sf001)) == want

    job = jobs.make_job(spark, sf001, jobs.run_folder(spark, "sweep-test"))
    no_notices = spark.read.parquet(f"{sf001}/landing_notices.parquet").limit(0)
    job.sweep(no_notices)
    assert _state(job.state.current()) == model["final"]
    job.sweep(no_notices)
    assert spark.read.text(f"{job.outputs.messages_root}/batch_id=1").count() == 0


def test_serving_table_repair(spark, sf001, model):
    served = model_stream_state(sf001)
    want = {}
    for k, row in model["final"].items():
        old = served.get(k)
        if old != row:
            want[k] = (row, "update" if old else "insert", sorted(c for c in row if row[c] != old[c]) if old else None)
    got = repairs.serving_table_repair(spark, sf001).collect()
    assert {r[KEY]: ({c: r[c] for c in bf.STATE_VALUES}, r.change, r.changed_columns) for r in got} == want


def test_repair_parses_the_files_once(spark, sf0001, monkeypatch):
    parses = []

    def counted(lines, *contracts):
        parses.append(lines)
        return validate(lines, *contracts)

    for module in (common, pipeline):
        monkeypatch.setattr(module, "validate", counted)
    repairs.serving_table_repair(spark, sf0001)
    assert len(parses) == 1


def test_files_parsed_before_give_the_same_results(spark, sf0001, tmp_path):
    tables = {name: spark.read.parquet(f"{sf0001}/{name}.parquet") for name in FEED_TABLES}
    objects, lines = tables["landed_objects"], tables["landed_lines"]
    notified = common.tables(spark, sf0001).notices.select(F.get_json_object("data", "$.name").alias("name"))
    arrivals = objects.join(notified, "name", "left_semi").where(F.col("name").contains("CM_UPDATES_EVENTS-EVENT"))
    other, unnamed, again = (uri for (uri,) in arrivals.select("object_uri").orderBy("object_uri").take(3))
    uri = F.col("object_uri")
    # Made up for the test: a name that routes elsewhere than its path, one that is missing, a file listed twice, and repeated lines.
    name = F.when(uri == other, "CM_UPDATES_EVENTS-STATUS").when(uri != unnamed, F.col("name"))
    later = objects.where(uri == again).withColumn("created_at", F.col("created_at") + F.expr("INTERVAL 9 DAYS"))
    tables["landed_objects"] = objects.withColumn("name", name).unionByName(later)
    tables["landed_lines"] = lines.unionByName(lines.where(uri.isin(other, again)))
    for table, rows in tables.items():
        rows.coalesce(1).write.parquet(f"{tmp_path}/{table}.parquet")

    parsed = common.parsed_files(common.tables(spark, str(tmp_path)))
    columns = [c for c in common.tables(spark, str(tmp_path)).state.columns if c != "updatedtimestamp"]
    results = []
    for known in (None, parsed):
        job = jobs.make_job(spark, str(tmp_path), common.run_folder(spark, "parsed"), parsed=known)
        job.run_bounded(common.tables(spark, str(tmp_path)).notices)
        current = state.alert_current_state(spark, str(tmp_path), parsed=known)
        muts = common.keyed_mutations(common.tables(spark, str(tmp_path)), parsed=known).select("object_uri", "line_no", "kind", "chunk")
        written = spark.read.text(job.outputs.messages_root), spark.read.parquet(job.outputs.errors_root)
        results.append([Counter(map(str, df.collect())) for df in (job.state.current().select(columns), current.select(columns), muts, *written)])
    assert all(results[0])
    assert results[0] == results[1]


def test_replay_of_quarantined_arrivals(spark, sf001, model):
    feed_of = {o["object_uri"]: (bf.route(o["name"]), o["created_at"]) for o in model["objects"]}
    replayed = []
    for ln in model["lines"]:
        feed, created = feed_of.get(ln["object_uri"], ("unmatched", None))
        text = bf.strip_cr(ln["line"])
        d = bf.parse(text)
        if feed != "arrival" or bf.valid(feed, text) or d is bf.MISSING:
            continue
        try:
            d["id"]["payload"]["schema"].setdefault("customer_portfolio_class", None)
        except (AttributeError, KeyError, TypeError):
            continue
        replayed += [((created, ln["object_uri"], ln["line_no"]), m) for m in bf.mutations_of(feed, json.dumps(d)) if m[KEY] is not None]
    want, _ = bf.fold(model["final"], [m for _, m in sorted(replayed, key=lambda x: x[0])])
    assert _state(repairs.quarantine_replay_job(spark, sf001)) == want


def test_contract_from_schema(spark):
    schema = {
        "type": "object",
        "required": ["a", "z"],
        "properties": {
            "a": {"type": ["integer", "null"]},
            "b": {"type": "array", "items": {"type": "object", "properties": {"c": {"type": "string"}}, "required": ["c"]}},
            "d": {"type": ["number", "boolean"]},
            "e": {},
        },
    }
    documents = {
        '{"a": 10.0, "z": null}': True,
        '{"a": null, "z": 1, "b": [{"c": "x"}, {"c": "", "more": 1}], "d": 1.5, "e": [1]}': True,
        '{"a": "1", "z": 1}': False,
        '{"a": 1}': False,
        '{"a": 1, "z": 1, "b": [{"c": null}]}': False,
        '{"a": 1, "z": 1, "b": [{}]}': False,
        '{"a": 1, "z": 1, "b": {"c": "x"}}': False,
        '{"a": 1, "z": 1, "d": true}': True,
        '{"a": 1, "z": 1, "d": null}': False,
        "[]": False,
    }
    lines = spark.createDataFrame([("arrival", x) for x in documents], "feed string, line string")
    contract = contract_from_schema(schema)
    found = validate(lines, {"arrival": contract, "status": contract}).select("line", "valid").collect()
    assert {r.line: r.valid for r in found} == documents
    with pytest.raises(ValueError, match="unknown types"):
        contract_from_schema({"type": "text"})
