"""Whole-job runs: the stream, the bounded backfill in any number of batches, and the sinks."""

from __future__ import annotations

import copy
import json
import math
from collections import Counter

import pandas as pd
import pytest
from pyspark.sql import functions as F

from alertflow.operators.documents import mutations_and_rejects
from alertflow.operators.validation import validate
from alertflow.plans import jobs
from alertflow.schemas import KEY, PORTFOLIO, STATE_COLUMNS, STATE_VALUE_COLUMNS
from alertflow.sinks.outputs import merge_statement, publish_batches_to_files, publish_messages_to_files
from alertflow.streaming.pipeline import ReportingJob
from tests import brute_force as bf


def _state(df) -> dict:
    return {r[KEY]: {c: r[c] for c in STATE_VALUE_COLUMNS} for r in df.collect()}


def _records(path: str, name: str) -> list[dict]:
    df = pd.read_parquet(f"{path}/{name}.parquet")
    out = []
    for r in df.to_dict("records"):
        out.append({k: (None if (isinstance(v, float) and math.isnan(v)) or v is pd.NaT else v) for k, v in r.items()})
    return out


def _notice_path(data: str):
    try:
        d = json.loads(data, object_pairs_hook=bf._no_dups, parse_constant=bf._no_constants)
    except ValueError:
        return None
    if isinstance(d, dict) and isinstance(d.get("bucket"), str) and isinstance(d.get("name"), str):
        return "gs://" + d["bucket"] + "/" + d["name"]
    return None


def model_visits(base: str) -> tuple[dict, list]:
    """The stored state, and per delivered notice of a feed file, in order: notice id, path and keyed mutations."""
    objects = {o["object_uri"] for o in _records(base, "landed_objects")}
    lines = {}
    for ln in _records(base, "landed_lines"):
        lines.setdefault(ln["object_uri"], []).append(ln)
    initial = {}
    for r in _records(base, "alert_state"):
        row = {c: r[c] for c in STATE_VALUE_COLUMNS}
        for c in ("alert_create_timestamp", "alert_update_timestamp"):
            row[c] = None if row[c] is None or pd.isna(row[c]) else int(row[c])
        initial[r[KEY]] = row
    visits = []
    for n in _records(base, "landing_notices"):
        path = _notice_path(n["data"])
        if path is None or path not in objects or bf.route(path) == "unmatched":
            continue
        ordered = sorted(lines.get(path, []), key=lambda ln: ln["line_no"])
        found = [m for ln in ordered for m in bf.mutations_of(bf.route(path), bf.strip_cr(ln["line"]))]
        visits.append((n["publish_time"], n["notice_id"], path, [m for m in found if m[KEY] is not None]))
    visits.sort(key=lambda v: v[:2])
    return initial, [v[1:] for v in visits]


def model_stream_state(base: str) -> dict:
    """The job's final state computed one notice, line and mutation at a time."""
    initial, visits = model_visits(base)
    return bf.fold(initial, [m for _, _, muts in visits for m in muts])[0]


@pytest.fixture(scope="module")
def stream_state(spark, sf001):
    return _state(jobs.alert_stream_job(spark, sf001))


def test_stream_matches_model(stream_state, sf001):
    assert stream_state == model_stream_state(sf001)


def test_backfill_is_independent_of_batch_cuts(spark, sf001, stream_state):
    assert _state(jobs.alert_backfill_job(spark, sf001, batches=1)) == stream_state
    assert _state(jobs.alert_backfill_job(spark, sf001, batches=4)) == stream_state


def test_error_table_gets_every_kind_of_error(spark, sf001):
    errors = jobs.append_errors(spark, sf001).collect()
    contracts = {r.contract for r in errors}
    assert {"arrival", "status", "notification", "file"} <= contracts
    assert all(r.error_message for r in errors)


def test_append_refuses_missing_table(spark):
    from alertflow.sinks.outputs import append_errors

    df = spark.createDataFrame([("a",)], "input_file_name string")
    with pytest.raises(ValueError):
        append_errors(df, "no_such_error_table")


def test_messages_parse_and_carry_kind_key(spark, sf001):
    values = [r.value for r in jobs.publish_messages(spark, sf001).limit(500).collect()]
    keys = {next(iter(json.loads(v))) for v in values}
    assert keys <= {"event_arrival", "event_state_updates_status_transfers", "event_state_updates_operational_status"}
    for v in values:
        body = next(iter(json.loads(v).values()))
        assert len(body) in (12, 14)


def test_published_messages_take_little_space_and_read_back_whole(spark, tmp_path):
    # Invented messages.
    texts = [json.dumps({"entity": f"é{n}", "reasons": ["reason"] * 40}, ensure_ascii=False) for n in range(1000)]
    messages = spark.createDataFrame([(text, n % 2) for n, text in enumerate(texts)], "value string, batch_id long")
    publish_messages_to_files(messages, f"{tmp_path}/one", 0)
    publish_batches_to_files(messages, f"{tmp_path}/more")
    for root in (tmp_path / "one", tmp_path / "more"):
        assert sum(f.stat().st_size for f in root.rglob("part-*")) * 5 < len("\n".join(texts).encode())
        assert sorted(r.value for r in spark.read.text(str(root)).collect()) == sorted(texts)


def test_serving_table_equals_current_state(spark, sf001):
    from alertflow.plans.state import alert_current_state

    served = _state(jobs.write_serving_table(spark, sf001))
    assert served == _state(alert_current_state(spark, sf001))


def test_decision_sla_matches_model(spark, sf001):
    import datetime as dt

    objects = {o["object_uri"] for o in _records(sf001, "landed_objects")}
    lines = {}
    for ln in _records(sf001, "landed_lines"):
        lines.setdefault(ln["object_uri"], []).append(ln)
    arrived, decided = {}, {}
    for n in _records(sf001, "landing_notices"):
        path = _notice_path(n["data"])
        if path is None or path not in objects or bf.route(path) == "unmatched":
            continue
        t = n["publish_time"]
        for ln in lines.get(path, []):
            for m in bf.mutations_of(bf.route(path), bf.strip_cr(ln["line"])):
                if m[KEY] is None:
                    continue
                k = (m[KEY], m["alert_id"])
                if m["kind"] == "arrival":
                    arrived[k] = min(arrived.get(k, t), t)
                elif m["kind"] == "fraud":
                    decided[k] = min(decided.get(k, t), t)
    want = {}
    for k, a in arrived.items():
        d = decided.get(k)
        within = d is not None and (d - a) <= dt.timedelta(hours=24)
        want[k] = (a.to_pydatetime(), None if d is None else d.to_pydatetime(), within)
    got = {
        (r[KEY], r.alert_id): (r.arrived.replace(tzinfo=None), None if r.decided is None else r.decided.replace(tzinfo=None), r.within_sla)
        for r in jobs.decision_sla_stream(spark, sf001).collect()
    }
    assert got == want


def test_days_are_counted_as_the_model_counts_them(spark, sf0001):
    objects = {o["object_uri"] for o in _records(sf0001, "landed_objects")}
    lines = {}
    for row in _records(sf0001, "landed_lines"):
        lines.setdefault(row["object_uri"], []).append(row)
    state, days, before, after = model_visits(sf0001)[0], {}, {}, {}
    for notice in sorted(_records(sf0001, "landing_notices"), key=lambda n: (n["publish_time"], n["notice_id"])):
        day, path = notice["publish_time"].date(), _notice_path(notice["data"])
        if day not in days:
            days[day], before[day] = Counter(), copy.deepcopy(state)
        days[day]["notices"] += 1
        if path not in objects or bf.route(path) == "unmatched":
            days[day]["bad_notices"] += 1
        else:
            for row in sorted(lines.get(path, []), key=lambda row: row["line_no"]):
                feed, text = bf.route(path), bf.strip_cr(row["line"])
                found = bf.mutations_of(feed, text)
                accepted = [bf.apply(state, m)[0] for m in found if m[KEY] is not None]
                days[day].update(lines=1, invalid_lines=not bf.valid(feed, text), messages=len(found))
                days[day].update(null_keys=len(found) - len(accepted), stale=accepted.count(False))
        after[day] = copy.deepcopy(state)
    for day, counts in days.items():
        counts["inserted"] = len(after[day].keys() - before[day].keys())
        counts["updated"] = sum(after[day][key] != row for key, row in before[day].items())
    found = {row.day: row.asDict() for row in jobs.daily_batch_job(spark, sf0001).collect()}
    assert found == {day: {"day": day} | {name: counts[name] for name in ReportingJob.COUNTS} for day, counts in days.items()}


def _jobs_of(spark, name: str, run) -> int:
    """How many Spark jobs ``run`` starts."""
    spark.sparkContext.setJobGroup(name, name)
    try:
        run()
        return len(spark.sparkContext.statusTracker().getJobIdsForGroup(name))
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)


def test_another_day_adds_little_more_than_writing_its_state(spark, sf0001):
    notices = jobs.tables(spark, sf0001).notices.where("event_type is not null").limit(8)

    def run(days: int) -> None:
        job = jobs.make_job(spark, sf0001, jobs.run_folder(spark, "days"), kind=ReportingJob)
        job.run_batches(notices.withColumn("batch_id", F.pmod("notice_id", F.lit(days)).cast("long")))
        assert job.report().count() == notices.select(F.pmod("notice_id", F.lit(days))).distinct().count()

    one, more = _jobs_of(spark, "one day", lambda: run(1)), _jobs_of(spark, "more days", lambda: run(5))
    days = notices.select(F.pmod("notice_id", F.lit(5))).distinct().count()
    assert days > 2 and more - one <= 12 * (days - 1)


def test_only_reported_texts_stay_beside_the_results(spark):
    # Invented lines: a valid arrival, one without an identifier, and one that isn't JSON.
    schema = {"alert_id": "A1", "customer_id": "C1"} | dict.fromkeys(PORTFOLIO)
    entity = {"channelId": "web", "identifier": "e1", "payload": {"schema": schema}}
    valid, keyless = (json.dumps({"alert": True, "id": entity | more}) for more in ({}, {"identifier": None}))
    lines = spark.createDataFrame(
        [("f", n, line, "arrival") for n, line in enumerate([valid, keyless, "{no json", json.dumps({"alert": False, "id": entity})])],
        "object_uri string, line_no long, line string, feed string",
    )
    rows = {r.line_no: (r.kind, r[KEY], r.text, r.error is None) for r in mutations_and_rejects(validate(lines)).collect()}
    assert rows == {0: ("arrival", "e1", None, True), 1: ("arrival", None, keyless, True), 2: (None, None, "{no json", False)}


def test_merge_statement_upserts_by_key():
    duckdb = pytest.importorskip("duckdb")
    db = duckdb.connect()
    columns = ", ".join(f'"{c}" VARCHAR' for c in STATE_COLUMNS)
    db.execute(f'CREATE SCHEMA "Ops"; CREATE TABLE "Ops"."alerts" ({columns}); CREATE TABLE "new ""rows""" ({columns})')
    for table, rows in (('"Ops"."alerts"', [("a", "old"), ("b", "old")]), ('"new ""rows"""', [("b", None), ("c", "new")])):
        db.executemany(f"INSERT INTO {table} (alert_entity_value, alert_id) VALUES (?, ?)", rows)
    for _ in range(2):  # a repeated merge changes nothing
        db.execute(merge_statement("Ops.alerts", 'new "rows"'))
        found = db.execute('SELECT alert_entity_value, alert_id FROM "Ops"."alerts" ORDER BY 1').fetchall()
        assert found == [("a", "old"), ("b", None), ("c", "new")]
