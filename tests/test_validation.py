"""Contract checks and projections on hand-made lines, including odd and broken ones.

All documents below are made up for the tests.
"""

from __future__ import annotations

import json

import pytest
from pyspark.sql import functions as F

from alertflow.operators import documents as D
from alertflow.operators.validation import validate
from tests import brute_force as bf

SCHEMA = {
    "alert_id": "A1",
    "event_type": "payment",
    "customer_id": "U1",
    "customer_portfolio_region": "R1",
    "customer_portfolio_product": "P1",
    "customer_portfolio_channel": "H1",
    "customer_portfolio_country": "C1",
    "customer_portfolio_type": "T1",
    "customer_portfolio_class": "K1",
}


def entity(**schema_changes):
    s = dict(SCHEMA, **schema_changes)
    s = {k: v for k, v in s.items() if v is not _DROP}
    return {"channelId": "transfer", "identifier": "E1", "timestamp": None, "payload": {"schema": s}}


_DROP = object()


def arrival(**changes):
    d = {"alert": True, "versionTimestamp": 1704067200000, "id": entity()}
    d.update(changes)
    return json.dumps({k: v for k, v in d.items() if v is not _DROP})


def status(**changes):
    d = {
        "@version": "1",
        "@timestamp": "2024-01-01T00:01:00Z",
        "stateMachineId": "status",
        "updatedAt": 1704067260000,
        "state": {"id": "fraud"},
        "reasons": [{"id": "r1", "statusid": "s1", "name": "confirmed"}],
        "ids": [entity()],
    }
    d.update(changes)
    return json.dumps({k: v for k, v in d.items() if v is not _DROP})


CASES = [
    # (feed, line, valid)
    ("arrival", arrival(), True),
    ("arrival", arrival()[:-1], False),
    ("arrival", "", False),
    ("arrival", arrival() + " junk", False),
    ("arrival", arrival() + arrival(), False),
    ("arrival", arrival(extra={"x": 1}), True),
    ("arrival", arrival(id=entity(alert_id=7)), False),
    ("arrival", arrival(id=entity(alert_id=_DROP)), False),
    ("arrival", arrival(id=entity(customer_id=7)), True),
    ("arrival", arrival(versionTimestamp=_DROP), True),
    ("arrival", arrival(versionTimestamp=10.0), True),
    ("arrival", arrival(versionTimestamp=10.5), False),
    ("arrival", arrival(versionTimestamp="10"), False),
    ("arrival", arrival(versionTimestamp=2**70), False),
    ("arrival", '{"alert": true, "alert": false, "id": {}}', False),
    ("arrival", '{"alert": NaN, "id": {}}', False),
    ("status", status(), True),
    ("status", "null", False),
    ("status", "[1]", False),
    ("status", status(updatedAt=None), True),
    ("status", status(updatedAt=_DROP), False),
    ("status", status(updatedAt=True), False),
    ("status", status(state=None), False),
    ("status", status(state={}), False),
    ("status", status(state={"id": None}), True),
    ("status", status(reasons=None), False),
    ("status", status(reasons=_DROP), True),
    ("status", status(reasons=[]), True),
    ("status", status(ids=[]), True),
    ("status", status(ids=[entity(), {"channelId": "x", "identifier": "E2"}]), False),
    ("status", status(stateMachineId=_DROP), True),
    ("status", status() + "\r", True),
]


@pytest.fixture(scope="module")
def validated(spark):
    rows = [("obj", i, feed, line) for i, (feed, line, _) in enumerate(CASES)]
    df = spark.createDataFrame(rows, "object_uri string, line_no bigint, feed string, line string")
    return validate(df).withColumn("created_at", F.current_timestamp())


def test_verdicts_match_cases_and_model(validated):
    got = {r.line_no: (r.valid, r.error) for r in validated.collect()}
    for i, (feed, line, want) in enumerate(CASES):
        valid, error = got[i]
        assert valid == want, (i, line, error)
        assert valid == bf.valid(feed, bf.strip_cr(line)), (i, line)
        assert (error is None) == valid


def test_alert_flag_values(spark):
    flags = {True: True, 1: True, 1.0: True, False: False, None: False, "true": False, 2: False}
    rows = [("obj", i, "arrival", arrival(alert=v)) for i, v in enumerate(flags)]
    rows.append(("obj", 99, "arrival", arrival(alert=_DROP)))
    df = validate(spark.createDataFrame(rows, "object_uri string, line_no bigint, feed string, line string"))
    kept = {r.line_no for r in D.alerted_arrivals(df).collect()}
    assert kept == {i for i, v in enumerate(flags.values()) if v}


def test_blank_alert_ids_are_dropped_and_padding_kept(spark):
    ids = [None, "", " \t", " ", " A1 "]
    rows = [("obj", i, "status", status(ids=[entity(alert_id=a), entity()])) for i, a in enumerate(ids)]
    df = validate(spark.createDataFrame(rows, "object_uri string, line_no bigint, feed string, line string"))
    muts = D.mutations(df).collect()
    per_line = {}
    for m in muts:
        per_line.setdefault(m.line_no, []).append(m.alert_id)
    for i, a in enumerate(ids[:4]):
        assert per_line[i] == ["A1"]
    assert per_line[4] == [" A1 ", "A1"]


def test_first_reason_and_machines(spark):
    docs = [
        status(reasons=[{"id": "r"}, {"name": "x"}]),
        status(reasons=[{"name": "first"}, {"name": "second"}]),
        status(stateMachineId="operational_status"),
        status(stateMachineId="STATUS"),
        status(stateMachineId=None),
    ]
    rows = [("obj", i, "status", d) for i, d in enumerate(docs)]
    df = validate(spark.createDataFrame(rows, "object_uri string, line_no bigint, feed string, line string"))
    reasons = {r.line_no: r.reason for r in D.first_reason(df).collect()}
    assert reasons[0] is None and reasons[1] == "first"
    kinds = {r.line_no: r.kind for r in D.route_state_machines(df).collect()}
    assert kinds == {0: "fraud", 1: "fraud", 2: "operational"}


def test_non_string_customer_becomes_json_text(spark):
    rows = [("obj", 0, "arrival", arrival(id=entity(customer_id=7.0, customer_portfolio_region={"b": 1, "a": 1e3})))]
    df = validate(spark.createDataFrame(rows, "object_uri string, line_no bigint, feed string, line string"))
    m = D.mutations(df).collect()[0]
    assert m.customer_id == "7.0"
    assert "".join(m.customer_portfolio_region.split()) == '{"b":1,"a":1000.0}'


def test_a_line_is_parsed_once_for_its_mutations(spark):
    lines = spark.createDataFrame([("o", 1, "{}", "arrival")], "object_uri string, line_no long, line string, feed string")
    plan = D.mutations(validate(lines))._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("parseJson") == 1
