"""What subscribers get and make of the messages, and reports on the most extreme clocks."""

from __future__ import annotations

import json
import random

import pytest

from alertflow.config import MESSAGE_KEYS
from alertflow.plans import reports, state, subscribers
from alertflow.plans.common import run_folder
from alertflow.schemas import KEY
from tests import brute_force as bf
from tests.test_jobs import _notice_path, _records

FIELDS = {
    "arrival": ("alert_create_timestamp", "alert_id", "customer_id"),
    "fraud": ("alert_update_timestamp", "alert_fraud_state", "alert_state_reason"),
    "operational": ("alert_update_timestamp", "alert_operational_state", "alert_state_reason"),
}


def _expected(messages):
    def order(values):
        return tuple((v is not None, v.encode() if isinstance(v, str) else v or 0) for v in values)

    views = {}
    for message in messages:
        for kind, name in MESSAGE_KEYS.items():
            if name in message and message[name][KEY] is not None:
                view = views.setdefault(message[name][KEY], {})
                values = tuple(message[name][c] for c in FIELDS[kind])
                view[kind] = max(view.get(kind, values), values, key=order)
    none = (None,) * 3
    out = {}
    for key, view in views.items():
        (created, alert, customer), fraud, operational = (view.get(kind, none) for kind in FIELDS)
        out[key] = (alert, customer, created, *fraud[1:], fraud[0], *operational[1:], operational[0])
    return out


def test_views_do_not_depend_on_order_repeats_or_batches(spark):
    rng = random.Random(3)
    messages = []
    for _ in range(400):
        kind = rng.choice(list(FIELDS))
        body = {c: rng.choice([None, 1, 2, -5]) if c.endswith("timestamp") else rng.choice([None, "", "a", "é", "z", "\U0001f600", "￮"]) for c in FIELDS[kind]}
        messages.append({MESSAGE_KEYS[kind]: body | {KEY: rng.choice([None, "a", "A", "b ", "c", "d"])}})
    want = _expected(messages)
    view = subscribers.SubscriberView(spark, run_folder(spark, "view"))
    texts = [json.dumps(m) for m in messages]
    for batch, part in enumerate((texts[250:], texts[:300], texts[:300], [])):
        rng.shuffle(part)
        view.update(spark.createDataFrame([(x,) for x in part], "value string"), min(batch, 2))
    assert {r[0]: tuple(r[1:]) for r in view.read().collect()} == want


def test_subscriber_state_job(spark, sf001):
    from alertflow.plans.jobs import publish_messages

    want = _expected([json.loads(r.value) for r in publish_messages(spark, sf001).collect()])
    assert {r[0]: tuple(r[1:]) for r in subscribers.subscriber_state_job(spark, sf001).collect()} == want


def published(sf001):
    """(notice, file, line, entity) of every message that is due once."""
    lines = {}
    for ln in _records(sf001, "landed_lines"):
        lines.setdefault(ln["object_uri"], []).append(ln)
    listed = {o["object_uri"] for o in _records(sf001, "landed_objects")}
    due = set()
    for notice in _records(sf001, "landing_notices"):
        path = _notice_path(notice["data"])
        if path in listed and bf.route(path) != "unmatched":
            for ln in lines.get(path, ()):
                found = bf.mutations_of(bf.route(path), bf.strip_cr(ln["line"]))
                due |= {(notice["notice_id"], path, ln["line_no"], m["entity_pos"]) for m in found}
    return due


def test_copies_of_a_notice_publish_once(spark, sf001):
    rows = subscribers.exactly_once_publish_job(spark, sf001).collect()
    assert sorted(tuple(r)[:4] for r in rows) == sorted(published(sf001))


@pytest.fixture()
def extreme_feed(spark, sf0001, tmp_path):
    """A copy of the feed in which many clocks are the smallest and largest 64-bit numbers."""
    from pyspark.sql import functions as F

    least, most = -(2**63), 2**63 - 1
    for name in ("landing_notices", "landed_objects", "landed_lines", "alert_state"):
        df = spark.read.parquet(f"{sf0001}/{name}.parquet")
        if name == "landed_lines":
            for key, value, part in (("versionTimestamp", least, 2), ("updatedAt", most, 3), ("updatedAt", least, 5)):
                changed = F.regexp_replace("line", rf'"{key}": ?\d+', f'"{key}": {value}')
                df = df.withColumn("line", F.when(F.col("line_no") % part == 0, changed).otherwise(F.col("line")))
        if name == "alert_state":
            df = df.withColumn("alert_create_timestamp", F.lit(least)).withColumn("alert_update_timestamp", F.lit(most))
        df.write.parquet(f"{tmp_path}/{name}.parquet")
    return str(tmp_path)


def test_reports_survive_every_clock(spark, extreme_feed):
    queries = (reports.undecided_alerts, reports.time_to_decision, reports.time_to_close, reports.approx_latency_quantiles)
    for query in (*queries, reports.open_alert_aging, state.stale_update_report):
        assert query(spark, extreme_feed).collect() is not None
    assert max(r.max_gap_ms for r in state.stale_update_report(spark, extreme_feed).collect()) == 2**63 - 1
