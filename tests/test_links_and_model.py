"""Entity groups against a union-find over the model's mutations; the outcome model on held-out data."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from alertflow.plans import links
from alertflow.plans import model as outcome
from alertflow.plans.common import all_mutations, tables


def test_groups_match_union_find(spark, sf001, model):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    def union(a, b):
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)

    hubs = {}
    for m in model["keyed"]:
        key = m["alert_entity_value"]
        find(key)
        if m["kind"] != "arrival":
            hubs.setdefault(("line", m["object_uri"], m["line_no"]), []).append(key)
        if m["customer_id"] is not None:
            hubs.setdefault(("customer", m["customer_id"]), []).append(key)
    for members in hubs.values():
        for k in members[1:]:
            union(members[0], k)
    groups = {}
    for k in parent:
        groups.setdefault(find(k), []).append(k)
    want = {}
    for members in groups.values():
        if len(members) >= 2:
            gid = min(members, key=lambda s: s.encode("utf-8"))
            for k in members:
                want[k] = (gid, len(members))
    got = {r.alert_entity_value: (r.group_id, r.group_size) for r in links.linked_entity_groups(spark, sf001).collect()}
    assert got == want


def test_links_are_found_in_one_pass(spark):
    passed = spark.sparkContext.accumulator(0)

    def counted(parts):
        for part in parts:
            passed.add(len(part))
            yield part

    schema = "alert_entity_value string, kind string, object_uri string, line_no long, customer_id string"
    rows = [("a", "fraud", "f", 1, None), ("b", "fraud", "f", 1, "c"), ("d", "arrival", "g", 1, "c"), ("e", "arrival", "g", 2, None)]
    muts = spark.createDataFrame(rows, schema).mapInPandas(counted, schema)
    found = links.entity_hubs(muts).collect()
    assert sorted(map(tuple, found)) == [("a", "line:f#1"), ("b", "customer:c"), ("b", "line:f#1"), ("d", "customer:c")]
    assert passed.value == len(rows)


def test_only_keys_become_nodes(spark, monkeypatch):
    nodes, find = [], links.connected_components

    def watched(pairs):
        nodes.extend(v for row in pairs.collect() for v in row)
        return find(pairs)

    monkeypatch.setattr(links, "connected_components", watched)
    hubs = spark.createDataFrame([("b", "1"), ("c", "1"), ("c", "2"), ("a", "2"), ("d", "3")], "alert_entity_value string, hub string")
    assert sorted(map(tuple, links.entity_components(hubs).collect())) == [("a", "a"), ("b", "a"), ("c", "a"), ("d", "d")]
    assert set(nodes) == {"a", "b", "c", "d"}


def test_features_are_made_without_parsing_again(spark, sf0001):
    assert not any("landed_lines" in file for file in outcome.entity_features(spark, sf0001).inputFiles())


def test_features_know_nothing_of_the_decision(spark, sf001, model):
    want = {}
    for m in model["keyed"]:
        seen = want.setdefault(m["alert_entity_value"], {"decided": False, "status": 0, "operational": 0, "alerts": set(), "reasons": 0})
        if seen["decided"]:
            continue
        if m["kind"] == "fraud" and m["alert_fraud_state"] in ("fraud", "not_fraud"):
            seen["decided"] = True
            continue
        seen["status"] += m["kind"] != "arrival"
        seen["operational"] += m["kind"] == "operational"
        seen["alerts"].add(m["alert_id"])
        seen["reasons"] += m["alert_state_reason"] is not None
    muts = all_mutations(tables(spark, sf001))
    found = outcome.features_before_decision(muts).collect()
    assert {r.alert_entity_value: (r.decided, r.status_updates, r.operational_updates, r.alert_ids, r.reasons) for r in found} == {
        k: (v["decided"], v["status"], v["operational"], len(v["alerts"]), v["reasons"]) for k, v in want.items()
    }


@pytest.mark.parametrize("planted", [True, False])
def test_outcome_model_finds_what_there_is_to_find(spark, planted):
    rng = random.Random(5)
    rows = []
    for _ in range(1_200):
        channel, updates = rng.choice("abcd"), float(rng.randint(0, 6))
        fraud = (channel in "ab") ^ (rng.random() < 0.1) if planted else rng.random() < 0.5
        rows.append((channel, *["x"] * 6, updates, 0.0, 1.0, updates, float(fraud)))
    feats = spark.createDataFrame(rows, [*outcome.CATEGORICAL, *outcome.COUNTS, "label"])
    train, test = feats.randomSplit([0.7, 0.3], seed=3)
    right = outcome.fit_outcome_model(train).transform(test).agg(F.avg((F.col("prediction") == F.col("label")).cast("int"))).first()[0]
    assert right > 0.85 if planted else 0.4 < right < 0.6


def test_scores_every_undecided_entity(spark, sf001):
    scored = outcome.fraud_outcome_model(spark, sf001)
    feats = outcome.entity_features(spark, sf001)
    assert scored.count() == feats.where(F.col("label").isNull()).count()
    assert scored.where((F.col("fraud_probability") < 0) | (F.col("fraud_probability") > 1)).count() == 0


def test_audit_sample_is_real_distinct_and_repeatable(spark, sf001):
    from alertflow.config import JobConfig
    from alertflow.plans import reports

    small_slices = JobConfig(chunk_lines=7)
    a = reports.sampled_line_audit(spark, sf001, k=5, seed=1, cfg=small_slices).collect()
    b = reports.sampled_line_audit(spark, sf001, k=5, seed=1, cfg=small_slices).collect()
    assert sorted(a) == sorted(b)
    lines = {(r.object_uri, r.line_no): r.line for r in spark.read.parquet(f"{sf001}/landed_lines.parquet").collect()}
    per_file = {}
    for r in a:
        assert lines[(r.object_uri, r.line_no)] == r.line
        per_file.setdefault(r.object_uri, set()).add(r.line_no)
    counts = {}
    for uri, _ in lines:
        counts[uri] = counts.get(uri, 0) + 1
    for uri, chosen in per_file.items():
        assert len(chosen) == min(5, counts[uri])
    # The two-level ranking picks exactly what one ranking per file picks.
    whole = reports.sampled_line_audit(spark, sf001, k=5, seed=1).collect()
    assert sorted(whole) == sorted(a)
