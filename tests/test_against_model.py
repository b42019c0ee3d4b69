"""The Spark plans agree with the one-at-a-time Python model on the sf0.01 tables."""

from __future__ import annotations

from alertflow.plans import ingest, state
from tests import brute_force as bf


def test_line_verdicts(spark, sf001, model):
    feed_of = {o["object_uri"]: bf.route(o["name"]) for o in model["objects"]}
    expected = {
        (ln["object_uri"], ln["line_no"]): bf.valid(feed_of[ln["object_uri"]], bf.strip_cr(ln["line"]))
        for ln in model["lines"]
        if feed_of[ln["object_uri"]] != "unmatched"
    }
    rows = ingest.validate_arrivals(spark, sf001).unionByName(ingest.validate_status(spark, sf001)).collect()
    got = {(r.object_uri, r.line_no): r.valid for r in rows}
    assert got == expected
    assert all((r.error is None) == r.valid for r in rows)


def test_mutations(spark, sf001, model):
    cols = ["object_uri", "line_no", "entity_pos", "kind", bf.KEY, *bf.STATE_VALUES]
    got = sorted(tuple(r) for r in ingest.all_mutations(spark, sf001).select(*cols).collect())
    want = sorted(tuple(m[c] for c in cols) for m in model["muts"])
    assert got == want


def test_current_state(spark, sf001, model):
    got = {r[bf.KEY]: {c: r[c] for c in bf.STATE_VALUES} for r in state.alert_current_state(spark, sf001).collect()}
    assert got == model["final"]


def test_freshness_guard(spark, sf001, model):
    want = {
        (m["object_uri"], m["line_no"], m["entity_pos"]): (acc, prior)
        for m, (acc, prior) in zip(model["keyed"], model["verdicts"])
        if m["kind"] != "arrival"
    }
    got = {
        (r.object_uri, r.line_no, r.entity_pos): (r.accepted, r.prior_clock)
        for r in state.freshness_guard(spark, sf001).collect()
    }
    assert got == want
