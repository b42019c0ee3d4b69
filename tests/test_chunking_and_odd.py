"""The fold does not depend on how the order is cut into chunks, and the odd tables (nulls,
repeats) give the same answers as the one-at-a-time model."""

from __future__ import annotations

import pandas as pd

from alertflow.config import JobConfig
from alertflow.plans import ingest, state
from tests import brute_force as bf
from tests.conftest import _records


def _state(df) -> dict:
    return {r[bf.KEY]: {c: r[c] for c in bf.STATE_VALUES} for r in df.collect()}


def test_tiny_chunks_give_the_same_state(spark, sf001, model):
    tiny = JobConfig(chunk_lines=3)
    assert _state(state.alert_current_state(spark, sf001, tiny)) == model["final"]
    got = {
        (r.object_uri, r.line_no, r.entity_pos): (r.accepted, r.prior_clock)
        for r in state.freshness_guard(spark, sf001, tiny).collect()
    }
    want = {
        (m["object_uri"], m["line_no"], m["entity_pos"]): v
        for m, v in zip(model["keyed"], model["verdicts"])
        if m["kind"] != "arrival"
    }
    assert got == want


def test_odd_tables_match_model(spark, data_root):
    base = str(data_root / "odd")
    objects = _records(base, "landed_objects")
    lines = _records(base, "landed_lines")
    initial = {}
    for r in _records(base, "alert_state"):
        row = {c: r[c] for c in bf.STATE_VALUES}
        for c in ("alert_create_timestamp", "alert_update_timestamp"):
            row[c] = None if row[c] is None or pd.isna(row[c]) else int(row[c])
        initial[r[bf.KEY]] = row
    muts = bf.batch_mutations(objects, lines)
    final, _ = bf.fold(initial, [m for m in muts if m[bf.KEY] is not None])
    cols = ["object_uri", "line_no", "entity_pos", "kind", bf.KEY, *bf.STATE_VALUES]
    got_muts = sorted(tuple(r) for r in ingest.all_mutations(spark, base).select(*cols).collect())
    assert got_muts == sorted(tuple(m[c] for c in cols) for m in muts)
    assert _state(state.alert_current_state(spark, base, JobConfig(chunk_lines=5))) == final
