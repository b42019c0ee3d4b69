"""The keyed fold: golden histories and a randomised comparison with the one-at-a-time model."""

from __future__ import annotations

import random

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from alertflow.operators import fold
from alertflow.schemas import KEY, MUTATION_COLUMNS, STATE_SCHEMA, STATE_VALUE_COLUMNS
from tests import brute_force as bf

MUT_SCHEMA = (
    "object_uri string, line_no bigint, entity_pos int, kind string, "
    + ", ".join(f"{c} {'bigint' if c.endswith('timestamp') else 'string'}" for c in MUTATION_COLUMNS)
    + ", chunk_no int"
)


def mutation(key: str, i: int, kind: str, clock=None, chunk_no: int = 0) -> dict:
    """Mutation number ``i`` of ``key``; every value names its position so the survivor is visible."""
    m = {c: None for c in MUTATION_COLUMNS}
    m.update(source="alerts", alert_id=f"A{i}", alert_type=f"T{i}", customer_id=f"C{i}", **{KEY: key})
    for p in bf.PORTFOLIO:
        m[p] = f"P{i}"
    if kind == "arrival":
        m["alert_create_timestamp"] = i
    else:
        m["alert_fraud_state" if kind == "fraud" else "alert_operational_state"] = f"S{i}"
        m["alert_state_reason"] = f"R{i}"
        m["alert_update_timestamp"] = clock
    m.update(object_uri="obj", line_no=i, entity_pos=0, kind=kind, chunk_no=chunk_no)
    return m


def to_frame(spark, muts: list[dict]):
    cols = [f.split(" ")[0] for f in MUT_SCHEMA.split(", ")]
    df = spark.createDataFrame([tuple(m[c] for c in cols) for m in muts], MUT_SCHEMA)
    return fold.ordered_mutations(
        df, F.struct(F.col("chunk_no").alias("c")), F.struct(F.col("line_no").alias("l"), F.col("entity_pos").alias("e"))
    )


def empty_state(spark):
    return spark.createDataFrame([], STATE_SCHEMA)


def parse_history(text: str) -> list[tuple[str, object]]:
    out = []
    for token in text.split():
        if token == "A":
            out.append(("arrival", None))
        else:
            kind = "fraud" if token[0] == "F" else "operational"
            clock = token.split("@")[1]
            out.append((kind, None if clock == "null" else int(clock)))
    return out


# History, then the 1-based position whose values survive per group (None = null), and the clock.
GOLDEN = {
    "H1": ("A A", 2, 2, 2, None, None, None, None),
    "H2": ("A F@10", 2, 1, 1, 2, None, 2, 10),
    "H3": ("F@10 A", 2, 2, 2, 1, None, 1, 10),
    "H4": ("A O@10", 1, 1, 1, None, 2, 2, 10),
    "H5": ("F@20 F@10", 1, 1, None, 1, None, 1, 20),
    "H6": ("F@10 F@10", 2, 1, None, 2, None, 2, 10),
    "H7": ("O@20 F@10", 1, 1, None, None, 1, 1, 20),
    "H8": ("F@10 O@20", 1, 1, None, 1, 2, 2, 20),
    "H9": ("F@20 O@null F@10", 3, 1, None, 3, 2, 3, 10),
    "H10": ("F@10 F@null", 2, 1, None, 2, None, 2, None),
    "H11": ("A F@10 O@20", 2, 1, 1, 2, 3, 3, 20),
    "H12": ("A F@10 O@20 A F@10 O@20", 4, 4, 4, 2, 6, 6, 20),
}


def test_golden_histories(spark):
    muts = []
    for name, (history, *_rest) in GOLDEN.items():
        for i, (kind, clock) in enumerate(parse_history(history), start=1):
            muts.append(mutation(name, i, kind, clock))
    rows = {r[KEY]: r for r in fold.current_state(empty_state(spark), to_frame(spark, muts)).collect()}
    for name, (_h, ident, port, created, fraud, oper, reason, clock) in GOLDEN.items():
        r = rows[name]
        assert r["alert_id"] == f"A{ident}", name
        assert r["customer_portfolio_region"] == f"P{port}", name
        assert r["alert_create_timestamp"] == created, name
        assert r["alert_fraud_state"] == (None if fraud is None else f"S{fraud}"), name
        assert r["alert_operational_state"] == (None if oper is None else f"S{oper}"), name
        assert r["alert_state_reason"] == (None if reason is None else f"R{reason}"), name
        assert r["alert_update_timestamp"] == clock, name
        assert r["source"] == "alerts"


def _random_case(seed: int, keys: int = 40):
    rng = random.Random(seed)
    muts, initial = [], {}
    for k in range(keys):
        key = f"K{k}"
        if rng.random() < 0.4:
            row = mutation(key, 0, "arrival")
            initial[key] = {c: row[c] for c in STATE_VALUE_COLUMNS}
            initial[key]["alert_update_timestamp"] = rng.choice([None, 1, 2, 3])
            initial[key]["alert_fraud_state"] = "seed"
        n = rng.randint(1, 7)
        per_chunk = rng.randint(1, 3)
        for i in range(1, n + 1):
            kind = rng.choice(["arrival", "fraud", "operational"])
            clock = rng.choice([None, 1, 2, 3])
            muts.append(mutation(key, i, kind, clock, chunk_no=(i - 1) // per_chunk))
    return muts, initial


@settings(max_examples=4, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(seed=st.integers(min_value=0, max_value=10_000))
def test_fold_matches_one_at_a_time_model(spark, seed):
    muts, initial = _random_case(seed)
    state_rows = [{KEY: k, **v, "updatedtimestamp": None} for k, v in initial.items()]
    state_df = spark.createDataFrame(
        [tuple(r[f.name] for f in STATE_SCHEMA.fields) for r in state_rows], STATE_SCHEMA
    )
    frame = to_frame(spark, muts)
    got = {r[KEY]: {c: r[c] for c in STATE_VALUE_COLUMNS} for r in fold.current_state(state_df, frame).collect()}
    ordered = sorted(muts, key=lambda m: (m[KEY], m["line_no"]))
    want, verdicts = bf.fold(initial, ordered)
    assert got == want

    judged = {
        (r[KEY], r["line_no"]): (r["accepted"], r["prior_clock"])
        for r in fold.judge(state_df, frame).where("kind <> 'seed'").collect()
    }
    for m, (acc, prior) in zip(ordered, verdicts):
        if m["kind"] != "arrival":
            assert judged[(m[KEY], m["line_no"])] == (acc, prior)


def test_history_ends_at_current_state(spark):
    muts, initial = _random_case(7)
    state_rows = [{KEY: k, **v, "updatedtimestamp": None} for k, v in initial.items()]
    state_df = spark.createDataFrame([tuple(r[f.name] for f in STATE_SCHEMA.fields) for r in state_rows], STATE_SCHEMA)
    frame = to_frame(spark, muts)
    hist = fold.history(state_df, frame)
    last = hist.groupBy(KEY).agg(F.max_by(F.struct(*STATE_VALUE_COLUMNS), "version").alias("r"))
    got = {r[KEY]: r["r"].asDict() for r in last.collect()}
    cur = {r[KEY]: {c: r[c] for c in STATE_VALUE_COLUMNS} for r in fold.current_state(state_df, frame).collect()}
    assert got == cur
    versions = hist.groupBy(KEY).agg(F.count("*").alias("n"), F.max("version").alias("v")).collect()
    for r in versions:
        assert r["v"] == r["n"] - (1 if r[KEY] in initial else 0)


@pytest.mark.parametrize("history", ["F@20 F@10", "O@20 F@10", "F@20 O@null F@10"])
def test_split_across_chunks_matches_single_chunk(spark, history):
    parsed = parse_history(history)
    one = [mutation("k", i, k, c, chunk_no=0) for i, (k, c) in enumerate(parsed, start=1)]
    split = [mutation("k", i, k, c, chunk_no=i) for i, (k, c) in enumerate(parsed, start=1)]
    a = fold.current_state(empty_state(spark), to_frame(spark, one)).drop("updatedtimestamp").collect()
    b = fold.current_state(empty_state(spark), to_frame(spark, split)).drop("updatedtimestamp").collect()
    assert a == b


def test_hot_keys_are_thinned_out_and_end_in_the_same_state(spark):
    muts = [mutation("hot", i, ("arrival", "fraud", "operational")[i % 3], i % 50, chunk_no=i // 100) for i in range(1, 400)]
    muts += [mutation("cold", i, "fraud", i) for i in range(1, 4)]
    frame = to_frame(spark, muts)
    thin = fold.thinned(frame, most=100)
    counts = {r[KEY]: r["count"] for r in thin.groupBy(KEY).count().collect()}
    assert counts["cold"] == 3 and counts["hot"] <= 4 * 7
    states = [fold.current_state(empty_state(spark), m).drop("updatedtimestamp").orderBy(KEY).collect() for m in (frame, thin)]
    assert states[0] == states[1]
