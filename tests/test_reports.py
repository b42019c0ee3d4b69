"""Reports over the fold agree with brute-force Python over the one-at-a-time model."""

from __future__ import annotations

import datetime as dt
from collections import Counter

import pytest

from alertflow.plans import reports, state
from tests import brute_force as bf

KEY = bf.KEY


def test_mutation_log_positions_and_verdicts(spark, sf001, model):
    rows = state.mutation_log(spark, sf001).collect()
    got = {(r.object_uri, r.line_no, r.entity_pos): (r.position, r.accepted) for r in rows}
    want = {
        (m["object_uri"], m["line_no"], m["entity_pos"]): (i, acc)
        for i, (m, (acc, _)) in enumerate(zip(model["keyed"], model["verdicts"]), start=1)
    }
    assert got == want


def test_stale_update_report(spark, sf001, model):
    want = {}
    for m, (acc, prior) in zip(model["keyed"], model["verdicts"]):
        if m["kind"] == "arrival":
            continue
        w = want.setdefault(m[KEY], [0, 0, 0, None])
        clock = m["alert_update_timestamp"]
        if not acc:
            w[0] += 1
            gap = prior - clock
            w[3] = gap if w[3] is None else max(w[3], gap)
        elif prior is not None and clock is not None and prior == clock:
            w[1] += 1
        if clock is None:
            w[2] += 1
    want = {k: tuple(v) for k, v in want.items() if v[0] > 0}
    got = {r[KEY]: (r.rejected, r.ties, r.null_clocks, r.max_gap_ms) for r in state.stale_update_report(spark, sf001).collect()}
    assert got == want


def test_keys_created_by_status(spark, sf001, model):
    stored = set(spark.read.parquet(f"{sf001}/alert_state.parquet").toPandas()[KEY])
    first, arrivals = {}, {}
    for i, m in enumerate(model["keyed"]):
        first.setdefault(m[KEY], (i, m))
        if m["kind"] == "arrival":
            arrivals.setdefault(m[KEY], []).append(i)
    want = {}
    for k, (i, m) in first.items():
        if k in stored or m["kind"] == "arrival":
            continue
        later = any(j > i for j in arrivals.get(k, []))
        want[k] = (m["kind"], m["object_uri"], m["line_no"], m["entity_pos"], later)
    got = {
        r[KEY]: (r.kind, r.object_uri, r.line_no, r.entity_pos, r.has_arrival_later)
        for r in state.keys_created_by_status(spark, sf001).collect()
    }
    assert got == want


def test_history_versions_and_transitions(spark, sf001, model):
    hist = state.alert_state_history(spark, sf001).collect()
    accepted = {}
    for m, (acc, _) in zip(model["keyed"], model["verdicts"]):
        if acc:
            accepted[m[KEY]] = accepted.get(m[KEY], 0) + 1
    stored = set(spark.read.parquet(f"{sf001}/alert_state.parquet").toPandas()[KEY])
    per_key = {}
    for r in hist:
        per_key.setdefault(r[KEY], []).append(r.version)
    for k, versions in per_key.items():
        start = 0 if k in stored else 1
        assert sorted(versions) == list(range(start, start + len(versions)))
        assert len(versions) == accepted.get(k, 0) + (1 if k in stored else 0)
    last = {}
    for r in hist:
        if r[KEY] not in last or r.version > last[r[KEY]].version:
            last[r[KEY]] = r
    assert {k: {c: r[c] for c in bf.STATE_VALUES} for k, r in last.items()} == model["final"]


def test_as_of_bounds(spark, sf001, model):
    before = state.alert_state_as_of(spark, sf001, as_of=dt.datetime(2000, 1, 1))
    stored = spark.read.parquet(f"{sf001}/alert_state.parquet")
    assert before.count() == stored.count()
    after = state.alert_state_as_of(spark, sf001, as_of=dt.datetime(2100, 1, 1)).collect()
    assert {r[KEY]: {c: r[c] for c in bf.STATE_VALUES} for r in after} == model["final"]


def test_daily_snapshot_last_day_is_current_state(spark, sf001, model):
    snaps = state.state_daily_snapshots(spark, sf001)
    last_day = snaps.agg({"snapshot_date": "max"}).first()[0]
    rows = snaps.where(snaps.snapshot_date == last_day).collect()
    assert {r[KEY]: {c: r[c] for c in bf.STATE_VALUES} for r in rows} == model["final"]


def test_state_changes(spark, sf001, model):
    stored = {
        r[KEY]: {c: (None if r[c] != r[c] else r[c]) for c in bf.STATE_VALUES}
        for r in spark.read.parquet(f"{sf001}/alert_state.parquet").collect()
    }
    want = {}
    for k, row in model["final"].items():
        if k not in stored:
            want[k] = "insert"
        elif row != stored[k]:
            want[k] = "update"
    got = {r[KEY]: r.change for r in state.state_changes(spark, sf001).collect()}
    assert got == want


def test_status_sessions(spark, sf001, model):
    clocks = {}
    for m in model["keyed"]:
        if m["kind"] != "arrival" and m["alert_update_timestamp"] is not None:
            clocks.setdefault(m[KEY], []).append((m["alert_update_timestamp"], m["kind"] == "fraud"))
    want = set()
    for k, cs in clocks.items():
        cs.sort()
        start, end, n, f = cs[0][0], cs[0][0], 1, int(cs[0][1])
        for c, is_f in cs[1:]:
            if c - end >= 1_800_000:
                want.add((k, start, end, n, f))
                start, n, f = c, 0, 0
            end = c
            n += 1
            f += int(is_f)
        want.add((k, start, end, n, f))
    got = {
        (r[KEY], r.session_start, r.session_end, r.updates, r.fraud_updates)
        for r in reports.status_sessions(spark, sf001).collect()
    }
    assert got == want


def test_time_to_decision(spark, sf001, model):
    created = {}
    for m in model["keyed"]:
        if m["kind"] == "arrival" and m["alert_create_timestamp"] is not None:
            k = (m[KEY], m["alert_id"])
            created[k] = min(created.get(k, m["alert_create_timestamp"]), m["alert_create_timestamp"])
    want = {}
    for k, c in created.items():
        best = None
        for i, m in enumerate(model["keyed"]):
            clock = m["alert_update_timestamp"]
            if m["kind"] == "fraud" and (m[KEY], m["alert_id"]) == k and clock is not None and clock >= c:
                if best is None or (clock, i) < best[0]:
                    best = ((clock, i), m)
        if best is None:
            want[k] = (c, None, None, None)
        else:
            d = best[1]["alert_update_timestamp"]
            want[k] = (c, d, best[1]["alert_fraud_state"], d - c)
    got = {
        (r[KEY], r.alert_id): (r.created, r.decided, r.first_state, r.latency_ms)
        for r in reports.time_to_decision(spark, sf001).collect()
    }
    assert got == want


def test_portfolio_counts_with_subtotals(spark, sf001, model):
    rows = list(model["final"].values())
    want = Counter()
    for r in rows:
        reg, prod, fs = r["customer_portfolio_region"], r["customer_portfolio_product"], r["alert_fraud_state"]
        want[(0, reg, prod, fs)] += 1
        want[(1, reg, None, fs)] += 1
        want[(2, None, None, fs)] += 1
        want[(3, None, None, None)] += 1
    got = {
        (r.level, r.region, r.product, r.fraud_state): r["keys"]
        for r in reports.fraud_state_counts_by_portfolio(spark, sf001).collect()
    }
    assert got == dict(want)


def test_customer_summary(spark, sf001, model):
    want = {}
    for r in model["final"].values():
        w = want.setdefault(r["customer_id"], [0, 0, 0, set(), None])
        w[0] += 1
        w[1] += r["alert_fraud_state"] == "fraud"
        w[2] += r["alert_operational_state"] != "closed"
        if r["alert_type"] is not None:
            w[3].add(r["alert_type"])
        c = r["alert_update_timestamp"]
        if c is not None:
            w[4] = c if w[4] is None else max(w[4], c)
    want = {k: (a, b, c, len(d), e) for k, (a, b, c, d, e) in want.items()}
    got = {
        r.customer_id: (r.entities, r.fraud_entities, r.open_entities, r.channels, r.last_update)
        for r in reports.customer_alert_summary(spark, sf001).collect()
    }
    assert got == want


def test_top_entities(spark, sf001, model):
    counts, fraud = Counter(), Counter()
    for m in model["keyed"]:
        if m["kind"] != "arrival":
            counts[m[KEY]] += 1
            fraud[m[KEY]] += m["kind"] == "fraud"
    ranked = sorted(counts, key=lambda k: (-counts[k], k.encode("utf-8")))[:100]
    want = [(i, k, counts[k], fraud[k]) for i, k in enumerate(ranked, start=1)]
    got = sorted(
        (r["rank"], r[KEY], r.updates, r.fraud_updates) for r in reports.top_entities_by_updates(spark, sf001).collect()
    )
    assert got == want


def test_reason_frequency_and_alert_id_reuse(spark, sf001, model):
    groups = {}
    for m in model["muts"]:
        if m["kind"] == "arrival":
            continue
        st = m["alert_fraud_state"] if m["kind"] == "fraud" else m["alert_operational_state"]
        g = groups.setdefault((m["kind"], st, m["alert_state_reason"]), [0, set()])
        g[0] += 1
        if m[KEY] is not None:
            g[1].add(m[KEY])
    want = {k: (n, len(keys)) for k, (n, keys) in groups.items()}
    got = {(r.kind, r.state, r.reason): (r.mutations, r.entities) for r in reports.reason_frequency(spark, sf001).collect()}
    assert got == want

    ids = {}
    for m in model["keyed"]:
        i = ids.setdefault(m["alert_id"], [set(), 0, set()])
        i[0].add(m[KEY])
        i[1] += 1
        i[2].add(m["kind"])
    want_ids = {a: (len(k), n, sorted(kinds)) for a, (k, n, kinds) in ids.items() if len(k) >= 2}
    got_ids = {r.alert_id: (r.entities, r.mutations, list(r.kinds)) for r in reports.alert_id_reuse(spark, sf001).collect()}
    assert got_ids == want_ids


def test_portfolio_drift(spark, sf001, model):
    values = {}
    for m in model["keyed"]:
        for p in bf.PORTFOLIO:
            if m[p] is not None:
                v = values.setdefault((m[KEY], p), [set(), 0])
                v[0].add(m[p])
                v[1] += 1
    want = {k: (len(s), n) for k, (s, n) in values.items() if len(s) > 1}
    got = {
        (r[KEY], r.attribute): (r.distinct_values, r.mutations) for r in reports.portfolio_drift(spark, sf001).collect()
    }
    assert got == want


def _replay_with_history(sf001, model):
    """Replay the model, recording per accepted mutation the row before and after, and blockers."""
    import copy

    import pandas as pd

    from tests.conftest import _records

    state_rows = {}
    for r in _records(sf001, "alert_state"):
        row = {c: r[c] for c in bf.STATE_VALUES}
        for c in ("alert_create_timestamp", "alert_update_timestamp"):
            row[c] = None if row[c] is None or pd.isna(row[c]) else int(row[c])
        state_rows[r[KEY]] = row
    last_status = {}
    versions, blocks = [], []
    for m in model["keyed"]:
        k = m[KEY]
        before = copy.deepcopy(state_rows.get(k))
        accepted, _ = bf.apply(state_rows, m)
        if accepted:
            versions.append((k, m["kind"], before, dict(state_rows[k])))
            if m["kind"] != "arrival":
                last_status[k] = m["kind"]
        else:
            blocks.append((m["kind"], last_status.get(k, "prior"), k))
    return versions, blocks


def test_cross_machine_blocks(spark, sf001, model):
    _, blocks = _replay_with_history(sf001, model)
    want = {}
    for kind, blocker, k in blocks:
        w = want.setdefault((kind, blocker), [0, set()])
        w[0] += 1
        w[1].add(k)
    want = {g: (n, len(keys)) for g, (n, keys) in want.items()}
    got = {(r.kind, r.blocker): (r.rejected, r.entities) for r in state.cross_machine_blocks(spark, sf001).collect()}
    assert got == want


def test_transition_matrix_and_reopened_cases(spark, sf001, model):
    versions, _ = _replay_with_history(sf001, model)
    trans = {}
    reopen = {}
    for i, (k, kind, before, after) in enumerate(versions):
        if kind == "fraud":
            g = trans.setdefault((None if before is None else before["alert_fraud_state"], after["alert_fraud_state"]), [0, set()])
            g[0] += 1
            g[1].add(k)
        if kind == "operational" and before is not None and before["alert_operational_state"] == "closed":
            if after["alert_operational_state"] != "closed":
                reopen[k] = reopen.get(k, 0) + 1
    want_trans = {g: (n, len(keys)) for g, (n, keys) in trans.items()}
    got_trans = {
        (r.from_state, r.to_state): (r.transitions, r.entities) for r in reports.state_transition_matrix(spark, sf001).collect()
    }
    assert got_trans == want_trans
    got_reopen = {r[KEY]: (r.reopens, r.current_state) for r in reports.reopened_cases(spark, sf001).collect()}
    assert got_reopen == {k: (n, model["final"][k]["alert_operational_state"]) for k, n in reopen.items()}


def test_approximate_reports_meet_their_error_bounds(spark, sf001, model):
    import math

    # Distinct customers per (UTC day, region): within 5% of the exact count.
    exact = {}
    for m in model["muts"]:
        if m["kind"] == "arrival" and m["customer_id"] is not None and m["alert_create_timestamp"] is not None:
            day = dt.datetime.fromtimestamp(m["alert_create_timestamp"] // 1000, dt.timezone.utc).date()
            exact.setdefault((day, m["customer_portfolio_region"]), set()).add(m["customer_id"])
    got = {(r.day, r.region): r.customers for r in reports.approx_distinct_customers(spark, sf001).collect()}
    assert set(got) == set(exact)
    for k, ids in exact.items():
        assert abs(got[k] - len(ids)) <= 0.05 * len(ids)

    # Latency quantiles per channel: within 2% of the exact smallest value with cumulative share >= q.
    ttd = {(r[KEY], r.alert_id): r.latency_ms for r in reports.time_to_decision(spark, sf001).collect()}
    channel = {}
    for m in model["keyed"]:
        if m["kind"] == "arrival":
            channel.setdefault((m[KEY], m["alert_id"]), m["alert_type"])
    per = {}
    for k, lat in ttd.items():
        if lat is not None:
            per.setdefault(channel[k], []).append(lat)
    rows = {r.alert_type: r for r in reports.approx_latency_quantiles(spark, sf001).collect()}
    assert set(rows) == set(per)
    for ch, lats in per.items():
        lats.sort()
        assert rows[ch].n == len(lats)
        for q, col in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            want = lats[max(0, math.ceil(q * len(lats)) - 1)]
            assert abs(rows[ch][col] - want) <= 0.02 * abs(want)

    # Heavy hitters: every key with >= 1% of status traffic, none below 0.5%.
    counts = {}
    for m in model["keyed"]:
        if m["kind"] != "arrival":
            counts[m[KEY]] = counts.get(m[KEY], 0) + 1
    total = sum(counts.values())
    hh = {r[KEY]: r.estimate for r in reports.heavy_hitter_entities(spark, sf001).collect()}
    assert {k for k, n in counts.items() if n >= 0.01 * total} <= set(hh)
    assert not {k for k in hh if counts[k] < 0.005 * total}
    for k, est in hh.items():
        assert abs(est - counts[k]) <= 0.05 * counts[k]


def _valid_docs(model):
    feed_of = {o["object_uri"]: bf.route(o["name"]) for o in model["objects"]}
    for ln in model["lines"]:
        feed = feed_of[ln["object_uri"]]
        text = bf.strip_cr(ln["line"])
        if feed != "unmatched" and bf.valid(feed, text):
            yield feed, ln, bf.parse(text)


def test_document_reports(spark, sf001, model):
    unknown, workload = {}, {}
    for feed, ln, d in _valid_docs(model):
        if feed != "status":
            continue
        sm = d.get("stateMachineId", bf.MISSING)
        if sm not in ("status", "operational_status"):
            key = (None if sm is bf.MISSING else sm, sm is not bf.MISSING)
            unknown[key] = unknown.get(key, 0) + 1
            continue
        clock = bf.as_int(d["updatedAt"])
        if clock is None:
            continue
        day = dt.datetime.fromtimestamp(clock // 1000, dt.timezone.utc).date()
        w = workload.setdefault((d.get("username"), day), [0, 0, 0])
        w[0 if sm == "status" else 1] += 1
        w[2] += sum(not bf.blank(e["payload"]["schema"]["alert_id"]) for e in d["ids"])
    got_unknown = {(r.state_machine_id, r.present): r.lines for r in reports.unknown_machine_report(spark, sf001).collect()}
    assert got_unknown == unknown
    got_work = {
        (r.username, r.day): [r.fraud_lines, r.operational_lines, r.entities]
        for r in reports.analyst_workload(spark, sf001).collect()
    }
    assert got_work == workload


def test_weekly_fraud_rate_and_file_summary(spark, sf001, model):
    weeks = {}
    for m in model["muts"]:
        if m["kind"] == "fraud" and m["alert_update_timestamp"] is not None:
            day = dt.datetime.fromtimestamp(m["alert_update_timestamp"] // 1000, dt.timezone.utc).date()
            monday = day - dt.timedelta(days=day.weekday())
            w = weeks.setdefault((m["alert_type"], monday), [0, 0])
            w[0] += 1
            w[1] += m["alert_fraud_state"] == "fraud"
    got = {
        (r.channel, r.week): [r.decisions, r.fraud_decisions] for r in reports.fraud_rate_by_channel_week(spark, sf001).collect()
    }
    assert got == weeks

    feed_of = {o["object_uri"]: bf.route(o["name"]) for o in model["objects"]}
    summary = {u: [f, 0, 0, 0, 0, 0] for u, f in feed_of.items() if f != "unmatched"}
    for ln in model["lines"]:
        u = ln["object_uri"]
        if u in summary:
            summary[u][1] += 1
            summary[u][2] += not bf.valid(summary[u][0], bf.strip_cr(ln["line"]))
    for m in model["muts"]:
        summary[m["object_uri"]][{"arrival": 3, "fraud": 4, "operational": 5}[m["kind"]]] += 1
    got_files = {
        r.object_uri: [r.feed, r.lines, r.invalid_lines, r.arrival_mutations, r.fraud_mutations, r.operational_mutations]
        for r in reports.file_ingest_summary(spark, sf001).collect()
    }
    assert got_files == summary


def test_quarantine_undecided_and_sliding_rate(spark, sf001, model):
    from alertflow.plans import ingest

    feed_of = {o["object_uri"]: bf.route(o["name"]) for o in model["objects"]}
    invalid = sorted(
        (ln["object_uri"], bf.strip_cr(ln["line"]), feed_of[ln["object_uri"]])
        for ln in model["lines"]
        if feed_of[ln["object_uri"]] != "unmatched" and not bf.valid(feed_of[ln["object_uri"]], bf.strip_cr(ln["line"]))
    )
    got = sorted((r.input_file_name, r.event_data, r.contract) for r in ingest.quarantine_records(spark, sf001).collect())
    assert got == invalid
    assert ingest.quarantine_null_keys(spark, sf001).count() == sum(m[KEY] is None for m in model["muts"])

    as_of = 1_775_000_000_000
    want = {
        k: (r["alert_id"], r["customer_id"], r["alert_create_timestamp"], (as_of - r["alert_create_timestamp"]) // 86_400_000)
        for k, r in model["final"].items()
        if r["alert_create_timestamp"] is not None and r["alert_fraud_state"] is None
    }
    got_u = {
        r[KEY]: (r.alert_id, r.customer_id, r.alert_create_timestamp, r.age_days)
        for r in reports.undecided_alerts(spark, sf001, as_of_ms=as_of).collect()
    }
    assert got_u == want

    windows = {}
    for m in model["muts"]:
        if m["kind"] == "arrival" and m["customer_id"] is not None and m["alert_create_timestamp"] is not None:
            t = m["alert_create_timestamp"]
            last_start = t - t % 900_000
            for start in range(last_start - 2_700_000, last_start + 1, 900_000):
                w = windows.setdefault((m["customer_id"], start), [0, set()])
                w[0] += 1
                if m[KEY] is not None:
                    w[1].add(m[KEY])
    want_w = {k: (n, len(keys)) for k, (n, keys) in windows.items()}
    got_w = {
        (r.customer_id, int(r.window_start.replace(tzinfo=dt.timezone.utc).timestamp() * 1000)): (r.arrivals, r.entities)
        for r in reports.sliding_alert_rate_per_customer(spark, sf001).collect()
    }
    assert got_w == want_w


def _undeclared(value, declared, prefix=""):
    """Dotted paths of the keys in ``value`` that ``declared`` lacks; a list in ``declared`` stands for an array."""
    if isinstance(declared, list):
        return {p for x in value or [] for p in _undeclared(x, declared[0], prefix[:-1] + "[].")}
    if not isinstance(value, dict) or declared is None:
        return set()
    extra = {prefix + k for k in value if k not in declared}
    return extra.union(*(_undeclared(value[k], d, f"{prefix}{k}.") for k, d in declared.items() if k in value))


def test_contract_drift(spark, sf001, model):
    schema = dict.fromkeys(["alert_id", "event_type", "customer_id", *bf.PORTFOLIO])
    entity = {"channelId": None, "identifier": None, "timestamp": None, "payload": {"schema": schema}}
    plain = ["userId", "stateMachineId", "@version", "@timestamp", "updatedAt", "username", "notificationVersion", "note"]
    reasons = [dict.fromkeys(["id", "statusid", "name"])]
    declared = {
        "arrival": {"alert": None, "versionTimestamp": None, "id": entity},
        "status": dict.fromkeys(plain) | {"state": {"id": None}, "reasons": reasons, "ids": [entity]},
    }
    feed_of = {o["object_uri"]: bf.route(o["name"]) for o in model["objects"]}
    want = Counter()
    for ln in model["lines"]:
        feed, text = feed_of[ln["object_uri"]], bf.strip_cr(ln["line"])
        if feed in declared and bf.valid(feed, text):
            want.update((feed, path) for path in _undeclared(bf.parse(text), declared[feed]))
    assert want
    assert {(r.feed, r.path): r.lines for r in reports.contract_drift_report(spark, sf001).collect()} == want
