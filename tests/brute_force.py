"""A one-row-at-a-time Python model of the job, used as an independent check.

It shares no code with the Spark implementation: lines are parsed with the
standard ``json`` module, contracts are checked with plain Python, and
mutations are folded into a dict one at a time.
"""

from __future__ import annotations

import json
import math

ARRIVAL = "CM_UPDATES_EVENTS-EVENT"
STATUS = "CM_UPDATES_EVENTS-STATUS"
PORTFOLIO = [
    "customer_portfolio_region",
    "customer_portfolio_product",
    "customer_portfolio_channel",
    "customer_portfolio_country",
    "customer_portfolio_type",
    "customer_portfolio_class",
]
KEY = "alert_entity_value"
STATE_VALUES = [
    "source",
    "alert_id",
    "alert_type",
    "customer_id",
    *PORTFOLIO,
    "alert_create_timestamp",
    "alert_fraud_state",
    "alert_operational_state",
    "alert_state_reason",
    "alert_update_timestamp",
]


def route(path: str) -> str:
    name = path.rsplit("/", 1)[-1]
    if ARRIVAL in name:
        return "arrival"
    if STATUS in name:
        return "status"
    return "unmatched"


def strip_cr(s: str) -> str:
    return s[:-1] if s.endswith("\r") else s


class _Bad(ValueError):
    pass


def _no_dups(pairs):
    out = {}
    for k, v in pairs:
        if k in out:
            raise _Bad("duplicate key")
        out[k] = v
    return out


def _no_constants(name):
    raise _Bad(name)


MISSING = object()


def parse(text: str):
    """The single JSON document in ``text``, or MISSING when there is none."""
    try:
        return json.loads(text, object_pairs_hook=_no_dups, parse_constant=_no_constants)
    except ValueError:
        return MISSING


def is_str_or_null(v) -> bool:
    return v is None or isinstance(v, str)


def as_int(v):
    if isinstance(v, bool):
        return None
    if isinstance(v, int):
        return v if -(2**63) <= v < 2**63 else None
    if isinstance(v, float) and math.isfinite(v) and v == math.floor(v) and -(2**63) <= v < 2**63:
        return int(v)
    return None


def is_int_or_null(v) -> bool:
    return v is None or as_int(v) is not None


def _schema_ok(s) -> bool:
    if not isinstance(s, dict):
        return False
    required = ["alert_id", "customer_id", *PORTFOLIO]
    if any(k not in s for k in required):
        return False
    if not is_str_or_null(s["alert_id"]) or not is_str_or_null(s["customer_portfolio_country"]):
        return False
    return "event_type" not in s or is_str_or_null(s["event_type"])


def _entity_ok(e, check_timestamp: bool) -> bool:
    if not isinstance(e, dict):
        return False
    if any(k not in e for k in ("channelId", "identifier", "payload")):
        return False
    if not is_str_or_null(e["channelId"]) or not is_str_or_null(e["identifier"]):
        return False
    if check_timestamp and "timestamp" in e and not is_int_or_null(e["timestamp"]):
        return False
    p = e["payload"]
    return isinstance(p, dict) and "schema" in p and _schema_ok(p["schema"])


def arrival_ok(d) -> bool:
    if not isinstance(d, dict) or "id" not in d:
        return False
    if "versionTimestamp" in d and not is_int_or_null(d["versionTimestamp"]):
        return False
    return _entity_ok(d["id"], check_timestamp=False)


def status_ok(d) -> bool:
    if not isinstance(d, dict):
        return False
    if any(k not in d for k in ("@version", "@timestamp", "updatedAt", "state", "ids")):
        return False
    for k in ("userId", "stateMachineId", "@version", "@timestamp", "username", "notificationVersion", "note"):
        if k in d and not is_str_or_null(d[k]):
            return False
    if not is_int_or_null(d["updatedAt"]):
        return False
    st = d["state"]
    if not isinstance(st, dict) or "id" not in st or not is_str_or_null(st["id"]):
        return False
    if "reasons" in d:
        rs = d["reasons"]
        if not isinstance(rs, list):
            return False
        for r in rs:
            if not isinstance(r, dict) or any(k in r and not is_str_or_null(r[k]) for k in ("id", "statusid", "name")):
                return False
    if not isinstance(d["ids"], list):
        return False
    return all(_entity_ok(e, check_timestamp=True) for e in d["ids"])


def valid(feed: str, text: str) -> bool:
    d = parse(text)
    if d is MISSING:
        return False
    return arrival_ok(d) if feed == "arrival" else status_ok(d)


def blank(s) -> bool:
    return s is None or s.strip() == ""


def as_text(v):
    if v is None or isinstance(v, str):
        return v
    return json.dumps(v, separators=(",", ":"), ensure_ascii=False)


def alerted(d) -> bool:
    if "alert" not in d:
        return False
    a = d["alert"]
    if a is True:
        return True
    return isinstance(a, (int, float)) and not isinstance(a, bool) and a == 1


def _entity_columns(e) -> dict:
    s = e["payload"]["schema"]
    cols = {
        "source": "alerts",
        "alert_id": s["alert_id"],
        "alert_type": e["channelId"],
        "customer_id": as_text(s["customer_id"]),
        KEY: e["identifier"],
    }
    for p in PORTFOLIO:
        cols[p] = as_text(s[p])
    return cols


def mutations_of(feed: str, text: str) -> list[dict]:
    """Mutations of one line (empty when invalid or filtered), with entity_pos and kind."""
    if not valid(feed, text):
        return []
    d = parse(text)
    out = []
    if feed == "arrival":
        if not alerted(d):
            return []
        e = d["id"]
        if blank(e["payload"]["schema"]["alert_id"]):
            return []
        m = _entity_columns(e)
        m.update(
            entity_pos=0,
            kind="arrival",
            alert_create_timestamp=as_int(d.get("versionTimestamp")),
            alert_fraud_state=None,
            alert_operational_state=None,
            alert_state_reason=None,
            alert_update_timestamp=None,
        )
        return [m]
    machine = d.get("stateMachineId")
    kind = {"status": "fraud", "operational_status": "operational"}.get(machine) if isinstance(machine, str) else None
    if kind is None:
        return []
    reasons = d.get("reasons") or []
    reason = reasons[0].get("name") if reasons else None
    for i, e in enumerate(d["ids"]):
        if blank(e["payload"]["schema"]["alert_id"]):
            continue
        m = _entity_columns(e)
        m.update(
            entity_pos=i,
            kind=kind,
            alert_create_timestamp=None,
            alert_fraud_state=d["state"]["id"] if kind == "fraud" else None,
            alert_operational_state=d["state"]["id"] if kind == "operational" else None,
            alert_state_reason=reason,
            alert_update_timestamp=as_int(d["updatedAt"]),
        )
        out.append(m)
    return out


WRITES = {
    "arrival": ["source", "alert_id", "alert_type", "customer_id", *PORTFOLIO, "alert_create_timestamp"],
    "fraud": ["source", "alert_id", "alert_type", "customer_id", "alert_fraud_state", "alert_state_reason", "alert_update_timestamp"],
    "operational": ["source", "alert_operational_state", "alert_state_reason", "alert_update_timestamp"],
}


def apply(state: dict, m: dict) -> tuple[bool, object]:
    """Apply one mutation to ``state`` (key -> row dict). Returns (accepted, prior clock)."""
    key = m[KEY]
    row = state.get(key)
    prior = None if row is None else row["alert_update_timestamp"]
    if m["kind"] != "arrival":
        clock = m["alert_update_timestamp"]
        if prior is not None and clock is not None and prior > clock:
            return False, prior
    if row is None:
        state[key] = {c: m[c] for c in STATE_VALUES}
    else:
        for c in WRITES[m["kind"]]:
            row[c] = m[c]
    return True, prior


def fold(initial: dict, ordered: list[dict]) -> tuple[dict, list]:
    state = {k: dict(v) for k, v in initial.items()}
    verdicts = []
    for m in ordered:
        verdicts.append(apply(state, m))
    return state, verdicts


def batch_mutations(objects: list[dict], lines: list[dict]) -> list[dict]:
    """All mutations of routed objects in (created_at, object_uri, line_no, entity_pos) order."""
    feed_of = {o["object_uri"]: (route(o["name"]), o["created_at"]) for o in objects}
    out = []
    for ln in lines:
        feed, created = feed_of.get(ln["object_uri"], ("unmatched", None))
        if feed == "unmatched":
            continue
        for m in mutations_of(feed, strip_cr(ln["line"])):
            m.update(object_uri=ln["object_uri"], line_no=ln["line_no"], created_at=created)
            out.append(m)
    out.sort(key=lambda m: (m["created_at"], m["object_uri"], m["line_no"], m["entity_pos"]))
    return out
