"""Notice-level plans agree with their DuckDB statements over the same tables."""

from __future__ import annotations

import datetime as dt

import duckdb
import pytest

from alertflow.plans import ingest, jobs, reports

CASES = [
    (ingest.notification_paths, ingest.NOTIFICATION_PATHS_SQL),
    (ingest.route_files, ingest.ROUTE_FILES_SQL),
    (ingest.quarantine_files, ingest.UNMATCHED_FILE_ERRORS_SQL),
    (ingest.scan_notified_files, ingest.NOTIFIED_LINES_SQL),
    (reports.notice_latency, reports.NOTICE_LATENCY_SQL),
    (reports.repeated_file_notices, reports.REPEATED_FILE_NOTICES_SQL),
    (jobs.notification_stream, jobs.DELIVERED_NOTICES_SQL),
    (ingest.quarantine_missing_files, ingest.MISSING_FILE_ERRORS_SQL),
    (ingest.quarantine_notices, ingest.NOTICE_ERRORS_SQL),
    (jobs.feed_volume_windows, jobs.HOURLY_FEED_VOLUME_SQL),
    (reports.duplicate_lines, reports.REPEATED_FEED_LINES_SQL),
]


def _norm(v):
    if hasattr(v, "to_pydatetime"):
        v = v.to_pydatetime()
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, list):
        return tuple(v)
    return v


@pytest.mark.parametrize("plan,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_plan_matches_sql(spark, data_root, plan, sql, folder):
    base = str(data_root / folder)
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in ("landing_notices", "landed_objects", "landed_lines", "alert_state"):
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{base}/{t}.parquet'")
    want_df = con.execute(sql).fetchdf()
    cols = list(want_df.columns)
    want = sorted(
        (tuple(_norm(None if (not isinstance(x, list) and x != x) else x) for x in r) for r in want_df.itertuples(index=False)),
        key=repr,
    )
    got_rows = plan(spark, base).select(*cols).collect()
    got = sorted((tuple(_norm(x) for x in r) for r in got_rows), key=repr)
    assert got == want
