"""Notices pulled from a log that grows between two runs; the log and its notices are made up for the test."""

from __future__ import annotations

import datetime as dt
import json
from pathlib import Path

from alertflow.sources.pulled import pulled_notices


def folder_log(folder: str):
    """A log with one file of JSON bodies for each partition; its class is local, so that it travels to the workers whole."""

    def bodies(partition: str) -> list:
        return json.loads(Path(folder, partition).read_text())

    class FolderLog:
        def ends(self):
            return {file.name: len(bodies(file.name)) for file in Path(folder).iterdir()}

        def read(self, partition, start, end):
            for number, body in enumerate(bodies(partition)[start:end], start):
                yield number, dt.datetime(2026, 3, 2), None, body

    return FolderLog()


def test_a_restart_goes_on_after_the_last_batch(spark, tmp_path):
    log, out = tmp_path / "log", str(tmp_path / "out")
    log.mkdir()

    def run():
        writer = pulled_notices(spark, folder_log(str(log)), slice_size=3).writeStream.format("parquet").option("path", out)
        writer.option("checkpointLocation", str(tmp_path / "checkpoint")).trigger(availableNow=True).start().awaitTermination()
        return sorted((row.data, row.notice_id) for row in spark.read.parquet(out).collect())

    first = [f"a{i}" for i in range(7)]
    (log / "a").write_text(json.dumps(first))
    (log / "empty").write_text("[]")
    assert run() == [(body, i) for i, body in enumerate(first)]
    # What was read is altered in the log: a second reading would show.
    (log / "a").write_text(json.dumps(["again"] * 7 + ["a7"]))
    (log / "b").write_text(json.dumps(["b0", "b1"]))
    assert run() == [*((body, i) for i, body in enumerate([*first, "a7"])), ("b0", 0), ("b1", 1)]
    assert len(run()) == 10
