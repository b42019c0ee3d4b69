"""Shared fixtures: one local Spark session and the test-data folder."""

from __future__ import annotations

import os
import sys
import tempfile
from pathlib import Path

import pytest

sys.path.insert(0, str(Path(__file__).resolve().parents[1]))


@pytest.fixture(scope="session")
def spark():
    from pyspark.sql import SparkSession

    session = (
        SparkSession.builder.master("local[4]")
        .appName("alertflow-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.adaptive.enabled", "true")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    from alertflow.session import default_checkpoint_dir

    default_checkpoint_dir(session, tempfile.mkdtemp(prefix="alertflow-tests-"))
    yield session


@pytest.fixture(scope="session")
def data_root() -> Path:
    root = os.environ["TEST_DATA_DIR"]
    return Path(root)


@pytest.fixture(scope="session")
def sf001(data_root) -> str:
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def sf0001(data_root) -> str:
    return str(data_root / "sf0.001")


def _records(path: str, name: str) -> list[dict]:
    import math

    import pandas as pd

    df = pd.read_parquet(f"{path}/{name}.parquet")
    return [
        {k: (None if (isinstance(v, float) and math.isnan(v)) or v is pd.NaT else v) for k, v in r.items()}
        for r in df.to_dict("records")
    ]


@pytest.fixture(scope="session")
def model(sf001):
    """The feed at sf0.01 folded one mutation at a time by the Python model."""
    import pandas as pd

    from tests import brute_force as bf

    objects = _records(sf001, "landed_objects")
    lines = _records(sf001, "landed_lines")
    initial = {}
    for r in _records(sf001, "alert_state"):
        initial[r[bf.KEY]] = {c: r[c] for c in bf.STATE_VALUES}
        for c in ("alert_create_timestamp", "alert_update_timestamp"):
            v = initial[r[bf.KEY]][c]
            initial[r[bf.KEY]][c] = None if v is None or pd.isna(v) else int(v)
    muts = bf.batch_mutations(objects, lines)
    keyed = [m for m in muts if m[bf.KEY] is not None]
    final, verdicts = bf.fold(initial, keyed)
    return {"objects": objects, "lines": lines, "muts": muts, "keyed": keyed, "final": final, "verdicts": verdicts}
