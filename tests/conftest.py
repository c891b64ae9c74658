"""Shared fixtures: one local Spark session and the test-data folders.

``TEST_DATA_DIR`` names the folder that holds ``sf0.001``, ``sf0.01`` and
``sf0.1``; it must be set.
"""

from __future__ import annotations

import math
import os
import tempfile

import duckdb
import pandas as pd
import pytest

from teuflow.session import build_session, ensure_checkpoint_dir

TABLES = ("shipment_records", "hs_codes", "member_predictions", "fit_history")


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[4]", app_name="teuflow-tests", shuffle_partitions=8)
    session.sparkContext.setLogLevel("ERROR")
    ensure_checkpoint_dir(session, tempfile.mkdtemp(prefix="teuflow-ckpt-"))
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sf001(data_root) -> str:
    return os.path.join(data_root, "sf0.01")


@pytest.fixture(scope="session")
def sf0001(data_root) -> str:
    return os.path.join(data_root, "sf0.001")


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None or v is pd.NaT:
        return None
    if hasattr(v, "item") and not isinstance(v, (str, bytes)) and not hasattr(v, "isoformat"):
        try:
            v = v.item()
        except (ValueError, AttributeError):
            pass
    if isinstance(v, bool):
        return v
    if isinstance(v, (int, float)):
        v = float(v)
        if math.isnan(v):
            return None
        if math.isinf(v):
            return v
        return 0.0 if v == 0 else v
    if isinstance(v, (list, tuple)) or (hasattr(v, "tolist") and not hasattr(v, "isoformat")):
        return tuple(_norm(x) for x in list(v))
    if hasattr(v, "isoformat"):
        text = str(v)
        return text[:10] if text.endswith("00:00:00") else text[:26]
    try:
        if pd.isna(v):
            return None
    except (TypeError, ValueError):
        pass
    return v


def rows_of(pdf: pd.DataFrame, cols) -> list[tuple]:
    out = []
    for rec in pdf[list(cols)].itertuples(index=False, name=None):
        out.append(tuple(_norm(x) for x in rec))
    return out


def assert_same_rows(spark_df, expected: pd.DataFrame, key=None, rel: float = 1e-6):
    """Compare a Spark result with expected rows, ignoring order."""
    got = spark_df.toPandas()
    cols = list(expected.columns)
    assert list(got.columns) == cols, (list(got.columns), cols)
    assert len(got) == len(expected), (len(got), len(expected))
    g = rows_of(got, cols)
    e = rows_of(expected, cols)
    skey = (lambda r: tuple((x is None, str(round(x, 4)) if isinstance(x, float) else str(x)) for x in r))
    g.sort(key=skey)
    e.sort(key=skey)
    for a, b in zip(g, e):
        for x, y, c in zip(a, b, cols):
            if isinstance(x, float) and isinstance(y, float):
                if math.isinf(x) or math.isinf(y):
                    assert x == y, (c, a, b)
                else:
                    assert math.isclose(x, float(y), rel_tol=rel, abs_tol=1e-6), (c, a, b)
            else:
                assert x == y, (c, a, b)


def assert_matches_sql(spark_df, data_dir: str, sql: str, rel: float = 1e-6):
    expected = duck(data_dir).execute(sql).df()
    assert_same_rows(spark_df, expected, rel=rel)
