"""Shared fixtures: one local Spark session and the test-data folders.

TEST_DATA_DIR names the folder that holds sf0.001, sf0.01 and sf0.1.
"""

from __future__ import annotations

import datetime as dt
import glob
import math
import os
import tempfile

import duckdb
import pandas as pd
import pytest

from monthwise.session import build_session, ensure_checkpoint_dir


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[8]", "monthwise-tests", {"spark.sql.shuffle.partitions": "8"})
    session.sparkContext.setLogLevel("ERROR")
    ensure_checkpoint_dir(session, tempfile.mkdtemp(prefix="monthwise-ckpt-"))
    yield session


@pytest.fixture(scope="session")
def sf_small() -> str:
    return os.path.join(data_root(), "sf0.01")


@pytest.fixture(scope="session")
def sf_tiny() -> str:
    return os.path.join(data_root(), "sf0.001")


@pytest.fixture(scope="session")
def odd_dir() -> str:
    return os.path.join(os.path.dirname(data_root().rstrip("/")), "odd") if not os.path.isdir(
        os.path.join(data_root(), "odd")) else os.path.join(data_root(), "odd")


def run_duckdb(sql: str, base_dir: str):
    con = duckdb.connect()
    for path in glob.glob(os.path.join(base_dir, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).df()


def _cell(x):
    if x is None or x is pd.NA or x is pd.NaT:
        return None
    if isinstance(x, dt.date) and not isinstance(x, dt.datetime):
        return pd.Timestamp(x)
    if isinstance(x, (int, float)) and not isinstance(x, bool) and float(x).is_integer() and abs(x) < 2**53:
        return float(x)
    if isinstance(x, float):
        return None if math.isnan(x) else x
    if hasattr(x, "tolist") and not hasattr(x, "year"):
        x = x.tolist()
        if not isinstance(x, list):
            return _cell(x)
        return tuple(x)
    if isinstance(x, list):
        return tuple(x)
    return x


def rows_of(pdf):
    return [tuple(_cell(v) for v in row) for row in pdf.astype(object).itertuples(index=False)]


def _key(row):
    return tuple((v is None, str(v) if not isinstance(v, float) else f"{v:.4f}") for v in row)


def assert_same_rows(actual, expected, rel=1e-9, abs_tol=1e-9):
    """Multiset equality of rows; floats compared with a tolerance."""
    a, e = sorted(actual, key=_key), sorted(expected, key=_key)
    assert len(a) == len(e), f"{len(a)} rows vs {len(e)} expected"
    for ra, re_ in zip(a, e):
        assert len(ra) == len(re_)
        for x, y in zip(ra, re_):
            if isinstance(x, float) or isinstance(y, float):
                assert x is not None and y is not None, (ra, re_)
                assert math.isclose(float(x), float(y), rel_tol=rel, abs_tol=abs_tol), (ra, re_)
            else:
                assert x == y, (ra, re_)
