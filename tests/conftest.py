"""Shared fixtures: one local Spark session and DuckDB views over the same tables."""

from __future__ import annotations

import datetime
import math
import os
import tempfile

import duckdb
import pandas as pd
import pytest
from pyspark.sql import SparkSession

from comarca.session import RECOMMENDED_CONF

TABLE_NAMES = ("territories", "centres", "workbook_files", "brief_templates",
               "episodes", "contacts", "brief_requests")


def data_root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.skip("TEST_DATA_DIR is not set")
    return root


@pytest.fixture(scope="session")
def spark():
    builder = (SparkSession.builder.master("local[8]").appName("comarca-tests")
               .config("spark.sql.shuffle.partitions", "8")
               .config("spark.ui.enabled", "false")
               .config("spark.driver.memory", "8g")
               .config("spark.ui.showConsoleProgress", "false"))
    for key, value in RECOMMENDED_CONF.items():
        builder = builder.config(key, value)
    session = builder.getOrCreate()
    if not session.conf.get("spark.checkpoint.dir", None) and session.sparkContext.getCheckpointDir() is None:
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="comarca-ckpt-"))
    session.sparkContext.setLogLevel("ERROR")
    yield session


@pytest.fixture(scope="session")
def sf_dir():
    return os.path.join(data_root(), "sf0.01")


@pytest.fixture(scope="session")
def odd_dir():
    path = os.path.join(data_root(), "odd")
    if not os.path.isdir(path):
        pytest.skip("no odd tables")
    return path


def duck_views(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLE_NAMES:
        path = os.path.join(folder, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _scalar(v):
    if v is None or v is pd.NaT or v is pd.NA or (isinstance(v, float) and math.isnan(v)):
        return None
    if isinstance(v, (pd.Timestamp, datetime.datetime)):
        ts = pd.Timestamp(v)
        if ts.tzinfo is not None:
            ts = ts.tz_convert("UTC").tz_localize(None)
        return ts.date().isoformat() if ts == ts.normalize() else ts.isoformat()
    if isinstance(v, datetime.date):
        return v.isoformat()
    if hasattr(v, "tolist") and not isinstance(v, (str, bytes)):
        return str(v.tolist())
    return v.item() if hasattr(v, "item") else v


def _rows(df: pd.DataFrame) -> list[tuple]:
    rows = [tuple(_scalar(v) for v in r) for r in df.astype(object).itertuples(index=False, name=None)]
    return sorted(rows, key=lambda r: tuple(_sort_key(v) for v in r))


def _sort_key(v):
    if v is None:
        return (1, 0, 0.0, "")
    if isinstance(v, (bool, int, float)):
        return (0, 0, float(v), "")
    return (0, 1, 0.0, str(v))


def _same(a, b, float_tol: float) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        try:
            return abs(float(a) - float(b)) <= float_tol * max(1.0, abs(float(b)))
        except (TypeError, ValueError):
            return False
    return a == b


def assert_same_rows(spark_df, expected: pd.DataFrame, float_tol: float = 1e-9):
    """Compare a Spark result with an oracle result as multisets of rows."""
    got = spark_df.toPandas()
    assert list(got.columns) == list(expected.columns), (list(got.columns), list(expected.columns))
    assert len(got) == len(expected), f"{len(got)} rows, expected {len(expected)}"
    g, e = _rows(got), _rows(expected)
    for i, (a, b) in enumerate(zip(g, e)):
        assert all(_same(x, y, float_tol) for x, y in zip(a, b)), (i, dict(zip(got.columns, a)),
                                                                   dict(zip(got.columns, b)))
