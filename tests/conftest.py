"""Shared fixtures: one local Spark session and the test table folders."""

from __future__ import annotations

import os
import tempfile

import duckdb
import pytest
from pyspark.sql import SparkSession

from lendlake.session import ensure_checkpoint_dir

TABLES = ["loan_records", "loan_csv_files", "loan_scores", "funding_scenarios"]


def data_dir(name: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="lendlake-test-")
    session = (
        SparkSession.builder.master("local[*]")
        .appName("lendlake-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.driver.memory", "8g")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.warehouse.dir", os.path.join(scratch, "warehouse"))
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    ensure_checkpoint_dir(session, os.path.join(scratch, "checkpoints"))
    yield session
    session.stop()


@pytest.fixture(scope="session")
def small_dir():
    return data_dir("sf0.001")


@pytest.fixture(scope="session")
def odd_dir():
    path = data_dir("odd")
    if not os.path.isdir(path):
        pytest.skip("no odd-rows tables")
    return path


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v, digits: int):
    if isinstance(v, bool) or v is None:
        return v
    if isinstance(v, float):
        if v != v:
            return "nan"
        return float(f"{v:.{digits}g}")
    if hasattr(v, "as_tuple"):  # Decimal
        return float(f"{float(v):.{digits}g}")
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x, digits)) for k, x in v.items()))
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    return v


def rows_of(df, digits: int = 10):
    return [tuple(_norm(v, digits) for v in r) for r in df.collect()]


def assert_matches_sql(df, con, sql: str, ordered: bool = False, digits: int = 10):
    """The Spark result equals the DuckDB reference result, column names included."""
    res = con.execute(sql)
    names = [d[0] for d in res.description]
    expected = [tuple(_norm(v, digits) for v in r) for r in res.fetchall()]
    assert df.columns == names
    got = rows_of(df, digits)
    if not ordered:
        got = sorted(got, key=repr)
        expected = sorted(expected, key=repr)
    assert len(got) == len(expected)
    for g, e in zip(got, expected):
        assert g == e, (g, e)
