"""Shared fixtures: a local Spark session, the test data folders and result comparison."""

from __future__ import annotations

import datetime as dt
import math
import os
import tempfile

import duckdb
import pytest
from pyspark.sql import SparkSession

TABLES = ("price_lines", "report_files", "site_listing", "fetch_ledger", "fetch_requests", "landed_files", "favourites")


@pytest.fixture(scope="session")
def spark():
    os.environ.setdefault("TZ", "UTC")
    session = (
        SparkSession.builder.master("local[*]")
        .appName("paddock-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.adaptive.enabled", "true")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="paddock-test-ck-"))
    yield session


@pytest.fixture(scope="session")
def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.sql("SET TimeZone='UTC'")
    for t in TABLES:
        con.sql(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    return con


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return float(f"{v:.9g}") if v != 0 else 0.0
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    return v


def _key(row):
    return tuple((x is None, str(type(x)), repr(x)) for x in row)


def normalize_rows(rows) -> list[tuple]:
    return sorted((tuple(_norm(v) for v in r) for r in rows), key=_key)


def _close(a, b) -> bool:
    """Equal, floats to a relative 1e-9 (sums added in another order differ in the last bits)."""
    if isinstance(a, float) and isinstance(b, float):
        return (math.isnan(a) and math.isnan(b)) or math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-12)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y) for x, y in zip(a, b))
    return a == b


def _exact(v):
    if isinstance(v, (list, tuple)):
        return tuple(_exact(x) for x in v)
    return v if isinstance(v, float) else _norm(v)


def sorted_rows(rows) -> list[tuple]:
    """Rows ordered by their rounded values, keeping exact floats for comparison."""
    keyed = [(tuple(_norm(v) for v in r), tuple(_exact(v) for v in r)) for r in rows]
    return [exact for _, exact in sorted(keyed, key=lambda kv: _key(kv[0]))]


def assert_same_rows(spark_df, sql: str, data_dir: str) -> None:
    """The Spark result equals the SQL result as a multiset of rows, with the same columns."""
    rel = duck(data_dir).sql(sql)
    expected = sorted_rows(rel.fetchall())
    assert list(spark_df.columns) == list(rel.columns)
    actual = sorted_rows(spark_df.collect())
    assert len(actual) == len(expected)
    mismatches = [(a, e) for a, e in zip(actual, expected) if not _close(a, e)]
    assert not mismatches, mismatches[:3]
