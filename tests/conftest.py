"""Shared fixtures: one local Spark session, the sample tables and a DuckDB connection over them."""

from __future__ import annotations

import math
import os
from collections import Counter

import duckdb
import pytest
from pyspark.sql import SparkSession

from stratus.session import shared_dir

TABLES = ["movie_catalog", "text_lines", "cpu_samples", "mem_samples", "request_log", "digit_images"]


def data_root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.skip("TEST_DATA_DIR is not set")
    return root


@pytest.fixture(scope="session")
def spark():
    session = (
        SparkSession.builder.master("local[4]")
        .appName("stratus-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.memory", "4g")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    # The configured shared folder is used as is; only when none is set does the library make its own.
    shared_dir(session)
    yield session
    session.stop()


@pytest.fixture(scope="session")
def root() -> str:
    return data_root()


@pytest.fixture(scope="session", params=["sf0.01", "odd"])
def source_dir(request, root) -> str:
    path = os.path.join(root, request.param)
    if not os.path.isdir(path):
        path = os.path.join(os.path.dirname(root.rstrip("/")), request.param)
    if not os.path.isdir(path):
        pytest.skip(f"{request.param} not found")
    return path


def duck(source_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        path = os.path.join(source_dir, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(value, digits):
    if isinstance(value, float):
        if math.isnan(value):
            return "nan"
        return round(value, digits)
    if hasattr(value, "tzinfo") and value is not None and getattr(value, "tzinfo", None) is not None:
        return value.replace(tzinfo=None)
    if isinstance(value, list):
        return tuple(_norm(v, digits) for v in value)
    return value


def rows_of(df) -> list[tuple]:
    return [tuple(r) for r in df.collect()]


def assert_same_rows(actual: list[tuple], expected: list[tuple], digits: int = 6, loose: dict | None = None):
    """Multiset equality after rounding floats; ``loose`` maps a column index to an absolute tolerance."""
    assert len(actual) == len(expected), f"{len(actual)} rows, expected {len(expected)}"
    loose = loose or {}

    def key(row):
        return tuple(
            None if (i in loose and v is not None) else _norm(v, digits) for i, v in enumerate(row)
        )

    a = sorted(actual, key=lambda r: repr(key(r)))
    e = sorted(expected, key=lambda r: repr(key(r)))
    assert Counter(key(r) for r in a) == Counter(key(r) for r in e), _diff(a, e, key)
    for ra, re_ in zip(a, e):
        for i, tol in loose.items():
            if ra[i] is None or re_[i] is None:
                assert ra[i] is None and re_[i] is None, (ra, re_)
            else:
                assert abs(ra[i] - re_[i]) <= tol, (ra, re_)


def _diff(a, e, key):
    ca, ce = Counter(key(r) for r in a), Counter(key(r) for r in e)
    extra = list((ca - ce).items())[:5]
    missing = list((ce - ca).items())[:5]
    return f"unexpected {extra}; missing {missing}"
