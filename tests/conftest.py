"""Shared fixtures: one local Spark session, the test tables and a DuckDB oracle.

The tables live under the folder named by the ``TEST_DATA_DIR`` environment
variable (it holds ``sf0.001``, ``sf0.01``, ``sf0.1`` and ``odd``). Tests that
need them are skipped when the variable is missing.
"""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os
import tempfile
import time
from collections import Counter

import pytest
from pyspark.sql import SparkSession

# Collected timestamps become naive datetimes in the process time zone.
os.environ["TZ"] = "UTC"
time.tzset()

TABLES = ("sensors", "sensor_readings", "frames", "topic_records", "events")


@pytest.fixture(scope="session")
def spark():
    ckpt = tempfile.mkdtemp(prefix="heatwatch-tests-")
    session = (
        SparkSession.builder.master("local[8]")
        .appName("heatwatch-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.ui.enabled", "false")
        .config("spark.checkpoint.dir", ckpt)
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


def data_root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.skip("TEST_DATA_DIR is not set")
    return root


@pytest.fixture(params=["sf0.001", "odd"])
def data_dir(request):
    """The smallest scale and the copy with nulls, repeated rows and repeated keys."""
    return os.path.join(data_root(), request.param)


def duckdb_rows(data_dir: str, sql: str) -> list[tuple]:
    import duckdb

    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return [tuple(r) for r in con.execute(sql).fetchall()]


def _norm(v):
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    if isinstance(v, decimal.Decimal):
        return int(v) if v == v.to_integral_value() else float(v)
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(_norm(x) for x in v.values())
    return v


def normalized(rows) -> Counter:
    return Counter(tuple(_norm(x) for x in r) for r in rows)


def assert_same_rows(spark_df, expected_rows, columns: list[str] | None = None):
    """Compare a DataFrame with expected rows as multisets (order ignored)."""
    if columns is not None:
        assert spark_df.columns == columns, spark_df.columns
    got = normalized(spark_df.collect())
    want = normalized(expected_rows)
    missing = want - got
    extra = got - want
    assert not missing and not extra, (
        f"{sum(missing.values())} missing, e.g. {list(missing)[:3]}; "
        f"{sum(extra.values())} extra, e.g. {list(extra)[:3]}"
    )
