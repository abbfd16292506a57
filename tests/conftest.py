"""Shared fixtures: one local Spark session, the landed test folders, and a
comparison of Spark results with DuckDB reference SQL."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os
import tempfile

import pytest
from pyspark.sql import SparkSession

from incidentgrid.session import SESSION_SETTINGS

LANDED_TABLES = ["offenses", "zcta_features", "zcta_gazetteer", "zcta_county", "acs_rows",
                 "weather_payloads"]


def data_root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.skip("TEST_DATA_DIR is not set")
    return root


@pytest.fixture(scope="session")
def landed_small() -> str:
    return os.path.join(data_root(), "sf0.001")


@pytest.fixture(scope="session")
def landed_medium() -> str:
    return os.path.join(data_root(), "sf0.01")


@pytest.fixture(scope="session")
def spark():
    builder = (SparkSession.builder.master("local[*]").appName("incidentgrid-tests")
               .config("spark.sql.shuffle.partitions", "8")
               .config("spark.ui.enabled", "false"))
    for key, value in SESSION_SETTINGS.items():
        builder = builder.config(key, value)
    session = builder.getOrCreate()
    session.sparkContext.setLogLevel("ERROR")
    if not session.conf.get("spark.checkpoint.dir", None):
        folder = tempfile.mkdtemp(prefix="incidentgrid-checkpoints-")
        session.conf.set("spark.checkpoint.dir", folder)
    yield session


@pytest.fixture()
def scratch(tmp_path) -> str:
    return str(tmp_path)


# ---- result comparison -------------------------------------------------------------

def normalise(value):
    if isinstance(value, decimal.Decimal):
        return float(value)
    if isinstance(value, dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return value
    if isinstance(value, (list, tuple)):
        return tuple(normalise(v) for v in value)
    if isinstance(value, float) and math.isnan(value):
        return "NaN"
    return value


def _key(row):
    return tuple((0, "") if v is None else (1, repr(v) if isinstance(v, float) else str(v))
                 for v in row)


def _close(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, (float, int)) or isinstance(b, float) and isinstance(a, int):
        return math.isclose(float(a), float(b), rel_tol=1e-9, abs_tol=1e-9)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y) for x, y in zip(a, b))
    return a == b


def _round_floats(row):
    return tuple(round(v, 6) if isinstance(v, float) else v for v in row)


def assert_same_rows(actual, expected, ordered: bool = False):
    """Multiset equality with a tolerance on floats."""
    a = [tuple(normalise(v) for v in r) for r in actual]
    e = [tuple(normalise(v) for v in r) for r in expected]
    assert len(a) == len(e), f"row count {len(a)} != {len(e)}"
    if not ordered:
        a = sorted(a, key=lambda r: _key(_round_floats(r)))
        e = sorted(e, key=lambda r: _key(_round_floats(r)))
    bad = [(x, y) for x, y in zip(a, e) if not _close(x, y)]
    assert not bad, f"{len(bad)} rows differ, first: {bad[0]}"


def duckdb_rows(folder: str, sql: str):
    import duckdb

    con = duckdb.connect()
    con.sql("set TimeZone='UTC'")
    for t in LANDED_TABLES:
        con.sql(f"create view {t} as select * from read_parquet('{folder}/{t}.parquet')")
    return con.sql(sql).fetchall()
