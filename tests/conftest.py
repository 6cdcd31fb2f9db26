"""Shared fixtures: a local Spark session and the test table folders.

The folder holding sf0.001, sf0.01 and sf0.1 comes from TEST_DATA_DIR.
"""

from __future__ import annotations

import datetime as dt
import decimal
import os
import tempfile
import time
from collections import Counter
from pathlib import Path

import pytest

from regrank.session import build_session

os.environ["TZ"] = "UTC"
time.tzset()

RAW_TABLES = ("bank_complaint_extracts", "ombudsman_records", "consortium_complaint_extracts",
              "bank_irregularity_rows", "consortium_irregularity_rows", "conglomerate_complaint_rows",
              "irregularity_catalog_rows", "landed_files", "api_responses", "methodology_documents")


def data_dir() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def spark():
    s = build_session("local[4]", app_name="regrank-tests", shuffle_partitions=8,
                      extra={"spark.sql.warehouse.dir": tempfile.mkdtemp(prefix="regrank-test-warehouse-")})
    s.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="regrank-test-ckpt-"))
    yield s
    s.stop()


@pytest.fixture(scope="session")
def sf001() -> str:
    return str(data_dir() / "sf0.01")


@pytest.fixture(scope="session")
def sf0001() -> str:
    return str(data_dir() / "sf0.001")


@pytest.fixture(scope="session")
def odd() -> str:
    return str(data_dir() / "odd")


def duck(root: str):
    """A DuckDB connection with the raw tables of ``root`` as views."""
    import duckdb
    con = duckdb.connect()
    for t in RAW_TABLES:
        p = Path(root) / f"{t}.parquet"
        if p.exists():
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{p}')")
    return con


def norm_value(v):
    if isinstance(v, bool) or v is None:
        return v
    if isinstance(v, (int, float, decimal.Decimal)):
        return round(float(v), 6)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None).isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(norm_value(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, norm_value(x)) for k, x in v.items()))
    if hasattr(v, "asDict"):
        return norm_value(v.asDict())
    return v


def rows_of_spark(df) -> Counter:
    return Counter(tuple(norm_value(x) for x in r) for r in df.collect())


def rows_of_duck(con, sql: str, columns: list[str]) -> Counter:
    cols = ", ".join(f'"{c}"' for c in columns)
    res = con.execute(f"SELECT {cols} FROM ({sql}) q").fetchall()
    return Counter(tuple(norm_value(x) for x in r) for r in res)


def assert_same_rows(actual: Counter, expected: Counter):
    missing = expected - actual
    extra = actual - expected
    assert not missing and not extra, (
        f"{sum(missing.values())} missing, {sum(extra.values())} unexpected; "
        f"missing e.g. {list(missing)[:3]}; unexpected e.g. {list(extra)[:3]}")
