"""Shared fixtures: one Spark session, the table folders, DuckDB comparison."""

from __future__ import annotations

import math
import os
import tempfile

import duckdb
import pytest

from geoweave.session import build_session

TABLES = ["address_points", "footprint_shapes", "license_exports", "messy_records",
          "geocode_requests", "labelled_pairs"]


def data_root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        raise RuntimeError("set TEST_DATA_DIR to the folder holding sf0.001, sf0.01 and sf0.1")
    return root


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="geoweave-test-")
    session = build_session("local[*]", shuffle_partitions=8,
                            extra={"spark.checkpoint.dir": f"{scratch}/checkpoints",
                                   "spark.sql.warehouse.dir": f"{scratch}/warehouse",
                                   "spark.driver.memory": "8g"})
    yield session
    session.stop()


@pytest.fixture(scope="session")
def scratch_dir():
    return tempfile.mkdtemp(prefix="geoweave-files-")


@pytest.fixture(scope="session")
def sf_small() -> str:
    return os.path.join(data_root(), "sf0.01")


@pytest.fixture(scope="session")
def sf_tiny() -> str:
    return os.path.join(data_root(), "sf0.001")


@pytest.fixture(scope="session")
def odd_dir() -> str:
    return os.path.join(os.path.dirname(data_root().rstrip("/")), "odd") \
        if not os.path.isdir(os.path.join(data_root(), "odd")) else os.path.join(data_root(), "odd")


def duck(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(tables_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None:
        return (0, "")
    if isinstance(v, float):
        if math.isnan(v):
            return (1, "nan")
        return (1, f"{round(v, 9):.9f}")
    if isinstance(v, bool):
        return (2, str(v))
    if isinstance(v, (list, tuple)):
        return (3, tuple(_norm(x) for x in v))
    if isinstance(v, dict):
        return (4, tuple(sorted((k, _norm(x)) for k, x in v.items())))
    if hasattr(v, "asDict"):
        return _norm(v.asDict(recursive=True))
    if hasattr(v, "isoformat"):
        return (5, v.isoformat(sep=" ") if hasattr(v, "hour") else v.isoformat())
    return (6, str(v))


def rows_of_spark(df):
    cols = df.columns
    return cols, sorted(tuple(_norm(r[c]) for c in cols) for r in df.collect())


def rows_of_duck(con, sql):
    rel = con.sql(sql)
    cols = rel.columns
    return cols, sorted(tuple(_norm(x) for x in r) for r in rel.fetchall())


def assert_same(df, con, sql):
    scols, srows = rows_of_spark(df)
    dcols, drows = rows_of_duck(con, sql)
    assert scols == dcols, (scols, dcols)
    assert len(srows) == len(drows), (len(srows), len(drows))
    for a, b in zip(srows, drows):
        assert a == b, (a, b)
