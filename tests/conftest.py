"""Shared fixtures: a local session, the test tables and a DuckDB connection over them."""

from __future__ import annotations

import datetime as dt
import glob
import math
import os

import duckdb
import pytest

from marquee.session import build_session

DATA_ROOT = os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    session = build_session(app="marquee-tests", master="local[4]",
                            conf={"spark.sql.shuffle.partitions": "8",
                                  "spark.default.parallelism": "8"})
    session.sparkContext.setLogLevel("ERROR")
    yield session


@pytest.fixture(scope="session")
def sf_dir() -> str:
    return os.path.join(DATA_ROOT, "sf0.01")


@pytest.fixture(scope="session")
def small_dir() -> str:
    return os.path.join(DATA_ROOT, "sf0.001")


def data_dirs() -> list[str]:
    """The scales the oracle tests run on, plus the small table copy with odd rows if present."""
    dirs = [os.path.join(DATA_ROOT, "sf0.01")]
    odd = os.path.join(DATA_ROOT, "odd")
    if os.path.isdir(odd):
        dirs.append(odd)
    return dirs


_DUCK: dict[str, duckdb.DuckDBPyConnection] = {}


def duck_for(data_dir: str) -> duckdb.DuckDBPyConnection:
    if data_dir not in _DUCK:
        con = duckdb.connect()
        con.execute("SET TimeZone='UTC'")
        for path in glob.glob(os.path.join(data_dir, "*.parquet")):
            name = os.path.basename(path)[: -len(".parquet")]
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
        _DUCK[data_dir] = con
    return _DUCK[data_dir]


def normalise(value):
    """A comparable, hashable form of a Spark or DuckDB value."""
    if isinstance(value, dt.datetime) and value.tzinfo is not None:
        return value.astimezone(dt.timezone.utc).replace(tzinfo=None)
    if isinstance(value, float):
        return None if math.isnan(value) else round(value, 9)
    if hasattr(value, "asDict"):
        value = value.asDict()
    if isinstance(value, dict):
        return tuple(sorted((k, normalise(v)) for k, v in value.items()))
    if isinstance(value, (list, tuple)):
        return tuple(normalise(v) for v in value)
    return value


def rows_of(df) -> list[tuple]:
    return sorted((tuple(normalise(v) for v in r) for r in df.collect()), key=repr)


def assert_matches_sql(df, sql: str, data_dir: str) -> None:
    """The DataFrame holds exactly the rows of ``sql`` run on DuckDB (order ignored)."""
    expected = sorted((tuple(normalise(v) for v in r)
                       for r in duck_for(data_dir).execute(sql).fetchall()), key=repr)
    got = rows_of(df)
    assert len(got) == len(expected)
    assert got == expected
