"""Shared fixtures: one local Spark session and the test tables.

``TEST_DATA_DIR`` names the folder that holds ``sf0.001``, ``sf0.01`` and
``sf0.1``; there is no default.
"""

from __future__ import annotations

import math
import os
import tempfile

import duckdb
import pytest

from tabflow.session import build_session

TABLES = ["film_catalog", "film_sample", "score_requests", "model_predictions", "genre_vocabulary"]


@pytest.fixture(scope="session")
def spark():
    session = build_session("tabflow-tests", master="local[4]", shuffle_partitions=8,
                            checkpoint_dir=tempfile.mkdtemp(prefix="tabflow-test-"))
    yield session


@pytest.fixture(scope="session")
def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sf_small(data_root) -> str:
    return os.path.join(data_root, "sf0.01")


@pytest.fixture(scope="session")
def sf_tiny(data_root) -> str:
    return os.path.join(data_root, "sf0.001")


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    """DuckDB connection with the workload tables registered as views."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v, digits):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, digits)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x, digits)) for k, x in v.items()))
    return v


def normalized(rows, digits: int = 6) -> list:
    """Rows as sorted tuples with floats rounded, for order-free comparison."""
    return sorted((tuple(_norm(v, digits) for v in r) for r in rows), key=repr)


def assert_same_rows(spark_df, sql: str, data_dir: str, digits: int = 6) -> None:
    got = normalized([tuple(r) for r in spark_df.collect()], digits)
    exp = normalized(duck(data_dir).execute(sql).fetchall(), digits)
    assert len(got) == len(exp), (len(got), len(exp))
    diff = [(g, e) for g, e in zip(got, exp) if g != e]
    assert not diff, diff[:5]
