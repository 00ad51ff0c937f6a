"""Shared fixtures: one local Spark session and DuckDB views over the test tables."""

from __future__ import annotations

import datetime
import math
import os
import tempfile

import duckdb
import pytest
from pyspark.sql import SparkSession

DATA_ROOT = os.environ["TEST_DATA_DIR"]
RAW_TABLES = ["adjacency", "users", "business", "reviews", "ratings", "movies", "item_vectors", "posts", "post_changes", "locations", "circles"]


def data_dir(name: str) -> str:
    """Folder of one test-data scale (``sf0.001``, ``sf0.01``, ``sf0.1``) or ``odd``."""
    path = os.path.join(DATA_ROOT, name)
    if not os.path.isdir(path):
        path = os.path.join(os.path.dirname(DATA_ROOT.rstrip("/")), name)
    return path


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="agora-test-")
    session = (
        SparkSession.builder.master("local[8]")
        .appName("agora-tests")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.driver.memory", "4g")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    session.sparkContext.setCheckpointDir(os.path.join(scratch, "checkpoints"))
    yield session


@pytest.fixture()
def out_dir():
    """A fresh folder for one job's outputs."""
    return os.path.join(tempfile.mkdtemp(prefix="agora-out-"), "job")


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    """DuckDB connection with one view per raw table of ``folder``."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in RAW_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


def _norm(v):
    if isinstance(v, datetime.datetime) and v.tzinfo is not None:
        return v.astimezone(datetime.timezone.utc).replace(tzinfo=None)
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 9)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(_norm(x) for x in v.values())
    return v


def rows_of(df) -> list[tuple]:
    return [_norm(tuple(r)) for r in df.collect()]


def duck_rows(con, sql: str) -> list[tuple]:
    return [_norm(tuple(r)) for r in con.sql(sql).fetchall()]


def assert_same_rows(actual: list[tuple], expected: list[tuple], ordered: bool = False) -> None:
    if not ordered:
        actual, expected = sorted(actual, key=repr), sorted(expected, key=repr)
    assert len(actual) == len(expected), f"{len(actual)} rows, expected {len(expected)}"
    for a, e in zip(actual, expected):
        assert a == e, f"{a} != {e}"


def line_tables(tables: dict[str, list[str]]) -> str:
    """A fresh folder holding one single-column ``line`` Parquet table per entry."""
    import pyarrow as pa
    import pyarrow.parquet as pq

    folder = tempfile.mkdtemp(prefix="agora-lines-")
    for name, lines in tables.items():
        pq.write_table(pa.table({"line": pa.array(lines, pa.string())}), os.path.join(folder, f"{name}.parquet"))
    return folder
