"""Shared fixtures: a local session, dataset folders and a DuckDB connection.

The folder holding ``sf0.001``, ``sf0.01``, ``sf0.1`` and ``odd`` comes from
the ``TEST_DATA_DIR`` environment variable.
"""

from __future__ import annotations

import datetime
import os

import duckdb
import pandas as pd
import pytest
from pyspark.sql import SparkSession


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    checkpoints = tmp_path_factory.mktemp("checkpoints")
    session = (
        SparkSession.builder.master("local[*]")
        .appName("tallyflow-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.checkpoint.dir", str(checkpoints))
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_dir() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sf001(data_dir) -> str:
    return f"{data_dir}/sf0.01"


@pytest.fixture(scope="session")
def odd(data_dir) -> str:
    return f"{data_dir}/odd"


def duck(tables_dir: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with each table of the folder as a view."""
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for name in os.listdir(tables_dir):
        if name.endswith(".parquet"):
            con.execute(f"CREATE VIEW {name[:-8]} AS SELECT * FROM read_parquet('{tables_dir}/{name}')")
    return con


def normalise(df: pd.DataFrame) -> pd.DataFrame:
    """Rows as plain Python values in a fixed order, timestamps as naive UTC."""
    df = df.copy()
    for c in df.columns:
        if pd.api.types.is_datetime64_any_dtype(df[c]):
            df[c] = pd.to_datetime(df[c], utc=True).dt.tz_localize(None)
    df = df.astype(object).where(pd.notna(df), None)
    df = df.map(lambda x: pd.Timestamp(x) if type(x) is datetime.date else x)
    return df.sort_values(list(df.columns), key=lambda s: s.map(repr)).reset_index(drop=True)


def assert_same_rows(got: pd.DataFrame, expected: pd.DataFrame) -> None:
    g, e = normalise(got), normalise(expected)
    assert list(g.columns) == list(e.columns)
    assert len(g) == len(e)
    for c in g.columns:
        for x, y in zip(g[c].tolist(), e[c].tolist()):
            if isinstance(x, float) or isinstance(y, float):
                assert x is not None and y is not None and abs(float(x) - float(y)) < 1e-6, (c, x, y)
            else:
                assert x == y or str(x) == str(y), (c, x, y)
