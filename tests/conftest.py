"""Shared fixtures: one local Spark session and the folder of test tables.

``TEST_DATA_DIR`` names the folder holding the ``sf0.001``, ``sf0.01`` and ``sf0.1``
table folders (and ``odd``, a small copy with nulls, repeated rows and keys).
"""

from __future__ import annotations

import math
import os
import tempfile
from datetime import date, datetime

import duckdb
import pandas as pd
import pytest
from pyspark.sql import SparkSession


def data_dir() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="tagfleet-tests-")
    session = (
        SparkSession.builder.master("local[4]")
        .appName("tagfleet-tests")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.checkpoint.dir", os.path.join(scratch, "checkpoints"))
        .config("spark.sql.warehouse.dir", os.path.join(scratch, "warehouse"))
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session


@pytest.fixture()
def scratch():
    return tempfile.mkdtemp(prefix="tagfleet-case-")


def tables(scale: str) -> str:
    return os.path.join(data_dir(), scale)


def duck(table_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in os.listdir(table_dir):
        if name.endswith(".parquet"):
            con.execute(f"CREATE VIEW {name[:-8]} AS SELECT * FROM '{os.path.join(table_dir, name)}'")
    return con


def _value(v):
    if v is None or (isinstance(v, float) and math.isnan(v)):
        return None
    if isinstance(v, float):
        return round(v, 9)
    if isinstance(v, pd.Timestamp):
        v = v.to_pydatetime()
    if isinstance(v, datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, date):
        return datetime(v.year, v.month, v.day)
    if hasattr(v, "__len__") and not isinstance(v, (str, bytes)):
        return tuple(_value(x) for x in v)
    return v


def rows(df: pd.DataFrame) -> list[tuple]:
    """Rows of a pandas frame in a canonical, order-free form."""
    clean = df.astype(object).where(df.notna(), None)
    return sorted((tuple(_value(v) for v in r) for r in clean.itertuples(index=False)), key=repr)


READING_SCHEMA = (
    "seq long, hub_id string, tag_id string, temperature double, x_accel double, y_accel double, z_accel double, rssi int, hci int, timestamp long"
)


def readings(spark, given: list[dict]):
    """Readings made up for a test: each names only the fields that matter to it."""
    usual = {"hub_id": "h1", "tag_id": "t1", "temperature": 70.0, "x_accel": 0.0, "y_accel": 0.0, "z_accel": 1.0, "rssi": -60, "hci": 0, "timestamp": 0}
    names = [f.split()[0] for f in READING_SCHEMA.split(", ")]
    return spark.createDataFrame([tuple(({"seq": i} | usual | r)[n] for n in names) for i, r in enumerate(given)], READING_SCHEMA)
