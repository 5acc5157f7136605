"""Shared fixtures: a local Spark session, the sample tables and a DuckDB oracle."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os
import re
import tempfile
from collections import Counter
from functools import lru_cache

import pytest
from pyspark.sql import SparkSession

from ordermart.plans.layers import Layers

SOURCE_TABLES = [
    "order_lines",
    "order_headers",
    "accounts",
    "nation_codes",
    "region_codes",
    "providers",
    "part_catalog",
]


def data_root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.fail("TEST_DATA_DIR must name the folder holding sf0.001, sf0.01 and sf0.1")
    return root


@pytest.fixture(scope="session")
def scratch():
    return tempfile.mkdtemp(prefix="ordermart-test-")


@pytest.fixture(scope="session")
def spark(scratch):
    session = (
        SparkSession.builder.master("local[*]")
        .appName("ordermart-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.warehouse.dir", os.path.join(scratch, "warehouse"))
        .config("spark.ordermart.storage.root", os.path.join(scratch, "store"))
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(os.path.join(scratch, "checkpoints"))
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sf001() -> str:
    return os.path.join(data_root(), "sf0.01")


@pytest.fixture(scope="session")
def sf0001() -> str:
    return os.path.join(data_root(), "sf0.001")


@pytest.fixture(scope="session")
def odd() -> str:
    return os.path.join(data_root(), "odd")


MODELS = ["int_order_items", "fct_orders", "dim_customers"]


@lru_cache
def model_files(source_dir: str, model: str) -> str:
    """Files of a model as Spark builds it, for SQL that reads the model."""
    path = os.path.join(tempfile.mkdtemp(prefix="ordermart-model-"), model)
    Layers.from_folder(SparkSession.active(), source_dir).model(model).write.parquet(path)
    return f"{path}/*.parquet"


def duck_connect(source_dir: str, sql: str = ""):
    import duckdb

    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for table in SOURCE_TABLES:
        path = os.path.join(source_dir, f"{table}.parquet")
        con.execute(f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{path}')")
    for model in MODELS:
        if re.search(rf"(FROM|JOIN) {model}\b", sql):
            con.execute(f"CREATE VIEW {model} AS SELECT * FROM read_parquet('{model_files(source_dir, model)}')")
    return con


def duck_rows(source_dir: str, sql: str) -> list[tuple]:
    con = duck_connect(source_dir, sql)
    try:
        return con.execute(sql).fetchall()
    finally:
        con.close()


def _norm(value):
    if value is None:
        return None
    if isinstance(value, float):
        if math.isnan(value):
            return "nan"
        return float(f"{value:.9g}")
    if isinstance(value, decimal.Decimal):
        return value.normalize() if value != 0 else decimal.Decimal(0)
    if isinstance(value, dt.datetime):
        return value.replace(tzinfo=None)
    return value


def normalise(rows) -> Counter:
    return Counter(tuple(_norm(v) for v in row) for row in rows)


def assert_same_rows(actual, expected, context: str = "") -> None:
    a = normalise(actual)
    e = normalise(expected)
    if a != e:
        missing = list((e - a).elements())[:5]
        extra = list((a - e).elements())[:5]
        raise AssertionError(
            f"{context}: {sum(a.values())} rows vs {sum(e.values())} expected;"
            f" missing {missing}; unexpected {extra}"
        )
