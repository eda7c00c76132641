"""Shared fixtures: a local Spark session, the folder of delivered tables
(from TEST_DATA_DIR) and DuckDB views over the same tables."""

from __future__ import annotations

import math
import os
import tempfile
import datetime as dt

import duckdb
import pandas as pd
import pytest
from pyspark.sql import SparkSession

TABLES = ["sales_records", "departments", "aisles", "products", "basket_orders", "order_lines_prior",
          "order_lines_train", "landing_lines", "checkouts"]


@pytest.fixture(scope="session")
def spark():
    builder = (
        SparkSession.builder.master("local[4]")
        .appName("aislewise-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.adaptive.enabled", "true")
    )
    session = builder.getOrCreate()
    if not session.conf.get("spark.checkpoint.dir", None):
        # The setting can't change in a running session.
        session.stop()
        session = builder.config("spark.checkpoint.dir", tempfile.mkdtemp(prefix="aislewise-ckpt-")).getOrCreate()
    session.sparkContext.setLogLevel("ERROR")
    yield session


@pytest.fixture(scope="session")
def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sf01(data_root) -> str:
    return os.path.join(data_root, "sf0.01")


@pytest.fixture(scope="session")
def sf001(data_root) -> str:
    return os.path.join(data_root, "sf0.001")


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.sql("SET TimeZone='UTC'")
    for t in TABLES:
        con.sql(f"CREATE VIEW {t} AS SELECT * FROM '{folder}/{t}.parquet'")
    return con


def _cell(v):
    if v is None:
        return None
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 9)
    if isinstance(v, pd.Timestamp):
        v = v.tz_convert("UTC").tz_localize(None) if v.tzinfo else v
        return v.isoformat()
    if isinstance(v, dt.datetime):
        if v.tzinfo:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if hasattr(v, "tolist"):
        return tuple(v.tolist())
    if isinstance(v, list):
        return tuple(v)
    return v


def rows_of(pdf: pd.DataFrame) -> list[tuple]:
    """Rows as comparable tuples, as a sorted multiset."""
    return sorted((tuple(_cell(x) for x in r) for r in pdf.astype(object).values.tolist()), key=repr)


def duck_rows(con, sql: str) -> tuple[list[str], list[tuple]]:
    result = con.sql(sql).arrow()
    table = result.read_all() if hasattr(result, "read_all") else result
    pdf = table.to_pandas()
    return list(pdf.columns), rows_of(pdf)


def spark_rows(df) -> tuple[list[str], list[tuple]]:
    pdf = df.toPandas()
    return list(pdf.columns), rows_of(pdf)
