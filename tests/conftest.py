"""Shared fixtures: one local Spark session, the test tables, and DuckDB views over them."""

from __future__ import annotations

import os
import tempfile

import duckdb
import pytest

from tillroll.session import build_session

TABLES = ("categories", "regions", "products", "sales_transactions", "daily_product_metrics",
          "kpi_summary", "api_payloads", "sync_payloads")


def tables_dir(scale: str) -> str:
    """A folder of test tables: sf0.001, sf0.01, sf0.1 or odd, under TEST_DATA_DIR."""
    root = os.environ["TEST_DATA_DIR"]
    if scale == "odd":
        return os.path.join(os.path.dirname(root.rstrip("/")), "odd") if not os.path.isdir(
            os.path.join(root, "odd")) else os.path.join(root, "odd")
    return os.path.join(root, scale)


@pytest.fixture(scope="session")
def spark():
    work = tempfile.mkdtemp(prefix="tillroll-tests-")
    session = build_session(
        app_name="tillroll-tests",
        master="local[4]",
        conf={
            "spark.sql.shuffle.partitions": "8",
            "spark.checkpoint.dir": os.path.join(work, "checkpoints"),
            "spark.sql.warehouse.dir": os.path.join(work, "warehouse"),
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def work_dir(spark):
    from tillroll.session import shared_dir
    return shared_dir(spark)


def duck_for(scale: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    folder = tables_dir(scale)
    for name in TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{folder}/{name}.parquet')")
    return con
