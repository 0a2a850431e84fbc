"""Writing jobs against their SQL equivalent, plus rerun, replay and restart properties."""

from __future__ import annotations

import os
import tempfile
import time
from importlib import resources

import pyarrow.parquet as pq
import pytest

from tillroll.plans import jobs

from compare import assert_same_rows
from conftest import duck_for, tables_dir

SCALE = "sf0.01"


def _sql(package: str, name: str) -> str:
    return resources.files(package).joinpath(f"{name}.sql").read_text()


@pytest.fixture(scope="module")
def con():
    connection = duck_for(SCALE)
    yield connection
    connection.close()


def _fresh_root(work_dir: str, label: str) -> str:
    return f"{work_dir}/tests/{label}-{time.time_ns()}"


def _landing_files(folder: str, parts: int) -> list[str]:
    """Split the sales lines into files in arrival order (by record time), oldest first."""
    table = pq.read_table(f"{tables_dir(SCALE)}/sales_transactions.parquet")
    n = table.num_rows
    paths = []
    for i in range(parts):
        piece = table.slice(i * n // parts, (i + 1) * n // parts - i * n // parts)
        path = os.path.join(folder, f"part-{i:03d}.parquet")
        paths.append(path)
        pq.write_table(piece, path)
    return paths


@pytest.mark.parametrize("scale", [SCALE, "odd"])
def test_constraint_audit_matches_its_sql(spark, scale):
    df = jobs.constraint_audit_job(spark, tables_dir(scale))
    connection = duck_for(scale)
    try:
        assert_same_rows(df, connection, _sql("tillroll.sources", "constraint_audit"))
    finally:
        connection.close()


@pytest.mark.parametrize("scale", [SCALE, "odd"])
def test_payload_ingest_matches_its_sql(spark, work_dir, scale):
    df = jobs.ingest_api_payloads_job(spark, tables_dir(scale), store_root=_fresh_root(work_dir, "payloads"))
    connection = duck_for(scale)
    try:
        assert_same_rows(df, connection, _sql("tillroll.sources", "ingest_api_payloads"))
    finally:
        connection.close()


@pytest.mark.parametrize("scale", [SCALE, "odd"])
def test_payload_quality_matches_its_sql(spark, scale):
    from tillroll.plans import reads
    connection = duck_for(scale)
    try:
        assert_same_rows(reads.payload_quality_report(spark, tables_dir(scale)), connection,
                         _sql("tillroll.sources", "payload_quality_report"))
    finally:
        connection.close()


@pytest.mark.parametrize("scale", [SCALE, "odd"])
def test_refresh_report_matches_its_sql(spark, work_dir, scale):
    df = jobs.refresh_report(spark, tables_dir(scale), store_root=_fresh_root(work_dir, "report-sql"))
    connection = duck_for(scale)
    try:
        assert_same_rows(df, connection, _sql("tillroll.plans", "refresh_report"))
    finally:
        connection.close()
