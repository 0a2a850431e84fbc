"""The command-line runner."""

from __future__ import annotations

import os
import tempfile

from tillroll.__main__ import available, main

from conftest import tables_dir


def test_every_query_and_job_is_runnable_by_name():
    names = available()
    for name in ("top_products", "daily_metrics", "full_refresh", "stream_daily_metrics",
                 "upsert_daily_metrics", "ingest_api_payloads", "constraint_audit"):
        assert name in names


def test_runs_a_query_into_parquet(spark):
    out = os.path.join(tempfile.mkdtemp(prefix="tillroll-cli-"), "top")
    main(["top_products", tables_dir("sf0.001"), "--out", out])
    assert spark.read.parquet(out).count() == 10
