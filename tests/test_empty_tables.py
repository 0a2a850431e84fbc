"""Every read query runs on empty tables and keeps its columns and types."""

from __future__ import annotations

import inspect
import tempfile

import pytest

from tillroll.plans import reads
from tillroll.sources import schemas

from conftest import tables_dir

READS = [name for name, fn in inspect.getmembers(reads, inspect.isfunction)
         if fn.__module__ == reads.__name__ and not name.startswith("_")]


@pytest.fixture(scope="module")
def empty_dir(spark):
    folder = tempfile.mkdtemp(prefix="tillroll-empty-")
    for name, schema in schemas.LANDED.items():
        spark.createDataFrame([], schema).write.parquet(f"{folder}/{name}.parquet")
    return folder


@pytest.mark.parametrize("name", READS)
def test_empty_input_keeps_schema(spark, empty_dir, name):
    query = getattr(reads, name)
    empty = query(spark, empty_dir)
    rows = empty.collect()
    full = query(spark, tables_dir("sf0.001"))
    assert empty.schema.simpleString() == full.schema.simpleString()
    if name in ("overview", "overview_scorecard", "cleaning_report", "top_n_revenue"):
        assert len(rows) >= 1
