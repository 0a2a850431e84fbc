"""Versions of the store: all or nothing, readable side by side, and rewritten file by file."""

from __future__ import annotations

import datetime as dt
import os
import time
from decimal import Decimal as D

import pytest
from pyspark.sql import functions as F

from tillroll.operators.rollups import DAILY_KEYS, kpi_changes, upsert_daily_metrics
from tillroll.plans import refresh
from tillroll.sources import schemas

from compare import spark_rows
from conftest import tables_dir

DAILY, KPIS = refresh.DAILY, refresh.KPIS
FOLDER = tables_dir("sf0.001")


@pytest.fixture
def root(work_dir):
    return f"{work_dir}/tests/store-{time.time_ns()}"


def rows_of(df):
    return sorted(spark_rows(df), key=str)


def daily_rows(spark, products, day, revenue="5.00"):
    row = (D(revenue), 1, 1, D("5.00"), D("0.00"), D("1.00"), D("20.00"))
    return spark.createDataFrame([(p, 1, day, *row) for p in products], schemas.DAILY_STORE)


def merge(store, updates):
    return store.merge(DAILY, store.with_month(DAILY, updates), DAILY_KEYS, upsert_daily_metrics)


def test_only_rows_with_a_predecessor_count_as_updated(spark):
    def row(start, value, previous):
        return ("total_revenue", D(value), "USD", "monthly", start, start, "overall", "all", previous and D(previous), None)

    # Made-up rows: the first keeps an old previous value but has no month before it.
    kpis = spark.createDataFrame([row(dt.date(2025, 5, 1), "5", "4"), row(dt.date(2025, 8, 1), "6", None), row(dt.date(2025, 9, 1), "9", None)],
                                 schemas.KPI_STORE)
    found = kpi_changes(kpis, "updated")
    assert found.where("previous_value IS NOT NULL").count() == 2
    assert [r.period_start for r in found.where(F.col("updated")).collect()] == [dt.date(2025, 9, 1)]
