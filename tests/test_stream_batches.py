"""The stream gives the same tables however the lines are split into batches."""

from __future__ import annotations

import datetime as dt
import os
import tempfile
import time
from decimal import Decimal as D

import pyarrow.parquet as pq

from tillroll.plans import jobs
from tillroll.sources import schemas
from tillroll.sources.tables import Tables
from tillroll.streaming.daily_stream import DailyStream, daily_from_sums, line_contributions, read_sales_stream

from fixture_tables import write_fixture


def _line(line_id: int, txn: str, when: dt.datetime):
    # Made-up sales line of the fixture's product 1 in region 1.
    return (line_id, txn, 1, 1, 1, D("100.00"), D("0.00"), D("100.00"), when, "online", "consumer", when)


def _run(spark, work_dir):
    tables = write_fixture(spark, tempfile.mkdtemp(prefix="tillroll-retention-"))
    landing = tempfile.mkdtemp(prefix="tillroll-retention-landing-")
    t = Tables(spark, tables)
    first = dt.datetime(2025, 1, 1, 10, 0)
    batches = [
        [_line(1, "t-1", first)],
        [_line(2, "t-2", first + dt.timedelta(days=40))],
        [_line(1, "t-1", first)],  # an exact copy of line 1, landing 40 days later
    ]
    root = f"{work_dir}/tests/copies-{time.time_ns()}"
    for i, rows in enumerate(batches):
        table = spark.createDataFrame(rows, schemas.SALES_TRANSACTIONS).toArrow()
        pq.write_table(table, os.path.join(landing, f"batch-{i}.parquet"))
        lines = read_sales_stream(spark, landing, files_per_batch=1)
        stream = DailyStream(spark, root)
        stream.start(line_contributions(lines, t.products, t.categories, t.regions)).awaitTermination()
    return {r.metric_date: r.total_orders for r in stream.daily().collect()}


def test_copies_never_count_twice(spark, work_dir):
    assert _run(spark, work_dir)[dt.date(2025, 1, 1)] == 1


def test_state_has_no_more_parts_than_tasks_run_at_once(spark, work_dir):
    tables = write_fixture(spark, tempfile.mkdtemp(prefix="tillroll-parts-"))
    root = f"{work_dir}/tests/parts-{time.time_ns()}"
    setting = "spark.sql.shuffle.partitions"
    before = spark.conf.get(setting)
    spark.conf.set(setting, "50")
    try:
        jobs.stream_daily_metrics(spark, tables, root)
        assert spark.conf.get(setting) == "50"
    finally:
        spark.conf.set(setting, before)
    parts = [name for name in os.listdir(f"{root}/checkpoint/state/0") if name.isdigit()]
    assert 0 < len(parts) <= spark.sparkContext.defaultParallelism
    assert any(name.endswith(".changelog") for name in os.listdir(f"{root}/checkpoint/state/0/0"))


def test_daily_rows_round_halves_away_from_zero_at_any_size(spark):
    day, large = dt.date(2025, 1, 1), 10**17
    sums = [(1, 1, day, 2, 20001, 3, 1, 1), (2, 1, day, 2, 20000, 3, 5, -1), (3, 1, day, 3, 9 * large, 3, 0, -7 * large),
            (4, 1, day, 1, 0, 1, 0, -5), (5, 1, day, 0, 0, 0, 0, 0)]
    rows = daily_from_sums(spark.createDataFrame(sums, "product_id long, region_id long, metric_date date, orders long, "
                           "revenue_cents long, units long, discount_hundredths long, profit_cents long")).collect()
    found = {r.product_id: (r.total_revenue, r.avg_order_value, r.avg_discount_pct, r.gross_profit, r.profit_margin) for r in rows}
    assert found == {
        1: (D("200.01"), D("100.01"), D("0.01"), D("0.01"), D("0.00")),
        2: (D("200.00"), D("100.00"), D("0.03"), D("-0.01"), D("-0.01")),
        3: (D(9 * large) / 100, D(3 * large) / 100, D("0.00"), D(-7 * large) / 100, D("-77.78")),
        4: (D("0.00"), D("0.00"), D("0.00"), D("-0.05"), D("0.00")),
    }
