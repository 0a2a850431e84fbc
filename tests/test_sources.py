"""Payload flattening, conforming and the store, on small made-up inputs."""

from __future__ import annotations

import datetime as dt
import os
import tempfile
from decimal import Decimal as D

import pytest
from pyspark.sql import functions as F

from tillroll.sources import schemas
from tillroll.sources.conform import conform_table
from tillroll.sources.payloads import ingest_api_payloads, rejected_payloads

from conftest import tables_dir

# Made-up payload bodies, one per shape the API may land (including broken ones).
BODIES = [
    (1, 200, '[{"id": 1, "quantity": "3", "unit_price": "2.50"}, {"id": 2}]'),
    (2, 201, '{"total": 9, "items": [{"id": 3, "channel": "online"}]}'),
    (3, 200, '{"id": 4, "transaction_date": "2025-01-05T10:00:00", "note": "extra field"}'),
    (4, 200, '{"items": []}'),
    (5, 200, '{broken'),
    (6, 200, ''),
    (7, 200, None),
    (8, 500, '[{"id": 9}]'),
    (9, 200, '[]'),
    (10, 200, '[{"id": 10}, {"id'),
    (11, None, '[{"id": 11}]'),
    (12, 200, '{"id": 12, "region_id": null, "total_amount": 19.99}'),
]


@pytest.fixture(scope="module")
def payloads(spark):
    rows = [(pid, "/sales", dt.datetime(2025, 1, 1), status, body) for pid, status, body in BODIES]
    return spark.createDataFrame(rows, schemas.API_PAYLOADS)


def test_payload_shapes(payloads):
    got = sorted((r.payload_id, r.position, r.id) for r in ingest_api_payloads(payloads).collect())
    assert got == [(1, 1, 1), (1, 2, 2), (2, 1, 3), (3, 1, 4), (12, 1, 12)]


def test_payload_types(payloads):
    rows = {(r.payload_id, r.position): r for r in ingest_api_payloads(payloads).collect()}
    assert rows[(1, 1)].quantity == 3 and rows[(1, 1)].unit_price == D("2.50")
    assert rows[(3, 1)].transaction_date == dt.datetime(2025, 1, 5, 10, 0)
    assert rows[(12, 1)].region_id is None and rows[(12, 1)].total_amount == D("19.99")
    assert rows[(2, 1)].channel == "online"


def test_rejected_payloads(payloads):
    got = {r.payload_id: r.reason for r in rejected_payloads(payloads).collect()}
    assert got == {4: "empty", 5: "invalid_json", 6: "invalid_json", 7: "invalid_json", 8: "status",
                   9: "empty", 10: "invalid_json", 11: "status"}


def test_conform_adds_defaults_only_for_absent_columns(spark):
    df = spark.createDataFrame([(1, "t", 1, 1, 2, D("1.00"), D("2.00"), dt.datetime(2025, 1, 1))],
                               "id long, transaction_id string, product_id long, region_id long, quantity int, "
                               "unit_price decimal(10,2), total_amount decimal(12,2), transaction_date timestamp_ntz")
    row = conform_table(df, "sales_transactions").collect()[0]
    assert row.discount_pct == D("0.00") and row.channel == "online" and row.customer_segment is None
    with_null = df.withColumn("channel", F.lit(None).cast("string"))
    assert conform_table(with_null, "sales_transactions").collect()[0].channel is None


def test_conform_fails_on_uncastable_values(spark):
    df = spark.createDataFrame([(1, "not a number")], "id long, quantity string")
    with pytest.raises(Exception):
        conform_table(df, "sales_transactions").collect()


def test_payload_bodies_are_read_strictly(spark):
    """Made-up bodies: white space before an array, text after the value, and a stray array element."""
    from tillroll.sources.payloads import ingest_api_payloads
    bodies = ['\n[{"id":1}]', '{"id":1} xyz', '[{"id":1}] zz', '[{"id":1}, 5]', '{"id":1,"quantity":5.0}', '{"items":[{"id":"7"}]}', "", None]
    rows = [(i, "/sales", None, 200, body) for i, body in enumerate(bodies)]
    payloads = spark.createDataFrame(rows, "payload_id long, endpoint string, received_at timestamp, http_status int, body string")
    found = {(r.payload_id, r.position, r.id, r.quantity) for r in ingest_api_payloads(payloads).collect()}
    assert found == {(0, 1, 1, None), (3, 1, 1, None), (4, 1, 1, 5), (5, 1, 7, None)}


def test_revenue_by_region_keeps_the_null_region(spark):
    import datetime as dt
    from decimal import Decimal
    from tillroll.operators.measures import revenue_mtd
    daily = spark.createDataFrame([(1, None, dt.date(2026, 1, 1), Decimal("5.00")), (1, 2, dt.date(2026, 1, 1), Decimal("7.00"))],
                                  "product_id long, region_id long, metric_date date, total_revenue decimal(14,2)")
    assert {r.region_id: r.revenue for r in revenue_mtd(daily, by=("region_id",)).collect()} == {None: Decimal("5.00"), 2: Decimal("7.00")}
