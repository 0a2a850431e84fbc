"""Declared schemas of the store's tables, each written once.

The landed tables carry their bookkeeping columns (``id``, ``created_at``). The
two derived tables the refresh jobs maintain, the daily rollup and the KPI table,
are kept by their natural keys with widened measures, so that totals at any
scale fit their columns.
"""

from __future__ import annotations

from pyspark.sql.types import (
    BooleanType,
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

from tillroll.functions.decimals import KPI_VALUE, MONEY, PERCENT


def _schema(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


CATEGORIES = _schema(
    ("id", LongType()), ("name", StringType()), ("description", StringType()),
    ("created_at", TimestampNTZType()),
)

REGIONS = _schema(
    ("id", LongType()), ("name", StringType()), ("country", StringType()),
    ("timezone", StringType()), ("created_at", TimestampNTZType()),
)

PRODUCTS = _schema(
    ("id", LongType()), ("sku", StringType()), ("name", StringType()),
    ("category_id", LongType()), ("price", DecimalType(10, 2)), ("cost", DecimalType(10, 2)),
    ("stock_quantity", IntegerType()), ("is_active", BooleanType()), ("launch_date", DateType()),
    ("description", StringType()), ("created_at", TimestampNTZType()),
    ("updated_at", TimestampNTZType()),
)

SALES_TRANSACTIONS = _schema(
    ("id", LongType()), ("transaction_id", StringType()), ("product_id", LongType()),
    ("region_id", LongType()), ("quantity", IntegerType()), ("unit_price", DecimalType(10, 2)),
    ("discount_pct", DecimalType(5, 2)), ("total_amount", DecimalType(12, 2)),
    ("transaction_date", TimestampNTZType()), ("channel", StringType()),
    ("customer_segment", StringType()), ("created_at", TimestampNTZType()),
)

DAILY_PRODUCT_METRICS = _schema(
    ("id", LongType()), ("product_id", LongType()), ("region_id", LongType()),
    ("metric_date", DateType()), ("total_revenue", DecimalType(14, 2)),
    ("total_units_sold", LongType()), ("total_orders", LongType()),
    ("avg_order_value", DecimalType(10, 2)), ("avg_discount_pct", DecimalType(5, 2)),
    ("gross_profit", DecimalType(14, 2)), ("profit_margin", DecimalType(5, 2)),
    ("created_at", TimestampNTZType()),
)

KPI_SUMMARY = _schema(
    ("id", LongType()), ("kpi_name", StringType()), ("kpi_value", DecimalType(24, 4)),
    ("kpi_unit", StringType()), ("period_type", StringType()), ("period_start", DateType()),
    ("period_end", DateType()), ("dimension_type", StringType()),
    ("dimension_value", StringType()), ("previous_value", DecimalType(24, 4)),
    ("change_pct", DecimalType(12, 2)), ("created_at", TimestampNTZType()),
)

API_PAYLOADS = _schema(
    ("payload_id", LongType()), ("endpoint", StringType()), ("received_at", TimestampNTZType()),
    ("http_status", IntegerType()), ("body", StringType()),
)

LANDED = {
    "categories": CATEGORIES,
    "regions": REGIONS,
    "products": PRODUCTS,
    "sales_transactions": SALES_TRANSACTIONS,
    "daily_product_metrics": DAILY_PRODUCT_METRICS,
    "kpi_summary": KPI_SUMMARY,
    "api_payloads": API_PAYLOADS,
    "sync_payloads": API_PAYLOADS,
}

# The daily rollup as the refresh jobs keep it: natural key and widened measures.
DAILY_KEY = ("product_id", "region_id", "metric_date")
DAILY_MEASURES = (
    "total_revenue", "total_units_sold", "total_orders", "avg_order_value",
    "avg_discount_pct", "gross_profit", "profit_margin",
)
DAILY_STORE = _schema(
    ("product_id", LongType()), ("region_id", LongType()), ("metric_date", DateType()),
    ("total_revenue", MONEY), ("total_units_sold", LongType()), ("total_orders", LongType()),
    ("avg_order_value", MONEY), ("avg_discount_pct", PERCENT), ("gross_profit", MONEY),
    ("profit_margin", PERCENT),
)

# What the stream adds up per product, region and day: whole cents and hundredths of a percent.
STREAMED_SUMS = _schema(
    ("product_id", LongType()), ("region_id", LongType()), ("metric_date", DateType()), ("orders", LongType()),
    ("revenue_cents", LongType()), ("units", LongType()), ("discount_hundredths", LongType()),
    ("profit_cents", LongType()),
)

# The KPI table as the refresh jobs keep it.
KPI_KEY = ("kpi_name", "period_type", "period_start", "dimension_type", "dimension_value")
KPI_ROW = _schema(
    ("kpi_name", StringType()), ("kpi_value", KPI_VALUE), ("kpi_unit", StringType()),
    ("period_type", StringType()), ("period_start", DateType()), ("period_end", DateType()),
    ("dimension_type", StringType()), ("dimension_value", StringType()),
)
KPI_STORE = StructType(KPI_ROW.fields + [
    StructField("previous_value", KPI_VALUE, True), StructField("change_pct", PERCENT, True),
])

# Defaults for declared columns that a landed file lacks (not for NULL cells).
DEFAULTS = {
    "products": {"stock_quantity": 0, "is_active": True},
    "sales_transactions": {"discount_pct": 0, "channel": "online"},
    "daily_product_metrics": {m: 0 for m in DAILY_MEASURES},
}
