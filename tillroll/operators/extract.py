"""Extracts: the star-joined sales lines, categorised products and stored metrics."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.functions.calendar import parse_day, parse_instant, ts_lit
from tillroll.operators.dimensions import categorised_products, product_side, small_dimension

SALES_LINE_COLUMNS = (
    "id", "transaction_id", "product_id", "region_id", "quantity", "unit_price",
    "discount_pct", "total_amount", "transaction_date", "channel", "customer_segment",
)
EXTRACT_COLUMNS = SALES_LINE_COLUMNS + (
    "product_name", "sku", "product_cost", "category_id", "category_name", "region_name",
)


def sales_in_range(sales: DataFrame, date_from=None, date_to=None) -> DataFrame:
    """Sales lines with ``date_from <= transaction_date <= date_to``; a bare date is midnight.

    Sales stored by month (with a ``month`` partition column) are also pruned to the
    months the range covers, so whole folders are skipped.
    """
    lo = parse_instant(date_from, "date_from")
    hi = parse_instant(date_to, "date_to")
    partitioned = "month" in sales.columns
    if lo is not None:
        sales = sales.where(F.col("transaction_date") >= ts_lit(lo))
        if partitioned:
            sales = sales.where(F.col("month") >= F.lit(lo.date().replace(day=1)))
    if hi is not None:
        sales = sales.where(F.col("transaction_date") <= ts_lit(hi))
        if partitioned:
            sales = sales.where(F.col("month") <= F.lit(hi.date().replace(day=1)))
    return sales


def extract_sales(sales: DataFrame, products: DataFrame, categories: DataFrame,
                  regions: DataFrame, date_from=None, date_to=None) -> DataFrame:
    """Every sales line whose product, the product's category, and region all exist.

    Inner joins drop lines with NULL or unknown ids; copies of a line stay. The
    categories and regions are fixed-size and broadcast after a size check; the
    product side is joined on ``product_id`` and left to adaptive execution, which
    broadcasts it when small and splits the hot best-seller key when it is not.
    """
    lines = sales_in_range(sales, date_from, date_to).select(*SALES_LINE_COLUMNS)
    prods = categorised_products(
        products, categories, F.col("id").alias("product_id"),
        F.col("name").alias("product_name"), "sku", F.col("cost").alias("product_cost"),
        "category_id",
    ).drop("category_description")
    regs = regions.select(F.col("id").alias("region_id"), F.col("name").alias("region_name"))
    joined = lines.join(product_side(prods), "product_id", "inner").join(
        small_dimension(regs), "region_id", "inner")
    return joined.select(*EXTRACT_COLUMNS)


PRODUCT_COLUMNS = (
    "id", "sku", "name", "category_id", "price", "cost", "stock_quantity", "is_active",
    "launch_date", "description", "created_at", "updated_at",
)


def extract_products(products: DataFrame, categories: DataFrame) -> DataFrame:
    """Every product of a known category, all its columns plus ``category_name``."""
    out = categorised_products(products, categories, *PRODUCT_COLUMNS)
    return out.select(*PRODUCT_COLUMNS, "category_name")


def extract_daily_metrics(daily: DataFrame, date_from=None, date_to=None) -> DataFrame:
    """Stored daily rows with ``date_from <= metric_date <= date_to`` (both days included)."""
    lo = parse_day(date_from, "date_from")
    hi = parse_day(date_to, "date_to")
    if lo is not None:
        daily = daily.where(F.col("metric_date") >= F.lit(lo))
    if hi is not None:
        daily = daily.where(F.col("metric_date") <= F.lit(hi))
    return daily
