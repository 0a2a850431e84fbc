"""The three reporting views over the stored daily rollup.

Daily rows are aggregated per product or region first and only then joined to the
dimension, so the join handles one row per product (or region) instead of the
whole rollup.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from tillroll.functions.calendar import month_start
from tillroll.functions.decimals import MONEY, PERCENT, dec, mean_of
from tillroll.operators.dimensions import categorised_products, small_dimension


def _zero(c: str, money: bool = True):
    return F.coalesce(F.col(c), dec("0.00") if money else F.lit(0)).cast(MONEY if money else LongType())


def value_count(df: DataFrame, column: str) -> Column:
    """How many values a sum of ``column`` covers; tables made by ``sums_for_panels`` have counted them already."""
    counted = f"{column}_count"
    return F.sum(counted).cast(LongType()) if counted in df.columns else F.count(column)


def row_count(df: DataFrame) -> Column:
    """How many rows a group covers, likewise."""
    return F.sum("row_count").cast(LongType()) if "row_count" in df.columns else F.count(F.lit(1))


def sums_for_panels(df: DataFrame, keys: tuple[str, ...], measures: tuple[str, ...]) -> DataFrame:
    """Sum ``measures`` by each of the ``keys`` on its own, in one pass over ``df``.

    The result has the columns of ``df`` that it is made of, the name of the key in ``summed_by`` and the number of
    values and rows behind each sum. The rows of one key therefore take the place of ``df`` in every
    operator that groups by that key or not at all.
    """
    # A grouping id has a bit for every key that a row is not grouped by, the last key's being the lowest.
    names = F.create_map(*[F.lit(x) for i, key in enumerate(keys)
                           for x in ((1 << len(keys)) - 1 - (1 << (len(keys) - 1 - i)), key)])
    grouped = df.groupingSets([[F.col(key)] for key in keys], *[F.col(key) for key in keys])
    return grouped.agg(
        F.grouping_id().cast("int").alias("_set"), F.count(F.lit(1)).alias("row_count"),
        *[F.sum(m).alias(m) for m in measures], *[F.count(m).alias(f"{m}_count") for m in measures],
    ).withColumn("summed_by", F.element_at(names, F.col("_set"))).drop("_set")


def product_totals(daily: DataFrame) -> DataFrame:
    """Lifetime sums per product id, plus the pieces of the mean daily margin."""
    return daily.groupBy("product_id").agg(
        F.sum("total_revenue").alias("_revenue"),
        F.sum("total_units_sold").alias("_units"),
        F.sum("total_orders").alias("_orders"),
        F.sum("gross_profit").alias("_profit"),
        F.sum("profit_margin").alias("_margin_sum"),
        value_count(daily, "profit_margin").alias("_margin_n"),
    )


def product_performance(daily: DataFrame, products: DataFrame, categories: DataFrame) -> DataFrame:
    """Lifetime performance per categorised product; unsold products show zeros."""
    prods = categorised_products(
        products, categories, F.col("id").alias("product_id"), "sku",
        F.col("name").alias("product_name"), "category_id", "price", "cost",
    )
    joined = prods.join(product_totals(daily), "product_id", "left")
    return joined.select(
        "product_id", "sku", "product_name", F.col("category_name").alias("category"), "price", "cost",
        _zero("_revenue").alias("lifetime_revenue"),
        _zero("_units", money=False).alias("lifetime_units"),
        _zero("_orders", money=False).alias("lifetime_orders"),
        _zero("_profit").alias("lifetime_profit"),
        F.coalesce(mean_of(F.col("_margin_sum"), F.col("_margin_n"), 2, PERCENT),
                   dec("0.00").cast(PERCENT)).alias("avg_profit_margin"),
    )


def regional_performance(daily: DataFrame, regions: DataFrame) -> DataFrame:
    """Totals per region, every region included; NULL or unknown regions count nowhere."""
    totals = daily.where(F.col("region_id").isNotNull()).groupBy("region_id").agg(
        F.sum("total_revenue").alias("_revenue"),
        F.sum("total_units_sold").alias("_units"),
        F.sum("total_orders").alias("_orders"),
        F.sum("gross_profit").alias("_profit"),
    )
    regs = regions.select(F.col("id").alias("region_id"), F.col("name").alias("region_name"), "country")
    joined = totals.join(small_dimension(regs), "region_id", "right")
    return joined.select(
        "region_id", "region_name", "country",
        _zero("_revenue").alias("total_revenue"),
        _zero("_units", money=False).alias("total_units"),
        _zero("_orders", money=False).alias("total_orders"),
        _zero("_profit").alias("gross_profit"),
    )


def monthly_trends(daily: DataFrame) -> DataFrame:
    """Month-by-month totals and mean daily averages, oldest month first."""
    agg = daily.groupBy(month_start(F.col("metric_date")).alias("month")).agg(
        F.sum("total_revenue").cast(MONEY).alias("revenue"),
        F.sum("total_units_sold").cast(LongType()).alias("units_sold"),
        F.sum("total_orders").cast(LongType()).alias("orders"),
        F.sum("avg_order_value").alias("_aov_sum"),
        F.count("avg_order_value").alias("_aov_n"),
        F.sum("gross_profit").cast(MONEY).alias("gross_profit"),
        F.sum("profit_margin").alias("_margin_sum"),
        F.count("profit_margin").alias("_margin_n"),
    )
    return agg.select(
        "month", "revenue", "units_sold", "orders",
        mean_of(F.col("_aov_sum"), F.col("_aov_n"), 2, MONEY).alias("avg_order_value"),
        "gross_profit",
        mean_of(F.col("_margin_sum"), F.col("_margin_n"), 2, PERCENT).alias("avg_profit_margin"),
    ).orderBy("month")
