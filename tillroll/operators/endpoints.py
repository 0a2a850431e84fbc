"""The parameterised read queries behind the sales API.

Each returns a lazy DataFrame. Filters combine with AND and reach the Parquet scan
as pushed predicates. Paged results sort by a total order that ends with the unique
key, use Spark's top-k with offset instead of a full sort, and carry the match count
as a ``total`` column from a scalar subquery.

A page can be asked for by offset (``skip``) or as the one after the last row seen (``after``, from
``after_last``). The second form filters on the sort key, so a late page costs no more than the first.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType

from tillroll.functions.calendar import parse_day, period_start
from tillroll.functions.decimals import MONEY, PERCENT, RATIO, dec, mean_of
from tillroll.functions.labels import discount_band
from tillroll.operators.dimensions import small_dimension
from tillroll.operators.extract import sales_in_range
from tillroll.operators.ranking import position_desc
from tillroll.operators.views import product_performance, regional_performance, row_count, value_count

PRODUCT_PAGE_COLUMNS = (
    "id", "sku", "name", "category_id", "price", "cost", "stock_quantity", "is_active",
    "launch_date", "description",
)
SALES_PAGE_COLUMNS = (
    "id", "transaction_id", "product_id", "region_id", "quantity", "unit_price", "discount_pct",
    "total_amount", "transaction_date", "channel", "customer_segment", "created_at",
)


def _check_page(skip: int, limit: int, max_limit: int) -> None:
    if skip < 0:
        raise ValueError(f"skip must be >= 0, got {skip}")
    if not 1 <= limit <= max_limit:
        raise ValueError(f"limit must be between 1 and {max_limit}, got {limit}")


# Sort keys of the pages: column and whether it falls. NULL sorts lowest. The last rows of a page are told apart by
# these columns, or counted where they share them.
PRODUCT_PAGE_KEY = (("id", False),)
SALES_PAGE_KEY = (("transaction_date", True), ("id", False))
DAILY_PAGE_KEY = (("metric_date", True), ("region_id", False))


def after_last(rows: list[Row], key: tuple[tuple[str, bool], ...], before: tuple | None = None) -> tuple:
    """Where the next page starts: the sort key of the last row shown, and how many rows with that key were.

    ``rows`` is the page just shown and ``before`` what that page itself was asked for with.
    """
    last = tuple(rows[-1][name] for name, _ in key)
    shown = sum(tuple(row[name] for name, _ in key) == last for row in rows)
    return (*last, shown + before[-1] if before and before[:-1] == last else shown)


def _from_key(df: DataFrame, key: tuple[tuple[str, bool], ...], values: tuple) -> Column:
    """Rows that sort with or after the given key values."""
    reached = F.lit(True)
    for (name, falling), value in reversed(list(zip(key, values, strict=True))):
        column, bound = F.col(name), F.lit(None if value is None else str(value)).cast(df.schema[name].dataType)
        if value is None:
            later = F.lit(False) if falling else column.isNotNull()
        else:
            later = (column < bound) | column.isNull() if falling else column > bound
        reached = later | (column.eqNullSafe(bound) & reached)
    return reached


def _page(matches: DataFrame, key: tuple[tuple[str, bool], ...], order: list, skip: int, limit: int,
          after: tuple | None) -> DataFrame:
    if after is not None:
        if skip:
            raise ValueError("give either skip or after, not both")
        matches, skip = matches.where(_from_key(matches, key, after[:-1])), after[-1]
    page = matches.orderBy(*order)
    return page.offset(skip).limit(limit) if skip else page.limit(limit)


def _page_with_total(matches: DataFrame, key: tuple[tuple[str, bool], ...], order: list, skip: int, limit: int,
                     after: tuple | None) -> DataFrame:
    total = matches.agg(F.count(F.lit(1))).scalar()
    return _page(matches, key, order, skip, limit, after).withColumn("total", total)


def _with_category(products: DataFrame, categories: DataFrame) -> DataFrame:
    cats = categories.select(
        F.col("id").alias("_cid"),
        F.struct(F.col("id"), F.col("name"), F.col("description")).alias("category"),
        F.col("name").alias("_category_name"),
    )
    return products.join(small_dimension(cats), products["category_id"] == F.col("_cid"), "left")


def list_products(products: DataFrame, categories: DataFrame, category: str | None = None,
                  is_active: bool | None = None, min_price=None, max_price=None,
                  search: str | None = None, skip: int = 0, limit: int = 50, after: tuple | None = None) -> DataFrame:
    """One page of the catalogue by category text, activity, price range and name text.

    Text filters are case-insensitive substring matches (``%`` and ``_`` act as
    wildcards); an empty string switches a text filter off. Pages are ordered by id.
    """
    _check_page(skip, limit, 200)
    df = _with_category(products, categories)
    if category:
        df = df.where(F.col("_category_name").ilike(f"%{category}%"))
    if is_active is not None:
        df = df.where(F.col("is_active") == F.lit(is_active))
    if min_price is not None:
        df = df.where(F.col("price") >= dec(min_price))
    if max_price is not None:
        df = df.where(F.col("price") <= dec(max_price))
    if search:
        df = df.where(F.col("name").ilike(f"%{search}%"))
    matches = df.select(*PRODUCT_PAGE_COLUMNS, "category")
    return _page_with_total(matches, PRODUCT_PAGE_KEY, [F.col("id")], skip, limit, after)


def get_product(products: DataFrame, categories: DataFrame, product_id: int) -> DataFrame:
    """The product with this id and its nested category; no row when the id is unknown."""
    one = products.where(F.col("id") == F.lit(product_id))
    return _with_category(one, categories).select(*PRODUCT_PAGE_COLUMNS, "category")


def list_sales(sales: DataFrame, product_id: int | None = None, region_id: int | None = None,
               channel: str | None = None, customer_segment: str | None = None,
               date_from=None, date_to=None, skip: int = 0, limit: int = 100, after: tuple | None = None) -> DataFrame:
    """Raw sales lines matching exact filters and a time range, newest first, one page.

    A bare ``date_to`` means midnight, so the rest of that day is excluded.
    """
    _check_page(skip, limit, 500)
    df = sales_in_range(sales, date_from, date_to)
    for col, value in (("product_id", product_id), ("region_id", region_id)):
        if value is not None:
            df = df.where(F.col(col) == F.lit(value))
    for col, value in (("channel", channel), ("customer_segment", customer_segment)):
        if value:
            df = df.where(F.col(col) == F.lit(value))
    matches = df.select(*SALES_PAGE_COLUMNS)
    order = [F.col("transaction_date").desc(), F.col("id")]
    return _page_with_total(matches, SALES_PAGE_KEY, order, skip, limit, after)


def sales_by_period(sales: DataFrame, grain: str = "monthly", product_id: int | None = None,
                    region_id: int | None = None, date_from=None, date_to=None) -> DataFrame:
    """Revenue, units, line count and mean line value of raw lines per period."""
    df = sales_in_range(sales, date_from, date_to)
    if product_id is not None:
        df = df.where(F.col("product_id") == F.lit(product_id))
    if region_id is not None:
        df = df.where(F.col("region_id") == F.lit(region_id))
    agg = df.groupBy(period_start(F.col("transaction_date"), grain).alias("period")).agg(
        F.sum("total_amount").alias("_revenue"),
        F.sum("quantity").alias("_units"),
        row_count(df).alias("total_orders"),
        value_count(df, "total_amount").alias("_n"),
    )
    return agg.select(
        "period", F.col("_revenue").cast(MONEY).alias("total_revenue"),
        F.col("_units").cast(LongType()).alias("total_units"), "total_orders",
        mean_of(F.col("_revenue"), F.col("_n"), 2, MONEY).alias("avg_order_value"),
    ).orderBy("period")


def distinct_channels(sales: DataFrame) -> DataFrame:
    """Distinct raw channel values, NULL included."""
    return sales.select("channel").distinct()


def distinct_segments(sales: DataFrame) -> DataFrame:
    """Distinct raw customer segments, without NULL or the empty string."""
    return sales.select("customer_segment").where(F.col("customer_segment") != "").distinct()


def overview(daily: DataFrame, products: DataFrame, regions: DataFrame) -> DataFrame:
    """One row: company totals, mean daily averages, product and region counts."""
    totals = daily.agg(
        F.coalesce(F.sum("total_revenue"), dec("0.00")).cast(MONEY).alias("total_revenue"),
        F.coalesce(F.sum("total_orders"), F.lit(0)).cast(LongType()).alias("total_orders"),
        F.coalesce(F.sum("total_units_sold"), F.lit(0)).cast(LongType()).alias("total_units_sold"),
        F.sum("avg_order_value").alias("_aov_sum"),
        value_count(daily, "avg_order_value").alias("_aov_n"),
        F.coalesce(F.sum("gross_profit"), dec("0.00")).cast(MONEY).alias("gross_profit"),
        F.sum("profit_margin").alias("_margin_sum"),
        value_count(daily, "profit_margin").alias("_margin_n"),
    )
    n_products = products.agg(F.count_distinct("id")).scalar()
    n_regions = regions.agg(F.count_distinct("id")).scalar()
    return totals.select(
        "total_revenue", "total_orders", "total_units_sold",
        F.coalesce(mean_of(F.col("_aov_sum"), F.col("_aov_n"), 2, MONEY), dec("0.00").cast(MONEY))
        .alias("avg_order_value"),
        "gross_profit",
        F.coalesce(mean_of(F.col("_margin_sum"), F.col("_margin_n"), 2, PERCENT), dec("0.00").cast(PERCENT))
        .alias("avg_profit_margin"),
        n_products.alias("total_products"), n_regions.alias("active_regions"),
    )


def revenue_trends(daily: DataFrame, grain: str = "monthly", date_from=None, date_to=None) -> DataFrame:
    """Revenue trend per period over an inclusive date range, oldest first."""
    lo = parse_day(date_from, "date_from")
    hi = parse_day(date_to, "date_to")
    if lo is not None:
        daily = daily.where(F.col("metric_date") >= F.lit(lo))
    if hi is not None:
        daily = daily.where(F.col("metric_date") <= F.lit(hi))
    agg = daily.groupBy(period_start(F.col("metric_date"), grain).alias("period")).agg(
        F.coalesce(F.sum("total_revenue"), dec("0.00")).cast(MONEY).alias("revenue"),
        F.coalesce(F.sum("total_units_sold"), F.lit(0)).cast(LongType()).alias("units_sold"),
        F.coalesce(F.sum("total_orders"), F.lit(0)).cast(LongType()).alias("orders"),
        F.sum("avg_order_value").alias("_aov_sum"),
        value_count(daily, "avg_order_value").alias("_aov_n"),
        F.coalesce(F.sum("gross_profit"), dec("0.00")).cast(MONEY).alias("gross_profit"),
    )
    return agg.select(
        "period", "revenue", "units_sold", "orders",
        F.coalesce(mean_of(F.col("_aov_sum"), F.col("_aov_n"), 2, MONEY), dec("0.00").cast(MONEY))
        .alias("avg_order_value"),
        "gross_profit",
    ).orderBy("period")


SORT_KEYS = {
    "revenue": "lifetime_revenue",
    "units": "lifetime_units",
    "profit": "lifetime_profit",
    "margin": "avg_profit_margin",
}


def top_products(daily: DataFrame, products: DataFrame, categories: DataFrame,
                 limit: int = 10, sort_by: str = "revenue") -> DataFrame:
    """The best categorised products by revenue, units, profit or margin, with rank.

    The rank is numbered after the top-k has been taken, so the window sees at most
    ``limit`` rows.
    """
    if sort_by not in SORT_KEYS:
        raise ValueError(f"sort_by must be one of {sorted(SORT_KEYS)}, got {sort_by!r}")
    if not 1 <= limit <= 50:
        raise ValueError(f"limit must be between 1 and 50, got {limit}")
    key = SORT_KEYS[sort_by]
    perf = product_performance(daily, products, categories).drop("cost")
    top = perf.orderBy(F.col(key).desc(), F.col("product_id")).limit(limit)
    ranked = top.withColumn(
        "rank", F.row_number().over(Window.orderBy(F.col(key).desc(), F.col("product_id"))).cast(IntegerType())
    )
    return ranked.select("rank", *[c for c in perf.columns]).orderBy("rank")


def category_performance(daily: DataFrame, products: DataFrame, categories: DataFrame) -> DataFrame:
    """Totals and product count per stored category name, highest revenue first."""
    perf = product_performance(daily, products, categories)
    agg = perf.groupBy("category").agg(
        F.sum("lifetime_revenue").cast(MONEY).alias("total_revenue"),
        F.sum("lifetime_units").cast(LongType()).alias("total_units"),
        F.sum("lifetime_orders").cast(LongType()).alias("total_orders"),
        F.sum("lifetime_profit").cast(MONEY).alias("gross_profit"),
        F.count_distinct("product_id").alias("product_count"),
    )
    return agg.orderBy(F.col("total_revenue").desc(), F.col("category"))


def regional_ranking(daily: DataFrame, regions: DataFrame) -> DataFrame:
    """Every region ranked by lifetime revenue, ties by region id."""
    perf = regional_performance(daily, regions)
    ranked = position_desc(perf, "total_revenue", ["region_id"], "rank")
    return ranked.select("rank", *perf.columns).orderBy("rank")


KPI_PAGE_COLUMNS = (
    "kpi_name", "kpi_value", "kpi_unit", "period_type", "period_start", "period_end",
    "dimension_type", "dimension_value", "previous_value", "change_pct",
)


def list_kpis(kpis: DataFrame, kpi_name: str | None = None, period_type: str | None = None,
              dimension_type: str | None = None, limit: int = 100) -> DataFrame:
    """The newest stored KPI rows matching exact filters."""
    df = kpis
    for col, value in (("kpi_name", kpi_name), ("period_type", period_type),
                       ("dimension_type", dimension_type)):
        if value:
            df = df.where(F.col(col) == F.lit(value))
    order = [F.col("period_start").desc(), F.col("dimension_type").asc_nulls_first(),
             F.col("dimension_value").asc_nulls_first(), F.col("id")]
    return df.orderBy(*order).limit(limit).select(*KPI_PAGE_COLUMNS)


DAILY_PAGE_COLUMNS = (
    "product_id", "region_id", "metric_date", "total_revenue", "total_units_sold", "total_orders",
    "avg_order_value", "avg_discount_pct", "gross_profit", "profit_margin",
)


def list_daily_metrics(daily: DataFrame, product_id: int | None = None, region_id: int | None = None,
                       date_from=None, date_to=None, skip: int = 0, limit: int = 100,
                       after: tuple | None = None) -> DataFrame:
    """A newest-first page of stored daily rows, both dates included; no total."""
    _check_page(skip, limit, 500)
    lo = parse_day(date_from, "date_from")
    hi = parse_day(date_to, "date_to")
    df = daily
    if product_id is not None:
        df = df.where(F.col("product_id") == F.lit(product_id))
    if region_id is not None:
        df = df.where(F.col("region_id") == F.lit(region_id))
    if lo is not None:
        df = df.where(F.col("metric_date") >= F.lit(lo))
    if hi is not None:
        df = df.where(F.col("metric_date") <= F.lit(hi))
    order = [F.col("metric_date").desc(), F.col("region_id").asc_nulls_first(), F.col("id")]
    return _page(df, DAILY_PAGE_KEY, order, skip, limit, after).select(*DAILY_PAGE_COLUMNS)


def channel_distribution(sales: DataFrame, product_id: int | None = None) -> DataFrame:
    """Revenue and line count per raw channel (NULL is its own group)."""
    if product_id is not None:
        sales = sales.where(F.col("product_id") == F.lit(product_id))
    return sales.groupBy("channel").agg(
        F.sum("total_amount").cast(MONEY).alias("revenue"),
        row_count(sales).alias("order_count"),
    )


def discount_impact(sales: DataFrame, product_id: int | None = None) -> DataFrame:
    """Mean line value and line count per discount band; NULL discounts land in ``20%+``."""
    if product_id is not None:
        sales = sales.where(F.col("product_id") == F.lit(product_id))
    agg = sales.groupBy(discount_band(F.col("discount_pct")).alias("discount_bin")).agg(
        F.sum("total_amount").alias("_sum"),
        value_count(sales, "total_amount").alias("_n"),
        row_count(sales).alias("order_count"),
    )
    return agg.select("discount_bin", mean_of(F.col("_sum"), F.col("_n"), 4, RATIO).alias("avg_amount"),
                      "order_count")
