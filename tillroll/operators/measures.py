"""The BI model's measures, evaluated as Spark aggregates.

A BI tool evaluates each measure in a filter context. Here the context becomes plain
arguments: ``by``, the grouping columns, and ``filters``, values to keep. Every
time-intelligence measure first collapses the rollup to one row per group and day or
month. Running and rolling values are computed on the days with sales only; the days
between them are filled in afterwards, as the result is written out.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType

from tillroll.functions.calendar import month_start
from tillroll.functions.decimals import KPI_VALUE, MONEY, RATIO, dec, mean_of, percent_of, round_ratio
from tillroll.operators import dimensions
from tillroll.operators.dimensions import categorised_products, small_dimension
from tillroll.operators.ranking import dense_rank_desc
from tillroll.operators.reports import growth_pct


# Columns a measure can be grouped or filtered by; ``category`` needs ``with_category`` first.
PERIOD_COLUMNS = ("date", "month", "year")
CONTEXT_COLUMNS = ("product_id", "region_id", "category", *PERIOD_COLUMNS)


def with_category(daily: DataFrame, products: DataFrame, categories: DataFrame) -> DataFrame:
    """The rollup with each row's stored category name, NULL for unknown or uncategorised products."""
    named = categorised_products(products, categories, F.col("id").alias("product_id"), "category_id")
    names = named.groupBy("product_id").agg(F.min("category_name").alias("category"))
    return daily.join(small_dimension(names), "product_id", "left")


def _context_column(name: str, day: str = "metric_date"):
    """A context column, derived from the table's own columns."""
    derived = {"date": F.col, "month": lambda d: month_start(F.col(d)), "year": F.year}
    return derived[name](day) if name in derived else F.col(name)


def _filtered(df: DataFrame, filters: dict, day: str = "metric_date") -> DataFrame:
    """Rows whose context columns hold one of the wanted values, None standing for NULL."""
    for name, value in filters.items():
        values = list(value) if isinstance(value, (list, tuple, set)) else [value]
        column = _context_column(name, day)
        wanted = column.isin([v for v in values if v is not None])
        df = df.where(wanted | column.isNull() if None in values else wanted)
    return df


def in_context(daily: DataFrame, by: tuple[str, ...] = (), filters: dict | None = None) -> DataFrame:
    """The rollup with the context columns ``by`` added and ``filters`` applied.

    A filter value may be a single value or a list of values; filters on plain
    columns reach the Parquet scan.
    """
    unknown = [c for c in (*by, *(filters or {})) if c not in CONTEXT_COLUMNS]
    if unknown:
        raise ValueError(f"unknown context columns {unknown}; use {list(CONTEXT_COLUMNS)}")
    daily = _filtered(daily, filters or {})
    derived = {c: _context_column(c) for c in by if c in PERIOD_COLUMNS}
    return daily.withColumns(derived) if derived else daily


def _rows_in_context(daily: DataFrame, by: tuple[str, ...], filters: dict | None) -> DataFrame:
    """The rollup in context but for filters on periods, which ``_shown`` applies to the result."""
    return in_context(daily, by, {c: v for c, v in (filters or {}).items() if c not in PERIOD_COLUMNS})


def _shown(periods: DataFrame, by: tuple[str, ...], filters: dict | None) -> DataFrame:
    """The periods that the filters name, in order. Applied last, since hidden periods still count in the others' values."""
    period = "date" if "date" in periods.columns else "month"
    named = {c: v for c, v in (filters or {}).items() if c in PERIOD_COLUMNS}
    if period == "month" and "date" in named:
        raise ValueError("a monthly measure takes no filter on date; use month or year")
    return _filtered(periods, named, period).orderBy(*by, period)


def measure_totals(daily: DataFrame, by: tuple[str, ...] = ("region_id", "month"),
                   filters: dict | None = None) -> DataFrame:
    """Total revenue, gross profit, total orders and total units per ``by`` group."""
    return in_context(daily, by, filters).groupBy(*by).agg(
        F.sum("total_revenue").cast(MONEY).alias("total_revenue"),
        F.sum("gross_profit").cast(MONEY).alias("gross_profit"),
        F.sum("total_orders").cast(LongType()).alias("total_orders"),
        F.sum("total_units_sold").cast(LongType()).alias("total_units_sold"),
    )


def measure_ratios(daily: DataFrame, by: tuple[str, ...] = ("region_id", "month"),
                   filters: dict | None = None) -> DataFrame:
    """Weighted margin, mean daily margin, order value, units per order and mean discount."""
    agg = in_context(daily, by, filters).groupBy(*by).agg(
        F.sum("total_revenue").alias("_revenue"),
        F.sum("gross_profit").alias("_profit"),
        F.sum("total_orders").alias("_orders"),
        F.sum("total_units_sold").alias("_units"),
        F.sum("profit_margin").alias("_margin_sum"),
        F.count("profit_margin").alias("_margin_n"),
        F.sum("avg_discount_pct").alias("_discount_sum"),
        F.count("avg_discount_pct").alias("_discount_n"),
    )
    return agg.select(
        *by,
        percent_of(F.col("_profit"), F.col("_revenue"), 4, RATIO).alias("profit_margin_pct"),
        mean_of(F.col("_margin_sum"), F.col("_margin_n"), 4, RATIO).alias("avg_profit_margin"),
        round_ratio(F.col("_revenue"), F.col("_orders"), 4, RATIO, num_scale=2, den_scale=0)
        .alias("avg_order_value"),
        round_ratio(F.col("_units"), F.col("_orders"), 4, RATIO, num_scale=0, den_scale=0)
        .alias("avg_units_per_order"),
        mean_of(F.col("_discount_sum"), F.col("_discount_n"), 4, RATIO).alias("avg_discount_pct"),
    )


def _groups(daily: DataFrame, by: tuple[str, ...]) -> DataFrame:
    """One row per ``by`` group present in the rollup (a single empty group when ``by`` is empty)."""
    if not by:
        return daily.sparkSession.range(1).select()
    return daily.select(*by).distinct()


def _beside(left: DataFrame, right: DataFrame, by: tuple[str, ...], on: str) -> DataFrame:
    """Left join on ``on`` and the context columns, where a NULL group meets itself."""
    keys = [*by, on]
    named = right.withColumnsRenamed({k: f"_right_{k}" for k in keys})
    match = [F.col(k).eqNullSafe(F.col(f"_right_{k}")) for k in by] + [F.col(on) == F.col(f"_right_{on}")]
    return left.join(named, match, "left").drop(*[f"_right_{k}" for k in keys])


def daily_revenue(daily: DataFrame, by: tuple[str, ...] = (), filters: dict | None = None) -> DataFrame:
    """Revenue for every calendar day of the rollup's span and every ``by`` group.

    NULL on days without revenue. The calendar is exploded per group, so the spine
    grows with groups x days, never with the rollup's rows.
    """
    scoped = _rows_in_context(daily, by, filters)
    per_day = scoped.groupBy(*by, F.col("metric_date").alias("date")).agg(
        F.sum("total_revenue").cast(MONEY).alias("revenue")
    )
    first = daily.agg(F.min("metric_date")).scalar()
    last = daily.agg(F.max("metric_date")).scalar()
    days = _groups(scoped, by).select(*by, F.explode(F.sequence(first, last)).alias("date"))
    return _beside(days, per_day, by, "date")


def monthly_revenue(daily: DataFrame, by: tuple[str, ...] = (), filters: dict | None = None) -> DataFrame:
    """Revenue for every calendar month of the rollup's span and every ``by`` group."""
    scoped = _rows_in_context(daily, by, filters)
    per_month = scoped.groupBy(*by, month_start(F.col("metric_date")).alias("_m")).agg(
        F.sum("total_revenue").cast(MONEY).alias("revenue")
    ).withColumnRenamed("_m", "month")
    first = daily.agg(F.min(month_start(F.col("metric_date")))).scalar()
    last = daily.agg(F.max(month_start(F.col("metric_date")))).scalar()
    months = _groups(scoped, by).select(
        *by, F.explode(F.sequence(first, last, F.expr("INTERVAL 1 MONTH"))).alias("month"))
    return _beside(months, per_month, by, "month")


def _stretches(daily: DataFrame, by: tuple[str, ...], filters: dict | None, leaves_after: int = 0) -> DataFrame:
    """The days on which a group's measure can change, each with the calendar days until the next one.

    These are the days with sales and, with ``leaves_after``, those on which a sale drops out of a window of
    that many days. ``_from`` and ``_to`` bound a day's stretch; the first one starts with the rollup's span.
    """
    first = daily.agg(F.min("metric_date")).scalar()
    last = daily.agg(F.max("metric_date")).scalar()
    days = _rows_in_context(daily, by, filters).groupBy(*by, F.col("metric_date").alias("date")).agg(
        F.sum("total_revenue").cast(MONEY).alias("revenue"))
    none = F.lit(None).cast(MONEY).alias("revenue")
    if not by:  # the whole company has a calendar even where no row passes the filters
        days = days.unionByName(daily.sparkSession.range(1).select(first.alias("date"), none))
    if leaves_after:
        days = days.select(*by, F.inline(F.array(
            F.struct("date", "revenue"), F.struct(F.date_add("date", leaves_after).alias("date"), none))))
    order = Window.partitionBy(*by).orderBy("date", F.col("revenue").asc_nulls_first())
    return days.select(
        *by, "date", "revenue",
        F.when(F.row_number().over(order) == 1, first).otherwise(F.col("date")).alias("_from"),
        F.least(F.date_sub(F.lead("date").over(order), 1), last).alias("_to"),  # least skips the last day's NULL
    ).where("_from <= _to")


def _every_day(stretches: DataFrame, by: tuple[str, ...], out: str, period: str | None = None) -> DataFrame:
    """One row per group and calendar day, with ``out`` as of the latest change, within ``period`` if given."""
    days = stretches.withColumn("_day", F.explode(F.sequence("_from", "_to")))
    holds = F.col("_day") >= F.col("date")
    if period:
        holds &= F.trunc("_day", period) == F.trunc("date", period)
    return days.select(*by, F.col("_day").alias("date"), F.when(F.col("_day") == F.col("date"), F.col("revenue")).alias("revenue"),
                       F.when(holds, F.col(out)).alias(out))


def _running(daily: DataFrame, period: str, out: str, by: tuple[str, ...], filters: dict | None) -> DataFrame:
    w = Window.partitionBy(*by, F.trunc("date", period)).orderBy("date")
    sums = _stretches(daily, by, filters).withColumn(out, F.sum("revenue").over(w).cast(MONEY))
    return _shown(_every_day(sums, by, out, period), by, filters)


def revenue_mtd(daily: DataFrame, by: tuple[str, ...] = (), filters: dict | None = None) -> DataFrame:
    """Revenue month to date for every day, carried over days without sales."""
    return _running(daily, "month", "revenue_mtd", by, filters)


def revenue_ytd(daily: DataFrame, by: tuple[str, ...] = (), filters: dict | None = None) -> DataFrame:
    """Revenue year to date for every day."""
    return _running(daily, "year", "revenue_ytd", by, filters)


def revenue_prev_month(daily: DataFrame, by: tuple[str, ...] = (), filters: dict | None = None) -> DataFrame:
    """Each month's revenue beside the preceding calendar month's."""
    months = monthly_revenue(daily, by, filters)
    prev = F.lag("revenue").over(Window.partitionBy(*by).orderBy("month"))
    return _shown(months.select(*by, "month", "revenue", prev.alias("prev_month_revenue")), by, filters)


def revenue_mom_growth(daily: DataFrame, by: tuple[str, ...] = (), filters: dict | None = None) -> DataFrame:
    """Month-over-month revenue growth in percent."""
    return revenue_prev_month(daily, by, filters).withColumn(
        "growth_pct", growth_pct(F.col("revenue"), F.col("prev_month_revenue"))
    )


def revenue_last_year(daily: DataFrame, by: tuple[str, ...] = (), grain: str = "monthly",
                      filters: dict | None = None) -> DataFrame:
    """Each period's revenue beside that of the same period a year earlier.

    ``grain`` is ``monthly`` (the same calendar month) or ``daily`` (the same date a
    year earlier, where 29 February looks back to 28 February).
    """
    if grain == "monthly":
        months = monthly_revenue(daily, by, filters)
        year_ago = F.lag("revenue", 12).over(Window.partitionBy(*by).orderBy("month"))
        return _shown(months.select(*by, "month", "revenue", year_ago.alias("revenue_last_year")), by, filters)
    if grain == "daily":
        days = daily_revenue(daily, by, filters)
        earlier = days.select(*by, F.col("date").alias("_earlier"), F.col("revenue").alias("revenue_last_year"))
        joined = _beside(days.withColumn("_earlier", F.add_months("date", -12)), earlier, by, "_earlier")
        return _shown(joined.select(*by, "date", "revenue", "revenue_last_year"), by, filters)
    raise ValueError(f"grain must be 'monthly' or 'daily', got {grain!r}")


def revenue_yoy_growth(daily: DataFrame, by: tuple[str, ...] = (), grain: str = "monthly",
                       filters: dict | None = None) -> DataFrame:
    """Year-over-year revenue growth per period in percent."""
    return revenue_last_year(daily, by, grain, filters).withColumn(
        "growth_pct", growth_pct(F.col("revenue"), F.col("revenue_last_year"))
    )


def rolling_daily_mean(daily: DataFrame, days: int, out: str, by: tuple[str, ...] = (),
                       filters: dict | None = None) -> DataFrame:
    """Mean of the non-NULL daily revenue over the ``days`` calendar days ending on each date."""
    if days < 1:
        raise ValueError(f"days must be >= 1, got {days}")
    w = Window.partitionBy(*by).orderBy(F.unix_date("date")).rangeBetween(-(days - 1), 0)
    means = _stretches(daily, by, filters, leaves_after=days).withColumn(
        out, mean_of(F.sum("revenue").over(w), F.count("revenue").over(w), 4, RATIO))
    return _shown(_every_day(means, by, out), by, filters)


def revenue_7d_avg(daily: DataFrame, by: tuple[str, ...] = (), filters: dict | None = None) -> DataFrame:
    """Rolling seven-day mean of daily revenue, skipping days without sales."""
    return rolling_daily_mean(daily, 7, "revenue_7d_avg", by, filters)


def revenue_30d_avg(daily: DataFrame, by: tuple[str, ...] = (), filters: dict | None = None) -> DataFrame:
    """Rolling thirty-day mean of daily revenue, skipping days without sales."""
    return rolling_daily_mean(daily, 30, "revenue_30d_avg", by, filters)


def time_measures(daily: DataFrame, by: tuple[str, ...] = (), filters: dict | None = None) -> DataFrame:
    """All time measures side by side: one row per ``by`` group and calendar month of the rollup's span.

    The running and rolling ones are as of the month's last day, or the rollup's latest day if earlier.
    The windows run over each group's days with sales and one row for the end of each month.
    """
    scoped = _rows_in_context(daily, by, filters)
    sold = scoped.groupBy(*by, F.col("metric_date").alias("date")).agg(F.sum("total_revenue").cast(MONEY).alias("revenue"))
    first = daily.agg(F.min(month_start(F.col("metric_date")))).scalar()
    last = daily.agg(F.max("metric_date")).scalar()
    month_ends = _groups(scoped, by).select(
        *by, F.explode(F.sequence(first, last, F.expr("INTERVAL 1 MONTH"))).alias("date"),
    ).select(*by, F.least(F.last_day("date"), last).alias("date"), F.lit(None).cast(MONEY).alias("revenue"), F.lit(True).alias("_end"))
    days = sold.withColumn("_end", F.lit(False)).unionByName(month_ends).withColumns(
        {"month": month_start(F.col("date")), "_year": F.year("date")})

    def to_date(*within: str):
        return Window.partitionBy(*by, *within).orderBy("date").rangeBetween(
            Window.unboundedPreceding, Window.currentRow)

    def mean_over(length: int):
        w = Window.partitionBy(*by).orderBy(F.unix_date("date")).rangeBetween(-(length - 1), 0)
        return mean_of(F.sum("revenue").over(w), F.count("revenue").over(w), 4, RATIO)

    ends = days.select(
        *by, "month", F.sum("revenue").over(to_date("month")).cast(MONEY).alias("revenue"),
        F.sum("revenue").over(to_date("_year")).cast(MONEY).alias("revenue_ytd"),
        mean_over(7).alias("revenue_7d_avg"), mean_over(30).alias("revenue_30d_avg"), "_end",
    ).where("_end")
    months = Window.partitionBy(*by).orderBy("month")
    beside = ends.withColumns({"prev_month_revenue": F.lag("revenue").over(months),
                               "revenue_last_year": F.lag("revenue", 12).over(months)})
    return _shown(beside.select(
        *by, "month", "revenue", "prev_month_revenue",
        growth_pct(F.col("revenue"), F.col("prev_month_revenue")).alias("mom_growth_pct"),
        "revenue_last_year",
        growth_pct(F.col("revenue"), F.col("revenue_last_year")).alias("yoy_growth_pct"),
        "revenue_ytd", "revenue_7d_avg", "revenue_30d_avg",
    ), by, filters)


def product_count(products: DataFrame, categories: DataFrame) -> DataFrame:
    """Catalogue products per category, unaffected by sales, region or date."""
    prods = categorised_products(products, categories, "id", "category_id")
    return prods.groupBy("category_id", F.col("category_name").alias("category")).agg(
        F.count_distinct("id").alias("product_count")
    )


def revenue_by_name(daily: DataFrame, products: DataFrame) -> DataFrame:
    """Lifetime revenue per exact product name; names without sales at 0.

    Daily rows are summed per product id before the join to names.
    """
    per_product = daily.groupBy("product_id").agg(F.sum("total_revenue").alias("_revenue"))
    named = products.select(F.col("id").alias("product_id"), F.col("name").alias("product_name"))
    joined = named.join(per_product, "product_id", "left")
    return joined.groupBy("product_name").agg(
        F.coalesce(F.sum("_revenue"), dec("0.00")).cast(MONEY).alias("revenue")
    )


def product_revenue_rank(daily: DataFrame, products: DataFrame) -> DataFrame:
    """Dense rank of product names by lifetime revenue, highest first."""
    return dense_rank_desc(revenue_by_name(daily, products), "revenue", "revenue_rank")


def top_n_revenue(daily: DataFrame, products: DataFrame, n: int = 10) -> DataFrame:
    """Combined revenue of the n highest-earning names, every name tied at the cut included.

    The n-th highest revenue comes from a distributed top-k; names at or above it
    are then summed, so ties never need a global sort.
    """
    if n < 1:
        raise ValueError(f"n must be >= 1, got {n}")
    names = revenue_by_name(daily, products)
    top = names.orderBy(F.col("revenue").desc()).limit(n)
    cut = top.agg(F.min("revenue")).scalar()
    kept = names.where(F.col("revenue") >= cut)
    return kept.agg(
        F.lit(n).cast(IntegerType()).alias("n"),
        F.count(F.lit(1)).alias("names_included"),
        F.coalesce(F.sum("revenue"), dec("0.00")).cast(MONEY).alias("revenue"),
    )


def product_revenue_share(daily: DataFrame, products: DataFrame, regions: DataFrame) -> DataFrame:
    """Each product's percentage of its region's revenue (known products and regions)."""
    regs = small_dimension(regions.select(F.col("id").alias("region_id")))
    prods = products.select(F.col("id").alias("product_id"))
    per = (
        daily.join(regs, "region_id", "left_semi")
        .groupBy("product_id", "region_id").agg(F.sum("total_revenue").cast(MONEY).alias("revenue"))
        .join(prods, "product_id", "left_semi")
    )
    region_total = per.groupBy("region_id").agg(F.sum("revenue").alias("_region_revenue"))
    # One row per known region: as small as the region table, whose size was checked.
    if dimensions.files_within(regions, dimensions.BROADCAST_FILE_BYTES):
        region_total = F.broadcast(region_total)
    return per.join(region_total, "region_id").select(
        "product_id", "region_id", "revenue",
        percent_of(F.col("revenue"), F.col("_region_revenue"), 4, RATIO).alias("share_pct"),
    )


def category_revenue(daily: DataFrame, products: DataFrame, categories: DataFrame,
                     regions: DataFrame) -> DataFrame:
    """Revenue per stored category name and known region."""
    regs = small_dimension(regions.select(F.col("id").alias("region_id")))
    per = daily.join(regs, "region_id", "left_semi").groupBy("product_id", "region_id").agg(
        F.sum("total_revenue").alias("_revenue")
    )
    prods = categorised_products(products, categories, F.col("id").alias("product_id"), "category_id")
    return per.join(prods, "product_id").groupBy(F.col("category_name").alias("category"), "region_id").agg(
        F.sum("_revenue").cast(MONEY).alias("revenue")
    )


def category_share(daily: DataFrame, products: DataFrame, categories: DataFrame) -> DataFrame:
    """Each category's percentage of all revenue, uncategorised rows included in the whole."""
    per_product = daily.groupBy("product_id").agg(F.sum("total_revenue").alias("_revenue"))
    whole = per_product.agg(F.sum("_revenue")).scalar()
    prods = categorised_products(products, categories, F.col("id").alias("product_id"), "category_id")
    per_cat = per_product.join(prods, "product_id").groupBy(F.col("category_name").alias("category")).agg(
        F.sum("_revenue").cast(MONEY).alias("revenue")
    )
    return per_cat.select("category", "revenue",
                          percent_of(F.col("revenue"), whole, 4, RATIO).alias("share_pct"))


def discount_revenue_impact(sales: DataFrame) -> DataFrame:
    """Revenue given away through discounts per month, over raw lines as stored."""
    given = F.col("unit_price") * F.col("quantity") * F.col("discount_pct")
    return sales.groupBy(month_start(F.col("transaction_date")).alias("month")).agg(
        F.round(F.sum(given) * dec("0.01"), 4).cast(KPI_VALUE).alias("discount_given")
    )


def date_dimension(start: dt.date | str, end: dt.date | str, spark) -> DataFrame:
    """A calendar table: one row per day with names, quarter, Sunday-based week and weekend flag."""
    days = spark.range(1).select(
        F.explode(F.sequence(F.lit(start).cast("date"), F.lit(end).cast("date"))).alias("date")
    )
    return calendar_columns(days)


def calendar_columns(days: DataFrame) -> DataFrame:
    d = F.col("date")
    week = F.floor((F.dayofyear(d) + F.dayofweek(F.trunc(d, "year")) - 2) / 7) + 1
    return days.select(
        "date",
        F.year(d).alias("year"),
        F.month(d).alias("month"),
        F.date_format(d, "MMMM").alias("month_name"),
        F.concat(F.lit("Q"), F.quarter(d).cast("string")).alias("quarter"),
        week.cast(IntegerType()).alias("week_number"),
        F.dayofweek(d).alias("weekday"),
        F.date_format(d, "EEEE").alias("day_name"),
        F.date_format(d, "yyyy-MM").alias("year_month"),
        F.dayofweek(d).isin(1, 7).alias("is_weekend"),
    )


def rollup_calendar(daily: DataFrame) -> DataFrame:
    """The calendar table over the rollup's own date span."""
    first = daily.agg(F.min("metric_date")).scalar()
    last = daily.agg(F.max("metric_date")).scalar()
    days = daily.sparkSession.range(1).select(F.explode(F.sequence(first, last)).alias("date"))
    return calendar_columns(days)
