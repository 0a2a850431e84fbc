"""Daily rollups, monthly and category KPIs, and month-over-month changes."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType, LongType

from tillroll.functions.decimals import KPI_VALUE, MONEY, PERCENT, dec, mean_of, percent_of
from tillroll.functions.calendar import month_start
from tillroll.operators.dimensions import categorised_products, product_side, small_dimension
from tillroll.sources.schemas import DAILY_STORE, KPI_KEY, KPI_ROW, KPI_STORE

WIDE_PERCENT = DecimalType(36, 2)
DAILY_COLUMNS = tuple(f.name for f in DAILY_STORE.fields)
DAILY_KEYS = ("product_id", "region_id", "metric_date")
KPI_COLUMNS = tuple(f.name for f in KPI_ROW.fields)
KPI_STORE_COLUMNS = tuple(f.name for f in KPI_STORE.fields)

# The company-wide KPIs: name, measure and unit.
OVERALL_KPIS = (
    ("total_revenue", "revenue", "USD"),
    ("total_units_sold", "units", "units"),
    ("total_orders", "orders", "orders"),
    ("gross_profit", "profit", "USD"),
    ("avg_order_value", "order_value", "USD"),
)
PERIODS = ("daily", "weekly", "monthly", "yearly")


def daily_metrics(transformed: DataFrame) -> DataFrame:
    """One row per product, region and day from transformed sales lines.

    Sums and counts aggregate partially on every task before the shuffle, so the
    best-selling product's lines are combined where they are read.
    """
    agg = transformed.groupBy("product_id", "region_id", F.col("date").alias("metric_date")).agg(
        F.sum("total_amount").alias("_revenue"),
        F.sum("quantity").alias("_units"),
        F.count(F.lit(1)).alias("_orders"),
        F.sum("discount_pct").alias("_discount_sum"),
        F.count("discount_pct").alias("_discount_n"),
        F.sum("gross_profit").alias("_profit"),
    )
    return agg.select(
        "product_id", "region_id", "metric_date",
        F.col("_revenue").cast(MONEY).alias("total_revenue"),
        F.col("_units").cast(LongType()).alias("total_units_sold"),
        F.col("_orders").alias("total_orders"),
        mean_of(F.col("_revenue"), F.col("_orders"), 2, MONEY).alias("avg_order_value"),
        mean_of(F.col("_discount_sum"), F.col("_discount_n"), 2, PERCENT).alias("avg_discount_pct"),
        F.col("_profit").cast(MONEY).alias("gross_profit"),
        F.when(F.col("_revenue") > 0, percent_of(F.col("_profit"), F.col("_revenue"), 2, PERCENT))
        .otherwise(dec("0.00").cast(PERCENT)).alias("profit_margin"),
    )


def daily_metrics_raw(sales: DataFrame, products: DataFrame) -> DataFrame:
    """Bootstrap rollup from raw lines joined to products only, without cleaning.

    NULL and unknown regions form their own groups, the discount mean skips NULLs,
    and the margin is NULL at zero revenue. Lines are summed before the join, so a best
    seller reaches it as one row per region and day.
    """
    costs = products.select(F.col("id").alias("product_id"), F.col("cost").alias("_cost"))
    sums = sales.where(F.col("product_id").isNotNull()).groupBy("product_id", "region_id",
                        F.to_date("transaction_date").alias("metric_date")).agg(
        F.sum("total_amount").alias("_revenue"),
        F.sum("quantity").alias("_units"),
        F.count(F.lit(1)).alias("_orders"),
        F.sum("discount_pct").alias("_discount_sum"),
        F.count("discount_pct").alias("_discount_n"),
    )
    agg = sums.join(product_side(costs), "product_id", "inner")
    profit = (F.col("_revenue") - F.col("_units") * F.col("_cost")).cast(MONEY)
    return agg.select(
        "product_id", "region_id", "metric_date",
        F.col("_revenue").cast(MONEY).alias("total_revenue"),
        F.col("_units").cast(LongType()).alias("total_units_sold"),
        F.col("_orders").alias("total_orders"),
        mean_of(F.col("_revenue"), F.col("_orders"), 2, MONEY).alias("avg_order_value"),
        mean_of(F.col("_discount_sum"), F.col("_discount_n"), 2, PERCENT).alias("avg_discount_pct"),
        profit.alias("gross_profit"),
        percent_of(profit, F.col("_revenue"), 2, PERCENT).alias("profit_margin"),
    )


def _kpi_rows(monthly: DataFrame, specs: Sequence[tuple[str, str, str]], dimension_type: str,
              dimension_value) -> DataFrame:
    """Turn one row per month (and dimension) into one KPI row per (name, value column)."""
    rows = F.inline(F.array(*[
        F.struct(F.lit(name).alias("kpi_name"), F.col(col).cast(KPI_VALUE).alias("kpi_value"),
                 F.lit(unit).alias("kpi_unit"))
        for name, col, unit in specs
    ]))
    return monthly.select("period_start", dimension_value.alias("dimension_value"), rows).select(
        "kpi_name", "kpi_value", "kpi_unit", F.lit("monthly").alias("period_type"),
        "period_start", F.last_day("period_start").alias("period_end"),
        F.lit(dimension_type).alias("dimension_type"), "dimension_value",
    )


def monthly_kpis(daily: DataFrame) -> DataFrame:
    """Five company-wide KPI rows per month; NULL measures count as 0.

    Order value is month revenue over month orders, 0 without orders.
    """
    monthly = daily.groupBy(month_start(F.col("metric_date")).alias("period_start")).agg(
        F.coalesce(F.sum("total_revenue"), dec("0.00")).alias("revenue"),
        F.coalesce(F.sum("total_units_sold"), F.lit(0)).alias("units"),
        F.coalesce(F.sum("total_orders"), F.lit(0)).alias("orders"),
        F.coalesce(F.sum("gross_profit"), dec("0.00")).alias("profit"),
    ).withColumn(
        "order_value",
        F.when(F.col("orders") != 0, mean_of(F.col("revenue"), F.col("orders"), 4, KPI_VALUE))
        .otherwise(dec("0").cast(KPI_VALUE)),
    )
    return _kpi_rows(monthly, OVERALL_KPIS, "overall", F.lit("all"))


def monthly_kpis_bootstrap(daily: DataFrame) -> DataFrame:
    """Four KPI rows per month where order value is the mean of daily order values."""
    monthly = daily.groupBy(month_start(F.col("metric_date")).alias("period_start")).agg(
        F.sum("total_revenue").alias("revenue"),
        F.sum("total_units_sold").alias("units"),
        F.sum("gross_profit").alias("profit"),
        F.sum("avg_order_value").alias("_aov_sum"),
        F.count("avg_order_value").alias("_aov_n"),
    ).withColumn("order_value", mean_of(F.col("_aov_sum"), F.col("_aov_n"), 2, KPI_VALUE))
    specs = [
        ("total_revenue", "revenue", "USD"),
        ("total_units_sold", "units", "units"),
        ("gross_profit", "profit", "USD"),
        ("avg_order_value", "order_value", "USD"),
    ]
    return _kpi_rows(monthly, specs, "overall", F.lit("all"))


def category_kpis(daily: DataFrame, products: DataFrame, categories: DataFrame) -> DataFrame:
    """Monthly revenue per stored category name, as KPI rows.

    Daily rows are first summed per product and month, then joined to the product's
    category, so the join sees one row per product-month rather than per day.
    """
    per_product = daily.groupBy("product_id", month_start(F.col("metric_date")).alias("period_start")).agg(
        F.sum("total_revenue").alias("revenue")
    )
    prods = categorised_products(products, categories, F.col("id").alias("product_id"), "category_id")
    monthly = per_product.join(prods, "product_id", "inner").groupBy("period_start", "category_name").agg(
        F.sum("revenue").alias("revenue")
    )
    return _kpi_rows(monthly, [("category_revenue", "revenue", "USD")], "category",
                     F.col("category_name"))


def all_period_kpis(daily: DataFrame, products: DataFrame, categories: DataFrame, regions: DataFrame) -> DataFrame:
    """The company-wide KPIs per day, week, month and year, overall and per category, region and product.

    Each row carries the value of the period just before it and the change from it. A daily row whose
    category, region or product is unknown is left out of that dimension only. Rows are summed per day and
    dimension value first; the longer periods are built from those sums.
    """
    cats = categories.select(F.col("id").alias("category_id"), F.col("name").alias("_category"))
    prods = products.select(F.col("id").alias("product_id"), F.col("sku").alias("_product"), "category_id").join(
        small_dimension(cats), "category_id", "left").drop("category_id")
    regs = regions.select(F.col("id").alias("region_id"), F.col("name").alias("_region"))
    named = daily.join(product_side(prods), "product_id", "left").join(small_dimension(regs), "region_id", "left")
    dimensions = [("overall", F.lit("all")), *((name, F.col(f"_{name}")) for name in ("category", "region", "product"))]
    series = F.inline(F.array(*[F.struct(F.lit(name).alias("dimension_type"), value.alias("dimension_value"))
                                for name, value in dimensions]))
    stored = {"revenue": "total_revenue", "units": "total_units_sold", "orders": "total_orders", "profit": "gross_profit"}
    per_day = named.select("metric_date", *[F.col(c).alias(m) for m, c in stored.items()], series).where(
        F.col("dimension_value").isNotNull()).groupBy("dimension_type", "dimension_value", "metric_date").agg(
        *[F.sum(m).alias(m) for m in stored])

    day = F.col("metric_date")
    week, month, year = (F.trunc(day, unit) for unit in ("week", "month", "year"))
    spans = [(day, day, F.date_sub(day, 1)), (week, F.date_add(week, 6), F.date_sub(week, 7)),
             (month, F.last_day(month), F.add_months(month, -1)),
             (year, F.date_sub(F.add_months(year, 12), 1), F.add_months(year, -12))]
    periods = F.inline(F.array(*[
        F.struct(F.lit(name).alias("period_type"), start.alias("period_start"), end.alias("period_end"), before.alias("_before"))
        for name, (start, end, before) in zip(PERIODS, spans)]))
    key = ("dimension_type", "dimension_value", "period_type", "period_start", "period_end", "_before")
    totals = per_day.select("dimension_type", "dimension_value", *stored, periods).groupBy(*key).agg(
        *[F.coalesce(F.sum(m), F.lit(0)).alias(m) for m in stored])
    order_value = F.when(F.col("orders") != 0, mean_of(F.col("revenue"), F.col("orders"), 4, KPI_VALUE)).otherwise(F.lit(0))
    values = F.struct(*[value.cast(KPI_VALUE).alias(m) for m, value in
                        (*((m, F.col(m)) for m in stored), ("order_value", order_value))])

    one_series = Window.partitionBy("dimension_type", "dimension_value", "period_type").orderBy("period_start")
    valued = totals.select(*key, values.alias("_now")).withColumn("_last", F.lag(F.struct("period_start", "_now")).over(one_series))
    previous = F.when(F.col("_last.period_start") == F.col("_before"), F.col("_last._now"))
    rows = F.inline(F.array(*[
        F.struct((F.when(F.col("dimension_type") == "category", "category_revenue").otherwise(name)
                  if measure == "revenue" else F.lit(name)).alias("kpi_name"),
                 F.col("_now").getField(measure).alias("kpi_value"), F.lit(unit).alias("kpi_unit"),
                 previous.getField(measure).alias("previous_value"))
        for name, measure, unit in OVERALL_KPIS]))
    change = percent_of(F.col("kpi_value") - F.col("previous_value"), F.col("previous_value"), 2, WIDE_PERCENT,
                        part_scale=4, whole_scale=4)
    return valued.select(*key, rows).select(*KPI_COLUMNS, "previous_value", change.try_cast(MONEY).alias("change_pct"))


def kpi_changes(kpis: DataFrame, updated_col: str | None = None) -> DataFrame:
    """Set previous value and change from the same series one calendar month earlier.

    The match is an equi-join on the series columns and the shifted month; plain
    equality means a NULL dimension never matches. Rows without a match keep their
    stored previous value and change. A change too large for the column is NULL.
    ``updated_col`` names an extra column that says which rows had a match.
    """
    cur = kpis.select(*KPI_STORE_COLUMNS).alias("cur")
    prev = kpis.select(
        "kpi_name", "period_type", "dimension_type", "dimension_value",
        F.add_months("period_start", 1).alias("_next_start"),
        F.col("kpi_value").alias("_prev_value"),
        F.lit(True).alias("_matched"),
    ).alias("prev")
    cond = [
        F.col("cur.kpi_name") == F.col("prev.kpi_name"),
        F.col("cur.period_type") == F.col("prev.period_type"),
        F.col("cur.dimension_type") == F.col("prev.dimension_type"),
        F.col("cur.dimension_value") == F.col("prev.dimension_value"),
        F.col("cur.period_start") == F.col("prev._next_start"),
    ]
    joined = cur.join(prev, cond, "left")
    matched = F.col("_matched").isNotNull()
    pv = F.col("_prev_value")
    change = F.when(
        pv.isNotNull() & (pv != 0) & F.col("cur.kpi_value").isNotNull(),
        percent_of(F.col("cur.kpi_value") - pv, pv, 2, WIDE_PERCENT, part_scale=4, whole_scale=4),
    )
    return joined.select(
        *[F.col(f"cur.{c}") for c in KPI_COLUMNS],
        F.when(matched, pv).otherwise(F.col("cur.previous_value")).cast(KPI_VALUE).alias("previous_value"),
        F.when(matched, change.try_cast(PERCENT)).otherwise(F.col("cur.change_pct")).alias("change_pct"),
        *([matched.alias(updated_col)] if updated_col else []),
    )


def upsert_daily_metrics(target: DataFrame, updates: DataFrame) -> DataFrame:
    """Insert new keys, replace all measures of matched keys, keep the rest.

    Keys match with NULL equal to NULL. Update keys must be unique, as a rollup's are.
    """
    keys = DAILY_KEYS
    tgt = target.select(*DAILY_COLUMNS)
    upd = updates.select(*DAILY_COLUMNS)
    cond = [tgt[k].eqNullSafe(upd[k]) for k in keys]
    kept = tgt.join(upd, cond, "left_anti")
    return kept.unionByName(upd).select(*[F.col(f.name).cast(f.dataType) for f in DAILY_STORE.fields])


def upsert_kpis(target: DataFrame, updates: DataFrame) -> DataFrame:
    """Merge KPI rows: a match replaces only ``kpi_value``; new rows get no history.

    A full outer join with presence flags, so an update to NULL still replaces.
    """
    keys = KPI_KEY
    tgt = target.select(*KPI_STORE_COLUMNS, F.lit(True).alias("_in_target")).alias("t")
    upd = updates.select(
        *keys, "kpi_value", "kpi_unit", "period_end", F.lit(True).alias("_in_updates")
    ).alias("u")
    cond = [F.col(f"t.{k}").eqNullSafe(F.col(f"u.{k}")) for k in keys]
    j = tgt.join(upd, cond, "full")
    in_t = F.col("t._in_target").isNotNull()
    in_u = F.col("u._in_updates").isNotNull()

    def pick(col: str):
        return F.when(in_t, F.col(f"t.{col}")).otherwise(F.col(f"u.{col}"))

    return j.select(
        pick("kpi_name").alias("kpi_name"),
        F.when(in_u, F.col("u.kpi_value")).otherwise(F.col("t.kpi_value")).cast(KPI_VALUE).alias("kpi_value"),
        pick("kpi_unit").alias("kpi_unit"),
        pick("period_type").alias("period_type"),
        pick("period_start").alias("period_start"),
        pick("period_end").alias("period_end"),
        pick("dimension_type").alias("dimension_type"),
        pick("dimension_value").alias("dimension_value"),
        F.when(in_t, F.col("t.previous_value")).cast(KPI_VALUE).alias("previous_value"),
        F.when(in_t, F.col("t.change_pct")).cast(PERCENT).alias("change_pct"),
    )


def rollup_drift(stored: DataFrame, computed: DataFrame) -> DataFrame:
    """Per month, how far stored daily rows have drifted from freshly computed ones.

    Rows meet on product, region and day, NULL equal to NULL. A stored row differs when any
    measure does; stored rows sharing a key each count. Rows without a day are in a month of NULL.
    """
    key = DAILY_COLUMNS[:3]
    measures = F.struct(*[F.col(c).cast("decimal(38,4)").alias(c) for c in DAILY_COLUMNS[3:]])
    sides = [rows.select(*key, "total_revenue", measures.alias("_measures"), F.lit(is_stored).alias("_stored"))
             for rows, is_stored in ((stored, True), (computed, False))]
    same_key = Window.partitionBy(*key)
    other = F.max(F.when(~F.col("_stored"), F.col("_measures"))).over(same_key)
    rows = sides[0].unionByName(sides[1]).withColumns(
        {"_computed": other, "_has_stored": F.max("_stored").over(same_key)})
    is_stored, matched = F.col("_stored"), F.col("_computed").isNotNull()
    revenue = lambda side: F.coalesce(F.sum(F.when(side, F.col("total_revenue"))), dec("0.00")).cast(MONEY)
    return rows.groupBy(month_start(F.col("metric_date")).alias("month")).agg(
        F.count_if(is_stored).alias("stored_rows"),
        F.count_if(~is_stored).alias("computed_rows"),
        F.count_if(is_stored & ~matched).alias("only_stored"),
        F.count_if(~is_stored & ~F.col("_has_stored")).alias("only_computed"),
        F.count_if(is_stored & matched & ~F.col("_measures").eqNullSafe(F.col("_computed"))).alias("differing"),
        revenue(is_stored).alias("stored_revenue"),
        revenue(~is_stored).alias("computed_revenue"),
    )


def kpi_restatements(before: DataFrame, after: DataFrame) -> DataFrame:
    """The KPI figures that differ between two states of the KPI table.

    Rows meet on series and period, NULL equal to NULL. A figure is ``removed``, ``added`` or, where its value differs
    (NULL from any number), ``changed``. Rows of ``before`` sharing a key each count.
    """
    sides = [rows.select(*KPI_KEY, F.col("kpi_value").cast(KPI_VALUE).alias("value"), F.lit(True).alias("held")).alias(name)
             for name, rows in (("old", before), ("new", after))]
    same_key = [F.col(f"old.{k}").eqNullSafe(F.col(f"new.{k}")) for k in KPI_KEY]
    in_old, in_new = F.col("old.held").isNotNull(), F.col("new.held").isNotNull()
    status = F.when(~in_new, "removed").when(~in_old, "added").when(
        ~F.col("old.value").eqNullSafe(F.col("new.value")), "changed")
    return sides[0].join(sides[1], same_key, "full").select(
        *[F.when(in_old, F.col(f"old.{k}")).otherwise(F.col(f"new.{k}")).alias(k) for k in KPI_KEY],
        status.alias("status"), F.col("old.value").alias("old_value"), F.col("new.value").alias("new_value"),
    ).where(F.col("status").isNotNull())
