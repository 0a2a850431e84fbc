"""Dashboard analyses as tables: margin bands, score cards, shares, ladders and growth."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType, IntegerType, LongType

from tillroll.functions.calendar import hour_floor, month_start, wall_clock_micros
from tillroll.functions.decimals import KPI_VALUE, MONEY, PERCENT, RATIO, dec, percent_of, round_ratio
from tillroll.functions.labels import (
    band_order,
    count_label,
    dollars,
    money_label,
    percent_label,
)
from tillroll.operators.dimensions import categorised_products, small_dimension
from tillroll.operators.endpoints import (
    category_performance,
    channel_distribution,
    discount_impact,
    list_products,
    overview,
    regional_ranking,
    revenue_trends,
    sales_by_period,
    top_products,
)
from tillroll.operators.ranking import position_desc
from tillroll.operators.views import product_performance, sums_for_panels
from tillroll.session import kept

# Margin colour bands: the band, and the rounded margin (percent) it must be strictly above.
MARGIN_BANDS = (("green", "50"), ("orange", "30"))


def category_margin_bands(daily: DataFrame, products: DataFrame, categories: DataFrame) -> DataFrame:
    """Each category's revenue-weighted margin to one place, banded green/orange/red."""
    perf = category_performance(daily, products, categories)
    margin = F.when(
        F.col("total_revenue") > 0,
        percent_of(F.col("gross_profit"), F.col("total_revenue"), 1, DecimalType(12, 1)),
    ).otherwise(dec("0.0").cast(DecimalType(12, 1)))
    banded = perf.select("category", "total_revenue", "gross_profit", margin.alias("margin_pct"))
    band = F.when(F.col("margin_pct") > dec(MARGIN_BANDS[0][1]), F.lit(MARGIN_BANDS[0][0]))
    band = band.when(F.col("margin_pct") > dec(MARGIN_BANDS[1][1]), F.lit(MARGIN_BANDS[1][0]))
    return banded.withColumn("band", band.otherwise(F.lit("red")))


def product_scorecard(daily: DataFrame, products: DataFrame, categories: DataFrame,
                      product_id: int | None = None) -> DataFrame:
    """Score-card values and display labels for every categorised product (or one)."""
    perf = product_performance(daily, products, categories)
    if product_id is not None:
        perf = perf.where(F.col("product_id") == F.lit(product_id))
    return perf.select(
        "product_id",
        F.col("lifetime_revenue").alias("revenue"),
        F.col("lifetime_units").alias("units"),
        F.col("lifetime_orders").alias("orders"),
        F.col("avg_profit_margin").alias("margin"),
        money_label(F.col("lifetime_revenue")).alias("revenue_label"),
        count_label(F.col("lifetime_units")).alias("units_label"),
        count_label(F.col("lifetime_orders")).alias("orders_label"),
        percent_label(F.col("avg_profit_margin")).alias("margin_label"),
    )


def overview_scorecard(daily: DataFrame, products: DataFrame, regions: DataFrame) -> DataFrame:
    """The overview cards as (label, value, display) rows."""
    ov = overview(daily, products, regions)
    cards = [
        ("Total Revenue", "total_revenue", money_label),
        ("Total Orders", "total_orders", count_label),
        ("Units Sold", "total_units_sold", count_label),
        ("Avg Order Value", "avg_order_value", dollars),
        ("Gross Profit", "gross_profit", money_label),
        ("Profit Margin", "avg_profit_margin", percent_label),
        ("Products", "total_products", lambda c: c.cast("string")),
    ]
    rows = F.array(*[
        F.struct(F.lit(label).alias("label"), F.col(col).cast(KPI_VALUE).alias("value"),
                 fmt(F.col(col)).alias("display"))
        for label, col, fmt in cards
    ])
    return ov.select(F.inline(rows))


def product_comparison(daily: DataFrame, products: DataFrame, categories: DataFrame,
                       sort_by: str = "revenue", category: str | None = None) -> DataFrame:
    """Bubble data: the overall top 20 products, then kept to one stored category name.

    The bubble size scales units against the largest kept units; the window that
    finds it sees at most twenty rows.
    """
    top = top_products(daily, products, categories, limit=20, sort_by=sort_by)
    if category is not None:
        top = top.where(F.col("category") == F.lit(category))
    largest = F.max("lifetime_units").over(Window.partitionBy(F.lit(1)))
    size = F.when(
        largest > 0,
        F.greatest(dec("10.0000"), round_ratio(F.col("lifetime_units") * 50, largest, 4, RATIO,
                                               num_scale=0, den_scale=0)),
    ).otherwise(dec("10.0000")).cast(RATIO)
    return top.select(
        "product_id", "product_name", F.col("lifetime_revenue").alias("revenue"),
        F.col("avg_profit_margin").alias("margin"), F.col("lifetime_units").alias("units"),
        size.alias("size"),
    )


def channel_share(sales: DataFrame, product_id: int | None = None) -> DataFrame:
    """Each raw channel's percentage of total raw revenue; no rows unless the total is positive."""
    dist = channel_distribution(sales, product_id)
    total = dist.agg(F.sum("revenue")).scalar()
    return dist.where(total > 0).select(
        "channel", "revenue", percent_of(F.col("revenue"), total, 4, RATIO).alias("share_pct")
    )


def discount_ladder(sales: DataFrame, product_id: int | None = None) -> DataFrame:
    """Discount bands in band order; bands without lines stay absent."""
    ladder = discount_impact(sales, product_id)
    return ladder.select(band_order(F.col("discount_bin")).alias("bin_order"), "discount_bin",
                         "avg_amount", "order_count").orderBy("bin_order")


def drilldown_options(daily: DataFrame, products: DataFrame, categories: DataFrame,
                      category: str | None = None) -> DataFrame:
    """Picker options: categories by revenue, then up to 200 products of one category."""
    cats = position_desc(category_performance(daily, products, categories), "total_revenue",
                         ["category"], "position")
    cat_rows = cats.select(
        F.lit("category").alias("level"), "position",
        F.col("category").alias("label"), F.col("category").alias("value"),
    )
    if not category:
        return cat_rows
    page = list_products(products, categories, category=category, limit=200)
    prod_rows = page.select(
        F.lit("product").alias("level"),
        F.row_number().over(Window.orderBy("id")).cast(IntegerType()).alias("position"),
        F.col("name").alias("label"), F.col("id").cast("string").alias("value"),
    )
    return cat_rows.unionByName(prod_rows)


def price_vs_volume(daily: DataFrame, products: DataFrame, categories: DataFrame) -> DataFrame:
    """List price against units sold and revenue per categorised product."""
    perf = product_performance(daily, products, categories)
    return perf.select("product_id", "product_name", "price",
                       F.col("lifetime_units").alias("units_sold"),
                       F.col("lifetime_revenue").alias("revenue"))


def growth_pct(current, previous):
    """(current, NULL read as 0, minus previous) / previous x 100; NULL if previous is 0 or NULL."""
    return F.when(
        previous.isNotNull() & (previous != 0),
        percent_of(F.coalesce(current, dec("0.00")) - previous, previous, 4, RATIO),
    )


def regional_growth(daily: DataFrame, regions: DataFrame) -> DataFrame:
    """Monthly revenue and month-over-month growth per region, over a gap-free calendar.

    Daily rows are summed per region and month first; the region-by-month grid is
    built from the fixed region table and the calendar span only.
    """
    regs = small_dimension(regions.select(F.col("id").alias("region_id"), F.col("name").alias("region_name")))
    monthly = daily.join(regs.select("region_id"), "region_id", "left_semi").groupBy(
        "region_id", month_start(F.col("metric_date")).alias("month")
    ).agg(F.sum("total_revenue").cast(MONEY).alias("revenue"))
    first = monthly.agg(F.min("month")).scalar()
    last = monthly.agg(F.max("month")).scalar()
    grid = regs.withColumn("month", F.explode(F.sequence(first, last, F.expr("INTERVAL 1 MONTH"))))
    full = grid.join(monthly, ["region_id", "month"], "left")
    prev = F.lag("revenue").over(Window.partitionBy("region_id").orderBy("month"))
    return full.select("region_id", "region_name", "month", "revenue",
                       prev.alias("prev_revenue")).withColumn(
        "growth_pct", growth_pct(F.col("revenue"), F.col("prev_revenue"))
    )


def channel_mix_by_region(sales: DataFrame, regions: DataFrame) -> DataFrame:
    """Each raw channel's revenue and share within each known region."""
    regs = small_dimension(regions.select(F.col("id").alias("region_id"), F.col("name").alias("region_name")))
    mix = sales.groupBy("region_id", "channel").agg(F.sum("total_amount").cast(MONEY).alias("revenue"))
    mix = mix.join(regs, "region_id", "inner")
    region_total = F.sum("revenue").over(Window.partitionBy("region_id"))
    return mix.select("region_id", "region_name", "channel", "revenue",
                      percent_of(F.col("revenue"), region_total, 4, RATIO).alias("share_pct"))


def revenue_bridge(clean: DataFrame) -> DataFrame:
    """Why each category's monthly revenue differs from the same month a year earlier, from cleaned sales lines.

    Products sold in one of the two months only count as new or dropped. For the others the change splits into
    volume (all units at last year's mix and prices), mix (last year's prices at this year's units) and price.
    The five effects add up to the change exactly. Lines are summed per product and month once; each sum
    then counts for its own month and, as the earlier side, for the month a year later.
    """
    zero = dec("0.00")
    sold = clean.groupBy("category_id", "product_id", month_start(F.col("transaction_date")).alias("sold_in")).agg(
        F.sum("total_amount").alias("revenue"), F.sum("quantity").alias("units"))
    sides = sold.select("category_id", "product_id", "revenue", "units", F.explode(F.array(
        F.struct(F.col("sold_in").alias("month"), F.lit(False).alias("earlier")),
        F.struct(F.add_months("sold_in", 12).alias("month"), F.lit(True).alias("earlier")))).alias("side"))
    side = lambda column, earlier: F.sum(F.when(F.col("side.earlier") == earlier, F.col(column)))
    products = sides.groupBy("category_id", "product_id", F.col("side.month").alias("month")).agg(
        side("revenue", True).alias("r0"), side("units", True).alias("q0"),
        side("revenue", False).alias("r1"), side("units", False).alias("q1"))
    both = F.col("r0").isNotNull() & F.col("r1").isNotNull()
    total = lambda column, when: F.coalesce(F.sum(F.when(when, column)), zero)
    at_old_prices = round_ratio(F.col("r0") * F.col("q1"), F.col("q0"), 2, MONEY, den_scale=0)
    months = products.groupBy("category_id", "month").agg(
        F.coalesce(F.sum("r0"), zero).alias("prior_revenue"), F.coalesce(F.sum("r1"), zero).alias("revenue"),
        total(F.col("r1"), F.col("r0").isNull()).alias("new_products"), (-total(F.col("r0"), F.col("r1").isNull())).alias("dropped_products"),
        total(F.col("r0"), both).alias("R0"), total(F.col("r1"), both).alias("R1"), total(at_old_prices, both).alias("S"),
        F.sum(F.when(both, F.col("q0"))).alias("Q0"), F.sum(F.when(both, F.col("q1"))).alias("Q1"), F.count("r1").alias("sold"))
    everywhere = Window.partitionBy()  # one row per category and month by now
    selling = F.when(F.col("sold") > 0, F.col("month"))
    volume = F.coalesce(round_ratio(F.col("R0") * F.col("Q1"), F.col("Q0"), 2, MONEY, den_scale=0), zero)
    amounts = {"volume_effect": volume - F.col("R0"), "mix_effect": F.col("S") - volume, "price_effect": F.col("R1") - F.col("S")}
    kept_amounts = ("prior_revenue", "revenue", "new_products", "dropped_products")
    return (months.withColumns({"first": F.min(selling).over(everywhere), "last": F.max(selling).over(everywhere)})
            .where(F.col("month").between(F.add_months("first", 12), F.col("last")))
            .select("category_id", "month", *[F.col(c).cast(MONEY).alias(c) for c in kept_amounts],
                    *[value.cast(MONEY).alias(name) for name, value in amounts.items()]))


def late_arrivals_report(sales: DataFrame, lookback_days: int = 2) -> DataFrame:
    """Per sales day, lines the hourly refresh never saw and that wait for the nightly run.

    An hourly run at hour H reads lines dated on or after midnight ``lookback_days``
    before H's date. A line is late when, at the first full hour at or after its
    ``created_at``, its ``transaction_date`` is already before that window.
    """
    created = F.col("created_at")
    floor = hour_floor(created)
    first_run = F.when(floor == created, floor).otherwise(floor + F.expr("INTERVAL 1 HOUR"))
    window_start = F.date_sub(F.to_date(first_run), lookback_days)
    lines = sales.where(created.isNotNull()).select(
        F.to_date("transaction_date").alias("metric_date"), "total_amount",
        F.floor((wall_clock_micros(created) - wall_clock_micros(F.col("transaction_date")))
                / F.lit(3_600_000_000)).alias("_delay"),
        (F.col("transaction_date") < window_start.cast("timestamp_ntz")).alias("_late"),
    ).where("_late")
    return lines.groupBy("metric_date").agg(
        F.count(F.lit(1)).alias("late_lines"),
        F.sum("total_amount").cast(MONEY).alias("late_revenue"),
        F.max("_delay").cast(LongType()).alias("max_delay_hours"),
    )


DAILY_MEASURES = ("total_revenue", "total_units_sold", "total_orders", "avg_order_value", "gross_profit", "profit_margin")
OVERVIEW_CARDS = ("Total Revenue", "Total Orders", "Units Sold", "Avg Order Value", "Gross Profit",
                  "Profit Margin", "Products")


def overview_dashboard(daily: DataFrame, products: DataFrame, categories: DataFrame,
                       regions: DataFrame) -> dict[str, tuple[DataFrame, list]]:
    """Every result of the overview page, each with the order the page shows it in.

    The rollup is read once, into sums by product, region and month that all panels are made of.
    """
    sums = kept(sums_for_panels(daily.withColumn("metric_date", month_start(F.col("metric_date"))),
                                ("product_id", "region_id", "metric_date"), DAILY_MEASURES), "overview-page")
    by_product, by_region, by_month = (
        sums.where(F.col("summed_by") == key) for key in ("product_id", "region_id", "metric_date"))
    card_order = F.array_position(F.array(*[F.lit(c) for c in OVERVIEW_CARDS]), F.col("label"))
    return {
        "cards": (overview_scorecard(by_month, products, regions), [card_order]),
        "revenue_trend": (revenue_trends(by_month, grain="monthly"), [F.col("period")]),
        "top_products": (top_products(by_product, products, categories, limit=10), [F.col("rank")]),
        "categories": (category_margin_bands(by_product, products, categories),
                       [F.col("total_revenue").desc(), F.col("category")]),
        "regions": (regional_ranking(by_region, regions), [F.col("rank")]),
    }


def product_detail_view(sales: DataFrame, daily: DataFrame, products: DataFrame,
                        categories: DataFrame, product_id: int) -> dict[str, tuple[DataFrame, list]]:
    """Everything the product page shows for one product, each with its display order.

    The product's sales lines are read once, into sums by month, channel and discount.
    """
    lines = sales.where(F.col("product_id") == F.lit(product_id)).withColumn(
        "transaction_date", month_start(F.col("transaction_date")).cast("timestamp_ntz"))
    sums = kept(sums_for_panels(lines, ("transaction_date", "channel", "discount_pct"), ("total_amount", "quantity")),
                "product-page")
    by_month, by_channel, by_discount = (
        sums.where(F.col("summed_by") == key) for key in ("transaction_date", "channel", "discount_pct"))
    return {
        "scorecard": (product_scorecard(daily, products, categories, product_id), [F.col("product_id")]),
        "monthly_sales": (sales_by_period(by_month, "monthly"), [F.col("period")]),
        "channel_shares": (channel_share(by_channel),
                           [F.col("revenue").desc(), F.col("channel").asc_nulls_first()]),
        "discount_ladder": (discount_ladder(by_discount), [F.col("bin_order")]),
    }


def stack_panels(panels: dict[str, tuple[DataFrame, list]]) -> DataFrame:
    """Stack named result panels into one table of (panel, row number, row as JSON).

    Rows are numbered within each panel in that panel's display order. Every panel is
    a small, bounded result (cards, a calendar's periods, a top-k, fixed dimensions).
    """
    out = None
    for name, (df, order) in panels.items():
        numbered = df.select(
            F.lit(name).alias("panel"),
            F.row_number().over(Window.partitionBy(F.lit(name)).orderBy(*order)).cast(IntegerType())
            .alias("row_number"),
            F.to_json(F.struct(*df.columns)).alias("row"),
        )
        out = numbered if out is None else out.unionByName(numbered)
    return out


def segment_mix(sales: DataFrame) -> DataFrame:
    """Revenue, line count and share of raw revenue per raw customer segment (NULL a group).

    Shares are NULL unless total raw revenue is positive.
    """
    per = sales.groupBy("customer_segment").agg(
        F.sum("total_amount").cast(MONEY).alias("revenue"),
        F.count(F.lit(1)).alias("line_count"),
    )
    # Reading the line count here too keeps both uses of ``per`` alike, so Spark computes it once.
    total = per.where(F.col("line_count") > 0).agg(F.sum("revenue")).scalar()
    return per.select(
        "customer_segment", "revenue", "line_count",
        F.when(total > 0, percent_of(F.col("revenue"), total, 4, RATIO)).alias("share_pct"),
    )


def region_category_matrix(daily: DataFrame, products: DataFrame, categories: DataFrame,
                           regions: DataFrame) -> DataFrame:
    """Revenue, profit and weighted margin per known region and stored category name.

    Daily rows are summed per product and region before the category join.
    """
    regs = small_dimension(regions.select(F.col("id").alias("region_id"), F.col("name").alias("region_name")))
    per = daily.join(regs.select("region_id"), "region_id", "left_semi").groupBy("product_id", "region_id").agg(
        F.sum("total_revenue").alias("_revenue"), F.sum("gross_profit").alias("_profit"))
    cats = categorised_products(products, categories, F.col("id").alias("product_id"), "category_id")
    grid = per.join(cats, "product_id").groupBy("region_id", F.col("category_name").alias("category")).agg(
        F.sum("_revenue").cast(MONEY).alias("revenue"), F.sum("_profit").cast(MONEY).alias("gross_profit"))
    return grid.join(regs, "region_id").select(
        "region_id", "region_name", "category", "revenue", "gross_profit",
        F.when(F.col("revenue") > 0, percent_of(F.col("gross_profit"), F.col("revenue"), 2, PERCENT))
        .alias("margin_pct"),
    )

