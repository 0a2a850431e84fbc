"""Cleaning and enrichment of the star-joined sales lines.

The steps run in a fixed order: dedup, defaults, validation, clamping,
reconciliation, then display names, time features and profit. Dedup comes first,
so an invalid first line of a transaction removes its valid retry too.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType, IntegerType

from tillroll.functions.decimals import MONEY, PERCENT, dec, percent_of
from tillroll.functions.text import canonical_channel, display_name
from tillroll.operators.dimensions import small_dimension
from tillroll.operators.extract import EXTRACT_COLUMNS

RECONCILE_TOLERANCE = "0.01"


def dedup_transactions(lines: DataFrame) -> DataFrame:
    """Keep the earliest line per ``transaction_id`` (NULL ids form one group).

    Ties on time go to the smallest line id, so the result does not depend on row
    order. ``row_number() == 1`` lets Spark insert a partial group limit before the
    shuffle: each task forwards only its own earliest line per key, so even a hot
    key (all NULL ids together) reaches the final task as one row per map task.
    """
    w = Window.partitionBy("transaction_id").orderBy("transaction_date", "id")
    return (
        lines.withColumn("_pick", F.row_number().over(w))
        .where(F.col("_pick") == 1)
        .drop("_pick")
    )


def fill_defaults(lines: DataFrame) -> DataFrame:
    """NULL discount becomes 0, NULL segment ``unknown``, NULL channel ``online``."""
    return lines.withColumns({
        "discount_pct": F.coalesce(F.col("discount_pct"), dec("0.00")).cast(DecimalType(5, 2)),
        "customer_segment": F.coalesce(F.col("customer_segment"), F.lit("unknown")),
        "channel": F.coalesce(F.col("channel"), F.lit("online")),
    })


def is_valid():
    """Whether a line's quantity, total and unit price are all above 0 (NULL when unknown)."""
    return (F.col("quantity") > 0) & (F.col("total_amount") > 0) & (F.col("unit_price") > 0)


def drop_invalid(lines: DataFrame) -> DataFrame:
    """Keep lines whose quantity, total and unit price are all above 0."""
    return lines.where(is_valid())


def clamped_discount(d):
    return (
        F.when(d < 0, dec("0.00")).when(d > 100, dec("100.00")).otherwise(d).cast(DecimalType(5, 2))
    )


def clamp_discount(lines: DataFrame) -> DataFrame:
    """Limit the discount to [0, 100]; NULL stays NULL."""
    return lines.withColumn("discount_pct", clamped_discount(F.col("discount_pct")))


def expected_total(unit_price, quantity, discount):
    """Price x quantity x (1 - discount / 100), exact, to 2 places half away from zero."""
    return F.round(unit_price * quantity * (dec(100) - discount) * dec("0.01"), 2).cast(MONEY)


def needs_repair(stored, expected, tolerance: str = RECONCILE_TOLERANCE):
    """True when the stored total is off by strictly more than ``tolerance`` of itself."""
    return F.abs(stored - expected) > stored * dec(tolerance)


def reconcile_amounts(lines: DataFrame, tolerance: str = RECONCILE_TOLERANCE) -> DataFrame:
    """Replace totals off by more than ``tolerance`` with the recomputed total.

    Adds ``_repaired`` (boolean); callers drop it or count it.
    """
    discount = clamped_discount(F.coalesce(F.col("discount_pct"), dec("0.00")))
    expected = expected_total(F.col("unit_price"), F.col("quantity"), discount)
    repaired = needs_repair(F.col("total_amount"), expected, tolerance)
    return lines.withColumns({
        "_repaired": repaired,
        "total_amount": F.when(repaired, expected).otherwise(F.col("total_amount").cast(MONEY)),
    })


def amount_check(lines: DataFrame, tolerance: str = RECONCILE_TOLERANCE) -> DataFrame:
    """Each valid line's stored total beside the recomputed one, and the repair decision."""
    valid = drop_invalid(lines)
    discount = clamped_discount(F.coalesce(F.col("discount_pct"), dec("0.00")))
    expected = expected_total(F.col("unit_price"), F.col("quantity"), discount)
    return valid.select(
        "id",
        "transaction_id",
        F.col("total_amount").alias("stored_total"),
        expected.alias("expected_total"),
    ).withColumn("repaired", needs_repair(F.col("stored_total"), F.col("expected_total"), tolerance)
    ).withColumn(
        "total_amount",
        F.when(F.col("repaired"), F.col("expected_total")).otherwise(F.col("stored_total").cast(MONEY)),
    )


def clean_sales(lines: DataFrame) -> DataFrame:
    """The cleaned sales lines the rollups use, with the extract's seventeen columns."""
    return (
        lines.transform(dedup_transactions)
        .transform(fill_defaults)
        .transform(drop_invalid)
        .transform(clamp_discount)
        .transform(reconcile_amounts)
        .select(*EXTRACT_COLUMNS)
    )


def total_fences(lines: DataFrame) -> DataFrame:
    """Per product, the totals beyond which a line counts as an outlier: 1.5 quartile distances outside the quartiles.

    Quartiles are exact, interpolated linearly between neighbouring totals. Lines are first
    counted per product and total, so a best seller's repeated totals are combined where they are read.
    """
    counts = lines.groupBy("product_id", "total_amount").agg(F.count(F.lit(1)).alias("_n"))
    product = Window.partitionBy("product_id")
    ranked = counts.withColumns({"_upto": F.sum("_n").over(product.orderBy("total_amount")),
                                 "_all": F.sum("_n").over(product)})

    def four_times_quartile(number: int):
        steps = (F.col("_all") - 1) * number
        at = lambda place: F.min(F.when(F.col("_upto") > place, F.col("total_amount")))
        part = (steps % 4).cast("int")
        return at(F.shiftright(steps, 2)) * (4 - part) + at(F.shiftright(steps + 3, 2)) * part

    fence = lambda near, far: ((F.col(near) * 5 - F.col(far) * 3) * dec("0.125")).cast("decimal(18,5)")
    return ranked.groupBy("product_id", "_all").agg(
        four_times_quartile(1).alias("_q1"), four_times_quartile(3).alias("_q3"),
    ).select("product_id", fence("_q1", "_q3").alias("lower_fence"), fence("_q3", "_q1").alias("upper_fence"))


def cleaning_report(lines: DataFrame) -> DataFrame:
    """One row: rows in, rows out, rows removed and totals repaired by cleaning.

    One pass: each transaction's lines are counted while its earliest line is picked.
    """
    earliest = F.min(F.struct("transaction_date", "id", "quantity", "unit_price", "total_amount", "discount_pct"))
    transactions = lines.groupBy("transaction_id").agg(F.count(F.lit(1)).alias("_lines"), earliest.alias("_first"))
    checked = reconcile_amounts(transactions.select("_lines", "_first.*").withColumn("_valid", is_valid()))
    counts = checked.agg(
        F.coalesce(F.sum("_lines"), F.lit(0)).alias("rows_in"),
        F.count_if("_valid").alias("rows_out"),
        F.count_if(F.col("_valid") & F.col("_repaired")).alias("amounts_repaired"),
    )
    return counts.select(
        "rows_in", "rows_out", (F.col("rows_in") - F.col("rows_out")).alias("rows_removed"),
        "amounts_repaired",
    )


def normalize_categories(categories: DataFrame) -> DataFrame:
    """Each category with its display name: stripped and title-cased."""
    return categories.select("id", "name", display_name(F.col("name")).alias("display_name"))


def normalize_channels(sales: DataFrame) -> DataFrame:
    """Each distinct raw channel (NULL included), its canonical channel and line count.

    Aggregates first, so the mapping runs once per distinct value.
    """
    counts = sales.groupBy("channel").agg(F.count(F.lit(1)).alias("line_count"))
    return counts.select(
        "channel", canonical_channel(F.col("channel")).alias("canonical_channel"), "line_count"
    )


TIME_FEATURES = ("date", "year", "month", "week", "day_of_week", "hour", "is_weekend")


def time_features(lines: DataFrame) -> DataFrame:
    """Calendar features of ``transaction_date``: ISO week, Monday-0 weekday, weekend flag."""
    ts = F.col("transaction_date")
    return lines.withColumns({
        "date": F.to_date(ts),
        "year": F.year(ts),
        "month": F.month(ts),
        "week": F.weekofyear(ts),
        "day_of_week": F.weekday(ts),
        "hour": F.hour(ts),
        "is_weekend": F.when(F.weekday(ts) >= 5, 1).otherwise(0).cast(IntegerType()),
    })


PROFIT_COLUMNS = ("cost_of_goods", "gross_profit", "profit_margin")


def transaction_profit(lines: DataFrame) -> DataFrame:
    """Cost of goods at today's cost, gross profit, and margin (0 unless total > 0)."""
    cogs = (F.col("product_cost") * F.col("quantity")).cast(MONEY)
    profit = (F.col("total_amount") - cogs).cast(MONEY)
    margin = F.when(
        F.col("total_amount") > 0, percent_of(profit, F.col("total_amount"), 2, PERCENT)
    ).otherwise(dec("0.00").cast(PERCENT))
    return lines.withColumn("cost_of_goods", cogs).withColumn("gross_profit", profit).withColumn(
        "profit_margin", margin
    )


def normalize_names(lines: DataFrame, categories: DataFrame | None = None) -> DataFrame:
    """Display form of the category name and canonical form of the channel.

    With ``categories``, each display name is computed once per category and joined
    on ``category_id`` (the line's category name is that category's stored name),
    instead of running the text rules on every line.
    """
    lines = lines.withColumn("channel", canonical_channel(F.col("channel")))
    if categories is None:
        return lines.withColumn("category_name", display_name(F.col("category_name")))
    names = categories.select(F.col("id").alias("category_id"),
                              display_name(F.col("name")).alias("_display_name"))
    columns = [F.col("_display_name").alias("category_name") if c == "category_name" else F.col(c)
               for c in lines.columns]
    return lines.join(small_dimension(names), "category_id", "inner").select(*columns)


TRANSFORM_COLUMNS = EXTRACT_COLUMNS + TIME_FEATURES + PROFIT_COLUMNS


def transform_sales(lines: DataFrame, categories: DataFrame | None = None) -> DataFrame:
    """Clean, normalise names, add time features and profit: 27 columns out.

    Pass the ``categories`` the lines were joined to, so display names are computed
    per category rather than per line.
    """
    return (
        lines.transform(clean_sales)
        .transform(normalize_names, categories)
        .transform(time_features)
        .transform(transaction_profit)
        .select(*TRANSFORM_COLUMNS)
    )
