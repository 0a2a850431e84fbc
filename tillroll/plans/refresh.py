"""The refresh jobs that keep the stored daily rollup and KPI table current.

* ``refresh_full``: nightly; cleans and rolls up all sales history.
* ``refresh_incremental``: hourly; rolls up a short lookback window and rebuilds the
  KPIs of every month it touched from the merged daily table, so a month's KPIs never
  reflect only the slice that happened to be re-read.
* ``bootstrap_store``: first load of an empty store from raw lines.

* ``rebuild_store``: replaces both tables by what today's lines give.

Each job reads the sales once, stages the new daily rows (a lineage cut), merges
them into the files they touch, and publishes the daily and the KPI table together. Only the lists of
touched months and files and a few counters reach the driver.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from tillroll.functions.calendar import parse_instant
from tillroll.operators.cleaning import transform_sales
from tillroll.operators.extract import extract_sales
from tillroll.operators.rollups import (
    DAILY_KEYS,
    KPI_STORE_COLUMNS,
    category_kpis,
    daily_metrics,
    daily_metrics_raw,
    kpi_changes,
    monthly_kpis,
    monthly_kpis_bootstrap,
    upsert_daily_metrics,
    upsert_kpis,
)
from tillroll.operators.views import monthly_trends, product_performance, regional_performance
from tillroll.sources.store import Store

DAILY = "daily_product_metrics"
KPIS = "kpi_summary"


@dataclass(frozen=True)
class RefreshReport:
    """What a refresh did."""

    lines_processed: int
    daily_rows_loaded: int
    kpi_rows_loaded: int
    changes_updated: int
    months_touched: tuple[dt.date, ...] = ()


def _kpis_with_history(kpis: DataFrame) -> DataFrame:
    return kpis.withColumn("previous_value", F.lit(None)).withColumn("change_pct", F.lit(None))


def _merge_kpis(store: Store, updates: DataFrame) -> tuple[int, int]:
    """Upsert KPI rows, recompute month-over-month changes, write.

    Returns the number of update rows and of rows whose change was recomputed.
    """
    seen = Observation("kpi_updates")
    counted_updates = updates.observe(seen, F.count(F.lit(1)).alias("rows"))
    written = Observation("kpi_merge")
    merged = kpi_changes(upsert_kpis(store.read(KPIS), counted_updates), "_updated").observe(
        written, F.count_if("_updated").alias("changes"))
    store.write(KPIS, merged.select(*KPI_STORE_COLUMNS))
    return int(seen.get.get("rows", 0)), int(written.get.get("changes", 0))


def _apply_daily(store: Store, lines: DataFrame, products: DataFrame, categories: DataFrame,
                 kpis_from_merged: bool) -> RefreshReport:
    obs = Observation("daily_updates")
    counted_lines = lines.observe(obs, F.count(F.lit(1)).alias("lines"))
    updates = daily_metrics(transform_sales(counted_lines))
    staged, staging_path = store.stage(store.with_month(DAILY, updates), "daily_updates")
    report = apply_daily_updates(store, staged, products, categories, kpis_from_merged)
    store.remove_staging(staging_path)
    return replace(report, lines_processed=int(obs.get.get("lines", 0)) if report.months_touched else 0)


def apply_daily_updates(store: Store, staged: DataFrame, products: DataFrame,
                        categories: DataFrame, kpis_from_merged: bool) -> RefreshReport:
    """Merge staged daily rows (with their ``month``) into the store and refresh the KPIs, as one version.

    Only the months present in the updates are read, and only files with replaced rows rewritten. KPI
    updates come from the merged months (``kpis_from_merged``) or from the updates
    alone, are upserted into the KPI table, and the month-over-month changes are
    recomputed. Readers see both tables as before or both as after. Applying the same updates again
    leaves both tables unchanged. Without updates nothing is written.
    """
    with store.commit():
        per_month = merge_daily_updates(store, staged)
        if not per_month:
            return RefreshReport(0, 0, 0, 0)
        months = sorted(per_month)
        basis = store.read(DAILY, months) if kpis_from_merged else staged.drop("month")
        n_kpis, changes = _merge_kpis(store, monthly_kpis(basis).unionByName(category_kpis(basis, products, categories)))
    return RefreshReport(0, sum(per_month.values()), n_kpis, changes, tuple(months))


def merge_daily_updates(store: Store, staged: DataFrame) -> dict:
    """Merge staged daily rows (with their ``month``) into the stored daily table; return their number per month."""
    return store.merge(DAILY, staged, DAILY_KEYS, upsert_daily_metrics)


def refresh_full(store: Store, sales: DataFrame, products: DataFrame, categories: DataFrame,
                 regions: DataFrame) -> RefreshReport:
    """Clean and roll up all sales, merge into the daily table, refresh KPIs and changes.

    Stored rows without a counterpart in today's sales stay (nothing is deleted);
    KPIs come from the freshly computed daily rows. With no sales nothing is written.
    """
    lines = extract_sales(sales, products, categories, regions)
    return _apply_daily(store, lines, products, categories, kpis_from_merged=False)


def refresh_incremental(store: Store, sales: DataFrame, products: DataFrame,
                        categories: DataFrame, regions: DataFrame, as_of,
                        lookback_days: int = 2) -> RefreshReport:
    """Roll up lines from midnight ``lookback_days`` before ``as_of`` through ``as_of``.

    The window bound is a plain predicate on ``transaction_date``, pushed into the
    scan (and pruning months when the sales are stored by month).
    """
    end = parse_instant(as_of, "as_of")
    if end is None:
        raise ValueError("as_of is required")
    if lookback_days < 0:
        raise ValueError(f"lookback_days must be >= 0, got {lookback_days}")
    start = dt.datetime.combine(end.date() - dt.timedelta(days=lookback_days), dt.time())
    lines = extract_sales(sales, products, categories, regions, date_from=start, date_to=end)
    return _apply_daily(store, lines, products, categories, kpis_from_merged=True)


def bootstrap_store(store: Store, sales: DataFrame, products: DataFrame,
                    categories: DataFrame, regions: DataFrame) -> DataFrame:
    """Fill an empty store: daily rollup from raw lines, bootstrap KPIs, reporting views.

    Returns the KPI rows written. The three views are registered as temporary
    views named ``product_performance``, ``regional_performance`` and
    ``monthly_trends`` over the stored daily table.
    """
    with store.commit():
        store.write(DAILY, daily_metrics_raw(sales, products))
        daily = store.read(DAILY)
        store.write(KPIS, _kpis_with_history(
            monthly_kpis_bootstrap(daily).unionByName(category_kpis(daily, products, categories))))
    product_performance(daily, products, categories).createOrReplaceTempView("product_performance")
    regional_performance(daily, regions).createOrReplaceTempView("regional_performance")
    monthly_trends(daily).createOrReplaceTempView("monthly_trends")
    return store.read(KPIS)


def rebuild_store(store: Store, sales: DataFrame, products: DataFrame, categories: DataFrame,
                  regions: DataFrame) -> tuple[int, int] | None:
    """Replace the daily rollup and the KPIs by what today's sales lines give, both at once.

    Stored rows that no sale supports disappear. Returns the versions before and after, which both stay
    readable; None if the lines give no daily rows, in which case nothing is written.
    """
    lines = extract_sales(sales, products, categories, regions)
    daily, path = store.stage(daily_metrics(transform_sales(lines)), "rebuilt_daily")
    versions = None
    if not daily.isEmpty():
        before = store.versions()[-1]
        with store.commit():
            store.write(DAILY, daily)
            kpis = monthly_kpis(daily).unionByName(category_kpis(daily, products, categories))
            store.write(KPIS, kpi_changes(_kpis_with_history(kpis)))
        versions = before, before + 1
    store.remove_staging(path)
    return versions


def seed_store(store: Store, stored_daily: DataFrame, stored_kpis: DataFrame) -> None:
    """Load the daily rollup and KPI table as left by earlier refreshes, if not yet stored."""
    with store.commit():
        for name, rows in ((DAILY, stored_daily), (KPIS, stored_kpis)):
            if not store.exists(name):
                store.write(name, rows)
