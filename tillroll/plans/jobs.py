"""Ready-to-run writing jobs over a folder of landed tables.

Each job takes a Spark session and the folder of landed tables, writes into a store
folder (by default a fresh one under the cluster's shared checkpoint folder), and
returns the table it maintains, read back from the store.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.operators.cleaning import EXTRACT_COLUMNS, clean_sales, total_fences, transform_sales
from tillroll.operators.extract import extract_sales, sales_in_range
from tillroll.operators.rollups import (all_period_kpis, category_kpis, daily_metrics, kpi_restatements, monthly_kpis,
                                        upsert_kpis)
from tillroll.plans import refresh
from tillroll.session import new_run_dir
from tillroll.sources.audit import AUDITED, constraint_audit
from tillroll.sources.conform import conform_and_store
from tillroll.sources.payloads import ingest_api_payloads, rejected_payloads
from tillroll.sources.reconcile import missing_sales, payload_reconciliation
from tillroll.sources.store import Store
from tillroll.sources.tables import Tables
from tillroll.streaming.daily_stream import DailyStream, line_contributions, read_sales_stream
from tillroll.streaming.kpi_refresh import StreamKpiRefresh


def _store(spark: SparkSession, store_root: str | None, purpose: str) -> Store:
    return Store(spark, store_root or new_run_dir(spark, purpose))


def _seeded(spark: SparkSession, t: Tables, store_root: str | None, purpose: str) -> Store:
    store = _store(spark, store_root, purpose)
    refresh.seed_store(store, t.daily, t.kpis)
    return store


def full_refresh(spark: SparkSession, tables_dir: str, store_root: str | None = None) -> DataFrame:
    """Nightly full refresh; returns the merged daily table."""
    t = Tables(spark, tables_dir)
    store = _seeded(spark, t, store_root, "full-refresh")
    refresh.refresh_full(store, t.sales, t.products, t.categories, t.regions)
    return store.read(refresh.DAILY)


def incremental_refresh(spark: SparkSession, tables_dir: str, store_root: str | None = None,
                        as_of: str = "2026-10-15 12:00:00", lookback_days: int = 2) -> DataFrame:
    """Hourly refresh of the lookback window before ``as_of``; returns the merged daily table."""
    t = Tables(spark, tables_dir)
    store = _seeded(spark, t, store_root, "incremental-refresh")
    refresh.refresh_incremental(store, t.sales, t.products, t.categories, t.regions, as_of,
                                lookback_days)
    return store.read(refresh.DAILY)


def bootstrap_store(spark: SparkSession, tables_dir: str, store_root: str | None = None) -> DataFrame:
    """First load of an empty store; returns the KPI rows written."""
    t = Tables(spark, tables_dir)
    store = _store(spark, store_root, "bootstrap")
    return refresh.bootstrap_store(store, t.sales, t.products, t.categories, t.regions)


def store_rebuild(spark: SparkSession, tables_dir: str, store_root: str | None = None) -> DataFrame:
    """Rebuild the stored rollup and KPIs from today's sales lines; return every published KPI figure this restates."""
    t = Tables(spark, tables_dir)
    store = _seeded(spark, t, store_root, "rebuild")
    versions = refresh.rebuild_store(store, t.sales, t.products, t.categories, t.regions)
    before, after = versions or (store.versions()[-1],) * 2
    return kpi_restatements(store.read(refresh.KPIS, version=before), store.read(refresh.KPIS, version=after))


def upsert_daily_metrics_job(spark: SparkSession, tables_dir: str, store_root: str | None = None,
                             since: str = "2026-09-01 00:00:00") -> DataFrame:
    """Merge the rollup of sales since ``since`` into the stored daily table, in place."""
    t = Tables(spark, tables_dir)
    store = _seeded(spark, t, store_root, "daily-upsert")
    lines = extract_sales(sales_in_range(t.sales, since), t.products, t.categories, t.regions)
    updates, path = store.stage(store.with_month(refresh.DAILY, daily_metrics(transform_sales(lines))),
                                "daily_updates")
    refresh.merge_daily_updates(store, updates)
    store.remove_staging(path)
    return store.read(refresh.DAILY)


def upsert_kpis_job(spark: SparkSession, tables_dir: str, store_root: str | None = None) -> DataFrame:
    """Merge monthly and category KPIs of the stored rollup into the stored KPI table."""
    t = Tables(spark, tables_dir)
    store = _seeded(spark, t, store_root, "kpi-upsert")
    updates = monthly_kpis(t.daily).unionByName(category_kpis(t.daily, t.products, t.categories))
    store.write(refresh.KPIS, upsert_kpis(store.read(refresh.KPIS), updates))
    return store.read(refresh.KPIS)


def conform_and_store_tables(spark: SparkSession, tables_dir: str,
                             store_root: str | None = None) -> DataFrame:
    """Conform all seven tables into a store; returns the stored sales lines with their month."""
    store = _store(spark, store_root, "conformed")
    conform_and_store(spark, tables_dir, store)
    return store.read("sales_transactions", with_month=True)


def ingest_api_payloads_job(spark: SparkSession, tables_dir: str,
                            store_root: str | None = None) -> DataFrame:
    """Flatten landed payloads into a records table and a list of rejected payloads."""
    t = Tables(spark, tables_dir)
    store = _store(spark, store_root, "payloads")
    with store.commit():
        store.write("api_sale_records", ingest_api_payloads(t.payloads))
        store.write("api_rejected_payloads", rejected_payloads(t.payloads))
    return store.read("api_sale_records").orderBy(F.col("payload_id"), F.col("position"))


def payload_reconciliation_job(spark: SparkSession, tables_dir: str, store_root: str | None = None) -> DataFrame:
    """List the sales on which the API's pages and the landed lines disagree, and the records without an id."""
    t = Tables(spark, tables_dir)
    store = _store(spark, store_root, "reconciliation")
    with store.commit():
        store.write("payload_differences", payload_reconciliation(t.sync_payloads, t.sales))
        store.write("payload_records_without_id", ingest_api_payloads(t.sync_payloads).where(F.col("id").isNull()))
    return store.read("payload_differences")


def payload_backfill(spark: SparkSession, tables_dir: str, store_root: str | None = None) -> DataFrame:
    """Add the sales that only the API reported to the stored lines and run the full refresh over them.

    Unusable records go to ``quarantined_sales`` with the names of their faulty columns. A
    second run over the same store adds nothing. Returns the merged daily table.
    """
    t = Tables(spark, tables_dir)
    store = _seeded(spark, t, store_root, "backfill")
    with store.commit():
        if not store.exists("sales_transactions"):
            store.write("sales_transactions", t.sales)
        missing, path = store.stage(
            missing_sales(t.sync_payloads, store.read("sales_transactions"), t.products, t.regions), "missing_sales")
        usable = F.size("faulty_columns") == 0
        store.write("quarantined_sales", missing.where(~usable))
        store.append("sales_transactions", missing.where(usable))
        refresh.refresh_full(store, store.read("sales_transactions"), t.products, t.categories, t.regions)
    store.remove_staging(path)
    return store.read(refresh.DAILY)


def sales_outliers(spark: SparkSession, tables_dir: str, store_root: str | None = None) -> DataFrame:
    """Set cleaned lines with an unusual total for their product apart from the others; return them.

    The other lines are written to ``regular_sales``, the outliers to ``sales_outliers``.
    """
    t = Tables(spark, tables_dir)
    store = _store(spark, store_root, "outliers")
    cleaned, cleaned_path = store.stage(clean_sales(extract_sales(t.sales, t.products, t.categories, t.regions)), "cleaned")
    fences, fences_path = store.stage(total_fences(cleaned), "fences")
    lines = cleaned.join(fences, "product_id")
    regular = F.col("total_amount").between(F.col("lower_fence"), F.col("upper_fence"))
    with store.commit():
        store.write("regular_sales", lines.where(regular).select(*EXTRACT_COLUMNS))
        store.write("sales_outliers", lines.where(~regular).select(
            "id", "product_id", "total_amount", "lower_fence", "upper_fence"))
    for path in (cleaned_path, fences_path):
        store.remove_staging(path)
    return store.read("sales_outliers")


def kpi_all_periods(spark: SparkSession, tables_dir: str, store_root: str | None = None) -> DataFrame:
    """Write the KPIs of every period and dimension to ``kpi_all_periods`` and return them."""
    t = Tables(spark, tables_dir)
    store = _store(spark, store_root, "kpi-periods")
    store.write("kpi_all_periods", all_period_kpis(t.daily, t.products, t.categories, t.regions))
    return store.read("kpi_all_periods")


def stream_daily_metrics(spark: SparkSession, tables_dir: str, store_root: str | None = None,
                         lateness: str = "3 days", files_per_batch: int = 1) -> DataFrame:
    """Stream the sales lines through the daily rollup until all are consumed; return it.

    Progress is checkpointed under the store folder, so running again with the same
    ``store_root`` resumes after the last completed batch.
    """
    t = Tables(spark, tables_dir)
    root = store_root or new_run_dir(spark, "daily-stream")
    lines = read_sales_stream(spark, f"{tables_dir}/sales_transactions.parquet", files_per_batch)
    contributions = line_contributions(lines, t.products, t.categories, t.regions, lateness)
    stream = DailyStream(spark, root)
    stream.start(contributions).awaitTermination()
    return stream.daily()


def stream_kpi_refresh(spark: SparkSession, tables_dir: str, store_root: str | None = None,
                       lateness: str = "3 days", files_per_batch: int = 1) -> DataFrame:
    """Stream the sales lines, applying each batch to the stored daily and KPI tables."""
    t = Tables(spark, tables_dir)
    store = _seeded(spark, t, store_root, "kpi-stream")
    lines = read_sales_stream(spark, f"{tables_dir}/sales_transactions.parquet", files_per_batch)
    contributions = line_contributions(lines, t.products, t.categories, t.regions, lateness)
    stream = DailyStream(spark, f"{store.root}/_stream", store)
    callback = StreamKpiRefresh(store, stream, t.products, t.categories)
    stream.start(contributions, on_change=callback).awaitTermination()
    return store.read(refresh.KPIS)


def constraint_audit_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Violations of the store's declared rules in the landed tables."""
    t = Tables(spark, tables_dir)
    return constraint_audit({name: t.read(name) for name in AUDITED})


REFRESH_REPORT_SCHEMA = (
    "lines_processed bigint, daily_rows_loaded bigint, kpi_rows_loaded bigint, changes_updated bigint, "
    "months_touched int"
)


def refresh_report(spark: SparkSession, tables_dir: str, store_root: str | None = None) -> DataFrame:
    """Run the nightly full refresh and return what it did as one row.

    The counts are gathered while the refresh writes (no extra pass over the sales).
    """
    t = Tables(spark, tables_dir)
    store = _seeded(spark, t, store_root, "refresh-report")
    report = refresh.refresh_full(store, t.sales, t.products, t.categories, t.regions)
    row = (report.lines_processed, report.daily_rows_loaded, report.kpi_rows_loaded,
           report.changes_updated, len(report.months_touched))
    return spark.createDataFrame([row], REFRESH_REPORT_SCHEMA)
