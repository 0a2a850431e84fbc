"""Conforming landed tables to their declared schemas and writing them to a store."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.sources import schemas
from tillroll.sources.store import STORE_SCHEMAS, Store

# Landing order: dimensions before facts, landed tables before derived ones.
TABLE_ORDER = (
    "categories", "regions", "products", "sales_transactions", "daily_product_metrics",
    "kpi_summary", "api_payloads",
)


def conform_table(df: DataFrame, name: str) -> DataFrame:
    """Cast each declared column to its type and add absent columns with their default.

    Only absent columns get defaults; NULL cells stay NULL. Casts run under ANSI
    rules, so a value that does not fit its declared type fails the job instead of
    turning silently into NULL. Undeclared columns are dropped.
    """
    declared = schemas.LANDED[name]
    defaults = schemas.DEFAULTS.get(name, {})
    present = set(df.columns)
    cols = []
    for field in declared.fields:
        if field.name in present:
            cols.append(F.col(field.name).cast(field.dataType).alias(field.name))
        else:
            cols.append(F.lit(defaults.get(field.name)).cast(field.dataType).alias(field.name))
    return df.select(*cols)


def to_store_shape(df: DataFrame, name: str) -> DataFrame:
    """Project a conformed table onto the shape the store keeps for it."""
    target = STORE_SCHEMAS[name]
    present = set(df.columns)
    return df.select(*[
        (F.col(f.name) if f.name in present else F.lit(None)).cast(f.dataType).alias(f.name)
        for f in target.fields
    ])


def read_landed(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read a landed file with the column types it carries, for conforming."""
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def conform_and_store(spark: SparkSession, tables_dir: str, store: Store,
                      names: tuple[str, ...] = TABLE_ORDER) -> None:
    """Conform each landed table and write it to the store.

    Sales lines and daily rows are partitioned by month. Writing replaces each table
    whole and all tables at once, so a rerun over the same input leaves the same tables.
    """
    with store.commit():
        for name in names:
            if name not in schemas.LANDED:
                raise ValueError(f"unknown table {name!r}")
            store.write(name, to_store_shape(conform_table(read_landed(spark, tables_dir, name), name), name))
