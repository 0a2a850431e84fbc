"""Reading the landed tables with their declared schemas."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from tillroll.sources import schemas


def read_table(spark: SparkSession, location: str, name: str, suffix: str = ".parquet") -> DataFrame:
    """Read one landed table, ``{location}/{name}{suffix}``, with its declared schema.

    Supplying the schema skips footer inference and lets Catalyst prune columns
    and push filters into the Parquet scan.
    """
    if name not in schemas.LANDED:
        raise ValueError(f"unknown table {name!r}; expected one of {sorted(schemas.LANDED)}")
    return spark.read.schema(schemas.LANDED[name]).parquet(f"{location}/{name}{suffix}")


@dataclass(frozen=True)
class Tables:
    """The landed tables under one folder, read lazily."""

    spark: SparkSession
    location: str
    suffix: str = ".parquet"

    def read(self, name: str) -> DataFrame:
        return read_table(self.spark, self.location, name, self.suffix)

    @property
    def categories(self) -> DataFrame:
        return self.read("categories")

    @property
    def regions(self) -> DataFrame:
        return self.read("regions")

    @property
    def products(self) -> DataFrame:
        return self.read("products")

    @property
    def sales(self) -> DataFrame:
        return self.read("sales_transactions")

    @property
    def daily(self) -> DataFrame:
        return self.read("daily_product_metrics")

    @property
    def kpis(self) -> DataFrame:
        return self.read("kpi_summary")

    @property
    def payloads(self) -> DataFrame:
        return self.read("api_payloads")

    @property
    def sync_payloads(self) -> DataFrame:
        return self.read("sync_payloads")
