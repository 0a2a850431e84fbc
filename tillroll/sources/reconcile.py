"""Comparing the sales an API reported with the sales lines that landed, and completing the latter."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.operators.dimensions import small_dimension
from tillroll.sources.payloads import RECORD_FIELDS, ingest_api_payloads

REQUIRED = ("quantity", "unit_price", "total_amount", "transaction_date")


def latest_records(payloads: DataFrame) -> DataFrame:
    """Each reported sale as received last, with ``received_at``; records without an id are left out."""
    fields = (*RECORD_FIELDS[1:], "received_at")
    records = ingest_api_payloads(payloads, keep=("received_at",)).where(F.col("id").isNotNull())
    last = F.max_by(F.struct(*fields), F.struct("received_at", "payload_id", "position"))
    return records.groupBy("id").agg(last.alias("_last")).select("id", "_last.*")


def payload_reconciliation(payloads: DataFrame, sales: DataFrame) -> DataFrame:
    """One row per sale on which the API and the landed lines disagree.

    A sale is ``missing`` when it never landed, ``extra`` when no payload reports it, and
    ``total_differs`` when both have it with unequal totals. Copies of a landed line count once.
    """
    reported = latest_records(payloads).select(
        F.col("id").alias("sale_id"), F.col("total_amount").alias("payload_total"), F.lit(True).alias("_reported"))
    landed = sales.where(F.col("id").isNotNull()).groupBy(F.col("id").alias("sale_id")).agg(
        F.max("total_amount").alias("landed_total"), F.lit(True).alias("_landed"))
    status = (F.when(F.col("_landed").isNull(), "missing").when(F.col("_reported").isNull(), "extra")
              .when(~F.col("payload_total").eqNullSafe(F.col("landed_total")), "total_differs"))
    return (reported.join(landed, "sale_id", "full").withColumn("status", status).where(F.col("status").isNotNull())
            .select("sale_id", "status", "payload_total", "landed_total"))


def missing_sales(payloads: DataFrame, sales: DataFrame, products: DataFrame, regions: DataFrame) -> DataFrame:
    """The reported sales that never landed, as sales lines created when they were received.

    ``faulty_columns`` names what keeps a line from being used: a missing amount, quantity or time, or a
    product or region that is given but unknown. It is empty for usable lines.
    """
    lines = latest_records(payloads).withColumnRenamed("received_at", "created_at").join(sales.select("id"), "id", "left_anti")
    faults = [F.when(F.col(c).isNull(), c) for c in REQUIRED]
    for column, known in (("product_id", products), ("region_id", regions)):
        ids = known.select(F.col("id").alias(column), F.lit(True).alias(f"_known_{column}"))
        lines = lines.join(small_dimension(ids), column, "left")
        faults.append(F.when(F.col(column).isNotNull() & F.col(f"_known_{column}").isNull(), column))
    return lines.select(*RECORD_FIELDS, "created_at", F.array_compact(F.array(*faults)).alias("faulty_columns"))
