"""Ranks over a whole table that never gather the table into one task.

A window without ``partitionBy`` moves every row to a single task. Instead the value
range is cut into buckets at approximate quantiles, rows are ranked inside their bucket
in parallel, and each bucket's ranks are offset by what the buckets above it hold:
distinct values for a dense rank, rows for a position. Equal values always share a
bucket, so the result is exact. NULL values rank last.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

_QUANTILE_ACCURACY = 1000


def _bucketed(df: DataFrame, value: str, buckets: int | None) -> DataFrame:
    n = buckets or max(2, int(df.sparkSession.conf.get("spark.sql.shuffle.partitions", "200")))
    cuts = df.agg(F.percentile_approx(value, [i / n for i in range(1, n)], _QUANTILE_ACCURACY)).scalar()
    # Number of cut points strictly above the value: 0 for the highest values.
    above = F.size(F.filter("_cuts", lambda cut: cut > F.col(value)))
    bucket = F.when(F.col(value).isNull(), F.lit(n)).otherwise(above)
    return df.withColumn("_cuts", cuts).withColumn("_bucket", bucket).drop("_cuts")


def _offsets(per_bucket: DataFrame, size: str) -> DataFrame:
    """Per bucket, the total ``size`` of the buckets above it: one row per bucket, so the
    result is bounded by the bucket count and is safe to broadcast."""
    above = Window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    return per_bucket.select("_bucket", F.coalesce(F.sum(size).over(above), F.lit(0)).alias("_offset"))


def dense_rank_desc(df: DataFrame, value: str, out: str, buckets: int | None = None) -> DataFrame:
    """Add ``out``: the dense rank of ``value``, highest first (1 is the highest)."""
    tagged = _bucketed(df, value, buckets)
    offsets = _offsets(tagged.groupBy("_bucket").agg(F.count_distinct(value).alias("_size")), "_size")
    local = F.dense_rank().over(Window.partitionBy("_bucket").orderBy(F.col(value).desc()))
    return (
        tagged.join(F.broadcast(offsets), "_bucket")
        .withColumn(out, (F.col("_offset") + local).cast("bigint"))
        .drop("_bucket", "_offset")
    )


def position_desc(df: DataFrame, value: str, tiebreak: list[str], out: str,
                  buckets: int | None = None) -> DataFrame:
    """Add ``out``: the 1-based position by ``value`` descending, ties by ``tiebreak`` ascending."""
    order = [F.col(value).desc(), *[F.col(c).asc() for c in tiebreak]]
    tagged = _bucketed(df, value, buckets)
    offsets = _offsets(tagged.groupBy("_bucket").agg(F.count(F.lit(1)).alias("_size")), "_size")
    local = F.row_number().over(Window.partitionBy("_bucket").orderBy(*order))
    return (
        tagged.join(F.broadcast(offsets), "_bucket")
        .withColumn(out, (F.col("_offset") + local).cast("int"))
        .drop("_bucket", "_offset")
    )
