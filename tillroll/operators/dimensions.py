"""Joining facts to dimensions without moving the fact more than needed."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest dimension, in bytes of the files behind it, that is ever broadcast on our
# say-so. Dimension rows have unique ids, so they take only a few times as much in
# memory. Larger sides are left to the optimizer: a sort-merge join, converted to a
# broadcast join at run time by adaptive execution when the real size is small, and
# split by its skew-join rule when one key (such as the best-selling product) is hot.
BROADCAST_FILE_BYTES = 32 << 20


def files_within(df: DataFrame, max_bytes: int) -> bool:
    """Whether the files that ``df`` reads hold at most ``max_bytes``.

    Asks the file system each time and starts no Spark job. A table that comes from no
    files has no known size and is never within the limit.
    """
    context = df.sparkSession.sparkContext
    files, size = df.inputFiles(), 0
    for file in files:
        path = context._jvm.org.apache.hadoop.fs.Path(context._jvm.java.net.URI(file))
        size += path.getFileSystem(context._jsc.hadoopConfiguration()).getFileStatus(path).getLen()
        if size > max_bytes:
            return False
    return bool(files)


def small_dimension(df: DataFrame) -> DataFrame:
    """Mark ``df`` for broadcast only after checking the size of the files it reads.

    Without the hint the planner may pick the fact side to broadcast when file sizes
    mislead it; with it, the fact table always streams through the join.
    """
    return F.broadcast(df) if files_within(df, BROADCAST_FILE_BYTES) else df


def categorised_products(products: DataFrame, categories: DataFrame, *cols: str) -> DataFrame:
    """Products whose category_id names a known category, with that category's columns.

    ``cols`` are product columns to keep; the category's ``name`` and ``description``
    come back as ``category_name`` and ``category_description``.
    """
    cats = categories.select(
        F.col("id").alias("category_id"),
        F.col("name").alias("category_name"),
        F.col("description").alias("category_description"),
    )
    return products.select(*cols).join(small_dimension(cats), "category_id", "inner")


def product_side(products: DataFrame) -> DataFrame:
    """A product-keyed dimension, broadcast when its files are within the limit."""
    return small_dimension(products)
