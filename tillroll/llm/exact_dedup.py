"""Exact deduplication by progressive refinement: length, then prefix hash, then full hash."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm.common import possible_matches, written

PREFIX_CHARS = 256


def exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                     carry: tuple[str, ...] = ()) -> DataFrame:
    """Group documents with identical text; the largest id of each group stays.

    A first pass reduces every text to its length and the hash of its first characters.
    Only documents whose (length, prefix) occurs more than once have their whole text
    hashed, in a second pass; texts themselves are never shuffled. Which (length, prefix)
    pairs repeat reaches the second pass as a bitmap of at most 32 MB.

    Returns one row per input row: ``id_col``, ``keep_id`` (the id that stays),
    ``group_size``, ``kept`` and the ``carry`` columns. A null text counts as empty, so
    null and empty texts form one group. Rows repeating one id with one text share
    that id's verdict and each count in ``group_size``. An empty table gives no rows.
    Columns not named are ignored.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    sized = docs.select(
        F.col(id_col).alias("_id"), text.alias("_text"), F.octet_length(text).alias("_length"),
        F.xxhash64(F.substring(text, 1, PREFIX_CHARS)).alias("_prefix"),
        *[F.col(c).alias(f"_carry_{i}") for i, c in enumerate(carry)])
    key = ("_length", "_prefix")
    repeated = written(sized.groupBy(*key).count().filter("count > 1").select(*key), "exact-dedup")
    alone = F.concat(F.lit("#"), F.coalesce(F.col("_id").cast("string"), F.lit("")), F.lit("#"), "_length")
    hashed = written(
        possible_matches(sized, key, repeated, key, "left")
        .withColumn("_key", F.when(F.col("_page").isNotNull(), F.sha2("_text", 256)).otherwise(alone))
        .drop("_text", "_page", "_bits", *key), "exact-dedup")
    groups = hashed.groupBy("_key").agg(F.max("_id").alias("keep_id"), F.count(F.lit(1)).alias("group_size"))
    return hashed.join(groups, "_key").select(
        F.col("_id").alias(id_col), "keep_id", "group_size",
        F.col("_id").eqNullSafe(F.col("keep_id")).alias("kept"),
        *[F.col(f"_carry_{i}").alias(c) for i, c in enumerate(carry)])


def document_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with the id that stays for its text, its group's size and its text's digest."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text")
    docs = docs.withColumn("text_sha256", F.sha2(F.coalesce("text", F.lit("")), 256))
    return exact_duplicates(docs, carry=("text_sha256",))
