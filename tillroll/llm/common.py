"""Helpers shared by the corpus operators: written intermediates and id filters of bounded size."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.session import new_run_dir

WORD = r"[^\x20\x09-\x0D]+"
PAGE = 1 << 15  # bits in one bitmap, as Spark's bitmap functions lay them out
SLOTS_PER_KEY = 16
MOST_SLOTS = 1 << 28


def written(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` under the cluster's shared checkpoint folder and read it back.

    Later steps then start from the files, so a lost executor costs one task, not the
    whole lineage, and a table used twice is computed once.
    """
    path = new_run_dir(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def possible_matches(rows: DataFrame, on: tuple[str, ...], keys: DataFrame, keys_on: tuple[str, ...],
                     how: str = "left_semi") -> DataFrame:
    """Join ``rows`` with the keys they may match, by a broadcast bitmap of hashed keys (columns ``_page``, ``_bits``).

    The bitmap has SLOTS_PER_KEY bits a key and 32 MB at most, whatever the number of keys; ten million keys
    set one bit in 27 of the largest. A row without a match has none among the keys; one with a match still
    needs the exact test. ``keys`` is read twice, so it should be a written table.
    """
    slots = min(MOST_SLOTS, max(PAGE, 1 << (SLOTS_PER_KEY * keys.count()).bit_length()))
    slot = lambda columns: F.pmod(F.xxhash64(*columns), F.lit(slots))
    page, position = (lambda s: F.floor(s / PAGE)), (lambda s: s % PAGE)
    bitmaps = (keys.select(page(slot(keys_on)).alias("_page"), position(slot(keys_on)).alias("_position"))
               .repartition("_page").groupBy("_page").agg(F.bitmap_construct_agg("_position").alias("_bits")))
    at = position(F.col("_slot"))
    byte = F.conv(F.hex(F.substring("_bits", (F.floor(at / 8) + 1).cast("int"), F.lit(1))), 16, 10).cast("int")
    held = (page(F.col("_slot")) == F.col("_page")) & (F.getbit(byte, (at % 8).cast("int")) == 1)
    return rows.withColumn("_slot", slot(on)).join(F.broadcast(bitmaps), held, how).drop("_slot")


def rows_with_ids(rows: DataFrame, id_col: str, ids: DataFrame, ids_col: str) -> DataFrame:
    """The rows whose id is in ``ids``, without shuffling the texts of the others."""
    near = possible_matches(rows, (id_col,), ids, (ids_col,))
    keys = ids.select(F.col(ids_col).alias("_key")).distinct()
    return near.join(keys, F.col(id_col) == F.col("_key"), "left_semi")


def rows_without_ids(rows: DataFrame, id_col: str, ids: DataFrame, ids_col: str) -> DataFrame:
    """The rows whose id is not in ``ids`` (a null id always stays), shuffling only possible matches."""
    keys = ids.select(F.col(ids_col).alias("_key")).distinct()
    clear = possible_matches(rows, (id_col,), ids, (ids_col,), "left_anti")
    near = possible_matches(rows, (id_col,), ids, (ids_col,))
    return clear.unionByName(near.join(keys, F.col(id_col) == F.col("_key"), "left_anti"))
