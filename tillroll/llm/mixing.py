"""Mixing sources to target weights with hash thresholds read off nested histograms."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillroll.llm.common import WORD, written

WEIGHTS = (1, 2, 3)
MAX_REPEATS = 3
LEVEL_BITS = 16
LEVELS = 3
SEED = 17


def source_targets(sizes: DataFrame, weights: tuple[int, ...], max_repeats: int) -> DataFrame:
    """Share the total size among sources by weight, no source above ``max_repeats`` times its size.

    ``sizes`` has one row per source (``_source``, ``source_size``). Sources take the
    weights in turn, in code point order, null last. With sources ordered by cap per unit
    of weight, the fill level after the first i are capped rises until it is
    reached and falls after, so its maximum is the level at which no target exceeds its cap.
    """
    ordered = Window.orderBy(F.col("_source").asc_nulls_last())
    weight = F.element_at(F.array(*map(F.lit, weights)), (F.col("_rank") % len(weights) + 1).cast("int"))
    capped = (sizes.withColumn("_rank", F.row_number().over(ordered) - 1).withColumn("_weight", weight.cast("double"))
              .withColumn("_cap", F.col("source_size") * F.lit(float(max_repeats))))
    by_cap = Window.orderBy(F.col("_cap") / F.col("_weight"), "_rank")
    before = by_cap.rowsBetween(Window.unboundedPreceding, -1)
    onward = by_cap.rowsBetween(0, Window.unboundedFollowing)
    everything = by_cap.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    level = ((F.sum("source_size").over(everything) - F.coalesce(F.sum("_cap").over(before), F.lit(0.0)))
             / F.sum("_weight").over(onward))
    return (capped.withColumn("_level", level)
            .withColumn("target", F.least("_cap", F.max("_level").over(everything) * F.col("_weight")))
            .select("_source", "source_size", "target"))


def source_key(source: Column) -> Column:
    """A source's name as a key that is never null."""
    return F.coalesce(F.concat(F.lit("="), source), F.lit(""))


def position(identity: Column, seed: int) -> Column:
    """A document's place in its source: 48 hashed bits."""
    return F.shiftrightunsigned(F.xxhash64(identity, F.lit(seed)), 64 - LEVELS * LEVEL_BITS)


def with_copies(docs: DataFrame, plan: DataFrame, id_col: str = "doc_id", source_col: str = "source", seed: int = SEED) -> DataFrame:
    """Add ``copies``, how often the mix takes each document, and the columns of the source's plan."""
    below = F.when(position(F.col(id_col), seed) < F.col("_threshold"), 1).otherwise(0)
    return (docs.withColumn("_key", source_key(F.col(source_col))).join(plan, "_key")
            .withColumn("copies", (F.col("_whole") + below).cast("int")).drop("_key", "_whole", "_threshold"))


def mixing_plan(docs: DataFrame, id_col: str = "doc_id", source_col: str = "source", size_col: str = "size",
                weights: tuple[int, ...] = WEIGHTS, max_repeats: int = MAX_REPEATS, seed: int = SEED) -> DataFrame:
    """For each source, how often its documents are taken, so that it comes near its target size.

    Every document of a source is taken as often as its whole size fits the target; the
    rest of the target goes to the documents whose hashed id lies below a threshold. The
    threshold is found without sorting: sizes are summed by source and hash bucket, and only
    the bucket in which the target falls is split further, three times over 48 bits.
    The last bucket, usually one document, is taken when that brings the source nearer.

    Returns ``_key``, ``source_size``, ``target``, ``_whole`` (times every document is taken) and ``_threshold``
    (documents placed below it are taken once more), one row per source, for ``with_copies``.
    """
    rows = written(docs.select(
        F.col(source_col).alias("_source"), source_key(F.col(source_col)).alias("_key"),
        F.coalesce(F.col(size_col), F.lit(0)).cast("long").alias("size"), position(F.col(id_col), seed).alias("_at")), "mixing")
    sizes = rows.groupBy("_key", "_source").agg(F.sum("size").alias("source_size"))
    targets = source_targets(sizes, weights, max_repeats).select(
        source_key(F.col("_source")).alias("_key"), "source_size", "target")
    whole = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    targets = written(targets.withColumn("_whole", whole).withColumn(
        "_rest", F.col("target") - F.col("_whole") * F.col("source_size")), "mixing")

    edge = targets.select("_key", F.col("_rest").alias("_left"), F.lit(0).cast("long").alias("_edge"))
    for depth in range(1, LEVELS + 1):
        shift = (LEVELS - depth) * LEVEL_BITS
        bucket = F.shiftright("_at", shift)
        inside = rows.join(edge, "_key").filter(F.shiftright("_at", shift + LEVEL_BITS) == F.col("_edge"))
        histogram = inside.groupBy("_key", "_left", bucket.alias("_bucket")).agg(F.sum("size").alias("_sum"))
        upto = F.sum("_sum").over(Window.partitionBy("_key").orderBy("_bucket"))
        edge = (histogram.withColumn("_upto", upto).filter(F.col("_upto") > F.col("_left"))
                .groupBy("_key").agg(F.min_by(F.struct("_bucket", "_upto", "_sum", "_left"), "_bucket").alias("_b"))
                .select("_key", (F.col("_b._left") - F.col("_b._upto") + F.col("_b._sum")).alias("_left"),
                        F.col("_b._bucket").alias("_edge"), F.col("_b._sum").alias("_sum")))
        if depth < LEVELS:
            edge = edge.drop("_sum")
    threshold = F.col("_edge") + F.when(F.col("_left") * 2 >= F.col("_sum"), 1).otherwise(0)
    return written(targets.join(edge.select("_key", threshold.alias("_threshold")), "_key", "left")
                   .select("_key", "source_size", "target", "_whole", F.coalesce("_threshold", F.lit(0)).alias("_threshold")), "mixing")


def mix_sources(docs: DataFrame, id_col: str = "doc_id", source_col: str = "source", size_col: str = "size",
                weights: tuple[int, ...] = WEIGHTS, max_repeats: int = MAX_REPEATS, seed: int = SEED) -> DataFrame:
    """How often each document is taken so that the sources' sizes come near their shares by weight.

    Returns ``id_col``, ``size``, ``source_size``, ``target`` (of its source), ``copies`` and
    ``taken`` (size times copies), one row per input row. A null source is a source of its
    own; a null size counts as 0; a source of size 0 has target 0. Rows repeating an id are
    taken together. An empty table gives no rows. The choice depends on ids and ``seed`` alone.
    """
    rows = written(docs.select(F.col(id_col).alias("_id"), F.col(source_col).alias("_source"),
                               F.coalesce(F.col(size_col), F.lit(0)).cast("long").alias("size")), "mixing")
    plan = mixing_plan(rows, "_id", "_source", "size", weights, max_repeats, seed)
    return with_copies(rows, plan, "_id", "_source", seed).select(
        F.col("_id").alias(id_col), "size", "source_size", "target", "copies", (F.col("size") * F.col("copies")).alias("taken"))


def with_word_count(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """Add ``size``, the number of words in the text; 0 for null."""
    return docs.withColumn("size", F.coalesce(F.regexp_count(text_col, F.lit(WORD)), F.lit(0)).cast("long"))


def document_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The mix of all documents by source: how many words each one adds."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "source", "text")
    return mix_sources(with_word_count(docs))
