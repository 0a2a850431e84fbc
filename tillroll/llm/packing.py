"""Best-fit packing of documents into sequences of fixed capacity, with conflicts."""

from __future__ import annotations

import math
from collections import defaultdict

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm.common import written
from tillroll.llm.mixing import with_word_count

CAPACITY = 4096
PER_SOURCE = 8
GROUP_PIECES = 16384


def best_fit(words: np.ndarray, sources: np.ndarray, clusters: np.ndarray, capacity: int, per_source: int) -> np.ndarray:
    """The bin of each piece. Pieces go by falling size into the fullest bin that takes them.

    Bins are kept by residual capacity; a bit set of the residuals in use finds the next larger one.
    Each bin carries a bitmap of the sources that have reached ``per_source`` pieces and one of the
    duplicate clusters it holds. Where the tightest bins conflict, the search moves on to the next residual.
    """
    source_bits = [1 << int(s) for s in sources]
    repeated = np.bincount(clusters, minlength=1)[clusters] > 1
    number = np.unique(clusters[repeated], return_inverse=True)[1] if repeated.any() else []
    cluster_bits = np.zeros(len(words), dtype=object)
    cluster_bits[repeated] = [1 << int(c) for c in number]
    by_residual: dict[int, list[int]] = defaultdict(list)
    in_use, full, held, counts = 0, [], [], []
    placed = np.empty(len(words), dtype=np.int64)
    for piece in np.lexsort((np.arange(len(words)), -words)):
        size, source, cluster = int(words[piece]), source_bits[piece], cluster_bits[piece]
        chosen, later = -1, in_use >> size
        residual = size - 1
        while later and chosen < 0:
            skip = (later & -later).bit_length()
            residual, later = residual + skip, later >> skip
            for at, candidate in enumerate(by_residual[residual]):
                if not (full[candidate] & source or held[candidate] & cluster):
                    chosen = by_residual[residual].pop(at)
                    break
        if chosen < 0:
            chosen, residual = len(full), capacity
            full.append(0), held.append(0), counts.append(defaultdict(int))
        elif not by_residual[residual]:
            in_use &= ~(1 << residual)
        counts[chosen][source] += 1
        if counts[chosen][source] >= per_source:
            full[chosen] |= source
        held[chosen] |= cluster
        by_residual[residual - size].append(chosen)
        in_use |= 1 << (residual - size)
        placed[piece] = chosen
    return placed


def pack_documents(docs: DataFrame, id_col: str = "doc_id", source_col: str = "source", size_col: str = "size",
                   cluster_col: str = "cluster", capacity: int = CAPACITY, per_source: int = PER_SOURCE,
                   group_pieces: int = GROUP_PIECES) -> DataFrame:
    """Pack documents into sequences of at most ``capacity`` words.

    Documents longer than a sequence are cut into pieces; nothing is left out. A sequence holds at
    most ``per_source`` pieces of one source and never two of one duplicate cluster, pieces of one
    document among them. Pieces are dealt at random into groups of about ``group_pieces``, each packed on
    its own, so the work is spread evenly however uneven sources and clusters are.

    Returns one row per piece: ``id_col``, ``piece`` from 0, ``start`` (first word) and ``words``,
    ``pack_id`` and ``pack_words``, the words in that sequence. Sizes that are null or 0 give one piece
    of no words, which is packed too. Null sources are one source; a document with a null cluster conflicts
    with none but itself. Rows repeating an id are packed one by one and kept apart. An empty table gives no rows.
    """
    size = F.greatest(F.coalesce(F.col(size_col), F.lit(0)), F.lit(0)).cast("long")
    own = F.xxhash64(F.lit("own"), F.col(id_col))
    shared = F.xxhash64(F.lit("shared"), F.col(cluster_col))
    rows = docs.select(F.col(id_col).alias("_id"), F.coalesce(F.xxhash64(F.col(source_col)), F.lit(0)).alias("_source"),
                       F.when(F.col(cluster_col).isNull(), own).otherwise(shared).alias("_cluster"), size.alias("_size"))
    last = F.greatest(F.ceil(F.col("_size") / capacity) - 1, F.lit(0))
    pieces = written(rows.withColumn("piece", F.explode(F.sequence(F.lit(0).cast("long"), last)))
                     .withColumn("start", F.col("piece") * capacity)
                     .withColumn("words", F.least(F.col("_size") - F.col("start"), F.lit(capacity))).drop("_size"), "packing")
    groups = max(1, math.ceil(pieces.count() / group_pieces))
    dealt = F.pmod(F.xxhash64("_id", "piece"), F.lit(groups)).alias("_group")

    def pack(key: tuple, group: pa.Table) -> pa.Table:
        group = group.sort_by([(c, "ascending") for c in ("_id", "piece", "words", "_source", "_cluster")])
        words, *codes = (group[c].to_numpy() for c in ("words", "_source", "_cluster"))
        bins = best_fit(words, *[np.unique(c, return_inverse=True)[1] for c in codes], capacity, per_source)
        filled = np.bincount(bins, weights=words)[bins].astype("int64")
        return (group.select(["_id", "piece", "start", "words"])
                .append_column("pack_id", pa.array((key[0].as_py() << 32) + bins)).append_column("pack_words", pa.array(filled)))

    kind = pieces.schema["_id"].dataType.simpleString()
    schema = f"_id {kind}, piece long, start long, words long, pack_id long, pack_words long"
    return pieces.groupBy(dealt).applyInArrow(pack, schema).withColumnRenamed("_id", id_col)


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents packed into training sequences; exact copies never share one."""
    docs = with_word_count(spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "source", "text"))
    return pack_documents(docs.withColumn("cluster", F.xxhash64(F.coalesce("text", F.lit("")))))
