"""Exact top-k search by inner product with columnar branch and bound."""

from __future__ import annotations

import functools
import math
import operator
from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillroll.llm.common import written

SCALE = 256
# Quantised components from here on are scored by Python's integers instead of doubles or longs.
LARGEST = float(1 << 28)
BEYOND = 2.0 ** 900
LONG = 1 << 63
CANDIDATE_BLOCK = 16384
QUERY_BLOCK = 512
DIMENSIONS = 16


def best_in_block(queries: np.ndarray, query_ids: np.ndarray, columns: np.ndarray, ids: np.ndarray, k: int,
                  step: int = DIMENSIONS, exact: Callable[[int, int], int] | None = None) -> list[tuple[int, int, int]]:
    """Each query's k best candidates of one block as (query position, candidate position, score).

    ``columns`` holds candidates vertically: one row per dimension. Scores grow ``step``
    dimensions at a time. What the remaining dimensions can still add or take away is at most
    the product of the remaining norms, so candidates whose best case lies below the k-th best worst
    case are dropped and the survivors compacted before the next step.

    Where doubles cannot hold the scores, ``exact`` gives that of a query and a candidate position. The vectors are
    then approximations of at most 1 in size: the bounds allow for their rounding, and ``exact`` decides among the survivors.
    """
    cuts = range(0, len(columns), step)
    rest_of = lambda m: [np.sqrt(np.square(m[c + step:].astype(np.float64)).sum(axis=0)) for c in cuts]
    rest, query_rest = rest_of(columns), rest_of(queries.T)
    size, query_size = (np.sqrt(np.square(m.astype(np.float64)).sum(axis=0)) for m in (columns, queries.T))
    found = []
    for q, vector in enumerate(queries):
        alive = np.flatnonzero(ids != query_ids[q])
        score = np.zeros(len(alive), dtype=columns.dtype)
        for part, cut in enumerate(cuts):
            score = score + vector[cut: cut + step] @ columns[cut: cut + step, alive]
            if len(alive) > k and (exact or cut + step < len(columns)):
                rounding = size[alive] * query_size[q] * len(columns) * 1e-15 + 1e-290 if exact else 1
                slack = rest[part][alive] * query_rest[part][q] * (1 + 1e-9) + rounding
                bar = np.partition(score - slack, len(alive) - k)[len(alive) - k]
                keep = score + slack >= bar
                alive, score = alive[keep], score[keep]
        if exact:
            found += [(q, c, s) for s, _, c in sorted([(exact(q, c), -ids[c], c) for c in alive], reverse=True)[:k]]
            continue
        for i in np.lexsort((ids[alive], -score))[:k]:
            found.append((q, alive[i], int(score[i])))
    return found


def whole_values(vector: np.ndarray, scale: int) -> list[int]:
    """``floor(scale * x)`` of each component, however large."""
    return [math.floor(x * scale) if abs(x) < BEYOND else int(x) * scale for x in vector.tolist()]


def scaled_down(vectors: np.ndarray, scale: int) -> np.ndarray:
    """The quantised vectors as doubles, all divided by one power of two so that none exceeds 1."""
    power = math.frexp(np.abs(vectors).max(initial=0))[1] + math.frexp(scale)[1] + 1
    small = np.abs(vectors) < BEYOND
    return np.where(small, np.ldexp(np.floor(np.where(small, vectors, 0) * scale), -power), np.ldexp(vectors, -power) * scale)


def order_beyond(score: int) -> bytes:
    """Empty for a score within the range of a long, else bytes that sort as the scores do."""
    return b"" if -LONG < score < LONG - 1 else (score + (1 << 2300)).to_bytes(288, "big")


def top_matches(vectors: DataFrame, is_query: Column, id_col: str = "vec_id", vector_col: str = "embedding", k: int = 5,
                scale: int = SCALE, candidate_block: int = CANDIDATE_BLOCK, query_block: int = QUERY_BLOCK) -> DataFrame:
    """The k vectors with the highest integer inner product for every query row, ties to the smaller id.

    Components become ``floor(scale * x)``. Rows are dealt by hashed id into blocks of bounded size;
    each block of candidates meets each block of queries in one task, and the k best of every block
    are merged per query. The result is exact.

    Vectors with very large components lie in blocks of their own, where Python's integers settle the scores.

    Returns ``query_id``, ``rank`` from 1, ``id_col`` and ``score``. Rows take no part whose id or vector is
    null, or whose vector holds null or non-finite components. A score beyond the range of a long is given as the
    nearest long, while ranks follow the true scores. Vectors of different lengths are not compared. Of rows sharing an id one takes part, the one with the smallest vector. A query with fewer than k
    candidates returns them all; an empty table gives no rows.
    """
    finite = F.forall(vector_col, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x.cast("double")) < float("inf")))
    rows = (vectors.select(F.col(id_col).cast("long").alias("_id"), F.col(vector_col).cast("array<double>").alias("_vector"),
                           is_query.alias("_query"))
            .filter(F.col("_id").isNotNull() & finite)
            .groupBy("_id").agg(F.min("_vector").alias("_vector"), F.max("_query").alias("_query"))
            .withColumn("_length", F.size("_vector"))
            .withColumn("_large", F.exists("_vector", lambda x: F.abs(x) * scale >= LARGEST)))
    rows = written(rows, "vectors")
    count, asked, large, asked_large = rows.agg(F.count(F.lit(1)), F.count_if("_query"), F.count_if("_large"),
                                                F.count_if(F.col("_query") & F.col("_large"))).first()
    candidate_blocks, query_blocks = max(1, math.ceil(count / candidate_block)), max(1, math.ceil(asked / query_block))
    kinds = lambda some: F.explode(F.array(*[F.lit(x) for x in ((False, True) if some else (False,))]))
    dealt = lambda blocks, seed: F.pmod(F.xxhash64("_id", F.lit(seed)), F.lit(blocks)).cast("int")
    candidates = (rows.withColumn("_c", dealt(candidate_blocks, 1))
                  .withColumn("_q", F.explode(F.sequence(F.lit(0), F.lit(query_blocks - 1))))
                  .withColumnRenamed("_large", "_c_large").withColumn("_q_large", kinds(asked_large)))
    queries = (rows.filter("_query").withColumn("_q", dealt(query_blocks, 2))
               .withColumn("_c", F.explode(F.sequence(F.lit(0), F.lit(candidate_blocks - 1))))
               .withColumnRenamed("_large", "_q_large").withColumn("_c_large", kinds(large)))

    def search(left: pd.DataFrame, right: pd.DataFrame) -> pd.DataFrame:
        best, query_ids, ids = [], left["_id"].to_numpy(), right["_id"].to_numpy()
        if len(left) and len(right):
            asked_for, held = np.stack(left["_vector"].to_numpy()), np.stack(right["_vector"].to_numpy())
            if left["_q_large"].iloc[0] or right["_c_large"].iloc[0]:
                values = functools.cache(lambda side, row: whole_values((asked_for, held)[side][row], scale))
                best = best_in_block(scaled_down(asked_for, scale), query_ids, np.ascontiguousarray(scaled_down(held, scale).T),
                                     ids, k, exact=lambda q, c: sum(map(operator.mul, values(0, q), values(1, c))))
            else:
                asked_for, held = np.floor(asked_for * scale), np.floor(held.T * scale)
                largest = np.abs(asked_for).max(initial=0) * np.abs(held).max(initial=0) * max(1, len(held))
                exact = np.float64 if largest < 2.0 ** 52 else np.int64
                best = best_in_block(asked_for.astype(exact), query_ids, np.ascontiguousarray(held.astype(exact)), ids, k)
        return pd.DataFrame({
            "query_id": np.array([query_ids[q] for q, _, _ in best], dtype="int64"),
            "_id": np.array([ids[c] for _, c, _ in best], dtype="int64"),
            "score": np.array([min(max(s, -LONG), LONG - 1) for _, _, s in best], dtype="int64"),
            "_beyond": [order_beyond(s) for _, _, s in best]})

    keys = ["_length", "_c", "_q", "_c_large", "_q_large"]
    best = (queries.groupBy(*keys).cogroup(candidates.groupBy(*keys))
            .applyInPandas(search, "query_id long, _id long, score long, _beyond binary"))
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), F.desc("_beyond"), "_id")
    return (best.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)
            .select("query_id", "rank", F.col("_id").alias(id_col), "score"))


def embedding_neighbours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five best matches of every fiftieth embedding among all others."""
    vectors = spark.read.parquet(f"{tables_dir}/embeddings.parquet").select("vec_id", "embedding")
    return top_matches(vectors, F.col("vec_id") % 50 == 0)
