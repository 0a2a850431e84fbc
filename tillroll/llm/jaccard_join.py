"""Exact near-duplicate groups by the Jaccard similarity of word n-grams.

The Jaccard distance is a metric, so a pivot document splits others by their distance to it, and the
triangle inequality says which of them can still be close across a border. Unrelated texts are all at
distance 1 from one another, though, where no pivot tells them apart. Documents are therefore first
brought together by agreement: the n-gram space is cut into more parts than two similar documents
can differ in, so they hold exactly the same n-grams in at least one part. Of the documents
that agree on a part, the first is the pivot, and all that meet a pivot form its region. Regions
are then divided by further pivots, with copies of the documents near a border, and joined.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm.common import possible_matches, rows_without_ids, written
from tillroll.llm.components import components
from tillroll.llm.words import Words, blocks, mix

REGION = 2048
LEAF = 24
PIVOTS = 8
RETRIES = 6
STEP = 2.0


@dataclass(frozen=True)
class Similarity:
    """Two sets are similar when 100 * shared >= percent * united."""

    words: int = 5
    percent: int = 80

    def linked(self, shared: np.ndarray, united: np.ndarray) -> np.ndarray:
        return 100 * shared >= self.percent * united

    def differences(self, total: int) -> int:
        """The most n-grams in which two similar sets with ``total`` members together can differ."""
        return total * (100 - self.percent) // (100 + self.percent)

    def partner(self, size: int) -> int:
        """The largest set that can be similar to one of ``size``."""
        return size * 100 // self.percent


def shingles(words: Words, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of each text's runs of ``length`` words, with the texts' borders.

    A text with fewer words gives its whole sequence as one run, one without words gives none.
    """
    counts = np.diff(words.rows)
    runs = np.where(counts >= length, counts - length + 1, np.minimum(counts, 1))
    borders = np.append(0, np.cumsum(runs))
    at = np.repeat(words.rows[:-1] - borders[:-1], runs) + np.arange(borders[-1])
    stop = np.repeat(words.rows[1:], runs)
    hashed = np.append(words.hashes(), np.zeros(length, dtype=np.uint64))
    total = np.zeros(len(at), dtype=np.uint64)
    for i in range(length):
        total = mix(total + np.where(at + i < stop, hashed[at + i], np.uint64(0)) + np.uint64(i + 1))
    return total, borders


@lru_cache(maxsize=4096)
def schemes(size: int, similarity: Similarity) -> tuple[tuple[int, int, int], ...]:
    """How a set of ``size`` is cut: (scheme, parts, parts that may be empty) for its size class and near borders.

    Two similar sets lie in one size class or on both sides of one border, and meet in that scheme.
    """
    low, found, number = 1, [], 0
    while low <= size:
        high = max(low, int(low * STEP) - 1)
        near_border = size >= similarity.percent * (high + 1) / 100 - 1
        options = [(2 * number, 2 * high, low)] if size <= high else []
        if size <= high and near_border:
            options.append((2 * number + 1, high + similarity.partner(high), math.floor(high * similarity.percent / 100)))
        if size > high and size <= similarity.partner(high):
            options.append((2 * number + 1, high + similarity.partner(high), math.floor(high * similarity.percent / 100)))
        for scheme, total, smallest in options:
            differ = similarity.differences(total)
            if differ:
                parts = differ + 1
                empty = lambda spare: (parts + spare) * math.exp(-max(1, smallest) / (parts + spare))
                spare = next((s for s in range(parts) if empty(s) <= 0.3 + 0.8 * s), 0)
                found.append((scheme, parts + spare, spare))
        low, number = high + 1, number + 1
    return tuple(found)


@lru_cache(maxsize=4096)
def part_borders(parts: int) -> np.ndarray:
    return np.array([(i << 64) // parts for i in range(1, parts)], dtype=np.uint64)


def cells(members: np.ndarray, similarity: Similarity) -> np.ndarray:
    """Hashes of what a set holds in each part of the n-gram space; similar sets share at least one.

    Among the parts that two similar sets agree on may be some where both hold nothing. The spare parts make
    up for those. A set with more empty parts than that is cut again in another way, as is any partner that
    shares the fault; after the last cut such sets also meet in a cell of their own.
    """
    out = []
    for scheme, parts, spare in schemes(len(members), similarity):
        for attempt in range(RETRIES):
            placed = members if not attempt else np.sort(mix(members + np.uint64(attempt)))
            total = np.append(np.uint64(0), np.cumsum(mix(placed ^ np.uint64(0x5851F42D4C957F2D))))
            edges = np.concatenate([[0], np.searchsorted(placed, part_borders(parts)), [len(placed)]])
            filled = np.flatnonzero(np.diff(edges))
            held = total[edges[filled + 1]] - total[edges[filled]]
            label = (filled + (scheme << 40) + (attempt << 36)).astype(np.uint64)
            out.append(mix(held + mix(label + np.uint64(1))))
            if parts - len(filled) <= spare:
                break
        else:
            out.append(mix(np.array([scheme + (1 << 60)], dtype=np.uint64)))
    return np.concatenate(out) if out else np.empty(0, dtype=np.uint64)


def distances(pivot: np.ndarray, members: np.ndarray, borders: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sizes of each set's intersection and union with the pivot. Members are numbered n-grams, set after set."""
    marked = np.zeros(int(max(pivot.max(), members.max())) + 1, dtype=np.int64)
    marked[pivot] = 1
    shared = np.add.reduceat(marked[members], borders[:-1])
    return shared, len(pivot) + np.diff(borders) - shared


def join_region(sets: list[np.ndarray], similarity: Similarity, pairs: np.ndarray | None = None) -> np.ndarray:
    """For each set the number of the group of linked sets it belongs to. Exact.

    Pivots divide a region into Voronoi cells: each set goes to its nearest pivot, and also to any
    pivot not more than twice the linking distance further away, since only such sets can have a partner on the other
    side. Cells are joined the same way until they are small or no longer shrink; then every set is
    compared with the rest of its cell. Links with sets already in the same group are not looked for, unless
    ``pairs`` is given: a symmetric matrix of the pairs to compare, of which only the linked ones stay true.
    """
    numbered = np.unique(np.concatenate(sets), return_inverse=True)[1]
    borders = np.append(0, np.cumsum([len(s) for s in sets]))
    group = np.arange(len(sets))
    reach = 1 - similarity.percent / 100
    near = None if pairs is None else np.zeros_like(pairs)

    def compare(pivot: int, others: np.ndarray) -> np.ndarray:
        picked = np.append(0, np.cumsum(borders[others + 1] - borders[others]))
        at = np.repeat(borders[others] - picked[:-1], np.diff(picked)) + np.arange(picked[-1])
        shared, united = distances(numbered[borders[pivot]: borders[pivot + 1]], numbered[at], picked)
        linked = others[similarity.linked(shared, united)]
        if near is not None:
            near[pivot, linked] = near[linked, pivot] = True
        for other in np.unique(group[linked]):
            if other != group[pivot]:
                group[(group == other) | (group == group[pivot])] = min(other, group[pivot])
        return 1 - shared / united

    waiting = [np.arange(len(sets))]
    while waiting:
        region = waiting.pop()
        if len(region) > LEAF:
            pivots, rest = region[:: len(region) // PIVOTS][:PIVOTS], region
            away = np.stack([compare(p, rest) for p in pivots])
            rest, away = rest[~np.isin(rest, pivots)], away[:, ~np.isin(region, pivots)]
            inside = away <= away.min(axis=0) + 2 * reach + 1e-9
            if inside.sum() < 2 * len(rest):
                waiting += [rest[own] for own in inside if own.sum() > 1]
                continue
            region = rest
        while len(region) > 1 and (pairs is not None or (group[region] != group[region[0]]).any()):
            pivot, region = region[0], region[1:]
            others = region[group[region] != group[pivot] if pairs is None else pairs[pivot, region] & ~near[pivot, region]]
            if len(others):
                compare(pivot, others)
    if pairs is not None:
        pairs &= near
    return group


def outline(members: np.ndarray) -> bytes:
    """How many n-grams of a set lie in each 256th of their space, 255 at most.

    Two sets differ in at least as many n-grams as their outlines do in total, so outlines
    can rule a pair out but never lose one.
    """
    return np.minimum(np.bincount((members >> np.uint64(56)).astype(np.int64), minlength=256), 255).astype(np.uint8).tobytes()


def regions_of(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    """Rows (region, id, further columns), sorted by region, as one tuple of the region and a list per column."""
    region, held = None, ([],)
    for batch in batches:
        for key, *row in zip(*(column.to_pylist() for column in batch.columns)):
            if key != region:
                if len(held[0]) > 1:
                    yield region, *held
                region, held = key, tuple([] for _ in row)
            for values, value in zip(held, row):
                values.append(value)
    if len(held[0]) > 1:
        yield region, *held


def possible_partners(batches: Iterator[pa.RecordBatch], similarity: Similarity) -> Iterator[pa.RecordBatch]:
    """The members of each region whose outline allows a link with another member, with their further columns."""
    for region, ids, outlines, sizes, *further in regions_of(batches):
        counts = np.frombuffer(b"".join(outlines), dtype=np.uint8).reshape(len(ids), 256).astype(np.int16)
        sizes, kept = np.array(sizes), np.zeros(len(ids), dtype=bool)
        for i in range(len(ids) - 1):
            apart = np.abs(counts[i + 1:] - counts[i]).sum(axis=1, dtype=np.int64)
            near = apart <= (sizes[i + 1:] + sizes[i]) * (100 - similarity.percent) // (100 + similarity.percent)
            kept[i] |= near.any()
            kept[i + 1:] |= near
        found = np.array(ids)[kept]
        if len(found):
            yield pa.RecordBatch.from_arrays([pa.array(np.full(len(found), region)), pa.array(found),
                                              *[pa.array(np.array(values)[kept]) for values in further]],
                                             names=["_region", "_id", "_pivot", "_side"][: 2 + len(further)])


def region_links(batches: Iterator[pa.RecordBatch], similarity: Similarity) -> Iterator[pa.RecordBatch]:
    """The links found in each region, each from a document to the first of its group."""
    for _, ids, packed, _ in regions_of(batches):
        group = join_region([np.frombuffer(members, dtype=np.uint64) for members in packed], similarity)
        ends = np.array(ids), np.array(ids)[group]
        yield pa.RecordBatch.from_arrays([pa.array(end[ends[0] != ends[1]]) for end in ends], names=["a", "b"])


def own_pairs(pivot: int, sides: list[int], met: list[list[int]]) -> np.ndarray:
    """Which pairs of a region's members belong to it, so that each pair of sets belongs to one region.

    That is the region of the smallest pivot both have met. Where it is dealt out as pairs of blocks, ``sides`` holds
    each member's block, and two members of one block belong to the region of that block alone, whose sides are -1.
    """
    sides = np.array(sides)
    own = (sides[:, None] != sides) | (sides[:, None] == -1)
    smaller: dict[int, list[int]] = {}
    for i, pivots in enumerate(met):
        for other in pivots:
            if other < pivot:
                smaller.setdefault(other, []).append(i)
    for members in smaller.values():
        if len(members) > 1:
            own[np.ix_(members, members)] = False
    np.fill_diagonal(own, False)
    return own


def region_counts(batches: Iterator[pa.RecordBatch], similarity: Similarity) -> Iterator[pa.RecordBatch]:
    """For each document the first of its group in the region and the number of documents its own links there lead to."""
    for _, ids, packed, pivots, sides, copies, met in regions_of(batches):
        pairs, copies = own_pairs(pivots[0], sides, met), np.array(copies)
        if pairs.any():
            group = join_region([np.frombuffer(members, dtype=np.uint64) for members in packed], similarity, pairs)
            linked = np.array([copies[row].sum() for row in pairs])
            yield pa.RecordBatch.from_arrays([pa.array(ids), pa.array(np.array(ids)[group]), pa.array(linked)], names=["a", "b", "n"])


def near_duplicates(docs: DataFrame, similarity: Similarity = Similarity(), id_col: str = "doc_id",
                    text_col: str = "text", count_links: bool = False) -> DataFrame:
    """Group documents connected by links between similar n-gram sets. No link is missed.

    Documents with equal sets are one set from the start. Sets that agree on a part of the n-gram
    space meet in the region of the smallest of them; one with more than ``REGION`` sets is dealt
    out as pairs of blocks to many tasks. Outlines of 256 counts rule out most members; only the others
    have their text read again and their whole sets compared.

    Returns ``id_col`` (a whole number), ``n_shingles`` (size of the set), ``set_id`` (the smallest id with the same
    set) and ``component_id`` (the smallest id reachable by links, itself included), one row per input row.
    With ``count_links`` also ``n_links``, the number of other documents that are similar to this one, copies included;
    every pair of different sets that may be similar is then compared, also within a group.
    Texts that are null or have no words are linked with nothing. Rows with a null id keep null ids, linked
    with nothing. An empty table gives no rows.
    """
    rows = docs.select(F.col(text_col).alias("_text"), F.col(id_col).cast("long").alias("_id"))

    def profile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in blocks(batch.column(0)):
                found, borders = shingles(block.words(), similarity.words)
                sets = [np.unique(found[a:b]) for a, b in zip(borders[:-1], borders[1:])]
                keys = [hashlib.blake2b(s.tobytes(), digest_size=16).digest() if len(s) else None for s in sets]
                held = [cells(s, similarity) for s in sets]
                listed = pa.ListArray.from_arrays(pa.array(np.append(0, np.cumsum([len(c) for c in held])).astype(np.int32)),
                                                  pa.array(np.concatenate(held).view(np.int64)))
                yield pa.RecordBatch.from_arrays(
                    [batch.column(1).slice(block.first, len(sets)), pa.array([len(s) for s in sets], pa.int64()),
                     pa.array(keys, pa.binary()), listed, pa.array([outline(s) for s in sets], pa.binary())],
                    names=["_id", "n_shingles", "_set", "_cells", "_outline"])

    def members(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in blocks(batch.column(0)):
                found, borders = shingles(block.words(), similarity.words)
                packed = [np.unique(found[a:b]).tobytes() for a, b in zip(borders[:-1], borders[1:])]
                yield pa.RecordBatch.from_arrays([batch.column(1).slice(block.first, len(packed)), pa.array(packed, pa.binary())],
                                                 names=["_id", "_members"])

    profiles = written(rows.mapInArrow(profile, "_id long, n_shingles long, _set binary, _cells array<long>, _outline binary"), "jaccard")
    linkable = profiles.filter("_set IS NOT NULL AND _id IS NOT NULL")
    sets = linkable.groupBy("_set").agg(F.min("_id").alias("set_id"), *[F.count(F.lit(1)).alias("_copies")] * count_links)
    later = linkable.select("_id", "_set").join(sets, "_set").filter("_id <> set_id").select("_id")
    held = (rows_without_ids(linkable.select("_id", "_cells"), "_id", written(later, "jaccard"), "_id")
            .select("_id", F.explode("_cells").alias("_cell")))

    pivots = written(held.groupBy("_cell").agg(F.min("_id").alias("_pivot"), F.max("_id").alias("_last"))
                     .filter("_pivot < _last").select("_cell", "_pivot"), "jaccard")
    met = written(held.join(pivots, "_cell").select("_pivot", "_id").distinct(), "jaccard")
    sizes = met.groupBy("_pivot").agg(F.ceil(F.count(F.lit(1)) / REGION).alias("_blocks"))
    own = F.pmod(F.xxhash64("_id"), "_blocks")
    other = F.explode(F.sequence(F.lit(0).cast("long"), F.col("_blocks") - 1))
    further = ["_pivot", "_side"] if count_links else []
    dealt = met.join(sizes, "_pivot").withColumn("_other", other).select(
        F.xxhash64("_pivot", F.least(own, "_other"), F.greatest(own, "_other")).alias("_region"), "_id",
        *[F.col("_pivot"), F.when(own == F.col("_other"), -1).otherwise(own).alias("_side")][: len(further)])

    by_region = lambda df: df.repartition("_region").sortWithinPartitions("_region")
    outlined = dealt.join(linkable.select("_id", "_outline", "n_shingles"), "_id").select("_region", "_id", "_outline", "n_shingles", *further)
    possible = written(by_region(outlined).mapInArrow(lambda batches: possible_partners(batches, similarity),
                                                      ", ".join(f"{name} long" for name in ["_region", "_id", *further])), "jaccard")
    packed = (possible_matches(rows, ("_id",), possible, ("_id",)).select("_text", "_id")
              .mapInArrow(members, "_id long, _members binary"))
    together = possible.join(packed, "_id")
    if count_links:
        pivots_met = possible_matches(met, ("_id",), possible, ("_id",)).groupBy("_id").agg(F.collect_list("_pivot").alias("_met"))
        together = (together.join(sets.select(F.col("set_id").alias("_id"), "_copies"), "_id").join(pivots_met, "_id")
                    .select("_region", "_id", "_members", *further, "_copies", "_met"))
        links = written(by_region(together).mapInArrow(lambda batches: region_counts(batches, similarity), "a long, b long, n long"), "jaccard")
    else:
        together = together.select("_region", "_id", "_members", F.lit(0).alias("_size"))
        links = by_region(together).mapInArrow(lambda batches: region_links(batches, similarity), "a long, b long")
    groups = components(links)
    counted = []
    if count_links:
        sets = (sets.join(links.groupBy(F.col("a").alias("set_id")).agg(F.sum("n").alias("_linked")), "set_id", "left")
                .select("_set", "set_id", (F.col("_copies") - 1 + F.coalesce("_linked", F.lit(0))).alias("n_links")))
        counted = ["n_links"]

    named = (linkable.select("_id", "n_shingles", "_set").join(sets, "_set")
             .join(groups, F.col("set_id") == F.col("id"), "left")
             .select("_id", "n_shingles", "set_id", F.coalesce("component_id", "set_id").alias("component_id"), *counted))
    alone = profiles.filter("_set IS NULL OR _id IS NULL").select(
        "_id", "n_shingles", F.col("_id").alias("set_id"), F.col("_id").alias("component_id"),
        *[F.lit(0).cast("long").alias(name) for name in counted])
    return named.unionByName(alone).withColumnRenamed("_id", id_col)


def document_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents that share at least nine tenths of their three-word runs, and each one's number of links."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text")
    return near_duplicates(docs, Similarity(words=3, percent=90), count_links=True)
