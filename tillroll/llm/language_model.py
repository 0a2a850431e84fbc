"""Scoring documents by prediction by partial matching over bytes, beside a smoothed word model."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm.common import written
from tillroll.llm.words import Block, blocks, mix

ORDER = 5
# Share of a context's observations kept for bytes not seen in it, per different byte seen.
ESCAPE = 0.25
COMMON_RUNS = 1 << 23
COMMON_WORDS = 1 << 22
PENDING = 1 << 21
MARK = 0xFF  # No UTF-8 text holds this byte: it stands before and after every text.
END_WORD = 1


def framed(block: Block) -> tuple[np.ndarray, np.ndarray]:
    """The block's bytes with ``ORDER`` marks before each text and after the last, and the texts' new starts."""
    lengths = np.diff(block.offsets)
    starts = block.offsets[:-1] + ORDER * np.arange(1, len(lengths) + 1)
    out = np.full(len(block.data) + ORDER * (len(lengths) + 1), MARK, dtype=np.uint8)
    out[np.arange(len(block.data)) + np.repeat(starts - block.offsets[:-1], lengths)] = block.data
    return out, starts


def scored_positions(size: int, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Positions of every text byte and of the mark that ends each text."""
    keep = np.ones(size, dtype=bool)
    keep[:ORDER] = False
    ends = starts + lengths
    for extra in range(1, ORDER):
        keep[ends + extra] = False
    return np.flatnonzero(keep)


def grams(data: np.ndarray, at: np.ndarray) -> np.ndarray:
    """Each position's byte with the ``ORDER`` before it, as one number."""
    whole = data[: len(data) - ORDER].astype(np.uint64)
    for ahead in range(1, ORDER + 1):
        whole <<= np.uint64(8)
        whole |= data[ahead: len(data) - ORDER + ahead]
    return whole[at - ORDER]


def merged(parts: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
    """Sum (key, count) arrays by key."""
    keys, inverse = np.unique(np.concatenate([k for k, _ in parts]), return_inverse=True)
    return keys, np.bincount(inverse, weights=np.concatenate([n for _, n in parts]), minlength=len(keys)).astype(np.int64)


def corpus_counts(texts: DataFrame) -> DataFrame:
    """Counts of every word and every run of six bytes in the column ``_text``: ``words``, ``key``, ``n``."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[bool, list] = {True: [], False: []}
        sizes = {True: 0, False: 0}

        def drain(kind: bool) -> Iterator[pa.RecordBatch]:
            keys, n = merged(held[kind])
            held[kind], sizes[kind] = [], 0
            yield pa.RecordBatch.from_arrays([pa.array(np.full(len(keys), kind)), pa.array(keys.view(np.int64)), pa.array(n)],
                                             names=["words", "key", "n"])

        for batch in batches:
            for block in blocks(batch.column(0)):
                data, starts = framed(block)
                lengths = np.diff(block.offsets)
                runs = grams(data, scored_positions(len(data), starts, lengths))
                words = np.append(block.words().hashes(), np.full(len(lengths), END_WORD, dtype=np.uint64))
                for kind, keys in ((True, words), (False, runs)):
                    found, n = np.unique(keys, return_counts=True)
                    held[kind].append((found, n))
                    sizes[kind] += len(found)
                    if sizes[kind] > PENDING:
                        held[kind] = [merged(held[kind])]
                        sizes[kind] = len(held[kind][0][0])
                        if sizes[kind] > PENDING // 2:
                            yield from drain(kind)
        for kind in (True, False):
            if held[kind]:
                yield from drain(kind)

    rows = texts.select("_text").mapInArrow(count, "words boolean, key long, n long")
    return rows.groupBy("words", "key").agg(F.sum("n").alias("n"))


@dataclass
class ShortContexts:
    """The log10 probability of every next byte after the last two, one or no bytes.

    ``rows`` has one line of 256 values per context, the escapes to shorter contexts already worked in.
    ``pairs`` gives the line for the last two bytes.
    """

    rows: np.ndarray
    pairs: np.ndarray

    @classmethod
    def build(cls, keys: np.ndarray, counts: np.ndarray) -> ShortContexts:
        """From counts of three-byte runs, at most 2^24 of them.

        In a context with n observations of u different bytes, a byte seen c times gets (c - ESCAPE) / n and all others
        share u * ESCAPE / n. How they share it follows the context one byte shorter, without the
        bytes already seen, since the longer context excludes them.
        """
        def lines(keys: np.ndarray, counts: np.ndarray, lower: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
            contexts, row = np.unique(keys >> 8, return_inverse=True)
            out = np.empty((len(contexts), 256), dtype=np.float32)
            edges = np.searchsorted(row, np.arange(0, len(contexts) + 4096, 4096))
            for part, (a, b) in enumerate(zip(edges[:-1], edges[1:])):
                first = part * 4096
                seen = np.zeros((min(4096, len(contexts) - first), 256))
                seen[row[a:b] - first, keys[a:b] & 0xFF] = counts[a:b]
                below = 10.0 ** lower[contexts[first: first + len(seen)] & (len(lower) - 1)].astype(np.float64)
                left = np.where(seen > 0, 0.0, below)
                open_to = left.sum(axis=1, keepdims=True)
                kept = np.where(open_to > 0, ESCAPE, 0)
                escape = kept * (seen > 0).sum(axis=1, keepdims=True)
                value = np.where(seen > 0, seen - kept, escape * left / np.maximum(open_to, 1e-300))
                out[first: first + len(seen)] = np.log10(np.maximum(value / seen.sum(axis=1, keepdims=True), 1e-300))
            return contexts, out

        base = np.full((1, 256), -np.log10(256), dtype=np.float32)
        order0 = lines(*merged([(keys & 0xFF, counts)]), base)[1] if len(keys) else base
        found, order1 = lines(*merged([(keys & 0xFFFF, counts)]), order0)
        after_one = np.zeros(256, dtype=np.int32)
        after_one[found] = np.arange(1, len(found) + 1)
        rows = np.concatenate([order0, order1])
        found, order2 = lines(*merged([(keys, counts)]), rows[after_one])
        pairs = np.tile(after_one, 256)
        pairs[found] = np.arange(len(found)) + len(rows)
        return cls(np.concatenate([rows, order2]), pairs)

    def scores(self, runs: np.ndarray) -> np.ndarray:
        """The log10 probability of each run's last byte after the two before it."""
        return self.rows[self.pairs[(runs >> 8) & 0xFFFF], runs & 0xFF]


def long_contexts(runs: DataFrame, short: ShortContexts) -> DataFrame:
    """Every context of ``ORDER`` bytes: ``total`` observations, ``kinds`` of next bytes, their counts by byte in
    ``seen``, and ``left``, log10 of what the short contexts give to all other bytes."""
    shared = runs.sparkSession.sparkContext.broadcast(short)

    def with_lower(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lower = 10.0 ** shared.value.scores(batch.column(0).to_numpy()).astype(np.float64)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(lower)], names=["key", "n", "lower"])

    # A context has at most 256 next bytes, so its list stays short.
    return (runs.mapInArrow(with_lower, "key long, n long, lower double").groupBy(F.shiftright("key", 8).alias("context"))
            .agg(F.sum("n").alias("total"), F.count(F.lit(1)).alias("kinds"), F.sum("lower").alias("taken"),
                 F.map_from_entries(F.collect_list(F.struct(F.col("key").bitwiseAND(0xFF).cast("int"), "n"))).alias("seen"))
            .withColumn("left", F.log10(F.greatest(1 - F.col("taken"), F.lit(1e-12)))).drop("taken"))


def by_long_context(rest: DataFrame, contexts: DataFrame) -> DataFrame:
    """The log10 probability ``value`` of bytes given by ``key`` (their run) and ``lower`` (after two bytes)."""
    n = F.try_element_at("seen", F.col("key").bitwiseAND(0xFF).cast("int"))
    escaped = F.log10(F.col("kinds") * ESCAPE / F.col("total")) + F.least(F.col("lower") - F.col("left"), F.lit(0.0))
    value = F.when(n.isNotNull(), F.log10((n - ESCAPE) / F.col("total"))).when(F.col("total").isNotNull(), escaped)
    return (rest.withColumn("context", F.shiftright("key", 8)).join(contexts, "context", "left")
            .withColumn("value", value.otherwise(F.col("lower"))))


@dataclass
class Lookup:
    """Values by 64-bit key, for keys that are spread evenly. ``keys`` is sorted."""

    keys: np.ndarray
    values: np.ndarray

    @classmethod
    def of(cls, keys: np.ndarray, values: np.ndarray) -> Lookup:
        order = np.argsort(keys)
        return cls(keys[order], values[order])

    @cached_property
    def table(self) -> tuple[int, np.ndarray]:
        """The first place in ``keys`` of each leading bit pattern, so a look-up starts next to its key."""
        bits = max(1, int(len(self.keys)).bit_length() + 1)
        return 64 - bits, np.searchsorted(self.keys >> np.uint64(64 - bits), np.arange((1 << bits) + 1, dtype=np.uint64)).astype(np.int32)

    def find(self, wanted: np.ndarray, missing: float) -> np.ndarray:
        """Each key's value, or ``missing``."""
        out = np.full(len(wanted), missing, dtype=self.values.dtype)
        shift, first = self.table
        lead = (wanted >> np.uint64(shift)).astype(np.int64)
        at, stop, rows = first[lead], first[lead + 1], np.arange(len(wanted))
        while len(rows):
            open_ = at < stop
            rows, at, stop = rows[open_], at[open_], stop[open_]
            hit = self.keys[at] == wanted[rows]
            out[rows[hit]] = self.values[at[hit]]
            rows, at, stop = rows[~hit], at[~hit] + 1, stop[~hit]
        return out


def numbers(df: DataFrame) -> list[np.ndarray]:
    return [column.to_numpy() for column in df.toArrow().columns]


def listed(chosen: np.ndarray, ends: np.ndarray, values: pa.Array) -> pa.ListArray:
    """One list per text of the ``values``, which belong to the chosen of its places; ``ends`` parts the texts."""
    return pa.ListArray.from_arrays(pa.array(np.append(0, np.cumsum(chosen))[ends], pa.int32()), values)


def score_texts(docs: DataFrame, training: Column, id_col: str = "doc_id", text_col: str = "text",
                carry: tuple[str, ...] = (), common_runs: int = COMMON_RUNS, common_words: int = COMMON_WORDS) -> DataFrame:
    """Score every text with models learned from the rows where ``training`` holds.

    The byte model predicts each byte from the five before it; a byte never seen there is left to the last two bytes, then
    one, then none, whose counts are those of different longer contexts. All counts cover all training texts and
    all are used, so the model grows with the corpus. What is common reaches every task as a table: byte runs that are at
    least one in ``common_runs`` of all, and words at least one in ``common_words``, of which there can be no more
    than that many. Everything rarer is looked up by a join.

    Returns ``id_col``, ``n_tokens`` (words and one end), ``n_known`` (tokens seen in training), ``train_tokens``,
    ``base_score`` (log10 probability by single words, smoothed with 0.1), ``score`` (log10 probability of the
    text by its bytes) and the ``carry`` columns, one row per input row. A null text counts as empty. Without training
    rows every byte is equally likely and no word known. An empty table gives no rows.
    """
    rows = docs.select(F.col(text_col).alias("_text"), F.coalesce(training, F.lit(False)).alias("_training"),
                       F.col(id_col).alias("_id"), *[F.col(c).alias(f"_carry_{i}") for i, c in enumerate(carry)])
    counts = written(corpus_counts(rows.filter("_training")), "language-model")
    words, runs = counts.filter("words").select("key", "n"), counts.filter("NOT words").select("key", "n")
    total, distinct = words.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count(F.lit(1))).first()
    size = runs.agg(F.coalesce(F.sum("n"), F.lit(0))).first()[0]
    short = ShortContexts.build(*numbers(runs.groupBy(F.col("key").bitwiseAND(0xFFFFFF).alias("key")).agg(F.count(F.lit(1)).alias("n"))))
    contexts = written(long_contexts(runs, short), "language-model")
    keys, values = numbers(contexts.select("context", "total", F.explode("seen").alias("byte", "n")).filter(F.col("n") * common_runs >= size)
                           .select(F.shiftleft("context", 8) + F.col("byte"), F.log10((F.col("n") - ESCAPE) / F.col("total")).cast("float")))
    known_runs = Lookup.of(mix(keys.astype(np.uint64)), values)
    keys, values = numbers(words.filter(F.col("n") * common_words >= total))
    known_words = Lookup.of(keys.view(np.uint64), values)
    weight = total + 0.1 * (distinct + 1)
    shared = docs.sparkSession.sparkContext.broadcast((short, known_runs, known_words))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        short, known_runs, known_words = shared.value
        end = int(known_words.find(np.array([END_WORD], dtype=np.uint64), 0)[0])
        for batch in batches:
            for block in blocks(batch.column("_text")):
                found, lengths = block.words(), np.diff(block.offsets)
                hashes = found.hashes()
                count = known_words.find(hashes, -1)
                rare = count < 0
                upto = lambda x: np.diff(np.append(0, np.cumsum(x))[found.rows])
                base = np.where(rare, 0.0, np.log10((np.maximum(count, 0) + 0.1) / weight))

                data, starts = framed(block)
                run = grams(data, scored_positions(len(data), starts, lengths))
                value = known_runs.find(mix(run), 1)
                open_ = value > 0
                left = run[open_].astype(np.int64)
                rest = pa.StructArray.from_arrays([pa.array(left), pa.array(short.scores(left).astype(np.float64))], names=["key", "lower"])
                ends = np.append(0, np.cumsum(lengths + 1))
                out = [pa.array(np.diff(found.rows) + 1), pa.array(upto(~rare) + (end > 0)), pa.array(upto(base) + np.log10((end + 0.1) / weight)),
                       pa.array(np.add.reduceat(np.where(open_, 0, value), ends[:-1], dtype=np.float64)),
                       listed(rare, found.rows, pa.array(hashes[rare].view(np.int64))), listed(open_, ends, rest)]
                yield pa.RecordBatch.from_arrays(out + batch.slice(block.first, len(lengths)).columns[2:],
                                                 names=["n_tokens", "n_known", "base_score", "score", "_rare", "_rest", *batch.schema.names[2:]])

    schema = ("n_tokens long, n_known long, base_score double, score double, _rare array<long>, "
              "_rest array<struct<key:long,lower:double>>")
    schema += "".join(f", {f.name} {f.dataType.simpleString()}" for f in rows.schema.fields[2:])
    scored = written(rows.mapInArrow(score, schema).withColumn("_row", F.monotonically_increasing_id()), "language-model")
    share = F.log10((F.coalesce("n", F.lit(0)) + 0.1) / F.lit(weight))
    sums = ("n_known", "base_score", "score")
    by_word = (scored.select("_row", F.explode("_rare").alias("key")).join(words, "key", "left").groupBy("_row")
               .agg(F.count("n").alias("n_known"), F.sum(share).alias("base_score"), F.lit(0.0).alias("score")))
    by_run = (by_long_context(scored.select("_row", F.inline("_rest")), contexts).groupBy("_row")
              .agg(F.lit(0).cast("long").alias("n_known"), F.lit(0.0).alias("base_score"), F.sum("value").alias("score")))
    joined = by_word.unionByName(by_run).groupBy("_row").agg(*[F.sum(c).alias(f"_{c}") for c in sums])
    whole = {c: (F.col(c) + F.coalesce(f"_{c}", F.lit(0))).alias(c) for c in sums}
    return scored.join(joined, "_row", "left").select(
        F.col("_id").alias(id_col), "n_tokens", whole["n_known"], F.lit(total).cast("long").alias("train_tokens"),
        whole["base_score"], whole["score"], *[F.col(f"_carry_{i}").alias(c) for i, c in enumerate(carry)])


def document_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's probability under models of nine tenths of the documents; the rest are held out."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text")
    docs = docs.withColumn("held_out", F.crc32(F.col("doc_id").cast("string")) % 10 == 0)
    return score_texts(docs, ~F.col("held_out"), carry=("held_out",))
