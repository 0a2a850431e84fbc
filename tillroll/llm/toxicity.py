"""Toxic span tagging with a linear-chain conditional random field, and document scores from its marginals."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm.words import Words, blocks, mix

FIT_ROWS = 3000
FIT_BYTES = 32768
FEATURE_BITS = 20
PREFIXES = (None, 4, 6)
SEGMENT = 128


def features(words: Words) -> np.ndarray:
    """The numbered features of each word: the word itself and its first bytes."""
    columns = []
    for kind, first in enumerate(PREFIXES):
        hashed = mix(words.hashes(first) + np.uint64(kind))
        columns.append((hashed >> np.uint64(64 - FEATURE_BITS)).astype(np.int32))
    return np.stack(columns)


class Segments:
    """Documents' words laid out as columns of at most ``SEGMENT`` words, so one step serves all columns."""

    def __init__(self, rows: np.ndarray):
        lengths = np.diff(rows)
        per_row = -(-lengths // SEGMENT)
        row = np.repeat(np.arange(len(lengths)), per_row)
        within = np.arange(len(row)) - np.repeat(np.cumsum(per_row) - per_row, per_row)
        start = rows[row] + within * SEGMENT
        self.size = np.minimum(rows[row + 1] - start, SEGMENT)
        self.first, self.last = within == 0, within == per_row[row] - 1
        steps = np.arange(SEGMENT)[:, None]
        self.inside = steps < self.size
        self.index = np.where(self.inside, start + steps, 0)


@dataclass
class Chain:
    """Weights of a two-state chain (clean, toxic) and of the document score built on it."""

    weights: np.ndarray
    bias: float
    moves: np.ndarray
    slope: float = 1.0
    offset: float = 0.0

    def ratios(self, odds: np.ndarray, at: Segments) -> tuple[np.ndarray, np.ndarray]:
        """Forward and backward odds of the toxic state for every word, by the sum-product recursions.

        Segments run side by side, each from the odds its neighbour ended with; that is
        repeated until no end changes, which takes two or three rounds since a chain soon forgets its start.
        """
        stay, enter, leave, remain = np.exp(self.moves)
        # Bounds keep the products finite; a marginal beyond them is 0 or 1 to the last digit.
        emitted = np.where(at.inside, np.clip(odds, 1e-60, 1e60)[at.index], 1.0)
        forward, backward = np.empty_like(emitted), np.empty_like(emitted)
        came, goes = np.ones(len(at.size)), np.ones(len(at.size))
        ends = np.zeros(len(at.size))
        while True:
            held = np.where(at.first, 1.0, came)
            for t in range(SEGMENT):
                into = (enter + held * remain) / (stay + held * leave)
                if t == 0:
                    into = np.where(at.first, 1.0, into)
                forward[t] = emitted[t] * into
                held = np.where(at.inside[t], forward[t], held)
            changed = np.abs(held - ends) > 1e-9 * np.maximum(held, ends)
            ends, came = held, np.append(1.0, held[:-1])
            if not (changed & ~at.last).any():
                break
        ends = np.zeros(len(at.size))
        while True:
            held = np.where(at.last, 1.0, goes)
            for t in range(SEGMENT - 1, -1, -1):
                backward[t] = held
                ahead = emitted[t] * held
                held = np.where(at.inside[t], (leave + remain * ahead) / (stay + enter * ahead), held)
            changed = np.abs(held - ends) > 1e-9 * np.maximum(held, ends)
            ends, goes = held, np.append(held[1:], 1.0)
            if not (changed & ~at.first).any():
                break
        return forward, backward

    def marginals(self, found: np.ndarray, rows: np.ndarray) -> np.ndarray:
        """The probability that each word lies in a toxic span, from its features and the documents' borders."""
        out = np.zeros(found.shape[1])
        if len(out):
            at = Segments(rows)
            odds = np.exp(np.clip(sum(self.weights[column] for column in found) + self.bias, -100, 100))
            forward, backward = self.ratios(odds, at)
            toxic = forward * backward
            out[at.index[at.inside]] = (toxic / (1 + toxic))[at.inside]
        return out

    def scores(self, marginals: np.ndarray, rows: np.ndarray) -> np.ndarray:
        """The probability that each document is toxic, from its words' marginals."""
        return 1 / (1 + np.exp(-np.clip(self.slope * evidence(marginals, rows) + self.offset, -40, 40)))


def evidence(marginals: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """The log odds of each document's likeliest toxic word, so that length alone adds nothing."""
    out = np.full(len(rows) - 1, 1e-12)
    held = np.flatnonzero(np.diff(rows))
    if len(held):
        out[held] = np.clip(np.maximum.reduceat(marginals, rows[held]), 1e-12, 1 - 1e-12)
    return np.log(out / (1 - out))


def label_words(found: np.ndarray, rows: np.ndarray, toxic: np.ndarray) -> np.ndarray:
    """Word labels from document labels: in toxic documents, words with a feature that marks toxic documents.

    A feature marks them when toxic documents hold more than half of its documents and the
    log-likelihood ratio against the overall toxic share is too high for chance among so many features.
    """
    document = np.repeat(np.arange(len(toxic)), np.diff(rows))
    size, share = 1 << FEATURE_BITS, toxic.mean()
    marked = np.zeros(found.shape[1], dtype=bool)
    for column in found:
        pairs = np.unique(column.astype(np.int64) * len(toxic) + document)
        feature, owner = pairs // len(toxic), pairs % len(toxic)
        seen = np.bincount(feature, minlength=size).astype(float)
        bad = np.bincount(feature, weights=toxic[owner], minlength=size)
        with np.errstate(divide="ignore", invalid="ignore"):
            part = lambda n, p: np.where(n > 0, n * np.log(n / np.maximum(seen * p, 1e-300)), 0.0)
            ratio = 2 * (part(bad, share) + part(seen - bad, 1 - share))
        marked |= ((ratio >= 2 * np.log(np.count_nonzero(bad) + 1)) & (bad > 0.5 * seen))[column]
    return marked & (toxic[document] > 0)


def fit_chain(texts: list[str], toxic: list[int], steps: int = 50) -> Chain:
    """Fit the chain on labelled texts by gradient ascent on the conditional likelihood of the word labels.

    All segments with toxic words are used and one in sixteen of the others, weighted up. Then
    slope and offset of the document score are fitted to the document labels. With one class only, or
    no rows, every text scores near that class's smoothed share.
    """
    labels = np.asarray(toxic, dtype=float)
    chain = Chain(np.zeros(1 << FEATURE_BITS), -8.0, np.zeros(4))
    if len(set(toxic)) < 2:
        share = (labels.sum() + 0.5) / (len(labels) + 1)
        chain.slope, chain.offset = 0.0, float(np.log(share / (1 - share)))
        return chain
    held, lengths = [], []
    for block in blocks(pa.array(texts, pa.string())):
        words = block.words()
        held.append(features(words))
        lengths.append(np.diff(words.rows))
    found, rows = np.concatenate(held, axis=1), np.append(0, np.cumsum(np.concatenate(lengths)))
    tagged = label_words(found, rows, labels)
    at = Segments(rows)
    holds = (tagged[at.index] & at.inside).any(axis=0)
    chosen = np.flatnonzero(holds | (np.arange(len(holds)) % 16 == 0))
    importance = np.where(holds[chosen], 1.0, 16.0)
    part = Segments(np.zeros(1, dtype=np.int64))
    part.size, part.inside, part.index = at.size[chosen], at.inside[:, chosen], at.index[:, chosen]
    part.first = part.last = np.ones(len(chosen), dtype=bool)
    used, local = np.unique(found[:, part.index[part.inside]], return_inverse=True)
    local = local.reshape(len(PREFIXES), -1).astype(np.int32)
    del found, at
    truth = tagged[part.index] & part.inside
    importance = np.broadcast_to(importance, part.inside.shape)
    total = (importance * part.inside).sum()
    values = np.concatenate([[chain.bias], chain.moves, np.zeros(len(used))])
    mean, spread = np.zeros_like(values), np.zeros_like(values)
    both = part.inside[1:]
    for step in range(1, steps + 1):
        chain.bias, chain.moves = values[0], values[1:5]
        odds = np.ones(len(tagged))
        odds[part.index[part.inside]] = np.exp(np.clip(values[5:][local].sum(axis=0) + values[0], -100, 100))
        forward, backward = chain.ratios(odds, part)
        toxic_odds = forward * backward
        error = (truth - toxic_odds / (1 + toxic_odds)) * importance
        ahead = np.where(part.inside, odds[part.index], 1.0)[1:] * backward[1:]
        move = np.exp(chain.moves)[:, None, None] * np.stack([np.ones_like(ahead), ahead, forward[:-1], forward[:-1] * ahead])
        move /= move.sum(axis=0)
        was, now = truth[:-1], truth[1:]
        seen = np.stack([~was & ~now, ~was & now, was & ~now, was & now])
        slope = np.concatenate([[error[part.inside].sum()], ((seen - move) * importance[1:] * both).sum(axis=(1, 2)),
                                sum(np.bincount(c, weights=error[part.inside], minlength=len(used)) for c in local)])
        slope = slope / total * 1000 - 1e-3 * np.concatenate([np.zeros(5), values[5:]])
        mean, spread = 0.9 * mean + 0.1 * slope, 0.99 * spread + 0.01 * slope ** 2
        values = values + 0.3 * (mean / (1 - 0.9 ** step)) / (np.sqrt(spread / (1 - 0.99 ** step)) + 1e-6)
    chain.bias, chain.moves = float(values[0]), values[1:5].copy()
    chain.weights[used] = values[5:]

    strength = np.concatenate([evidence(chain.marginals(columns, edges), edges) for columns, edges in
                               zip(held, (np.append(0, np.cumsum(n)) for n in lengths))])
    smoothed = np.where(labels > 0, 1 - 1 / (labels.sum() + 2), 1 / (len(labels) - labels.sum() + 2))
    slope, offset = 1.0, 0.0
    for _ in range(50):  # Newton steps of a logistic regression on one variable
        guess = 1 / (1 + np.exp(-np.clip(slope * strength + offset, -40, 40)))
        curve = guess * (1 - guess) + 1e-9
        design = np.stack([strength, np.ones_like(strength)])
        hessian = (design * curve) @ design.T + 1e-3 * np.eye(2)
        change = np.linalg.solve(hessian, design @ (smoothed - guess) - 1e-3 * np.array([slope - 1, offset]))
        slope, offset = slope + np.clip(change[0], -1, 1), offset + np.clip(change[1], -5, 5)
    chain.slope, chain.offset = float(max(slope, 1e-3)), float(offset)
    return chain


def labelled_texts(docs: DataFrame, labels: DataFrame, id_col: str, text_col: str, label_col: str,
                   fit_rows: int, fit_bytes: int) -> tuple[list[str], list[int]]:
    """At most ``fit_rows`` labelled texts of at most ``fit_bytes`` each, chosen by hashed id."""
    chosen = (labels.filter(F.col(label_col).isin(0, 1) & F.col(id_col).isNotNull())
              .groupBy(F.col(id_col).alias("_key")).agg(F.max(label_col).cast("int").alias("_toxic"))
              .orderBy(F.xxhash64("_key"), "_key").limit(fit_rows))
    text = F.coalesce(F.col(text_col), F.lit(""))
    found = (docs.select(F.col(id_col).alias("_id"), text.alias("_text")).filter(F.octet_length("_text") <= fit_bytes)
             .join(F.broadcast(chosen), F.col("_id") == F.col("_key"))
             .orderBy(F.xxhash64("_key"), "_key", "_text").limit(fit_rows).select("_text", "_toxic").toArrow())
    return found.column(0).to_pylist(), found.column(1).to_pylist()


def score_toxicity(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                   label_col: str = "toxic", carry: tuple[str, ...] = (), fit_rows: int = FIT_ROWS,
                   fit_bytes: int = FIT_BYTES) -> DataFrame:
    """Tag toxic spans in every document and score it.

    ``labels`` says which ids are toxic (1) or not (0); other values are ignored and an id with both counts as
    toxic. The chain is fitted on at most ``fit_rows`` labelled texts of at most ``fit_bytes`` bytes; every whole
    text is then scored. Only the text enters a score.

    Returns ``id_col``, ``score`` (0 to 1), ``predicted`` (1 from 0.5 up), ``spans`` (character ranges of toxic
    words, neighbours joined) and the ``carry`` columns, one row per input row. Null and empty texts have no spans and
    the lowest score. An empty table gives no rows.
    """
    chain = docs.sparkSession.sparkContext.broadcast(
        fit_chain(*labelled_texts(docs, labels, id_col, text_col, label_col, fit_rows, fit_bytes)))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in blocks(batch.column("_text")):
                words = block.words()
                rows = len(block.offsets) - 1
                marginals = chain.value.marginals(features(words), words.rows)
                scores = chain.value.scores(marginals, words.rows)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(scores), pa.array((scores >= 0.5).astype(np.int32)), toxic_spans(words, marginals),
                     *batch.slice(block.first, rows).columns[1:]], names=["score", "predicted", "spans", *batch.schema.names[1:]])

    kept = docs.select(F.col(text_col).alias("_text"), F.col(id_col).alias("_id"),
                       *[F.col(c).alias(f"_carry_{i}") for i, c in enumerate(carry)])
    schema = "score double, predicted int, spans array<struct<start:int,end:int>>"
    schema += "".join(f", {f.name} {f.dataType.simpleString()}" for f in kept.schema.fields[1:])
    return kept.mapInArrow(score, schema).select(
        F.col("_id").alias(id_col), "score", "predicted", "spans", *[F.col(f"_carry_{i}").alias(c) for i, c in enumerate(carry)])


def toxic_spans(words: Words, marginals: np.ndarray) -> pa.Array:
    """Character ranges of words more likely toxic than not; words that follow one another share a range."""
    hit = marginals >= 0.5
    first = hit.copy()
    first[1:] &= ~hit[:-1]
    begins = np.zeros(len(hit) + 1, dtype=bool)
    begins[words.rows] = True
    first |= hit & begins[:-1]
    last = hit & np.append(first[1:] | ~hit[1:], True) if len(hit) else hit
    starts, ends = np.flatnonzero(first), np.flatnonzero(last)
    characters = np.append(0, np.cumsum((words.block.data & 0xC0) != 0x80))
    owner = np.searchsorted(words.rows, starts, side="right") - 1
    base = characters[words.block.offsets[owner]]
    spans = pa.StructArray.from_arrays([pa.array((characters[words.starts[starts]] - base).astype(np.int32)),
                                        pa.array((characters[words.ends[ends]] - base).astype(np.int32))], names=["start", "end"])
    return pa.ListArray.from_arrays(pa.array(np.searchsorted(starts, words.rows).astype(np.int32)), spans)


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's toxicity, learned from four fifths of the labelled ones; the rest are held out."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text")
    labels = spark.read.parquet(f"{tables_dir}/labels.parquet").select("doc_id", "toxic")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    return score_toxicity(docs.withColumn("held_out", held_out), labels.filter(~held_out), carry=("held_out",))
