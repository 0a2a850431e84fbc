"""Drawing the documents that look most like a target collection, by importance resampling."""

from __future__ import annotations

import re
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillroll.llm.common import written

BUCKETS = 10000
LONGEST_RUN = 1
GAIN_SCALE = 1000
SEED = 2024
# Letters a to z, digits and everything beyond ASCII, in UTF-8 and after lower-casing A to Z.
WORD_BYTES = re.compile(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
COUNTED_AT_ONCE = 1 << 22


def feature_buckets(text: bytes | None, buckets: int, longest_run: int) -> tuple[np.ndarray, int]:
    """The bucket of every run of 1 to ``longest_run`` words, and the number of words."""
    words = WORD_BYTES.findall((text or b"").lower())
    runs = [words] + [[b" ".join(words[i: i + n]) for i in range(len(words) - n + 1)] for n in range(2, longest_run + 1)]
    hashes = np.fromiter((crc32(feature) for run in runs for feature in run), dtype=np.uint32)
    return (hashes % np.uint32(buckets)).astype(np.int64), len(words)


def bucket_totals(texts: DataFrame, text_col: str, buckets: int, longest_run: int) -> np.ndarray:
    """How many features of all texts fall into each bucket; every task sends one sum a bucket."""

    def summed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(buckets, dtype=np.int64)
        for batch in batches:
            for text in batch.column(0):
                totals += np.bincount(feature_buckets(text.as_py(), buckets, longest_run)[0], minlength=buckets)
        held = np.flatnonzero(totals)
        yield pa.RecordBatch.from_arrays([pa.array(held), pa.array(totals[held])], names=["bucket", "features"])

    sums = (texts.select(F.col(text_col).cast("binary")).mapInArrow(summed, "bucket long, features long")
            .groupBy("bucket").agg(F.sum("features")).collect())
    totals = np.zeros(buckets, dtype=np.int64)
    for bucket, features in sums:
        totals[bucket] = features
    return totals


def bucket_gains(source: np.ndarray, target: np.ndarray) -> np.ndarray:
    """How much likelier a bucket is in the target than in the source: smoothed log ratio, in thousandths."""
    ratio = ((target + 1.0) * (source.sum() + float(len(source)))) / ((source + 1.0) * (target.sum() + float(len(source))))
    return np.floor(GAIN_SCALE * np.log(ratio)).astype(np.int64)


def packed_bits(bits: np.ndarray) -> np.ndarray:
    """Rows of booleans as rows of 64-bit words."""
    packed = np.packbits(bits, axis=1)
    return np.pad(packed, ((0, 0), (0, -packed.shape[1] % 8))).view(np.uint64)


def gain_planes(gains: np.ndarray) -> tuple[np.ndarray, list[int]]:
    """The gains in two's complement, one bit plane per binary digit, and what each digit is worth."""
    width = int(max(gains.max(initial=0), -gains.min(initial=0) - 1)).bit_length()
    digits = np.arange(width + 1)[:, None]
    return packed_bits((gains[None, :] >> digits & 1).astype(bool)), [1 << i for i in range(width)] + [-(1 << width)]


def summed_gains(rows: np.ndarray, features: np.ndarray, count: int, planes: np.ndarray, worth: list[int],
                 buckets: int) -> np.ndarray:
    """Each document's sum of gains over its features, exactly.

    ``rows`` and ``features`` name the document (0 to ``count`` - 1) and bucket of every feature. The counts
    are cut into bit planes; a count digit and a gain digit meet in the buckets where both are set, and
    each such bucket adds the product of what the two digits are worth.
    """
    sums = np.zeros(count, dtype=np.int64)
    cells, counts = np.unique(rows * buckets + features, return_counts=True)
    digit = 0
    while len(cells):
        held = cells[(counts >> digit & 1).astype(bool)]
        documents, place = np.unique(held // buckets, return_inverse=True)
        bits = np.zeros((len(documents), buckets), dtype=bool)
        bits[place, held % buckets] = True
        plane = packed_bits(bits)
        for gain_plane, value in zip(planes, worth):
            sums[documents] += np.bitwise_count(plane & gain_plane).sum(axis=1, dtype=np.int64) * (value << digit)
        digit += 1
        left = counts >> digit > 0
        cells, counts = cells[left], counts[left]
    return sums


def weigh_documents(docs: DataFrame, gains: np.ndarray, id_col: str, text_col: str, longest_run: int) -> DataFrame:
    """Per document its words, features and ``weight``, the floored mean gain of its features (0 without any)."""
    planes, worth = gain_planes(gains)
    buckets = len(gains)
    at_once = max(1, COUNTED_AT_ONCE // buckets)

    def weighed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), at_once):
                part = batch.slice(start, at_once)
                found = [feature_buckets(text.as_py(), buckets, longest_run) for text in part.column(1)]
                sizes = np.array([len(features) for features, _ in found])
                rows = np.repeat(np.arange(len(part)), sizes)
                sums = summed_gains(rows, np.concatenate([f for f, _ in found]), len(part), planes, worth, buckets)
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), pa.array([words for _, words in found], pa.int64()), pa.array(sizes, pa.int64()),
                     pa.array(sums // np.maximum(sizes, 1))], names=["_id", "_words", "n_features", "weight"])

    rows = docs.select(F.col(id_col).alias("_id"), F.col(text_col).cast("binary").alias("_text"))
    kind = rows.schema["_id"].dataType.simpleString()
    return rows.mapInArrow(weighed, f"_id {kind}, _words long, n_features long, weight long")


def resample(docs: DataFrame, target: DataFrame, id_col: str = "doc_id", text_col: str = "text", target_col: str = "text",
             percent: int = 10, min_words: int = 20, buckets: int = BUCKETS, longest_run: int = LONGEST_RUN,
             seed: int = SEED) -> DataFrame:
    """Draw ``percent`` of the documents, the likelier the more they resemble the target's texts.

    Features are runs of up to ``longest_run`` words, hashed into ``buckets``. A document's weight is the mean
    gain of its features; its score adds noise (Gumbel distributed, fixed by id and ``seed``) to the weight, so
    that the highest scores are a weighted draw without replacement. Documents under ``min_words`` words are not drawn.

    Returns ``id_col``, ``n_features``, ``weight``, ``score`` and ``rank`` (1 for the highest score, ties to the
    smaller id; null if not drawn), one row per input row. Null and empty texts have no features and weight 0. Rows with a
    null id have no score and are neither drawn nor counted. Rows repeating an id are drawn one by one.
    An empty target makes frequent features cost; empty ``docs`` give no rows. Other columns are ignored.
    """
    gains = bucket_gains(*[bucket_totals(texts, column, buckets, longest_run)
                           for texts, column in ((docs, text_col), (target, target_col))])
    digits = F.substring(F.sha2(F.concat(F.lit(f"{seed}:"), F.col("_id").cast("string")), 256), 1, 8)
    uniform = (F.conv(digits, 16, 10).cast("long") + F.lit(0.5)) / F.lit(float(1 << 32))
    noise = F.floor(F.lit(-float(GAIN_SCALE)) * F.log(-F.log(uniform)))
    rows = written(weigh_documents(docs, gains, id_col, text_col, longest_run).withColumn("score", F.col("weight") + noise),
                   "resampling")

    takes_part = F.coalesce((F.col("_words") >= min_words) & F.col("score").isNotNull(), F.lit(False))
    # One row per distinct score: weights and noise span some ten thousand whole numbers however many documents there are.
    higher = Window.orderBy(F.desc("score")).rowsBetween(Window.unboundedPreceding, -1)
    every = Window.orderBy(F.desc("score")).rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    reached = (rows.filter(takes_part).groupBy("score").agg(F.count(F.lit(1)).alias("_n"))
               .select("score", F.coalesce(F.sum("_n").over(higher), F.lit(0)).alias("_before"),
                       F.floor(F.sum("_n").over(every) * percent / 100).alias("_drawn"))
               .filter("_before < _drawn"))
    near = rows.withColumn("_part", takes_part).join(
        F.broadcast(reached.withColumn("_part", F.lit(True))), ["_part", "score"], "left")
    place = F.col("_before") + F.row_number().over(Window.partitionBy("score").orderBy("_id"))
    columns = [F.col("_id").alias(id_col), "n_features", "weight", "score"]
    drawn = near.filter("_before IS NOT NULL").withColumn("_place", place)
    return (near.filter("_before IS NULL").select(*columns, F.lit(None).cast("long").alias("rank"))
            .unionByName(drawn.select(*columns, F.when(F.col("_place") <= F.col("_drawn"), F.col("_place")).alias("rank"))))


def benchmark_like_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents weighed by their likeness to the benchmark's texts, with the tenth that is drawn."""
    return resample(*[spark.read.parquet(f"{tables_dir}/{name}.parquet") for name in ("documents", "benchmark")])
