"""Fingerprints of texts as sums over their paragraphs: order-free, updatable and comparable.

Each paragraph (line) is hashed to a wide vector and a text's fingerprint is the sum of its
paragraphs' vectors, every lane modulo 2^32. Paragraphs can therefore come in any order, and inserting or
deleting one adds or subtracts its vector. Two kinds of lanes lie side by side:

* ``EXACT_LANES`` hold the paragraph's BLAKE2 digest and tell different texts apart;
* ``LIKENESS_LANES`` hold plus or minus one for every run of three words in the paragraph. Such sums keep
  the angle between two texts' collections of runs, so they measure how much two texts share.
"""

from __future__ import annotations

import base64
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType

from tillroll.llm.words import Block, blocks, mix

EXACT_LANES = 8
LIKENESS_LANES = 128
LANES = EXACT_LANES + LIKENESS_LANES
RUNS_AT_ONCE = 1 << 16
_U = np.uint64


def paragraph_digests(block: Block) -> np.ndarray:
    """Per text of the block, the sum of its paragraphs' digests."""
    sums = np.zeros((len(block.offsets) - 1, EXACT_LANES), dtype=np.uint32)
    for row, (start, end) in enumerate(zip(block.offsets[:-1], block.offsets[1:])):
        paragraphs = block.data[start:end].tobytes().split(b"\n")
        digests = b"".join(blake2b(p, digest_size=4 * EXACT_LANES).digest() for p in paragraphs)
        sums[row] = np.frombuffer(digests, dtype="<u4").reshape(-1, EXACT_LANES).sum(axis=0, dtype=np.uint32)
    return sums


def signed_runs(block: Block) -> np.ndarray:
    """Per text of the block, the sum of signs over all runs of three words.

    Each word ends one run, made of itself and up to two words before it in its paragraph.
    """
    words = block.words()
    sums = np.zeros((len(block.offsets) - 1, LIKENESS_LANES), dtype=np.uint32)
    hashes = words.hashes()
    row = np.repeat(np.arange(len(sums)), np.diff(words.rows))
    paragraph = np.cumsum(block.data == 10)[words.starts] + row
    runs = hashes.copy()
    for back, factor in ((1, 3), (2, 5)):
        same = paragraph[back:] == paragraph[:-back]
        runs[back:] += np.where(same, hashes[:-back] * _U(factor), _U(0))
    for at in range(0, len(runs), RUNS_AT_ONCE):
        part, rows = runs[at: at + RUNS_AT_ONCE], row[at: at + RUNS_AT_ONCE]
        seeds = np.arange(1, LIKENESS_LANES // 64 + 1, dtype=np.uint64) * _U(0x9E3779B97F4A7C15)
        signs = np.unpackbits(mix(part[:, None] + seeds).view(np.uint8), axis=1)
        first = np.flatnonzero(np.diff(rows, prepend=-1))
        ones = np.add.reduceat(signs, first, axis=0, dtype=np.uint32)
        lengths = np.diff(np.append(first, len(rows))).astype(np.uint32)
        sums[rows[first]] += 2 * ones - lengths[:, None]
    return sums


def vectors(texts: pa.Array) -> np.ndarray:
    """The fingerprints of a column of texts as rows of lanes; null counts as empty."""
    parts = [np.hstack([paragraph_digests(block), signed_runs(block)]) for block in blocks(texts, lower=False)]
    return np.vstack(parts) if parts else np.zeros((0, LANES), dtype=np.uint32)


def encoded(lanes: np.ndarray) -> pa.Array:
    return pa.array([base64.b64encode(row.tobytes()).decode() for row in lanes.astype("<u4")], pa.string())


def decoded(column: pa.Array) -> np.ndarray:
    """Fingerprints as rows of lanes; null counts as the fingerprint of no paragraphs at all."""
    nothing = bytes(4 * LANES)
    held = b"".join(base64.b64decode(f.as_py()) if f.is_valid else nothing for f in column)
    return np.frombuffer(held, dtype="<u4").reshape(-1, LANES)


@F.arrow_udf(StringType())
def fingerprint(text: pa.Array) -> pa.Array:
    """The fingerprint of a text; null and empty texts share one, that of a single empty paragraph."""
    return encoded(vectors(text))


@F.arrow_udf(StringType())
def revised(old: pa.Array, removed: pa.Array, added: pa.Array) -> pa.Array:
    """A fingerprint after some paragraphs were removed and others added, without the text's other paragraphs.

    ``removed`` and ``added`` hold paragraphs joined by line breaks; null stands for none.
    """
    lanes = decoded(old).copy()
    for column, sign in ((removed, -1), (added, 1)):
        change = vectors(column)
        change[column.is_null().to_numpy(zero_copy_only=False)] = 0
        lanes += change if sign > 0 else -change
    return encoded(lanes)


@F.arrow_udf(DoubleType())
def likeness(left: pa.Array, right: pa.Array) -> pa.Array:
    """How much two texts share, from 0 to 1, estimated from their fingerprints; null if one is null.

    It estimates twice the common word runs over all word runs of both. Equal fingerprints give exactly 1.
    """
    a, b = (decoded(column)[:, EXACT_LANES:].view("<i4").astype(np.float64) for column in (left, right))
    both = np.square(a).sum(axis=1) + np.square(b).sum(axis=1)
    share = np.clip(2 * (a * b).sum(axis=1) / np.maximum(both, 1), 0, 1)
    same = np.array([x == y for x, y in zip(left.to_pylist(), right.to_pylist())], dtype=bool)
    missing = np.array([x is None or y is None for x, y in zip(left.to_pylist(), right.to_pylist())], dtype=bool)
    return pa.array(np.where(same, 1.0, share), mask=missing)
