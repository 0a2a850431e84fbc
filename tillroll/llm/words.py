"""Vectorised word splitting and hashing of text columns held as Arrow batches.

Words are runs of bytes other than space and the controls 0x09 to 0x0D, with A-Z in
lower case. Every word gets a 64-bit hash; equal words always share it, and two different words
share one with a probability of about 2^-64.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BLOCK_BYTES = 1 << 21
_U = np.uint64
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32
GAP = np.zeros(256, dtype=bool)
GAP[[9, 10, 11, 12, 13, 32]] = True
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)


def mix(x: np.ndarray) -> np.ndarray:
    """Scatter 64-bit values so that nearby inputs give unrelated outputs."""
    x = (x ^ (x >> _U(30))) * _U(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> _U(27))) * _U(0x94D049BB133111EB)
    return x ^ (x >> _U(31))


BYTE_CODE = mix(np.arange(1, 257, dtype=np.uint64) * _U(_BASE))
_powers: dict[int, tuple[np.ndarray, np.ndarray]] = {}


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    size = max(1 << 22, 1 << int(n).bit_length())
    if size not in _powers:
        _powers[size] = tuple(np.multiply.accumulate(np.concatenate(
            [np.ones(1, np.uint64), np.full(size - 1, base, np.uint64)])) for base in (_BASE, _INVERSE))
    return _powers[size]


@dataclass
class Block:
    """Some rows' texts as one byte array; row ``first + i`` has ``data[offsets[i]:offsets[i + 1]]``."""

    first: int
    offsets: np.ndarray
    data: np.ndarray
    total: np.ndarray | None = None

    def words(self) -> Words:
        """The block's words in order. Words never span two rows."""
        solid = ~GAP[self.data]
        edge = np.zeros(len(solid) + 1, dtype=bool)
        edge[self.offsets] = True
        edge[0] = edge[-1] = True
        follows = np.zeros(len(solid) + 1, dtype=bool)
        follows[1:] = solid
        starts = np.flatnonzero(solid & (edge[:-1] | ~follows[:-1]))
        ends = np.flatnonzero(solid & (edge[1:] | ~np.append(solid[1:], False))) + 1
        return Words(self, starts, ends, np.searchsorted(starts, self.offsets))


@dataclass
class Words:
    """Word positions of a block; row ``i`` has words ``rows[i]`` to ``rows[i + 1]``."""

    block: Block
    starts: np.ndarray
    ends: np.ndarray
    rows: np.ndarray

    def hashes(self, first: int | None = None) -> np.ndarray:
        """A hash of each word, or of its first ``first`` bytes."""
        power, inverse = _power_tables(len(self.block.data))
        if self.block.total is None:
            self.block.total = np.zeros(len(self.block.data) + 1, dtype=np.uint64)
            np.cumsum(BYTE_CODE[self.block.data] * power[: len(self.block.data)], out=self.block.total[1:])
        total = self.block.total
        ends = self.ends if first is None else np.minimum(self.ends, self.starts + first)
        return mix((total[ends] - total[self.starts]) * inverse[self.starts] + (ends - self.starts).astype(np.uint64))


def blocks(column: pa.Array, limit: int = BLOCK_BYTES, lower: bool = True) -> Iterator[Block]:
    """Cut a string column into runs of whole rows of about ``limit`` bytes; null counts as empty.

    A longer text forms a block of its own, so memory follows the longest text, not the batch.
    """
    column = pc.fill_null(column.cast(pa.large_string()), "")
    offsets = np.frombuffer(column.buffers()[1], dtype=np.int64, count=len(column) + 1 + column.offset)[column.offset:]
    data = np.frombuffer(column.buffers()[2] or b"", dtype=np.uint8)
    row = 0
    while row < len(column):
        stop = max(row + 1, int(np.searchsorted(offsets, offsets[row] + limit, side="right")) - 1)
        part = data[offsets[row]: offsets[stop]]
        yield Block(row, offsets[row: stop + 1] - offsets[row], LOWER[part] if lower else part)
        row = stop
