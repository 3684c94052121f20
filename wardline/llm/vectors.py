"""Vectorised text measurements over Arrow batches: word hashes, set elements and per-document sums.

Everything here works on the UTF-8 bytes of many texts at once, so that tasks
spend their time in NumPy instead of in a Python loop over words.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Bytes of text handled at once. A longer single text is handled alone.
CHUNK_BYTES = 1 << 20

_random = np.random.default_rng(20240229)
_BYTE_VALUES = _random.integers(1, 2**63, 256, dtype=np.uint64) | np.uint64(1)
_BASE = int(_random.integers(1, 2**62)) * 2 + 1

#: ASCII letters in lower case; every other byte as it is.
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32
#: The space and the control blanks that separate words.
BLANK = np.zeros(256, bool)
BLANK[[32, 9, 10, 11, 12, 13]] = True


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly over their range."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


@lru_cache(maxsize=4)
def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the hash base and of its inverse modulo 2**64."""

    def series(factor: int) -> np.ndarray:
        with np.errstate(over="ignore"):
            out = np.ones(n, np.uint64)
            out[1:] = np.uint64(factor)
            return np.multiply.accumulate(out)

    return series(_BASE), series(pow(_BASE, -1, 2**64))


class Texts:
    """The UTF-8 bytes of some texts, with ``offsets[i]:offsets[i + 1]`` for text ``i``."""

    def __init__(self, data: np.ndarray, offsets: np.ndarray):
        self.data, self.offsets = data, offsets

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def totals(self, values: np.ndarray) -> np.ndarray:
        """Sum of a value per byte over each text."""
        return spans_sum(values, self.offsets[:-1], self.offsets[1:])

    def words(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Hash of each lower-cased word in order, its number of bytes, and where each text's words begin and end."""
        n = len(self.data)
        solid = ~BLANK[self.data]
        before = np.zeros(n, bool)
        before[1:] = solid[:-1]
        inner = self.offsets[(self.offsets > 0) & (self.offsets < n)]
        before[inner] = False  # words end with their text
        starts = np.flatnonzero(solid & ~before)
        after = np.zeros(n, bool)
        after[:-1] = solid[1:]
        after[inner - 1] = False
        ends = np.flatnonzero(solid & ~after) + 1
        power, inverse = _powers(1 << max((CHUNK_BYTES - 1).bit_length(), n.bit_length()))
        sums = np.zeros(n + 1, np.uint64)
        np.cumsum(_BYTE_VALUES[LOWER[self.data]] * power[:n], out=sums[1:])
        hashes = mix((sums[ends] - sums[starts]) * inverse[starts])
        return hashes, ends - starts, np.searchsorted(starts, self.offsets)


class Names:
    """64-bit names of byte strings inside ``data``: equal strings have equal names."""

    def __init__(self, data: np.ndarray):
        power, self.inverse = _powers(1 << max(CHUNK_BYTES.bit_length(), len(data).bit_length()))
        self.sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(_BYTE_VALUES[data] * power[:len(data)], out=self.sums[1:])

    def of(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mix((self.sums[ends] - self.sums[starts]) * self.inverse[starts])

    def each(self, length: int) -> np.ndarray:
        """The name of the ``length`` bytes from every place on."""
        count = max(len(self.sums) - length, 0)
        return mix((self.sums[length:] - self.sums[:count]) * self.inverse[:count])


def spans_sum(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Sum of ``values`` over each range."""
    sums = np.zeros(len(values) + 1, np.uint64 if values.dtype == np.uint64 else np.float64 if values.dtype.kind == "f" else np.int64)
    np.cumsum(values, out=sums[1:])
    return sums[ends] - sums[starts]


def chunks(column: pa.Array | pa.ChunkedArray) -> Iterator[tuple[int, int, Texts]]:
    """Cut a column of texts into runs of rows of about ``CHUNK_BYTES``; null texts count as empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = pc.fill_null(column.cast(pa.large_string()), "")
    if not len(column):
        return
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset:column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    at = 0
    while at < len(column):
        to = int(np.searchsorted(offsets, offsets[at] + CHUNK_BYTES, side="right")) - 1
        to = min(max(to, at + 1), len(column))
        yield at, to, Texts(data[offsets[at]:offsets[to]], offsets[at:to + 1] - offsets[at])
        at = to
