"""Vectorised text work inside Spark tasks: words, lines and their hashes over Arrow batches.

A batch's text column is already one UTF-8 byte array plus offsets, so words
are found with array operations over all its texts at once, without a Python
object per word. Words are maximal runs of anything but ASCII whitespace
(``[^\\x20\\x09-\\x0D]+``). Hashes are 64-bit polynomial hashes, scrambled.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

#: Slices whose working arrays fit a processor cache run about a third faster than large ones.
SLICE_BYTES = 256 << 10
_BASE = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))

_SPACE = np.zeros(256, dtype=bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True
#: ASCII characters other than letters and digits: what stands between the terms of a text.
NO_TERM = np.array([b < 128 and not chr(b).isalnum() for b in range(256)])
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A") : ord("Z") + 1] += 32


def scramble(h: np.ndarray) -> np.ndarray:
    """Spread the entropy of 64-bit values over all their bits."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


class Powers:
    """Powers of the hash base and of its inverse, grown on demand and shared by the slices of a batch."""

    def __init__(self):
        self.up = self.down = np.ones(0, dtype=np.uint64)

    def reach(self, size: int) -> None:
        if size > len(self.up):
            self.up, self.down = (self._run(base, max(size, 2 * len(self.up))) for base in (_BASE, _INVERSE))

    @staticmethod
    def _run(base: np.uint64, size: int) -> np.ndarray:
        factors = np.full(size, base, dtype=np.uint64)
        factors[0] = 1
        return np.cumprod(factors, dtype=np.uint64)


class Hasher:
    """Hashes of any substrings of one byte array, each in constant time."""

    def __init__(self, data: np.ndarray, powers: Powers | None = None):
        self._powers = powers or Powers()
        self._powers.reach(len(data) + 1)
        self._sums = np.zeros(len(data) + 1, dtype=np.uint64)
        np.cumsum((data.astype(np.uint64) + np.uint64(1)) * self._powers.up[: len(data)], out=self._sums[1:])

    def __call__(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return scramble((self._sums[ends] - self._sums[starts]) * self._powers.down[starts])


class Texts:
    """Some texts as one byte array: text i is ``data[bounds[i]:bounds[i + 1]]``."""

    def __init__(self, data: np.ndarray, bounds: np.ndarray, lower: bool = False, powers: Powers | None = None):
        self.data = _LOWER[data] if lower else data
        self.bounds = bounds
        self._powers = powers

    def __len__(self) -> int:
        return len(self.bounds) - 1

    def hasher(self) -> Hasher:
        return Hasher(self.data, self._powers)

    def per_text(self, positions: np.ndarray) -> np.ndarray:
        """How many of the ascending byte ``positions`` lie in each text."""
        return np.diff(np.searchsorted(positions, self.bounds))

    def count(self, mask: np.ndarray) -> np.ndarray:
        """How many bytes of each text the mask marks."""
        return self.per_text(np.flatnonzero(mask))

    def words(self, between: np.ndarray = _SPACE) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Start and end byte of every word, and the bounds of each text's words.

        ``between`` marks the byte values that separate words.
        """
        inside = ~between[self.data]
        starts, ends = inside.copy(), inside.copy()
        starts[1:] &= ~inside[:-1]
        ends[:-1] &= ~inside[1:]
        full = np.flatnonzero(np.diff(self.bounds))
        first, last = self.bounds[full], self.bounds[full + 1] - 1
        starts[first], ends[last] = inside[first], inside[last]
        starts = np.flatnonzero(starts)
        return starts, np.flatnonzero(ends) + 1, np.searchsorted(starts, self.bounds)


def shingles(words: np.ndarray, bounds: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every run of ``n`` words within a text, and the index of its first word.

    ``words`` holds word hashes, ``bounds`` the bounds of each text's words.
    """
    if len(words) < n:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    size = len(words) - n + 1
    h = np.zeros(size, dtype=np.uint64)
    for k in range(n):
        h = h * _BASE + words[k : k + size]
    whole = np.ones(size, dtype=bool)
    for k in range(1, n):
        cut = bounds[1:-1] - k
        whole[cut[(cut >= 0) & (cut < size)]] = False
    # a text shorter than n words lets a run cross two bounds, which the cuts above also mark
    at = np.flatnonzero(whole)
    return scramble(h[at]), at


def text_slices(column: pa.Array, lower: bool = False, limit: int = SLICE_BYTES) -> Iterator[tuple[int, int, Texts]]:
    """Cut a text column into runs of rows of about ``limit`` bytes; a longer text has its own run.

    A NULL text counts as empty. Yields (first row, row after the last, texts).
    """
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = pc.fill_null(column, pa.scalar("", column.type))
    width = np.int64 if pa.types.is_large_string(column.type) else np.int32
    buffers, n = column.buffers(), len(column)
    if n == 0:
        return
    offsets = np.frombuffer(buffers[1], width)[column.offset : column.offset + n + 1].astype(np.int64)
    data = np.frombuffer(buffers[2], np.uint8) if buffers[2] else np.zeros(0, np.uint8)
    row, powers = 0, Powers()
    while row < n:
        end = max(row + 1, int(np.searchsorted(offsets, offsets[row] + limit, "right")) - 1)
        bounds = offsets[row : end + 1]
        yield row, end, Texts(data[bounds[0] : bounds[-1]], bounds - bounds[0], lower, powers)
        row = end


def map_texts(
    df: DataFrame, text: str, make: Callable[[pa.RecordBatch, Texts], pa.RecordBatch], schema: str, lower: bool = False
) -> DataFrame:
    """Apply ``make`` to every slice of ``df``: its rows and their texts give a record batch of ``schema``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for a, b, texts in text_slices(batch.column(text), lower):
                yield make(batch.slice(a, b - a), texts)

    return df.mapInArrow(run, schema)
