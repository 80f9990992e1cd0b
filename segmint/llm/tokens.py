"""Words and running hashes of many texts at once, with numpy.

The texts of an Arrow column lie end to end in one byte array.  A polynomial
prefix sum over it (modulo 2**64, odd base) gives the hash of any stretch in
two look-ups, so words and windows of any length are hashed without a loop.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BASE = 0x9E3779B97F4A7C15
# Texts are handled in pieces of about this many bytes, which bounds the memory of a task.
PIECE = 1 << 18

SPACE = np.zeros(256, dtype=bool)
SPACE[[0x20, *range(0x09, 0x0E)]] = True
# Every ASCII character but letters and digits; what isn't ASCII counts as a letter.
NO_LETTER = np.array([b < 128 and not chr(b).isalnum() for b in range(256)])


def pieces(texts: pa.Array, piece: int = PIECE) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Split a text column: ``(first row, bytes, offsets)``; NULL texts are empty, no text is cut."""
    column = pc.fill_null(texts.cast(pa.large_string()), "")
    offsets = np.frombuffer(column.buffers()[1], np.int64, len(column) + 1, column.offset * 8)
    data = np.frombuffer(column.buffers()[2] or b"", np.uint8)
    row = 0
    while row < len(column):
        end = max(row + 1, int(np.searchsorted(offsets, offsets[row] + piece, "right")) - 1)
        yield row, data[offsets[row]:offsets[end]], offsets[row:end + 1] - offsets[row]
        row = end


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit hashes."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


class Hashes:
    """Hashes of stretches of a sequence of numbers."""

    powers: dict[int, np.ndarray] = {}

    def __init__(self, values: np.ndarray):
        n = len(values)
        self.down = self.power(pow(BASE, -1, 1 << 64), n + 1)
        self.sums = np.zeros(n + 1, dtype=np.uint64)
        np.cumsum((values.astype(np.uint64) + np.uint64(1)) * self.power(BASE, n), out=self.sums[1:])

    def power(self, base: int, n: int) -> np.ndarray:
        """The first ``n`` powers of ``base``, from its 0th on; kept for the next call."""
        if base not in self.powers or len(self.powers[base]) < n:
            factors = np.full(max(n, PIECE + 1), base, dtype=np.uint64)
            factors[0] = 1
            self.powers[base] = np.cumprod(factors)
        return self.powers[base][:n]

    def of(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Hash of each stretch ``[start, end)``."""
        return mix((self.sums[ends] - self.sums[starts]) * self.down[starts] + (ends - starts).astype(np.uint64))

    def windows(self, size: int) -> np.ndarray:
        """Hash of every ``size`` consecutive values."""
        if len(self.sums) <= size:
            return np.zeros(0, dtype=np.uint64)
        return mix((self.sums[size:] - self.sums[:-size]) * self.down[:len(self.sums) - size])


def words(data: np.ndarray, offsets: np.ndarray, between: np.ndarray = SPACE) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Word starts, word ends and first word of each text (one entry more than texts).

    Words are what stands between the bytes marked in ``between``; none crosses
    from one text into the next.
    """
    inside = np.zeros(len(data) + 2, dtype=bool)
    inside[1:-1] = ~between[data]
    starts = inside[1:-1] & ~inside[:-2]
    ends = inside[1:-1] & ~inside[2:]
    borders = offsets[1:-1]
    borders = borders[(borders > 0) & (borders < len(data))]
    starts[borders] = inside[borders + 1]
    ends[borders - 1] = inside[borders]
    first = np.flatnonzero(starts)
    return first, np.flatnonzero(ends) + 1, np.searchsorted(first, offsets)


def sliding_min(values: np.ndarray, size: int) -> np.ndarray:
    """Least of every ``size`` consecutive values."""
    if len(values) < size:
        return values[:0]
    width = 1
    while width * 2 <= size:
        values, width = np.minimum(values[:-width], values[width:]), width * 2
    rest = size - width
    return np.minimum(values[:-rest], values[rest:]) if rest else values
