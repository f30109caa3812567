"""Words of many texts at once, as numpy arrays over the bytes of an Arrow batch."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: White space, as in the class [\x20\x09-\x0D].
SPACE = np.zeros(256, bool)
SPACE[[0x20, *range(0x09, 0x0E)]] = True
LOWER = np.arange(256, dtype=np.uint8)
LOWER[0x41:0x5B] += 0x20

_RANDOM = np.random.default_rng(20240601)
_BYTE = _RANDOM.integers(0, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)


def mix(x: np.ndarray) -> np.ndarray:
    """A bijection of 64-bit values that spreads every bit."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


class _Powers:
    """Powers of the hash base and of its inverse, grown on demand."""

    def __init__(self):
        self.up = self.down = np.ones(1, np.uint64)

    def upto(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(self.up) < n:
            ones = np.ones(max(n, 1 << 19), np.uint64)
            up, down = ones.copy(), ones
            up[1:], down[1:] = _BASE, _INVERSE
            self.up, self.down = np.cumprod(up), np.cumprod(down)
        return self.up[:n], self.down[:n]


_POWERS = _Powers()


def blocks(texts: pa.Array, most: int = 1 << 19) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Runs of rows with about ``most`` bytes: first row, bytes, and where each row begins and the last ends.

    Nulls count as empty. A longer text makes a block of its own.
    """
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    where = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)
    first = 0
    while first < len(texts):
        after = max(first + 1, int(np.searchsorted(where, where[first] + most, "right")) - 1)
        yield first, data[where[first] : where[after]], where[first : after + 1] - where[first]
        first = after


def word_bounds(data: np.ndarray, rows: np.ndarray, between: np.ndarray = SPACE) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end of each word, and each row's first word (one more entry ends the last row).

    ``between`` tells for each byte value whether it separates words.
    """
    solid = ~between[data]
    cut = np.zeros(len(data) + 1, bool)
    cut[rows] = True
    before = np.concatenate(([False], solid[:-1])) if len(data) else solid
    after = np.concatenate((solid[1:], [False])) if len(data) else solid
    starts = np.flatnonzero(solid & (~before | cut[:-1]))
    ends = np.flatnonzero(solid & (~after | cut[1:])) + 1
    return starts, ends, np.searchsorted(starts, rows)


def sequence_hashes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """64-bit hashes of ranges of 64-bit values; equal values have equal hashes wherever they lie."""
    up, down = _POWERS.upto(len(values) + 1)
    sums = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * up[: len(values)], out=sums[1:])
    return mix((sums[ends] - sums[starts]) * down[starts])


def range_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """64-bit hashes of the byte ranges."""
    return sequence_hashes(_BYTE[data], starts, ends)


def distinct(x: np.ndarray) -> np.ndarray:
    """The sorted distinct values."""
    x = np.sort(x)
    return x[np.concatenate(([True], x[1:] != x[:-1]))] if len(x) else x


def shingles(data: np.ndarray, rows: np.ndarray, size: int) -> Iterator[np.ndarray]:
    """For each row the sorted, distinct hashes of its runs of ``size`` words, ASCII letters lowered.

    A row of fewer words has its whole sequence as one; a row without words has none.
    """
    data = LOWER[data]
    starts, ends, first = word_bounds(data, rows)
    words = range_hashes(data, starts, ends)
    runs = np.zeros(max(len(words) - size + 1, 0), np.uint64)
    for k in range(size):
        runs = mix(runs + words[k : k + len(runs)])
    for a, b in zip(first[:-1].tolist(), first[1:].tolist(), strict=True):
        if b - a >= size:
            yield distinct(runs[a : b - size + 1])
        elif b > a:
            short = np.array([b - a], np.uint64)
            for w in words[a:b]:
                short = mix(short + w)
            yield short
        else:
            yield np.zeros(0, np.uint64)
