"""Words of many texts at once, as numpy arrays: their bytes, hashes and documents.

Used inside Arrow tasks, where a Python loop over words would dominate the run time.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

_SPACE = np.zeros(256, bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
_STEP = 1 << 18
_ODD = 0x9E3779B97F4A7C15
_BYTES = np.random.default_rng(7).integers(1, 1 << 63, 256, dtype=np.uint64) | np.uint64(1)
_powers = {"up": np.ones(1, np.uint64), "down": np.ones(1, np.uint64)}


def _power(n: int, way: str) -> np.ndarray:
    """The first ``n`` powers of an odd number, or of its inverse, modulo 2^64."""
    if len(_powers[way]) < n:
        base = _ODD if way == "up" else pow(_ODD, -1, 1 << 64)
        steps = np.full(max(n, _STEP + 4096), base, np.uint64)
        steps[0] = 1
        _powers[way] = np.multiply.accumulate(steps)
    return _powers[way][:n]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values so that every bit depends on all others."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The numbers ``start .. start + length - 1`` of every pair, in one array."""
    total = int(lengths.sum())
    shift = np.repeat(starts - np.concatenate(([0], np.cumsum(lengths)[:-1])), lengths) if len(lengths) else 0
    return np.arange(total) + shift


@dataclass
class Words:
    """``data`` holds every word followed by one space; word ``i`` is ``data[at[i]:at[i + 1]]``.

    Document ``d`` has the words ``first[d]`` to ``first[d + 1] - 1``.
    """

    data: np.ndarray
    at: np.ndarray
    first: np.ndarray

    def __len__(self) -> int:
        return len(self.at) - 1

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    @property
    def doc(self) -> np.ndarray:
        """Each word's document."""
        return np.repeat(np.arange(len(self.first) - 1), self.counts)

    def arrow(self) -> pa.Array:
        """The words, each with its space, as Arrow binaries."""
        return pa.LargeBinaryArray.from_buffers(
            pa.large_binary(), len(self), [None, pa.py_buffer(self.at), pa.py_buffer(self.data)])

    def hashes(self) -> np.ndarray:
        """A 64-bit hash per word that depends on its bytes alone."""
        out = np.empty(len(self), np.uint64)
        i = 0
        while i < len(self):
            j = max(i + 1, int(np.searchsorted(self.at, self.at[i] + _STEP, "right")) - 1)
            part = self.data[self.at[i]:self.at[j]]
            starts = self.at[i:j] - self.at[i]
            sums = np.add.reduceat(_BYTES[part] * _power(len(part), "up"), starts)
            out[i:j] = sums * _power(int(starts[-1]) + 1, "down")[starts]
            i = j
        return mix(out)

    def starts_of(self, n: int) -> np.ndarray:
        """Where a window of ``n`` words starts that ends in the same document."""
        ends = np.repeat(self.first[1:], self.counts)
        return np.flatnonzero(np.arange(len(self)) + n <= ends)


def split_words(texts: list[bytes | None], lower: bool = False) -> Words:
    """Split texts at ASCII white space; nulls have no words. ``lower`` turns A-Z into a-z."""
    texts = [t or b"" for t in texts]
    data = np.frombuffer(b" ".join(texts) + b" ", np.uint8)
    if lower:
        data = np.where((data >= 65) & (data <= 90), data | 32, data)
    space = _SPACE[data]
    ends = space.copy()
    ends[0] = False
    ends[1:] &= ~space[:-1]
    text_ends = np.cumsum([len(t) + 1 for t in texts]) if texts else np.zeros(0, np.int64)
    first = np.concatenate(([0], np.searchsorted(np.flatnonzero(ends), text_ends - 1, "right")))
    data = np.where(ends, np.uint8(32), data)[ends | ~space]
    at = np.concatenate(([0], np.flatnonzero(data == 32) + 1))
    return Words(data, at.astype(np.int64), first.astype(np.int64))


def window_hashes(hashes: np.ndarray, n: int) -> np.ndarray:
    """A hash of every ``n`` consecutive entries (``len(hashes) - n + 1`` of them)."""
    size = max(0, len(hashes) - n + 1)
    total = np.zeros(size, np.uint64)
    for k in range(n):
        total = total * np.uint64(0xD6E8FEB86659FD93) + hashes[k:k + size]
    return mix(total)


def smallest_in_window(values: np.ndarray, n: int) -> np.ndarray:
    """The smallest of every ``n`` consecutive values."""
    width, low = 1, values
    while 2 * width <= n:
        low = np.minimum(low[:-width], low[width:]) if len(low) > width else low[:0]
        width *= 2
    rest = n - width
    return np.minimum(low[:len(low) - rest], low[rest:]) if len(low) > rest else low[:0]
