"""Word hashes of many texts at once, as NumPy arrays.

A word's hash is a sum over its bytes of a random number per byte value times a
power of an odd factor, so all words of a batch come from one running sum.
Arithmetic wraps at 64 bits.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

_FACTOR = 0x9E3779B97F4A7C15
WHITE_SPACE = b"\t\n\x0b\x0c\r "
#: Bytes of text hashed in one step, which keeps the arrays in the CPU's caches.
STEP_BYTES = 1 << 19


class Words(NamedTuple):
    """Words of consecutive texts: text i has words first[i] to first[i + 1]."""

    hashes: np.ndarray
    first: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    data: np.ndarray


def mix(values: np.ndarray) -> np.ndarray:
    """Spread every input bit over all output bits (the splitmix64 finaliser)."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


_BYTE_VALUES = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_FACTOR))


class Powers:
    """Powers of an odd factor and of its inverse modulo 2**64, extended on demand."""

    def __init__(self, factor: int = _FACTOR):
        self._factors = factor, pow(factor, -1, 1 << 64)
        self._tables = [np.ones(1, np.uint64), np.ones(1, np.uint64)]

    def upto(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        for i, factor in enumerate(self._factors):
            while len(self._tables[i]) < n:
                table = self._tables[i]
                scale = np.uint64(pow(factor, len(table), 1 << 64))
                self._tables[i] = np.concatenate([table, table * scale])
        return self._tables[0][:n], self._tables[1][:n]


def span_hashes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray,
                powers: Powers) -> np.ndarray:
    """Hash of the values from each start up to its end; equal spans hash alike anywhere."""
    up, down = powers.upto(len(values) + 1)
    sums = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * up[:-1], out=sums[1:])
    return mix((sums[ends] - sums[starts]) * down[starts])


def window_hashes(values: np.ndarray, length: int, powers: Powers) -> np.ndarray:
    """Hash of every run of ``length`` consecutive values, in order."""
    starts = np.arange(max(0, len(values) - length + 1))
    return span_hashes(values, starts, starts + length, powers)


def hash_words(texts: pa.Array, powers: Powers, fold_case: bool = False,
               separators: bytes = WHITE_SPACE) -> Iterator[Words]:
    """Words of all texts, in steps of about STEP_BYTES; a null text has none.

    Words are what lies between ``separators``; ``fold_case`` takes A-Z as a-z.
    """
    separates = np.isin(np.arange(256), list(separators))
    texts = texts.cast(pa.large_string()).fill_null("")
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:][:len(texts) + 1]
    buffer = texts.buffers()[2]
    data = np.frombuffer(buffer, np.uint8) if buffer is not None else np.empty(0, np.uint8)
    table = _BYTE_VALUES.copy()
    if fold_case:
        table[65:91] = table[97:123]
    first = 0
    while first < len(texts):
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + STEP_BYTES)))
        last = min(last, len(texts))
        low, high = int(offsets[first]), int(offsets[last])
        part = data[low:high]
        bounds = offsets[first:last + 1] - low
        inside = ~separates[part]
        begins = inside.copy()
        begins[1:] &= ~inside[:-1]
        cuts = bounds[:-1][bounds[:-1] < len(part)]
        begins[cuts] = inside[cuts]
        closes = inside.copy()
        closes[:-1] &= ~inside[1:]
        closing = cuts[cuts > 0] - 1
        closes[closing] = inside[closing]
        starts, ends = np.flatnonzero(begins), np.flatnonzero(closes) + 1
        hashes = span_hashes(table[part], starts, ends, powers)
        yield Words(hashes, np.searchsorted(starts, bounds), starts, ends, part)
        first = last
