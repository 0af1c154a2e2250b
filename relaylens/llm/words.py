"""Words of texts and hashes of word windows, computed on whole Arrow columns.

A word is a run of bytes other than the space and the control characters tab to
carriage return; its text is taken unchanged.
"""

from __future__ import annotations

from dataclasses import dataclass
from hashlib import blake2b

import numpy as np
import pyarrow as pa

from relaylens.llm.tables import text_bytes

_SPACE = np.zeros(256, bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True
_KEEP = np.array([(1 << 8 * n) - 1 for n in range(8)] + [(1 << 64) - 1], np.uint64)
_ODD = np.uint64(0x9E3779B97F4A7C15)
_LONG_WORD = 64


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread every bit of the unsigned 64-bit ``x`` over all bits."""
    x = (x ^ (x >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


@dataclass
class Words:
    """Words of several texts: ``data[start:end]`` each; text ``i`` has the words ``first[i]`` to ``first[i + 1]``."""

    data: np.ndarray
    offsets: np.ndarray
    start: np.ndarray
    end: np.ndarray
    first: np.ndarray

    @classmethod
    def of(cls, column: pa.Array) -> Words:
        data, offsets = text_bytes(column)
        inside = ~_SPACE[data]
        breaks = np.zeros(len(data) + 1, bool)
        breaks[offsets] = True
        before = np.empty(len(data), bool)
        before[:1], before[1:] = False, inside[:-1]
        start = np.flatnonzero(inside & (~before | breaks[:-1]))
        after = np.empty(len(data), bool)
        after[-1:], after[:-1] = False, inside[1:]
        end = np.flatnonzero(inside & (~after | breaks[1:])) + 1
        return cls(data, offsets, start, end, np.searchsorted(start, offsets))

    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each word's bytes."""
        padded = np.concatenate([self.data, np.zeros(8, np.uint8)])
        eight = np.ndarray(len(self.data) + 1, "<u8", padded, strides=(1,))  # the eight bytes from each position on
        length = self.end - self.start
        found = length.astype(np.uint64) * _ODD
        rest = np.flatnonzero(length <= _LONG_WORD)
        at = 0
        while len(rest):
            part = eight[self.start[rest] + at] & _KEEP[np.minimum(length[rest] - at, 8)]
            found[rest] = mixed(found[rest] ^ part)
            at += 8
            rest = rest[length[rest] > at]
        for i in np.flatnonzero(length > _LONG_WORD):
            word = self.data[self.start[i] : self.end[i]].tobytes()
            found[i] = int.from_bytes(blake2b(word, digest_size=8).digest(), "little")
        return found


def windows(first: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Positions at which ``size`` words of one text start, and the texts they belong to."""
    count = np.maximum(np.diff(first) - size + 1, 0)
    text = np.repeat(np.arange(len(count)), count)
    within = np.arange(len(text)) - np.repeat(np.cumsum(count) - count, count)
    return first[text] + within, text


def window_hashes(hashes: np.ndarray, size: int, seed: int) -> np.ndarray:
    """A 64-bit hash of the ``size`` words from each position on, where so many follow."""
    factors = np.random.default_rng(seed).integers(0, 1 << 63, size, np.uint64) * np.uint64(2) + np.uint64(1)
    n = max(len(hashes) - size + 1, 0)
    total = np.zeros(n, np.uint64)
    for i, factor in enumerate(factors):
        total += hashes[i : i + n] * factor
    return mixed(total)
