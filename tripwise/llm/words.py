"""Word and shingle hashes of whole Arrow string columns, without a Python loop per word.

A word is a run of characters other than ASCII white space; A-Z count as a-z.
Hashes are 64-bit and the same on every machine.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa

SHINGLE = 5

_U = np.uint64
_ODD = _U(0x9E3779B97F4A7C15)
_ODD_INVERSE = _U(pow(0x9E3779B97F4A7C15, -1, 2**64))
_EXACT = np.random.Generator(np.random.PCG64(20240229)).integers(0, 2**64, 256, dtype=np.uint64)
_BYTE = _EXACT.copy()
_BYTE[65:91] = _BYTE[97:123]
_SPACE = np.zeros(256, bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
_powers: dict[str, np.ndarray] = {}


def _power(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The first ``n`` powers of an odd number and of its inverse modulo 2**64."""
    if "up" not in _powers or len(_powers["up"]) < n:
        for name, base in (("up", _ODD), ("down", _ODD_INVERSE)):
            steps = np.full(max(n, 1 << 16), base)
            steps[0] = 1
            _powers[name] = np.multiply.accumulate(steps)
    return _powers["up"][:n], _powers["down"][:n]


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit result."""
    h = (h ^ (h >> _U(30))) * _U(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> _U(27))) * _U(0x94D049BB133111EB)
    return h ^ (h >> _U(31))


class Words(NamedTuple):
    """The words of several texts: text number, byte range in ``data`` and hash of each,
    ``first``, the number of each text's first word (one entry more than texts), and running
    sums that give the hash of any byte range."""

    text: np.ndarray
    start: np.ndarray
    end: np.ndarray
    hash: np.ndarray
    first: np.ndarray
    data: np.ndarray
    total: np.ndarray

    def part(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        """Hash of the bytes from ``start`` up to ``end``, such as a word's ending."""
        return mix((self.total[end] - self.total[start]) * _power(len(self.data) + 1)[1][start])


def raw(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Bytes and offsets of a large_string column without nulls."""
    _, offsets, data = column.buffers()
    at = np.frombuffer(offsets, np.int64)[column.offset:column.offset + len(column) + 1]
    if data is None or at[-1] == at[0]:
        return np.zeros(0, np.uint8), at - at[0]
    return np.frombuffer(data, np.uint8)[at[0]:at[-1]], at - at[0]


def split(column: pa.Array, apart: np.ndarray = _SPACE, exact: bool = False) -> Words:
    """Words are runs of bytes that ``apart`` doesn't mark; ``exact`` tells A-Z from a-z."""
    data, at = raw(column)
    n = len(data)
    word = ~apart[data]
    after = np.zeros(n + 1, bool)
    after[1:] = word
    after[at] = False
    start = np.flatnonzero(word & ~after[:-1])
    before = np.zeros(n + 1, bool)
    before[:-1] = word
    before[at] = False
    end = np.flatnonzero(word & ~before[1:]) + 1
    up, down = _power(n)
    total = np.zeros(n + 1, np.uint64)
    np.cumsum((_EXACT if exact else _BYTE)[data] * up, out=total[1:])
    first = np.searchsorted(start, at)
    return Words(np.repeat(np.arange(len(column)), np.diff(first)), start, end,
                 mix((total[end] - total[start]) * down[start]), first, data, total)


def ngram_hashes(h: np.ndarray, n: int) -> np.ndarray:
    """Hash of the ``n`` words from each position on (``len(h) - n + 1`` of them)."""
    return pattern_hashes(h, range(n))


def pattern_hashes(h: np.ndarray, at: Sequence[int]) -> np.ndarray:
    """Hash of the words ``at`` these ascending distances from each position on."""
    out = np.zeros(max(0, len(h) - (at[-1] if at else -1)), np.uint64)
    for k in at:
        out = (out + h[k:k + len(out)]) * _ODD
    return mix(out)


def shingles(words: Words, i: int, n: int = SHINGLE) -> np.ndarray:
    """Sorted distinct shingle hashes of text ``i``; fewer than ``n`` words make one shingle."""
    h = words.hash[words.first[i]:words.first[i + 1]]
    return np.unique(ngram_hashes(h, min(n, len(h)) or 1))
