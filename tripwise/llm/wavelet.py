"""A wavelet matrix: a token sequence as bit-planes that answer queries without decoding it.

Plane 0 holds the top bit of every token in order. Tokens with a 0 there come first in
plane 1, then those with a 1, each in their old order, and so on down to the last bit.
A running count of ones every 512 bits makes rank and select a few array reads.
"""

from __future__ import annotations

import struct

import numpy as np

BLOCK = 512
_HEAD = struct.Struct("<4sIQ")
_MAGIC = b"WVM1"


class WaveletMatrix:
    def __init__(self, n: int, planes: np.ndarray, ones: np.ndarray):
        self.n, self.planes, self.ones = n, planes, ones
        self.levels = len(planes)
        self.zeros = [n - self._rank1(k, n) for k in range(self.levels)]

    @classmethod
    def build(cls, ids: np.ndarray, bits: int) -> WaveletMatrix:
        n, width = len(ids), -(-max(len(ids), 1) // BLOCK) * BLOCK // 8
        planes = np.zeros((bits, width), np.uint8)
        ids = ids.astype(np.uint16 if bits <= 16 else np.uint32)
        for k in range(bits):
            one = (ids & ids.dtype.type(1 << (bits - 1 - k))).astype(bool)
            packed = np.packbits(one, bitorder="little")
            planes[k, :len(packed)] = packed
            ids = np.concatenate([ids[~one], ids[one]])
        return cls(n, planes, cls._directory(planes))

    @staticmethod
    def _directory(planes: np.ndarray) -> np.ndarray:
        per_block = np.bitwise_count(planes).reshape(len(planes), -1, BLOCK // 8).sum(axis=2, dtype=np.uint32)
        return np.concatenate([np.zeros((len(planes), 1), np.uint32), np.cumsum(per_block, axis=1, dtype=np.uint32)], axis=1)

    def to_bytes(self) -> bytes:
        return _HEAD.pack(_MAGIC, self.levels, self.n) + self.ones.tobytes() + self.planes.tobytes()

    @classmethod
    def from_bytes(cls, data: bytes) -> WaveletMatrix:
        magic, levels, n = _HEAD.unpack_from(data)
        if magic != _MAGIC:
            raise ValueError("not a wavelet matrix")
        blocks = -(-max(n, 1) // BLOCK)
        ones = np.frombuffer(data, np.uint32, levels * (blocks + 1), _HEAD.size).reshape(levels, -1)
        planes = np.frombuffer(data, np.uint8, levels * blocks * BLOCK // 8, _HEAD.size + ones.nbytes).reshape(levels, -1)
        return cls(n, planes, ones)

    def _rank1(self, k: int, i: int) -> int:
        """Ones among the first ``i`` bits of plane ``k``."""
        block, rest = divmod(i, BLOCK)
        start = block * BLOCK // 8
        full, last = divmod(rest, 8)
        count = int(self.ones[k, block]) + int(np.bitwise_count(self.planes[k, start:start + full]).sum())
        return count + (int(self.planes[k, start + full]) & ((1 << last) - 1)).bit_count() if last else count

    def _bit(self, k: int, i: int) -> int:
        return int(self.planes[k, i >> 3]) >> (i & 7) & 1

    def __getitem__(self, i: int) -> int:
        """The token at position ``i``."""
        if not 0 <= i < self.n:
            raise IndexError(i)
        token = 0
        for k in range(self.levels):
            bit = self._bit(k, i)
            token = token << 1 | bit
            i = self.zeros[k] + self._rank1(k, i) if bit else i - self._rank1(k, i)
        return token

    def _range(self, token: int, i: int) -> tuple[int, int]:
        """Where the occurrences of ``token`` among the first ``i`` tokens stand after the last plane."""
        lo, hi = 0, i
        for k in range(self.levels):
            a, b = self._rank1(k, lo), self._rank1(k, hi)
            lo, hi = (self.zeros[k] + a, self.zeros[k] + b) if token >> (self.levels - 1 - k) & 1 else (lo - a, hi - b)
        return lo, hi

    def rank(self, token: int, i: int) -> int:
        """Occurrences of ``token`` among the first ``i`` tokens."""
        if token >> self.levels:
            return 0
        lo, hi = self._range(token, i)
        return hi - lo

    def select(self, token: int, nth: int) -> int:
        """Position of occurrence ``nth`` (from 0) of ``token``."""
        lo, hi = self._range(token, self.n) if not token >> self.levels else (0, 0)
        if not 0 <= nth < hi - lo:
            raise IndexError(nth)
        i = lo + nth
        for k in reversed(range(self.levels)):
            bit = token >> (self.levels - 1 - k) & 1
            i = self._select_bit(k, bit, i - self.zeros[k] if bit else i)
        return i

    def _select_bit(self, k: int, bit: int, nth: int) -> int:
        seen = self.ones[k].astype(np.int64)
        if not bit:
            seen = np.arange(len(seen)) * BLOCK - seen
        block = int(np.searchsorted(seen, nth, side="right")) - 1
        start = block * BLOCK // 8
        bits = np.unpackbits(self.planes[k, start:start + BLOCK // 8], bitorder="little")
        return block * BLOCK + int(np.flatnonzero(bits == bit)[nth - int(seen[block])])

    def tokens(self) -> np.ndarray:
        """The whole sequence, rebuilt from the last plane up."""
        out = np.zeros(self.n, np.uint16 if self.levels <= 16 else np.uint32)
        for k in reversed(range(self.levels)):
            one = np.unpackbits(self.planes[k], count=self.n, bitorder="little").view(bool)
            out[self.zeros[k]:] |= out.dtype.type(1 << (self.levels - 1 - k))
            above = np.empty_like(out)
            above[~one], above[one] = out[:self.zeros[k]], out[self.zeros[k]:]
            out = above
        return out.astype(np.uint32)
