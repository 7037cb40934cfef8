"""Non-decreasing integers in about two bits each more than their spacing needs."""

from __future__ import annotations

import struct

import numpy as np

_HEAD = struct.Struct("<qQB")
_STEP = 64  # bytes of the upper part between entries of the select directory


class EliasFano:
    """Values are split: low bits are stored as they are, high bits as gaps in unary.

    `select` finds one value from a small directory of set bits; `values` gives all.
    """

    def __init__(self, base: int, n: int, width: int, low: np.ndarray, high: np.ndarray):
        self.base, self.n, self.width, self.low, self.high = base, n, width, low, high
        ones = np.bitwise_count(high).astype(np.int64)
        self._before = np.append(0, np.cumsum(np.add.reduceat(ones, np.arange(0, len(high), _STEP)))
                                 if len(high) else [])

    @classmethod
    def of(cls, values: np.ndarray) -> EliasFano:
        n = len(values)
        if not n:
            return cls(0, 0, 0, np.zeros(0, np.uint8), np.zeros(0, np.uint8))
        if (values[1:] < values[:-1]).any():
            raise ValueError("values must not decrease")
        above = values.astype(np.int64).view(np.uint64) - np.int64(values[0]).view(np.uint64)
        width = max(0, (int(above[-1]) // n).bit_length() - 1)
        bits = (above[:, None] >> np.arange(width, dtype=np.uint64)) & np.uint64(1)
        ones = (above >> np.uint64(width)).astype(np.int64) + np.arange(n)
        high = np.zeros(int(ones[-1]) + 1, np.uint8)
        high[ones] = 1
        return cls(int(values[0]), n, width,
                   np.packbits(bits.astype(np.uint8), bitorder="little"), np.packbits(high, bitorder="little"))

    def _value(self, i: np.ndarray, one: np.ndarray) -> np.ndarray:
        at = (i[:, None] * self.width + np.arange(self.width)).astype(np.int64)
        bits = (self.low[at >> 3] >> (at & 7).astype(np.uint8)) & 1
        low = (bits.astype(np.uint64) << np.arange(self.width, dtype=np.uint64)).sum(axis=1, dtype=np.uint64)
        above = ((one - i).astype(np.uint64) << np.uint64(self.width)) | low
        return (above + np.int64(self.base).view(np.uint64)).view(np.int64)

    def select(self, i: int) -> int:
        """The value at place `i`."""
        if not 0 <= i < self.n:
            raise IndexError(i)
        part = int(np.searchsorted(self._before, i, "right")) - 1
        bits = np.unpackbits(self.high[part * _STEP:(part + 1) * _STEP], bitorder="little")
        one = part * _STEP * 8 + np.flatnonzero(bits)[i - self._before[part]]
        return int(self._value(np.array([i]), np.array([one]))[0])

    def values(self) -> np.ndarray:
        return self._value(np.arange(self.n), np.flatnonzero(np.unpackbits(self.high, bitorder="little")))

    def to_bytes(self) -> bytes:
        return _HEAD.pack(self.base, self.n, self.width) + self.low.tobytes() + self.high.tobytes()

    @classmethod
    def from_bytes(cls, data: bytes) -> EliasFano:
        base, n, width = _HEAD.unpack_from(data)
        body = np.frombuffer(data, np.uint8, offset=_HEAD.size)
        split = (n * width + 7) // 8
        return cls(base, n, width, body[:split], body[split:])
