"""Elias-Fano coding of ascending whole numbers, with constant-time access to each.

A number is cut into low bits, stored as they are, and a high part, stored as the
position of a one bit: the i-th number sets bit ``high + i``.  That takes about
``2 + log2(largest / count)`` bits a number.  Positions of every 256th one bit let
``__getitem__`` start close to the bit it needs.
"""

from __future__ import annotations

import struct
from collections.abc import Iterable

import numpy as np

HEADER = struct.Struct("<QQQ")  # how many numbers, bits in each low part, bytes of high parts
SAMPLED = 256


class EliasFano:
    """An ascending sequence of numbers in 0 .. 2**62, held in near-minimal space."""

    def __init__(self, count: int, low_bits: int, low: np.ndarray, high: np.ndarray):
        self.count, self.low_bits, self.low, self.high = count, low_bits, low, high
        self.ones = np.flatnonzero(np.unpackbits(high, bitorder="little"))[::SAMPLED].copy()

    @classmethod
    def of(cls, numbers: Iterable[int]) -> EliasFano:
        """Code numbers that never fall."""
        values = np.asarray(numbers, dtype=np.int64)
        count = len(values)
        if not count:
            return cls(0, 0, np.zeros(0, np.uint8), np.zeros(0, np.uint8))
        if values[0] < 0 or (np.diff(values) < 0).any():
            raise ValueError("numbers must be ascending and not negative")
        low_bits = max(0, (int(values[-1]) // count).bit_length() - 1)
        low = (values[:, None] >> np.arange(low_bits)) & 1
        places = (values >> low_bits) + np.arange(count)
        high = np.zeros(int(places[-1]) + 1, np.uint8)
        high[places] = 1
        pack = lambda bits: np.packbits(bits.astype(np.uint8).ravel(), bitorder="little")
        return cls(count, low_bits, pack(low), pack(high))

    def __len__(self) -> int:
        return self.count

    def __getitem__(self, i: int) -> int:
        """The i-th number, read from the few bytes around it."""
        if not 0 <= i < self.count:
            raise IndexError(i)
        place = int(self.ones[i // SAMPLED])
        missing = i % SAMPLED
        byte = place // 8
        ones = int(self.high[byte]) >> (place % 8) << (place % 8)
        while ones.bit_count() <= missing:
            missing -= ones.bit_count()
            byte += 1
            ones = int(self.high[byte])
        for _ in range(missing):
            ones &= ones - 1
        high = byte * 8 + (ones & -ones).bit_length() - 1 - i
        first = i * self.low_bits
        around = self.low[first // 8 : (first + self.low_bits + 7) // 8].tobytes()
        low = int.from_bytes(around, "little") >> (first % 8) & ((1 << self.low_bits) - 1)
        return high << self.low_bits | low

    def to_numpy(self) -> np.ndarray:
        """All numbers."""
        ones = np.flatnonzero(np.unpackbits(self.high, bitorder="little"))
        bits = np.unpackbits(self.low, bitorder="little", count=self.count * self.low_bits)
        low = bits.reshape(self.count, self.low_bits).astype(np.int64)
        return ((ones - np.arange(self.count)) << self.low_bits) + (
            low << np.arange(self.low_bits)
        ).sum(axis=1)

    def to_bytes(self) -> bytes:
        header = HEADER.pack(self.count, self.low_bits, len(self.high))
        return header + self.high.tobytes() + self.low.tobytes()

    @classmethod
    def from_bytes(cls, data: bytes) -> EliasFano:
        count, low_bits, size = HEADER.unpack_from(data)
        rest = np.frombuffer(data, np.uint8, offset=HEADER.size)
        return cls(count, low_bits, rest[size:], rest[:size])
