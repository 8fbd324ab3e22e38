"""Rising sequences of integers in little more room than their information, with search.

A number's low bits are stored as they are. Its high part is a one in a bit
vector, after as many zeros as the high part says. Nothing is unpacked to read
or search a sequence, so it can be used where it lies in a mapped file.
"""

from __future__ import annotations

import numpy as np

_ONE = np.uint64(1)


class EliasFano:
    """A view of a packed sequence; every method takes and returns arrays."""

    def __init__(self, data: np.ndarray):
        self.size, self.shift, ones = (int(v) for v in data[:24].view(np.int64))
        self.packed_bytes = 24 + ones * 8 + self._low_bytes(self.size, self.shift)
        self.high = data[24: 24 + ones * 8].view(np.uint64)
        # Every eight bytes of the low bits, at any offset.
        low = data[24 + ones * 8: self.packed_bytes]
        self.low = np.ndarray(max(len(low) - 7, 0), np.uint64, low, strides=(1,))
        counts = np.bitwise_count(self.high).reshape(-1, 8).sum(axis=1, dtype=np.int64)
        self.ones = np.concatenate([[0], np.cumsum(counts)])
        self.zeros = np.arange(len(self.ones)) * 512 - self.ones

    @staticmethod
    def _low_bytes(size: int, shift: int) -> int:
        return -(-(size * shift // 8 + 8) // 8) * 8

    @classmethod
    def pack(cls, values: np.ndarray) -> bytes:
        """Pack rising numbers below 2**63, repeats included."""
        values = values.astype(np.uint64, copy=False)
        top = int(values[-1]) if len(values) else 0
        shift = min(56, max(0, (top // max(len(values), 1)).bit_length() - 1))
        places = (values >> np.uint64(shift)).view(np.int64)
        places += np.arange(len(values))
        high = np.zeros(-(-(int(places[-1]) + 2 if len(values) else 1) // 512) * 512, bool)
        high[places] = True
        del places
        low = np.zeros(cls._low_bytes(len(values), shift), np.uint8)
        for start in range(0, len(values) if shift else 0, 1 << 16):
            bits = (values[start: start + (1 << 16), None] >> np.arange(shift, dtype=np.uint64) & _ONE).astype(np.uint8)
            packed = np.packbits(bits, bitorder="little")
            low[start * shift // 8: start * shift // 8 + len(packed)] = packed
        head = np.array([len(values), shift, len(high) // 64], np.int64)
        return head.tobytes() + np.packbits(high, bitorder="little").tobytes() + low.tobytes()

    def _select(self, k: np.ndarray, zeros: bool) -> np.ndarray:
        """Where the k-th one or zero of the high bits is, counted from 0."""
        before, flip = (self.zeros, ~np.uint64(0)) if zeros else (self.ones, np.uint64(0))
        block = np.searchsorted(before, k, "right") - 1
        rest, at = k - before[block], block * 8
        for _ in range(7):
            count = np.bitwise_count(self.high[at] ^ flip)
            on = rest >= count
            rest = rest - on * count
            at = at + on
        word, place = self.high[at] ^ flip, at * 64
        for width in (32, 16, 8, 4, 2, 1):
            low = word & np.uint64((1 << width) - 1)
            count = np.bitwise_count(low)
            on = rest >= count
            rest = rest - on * count
            word = np.where(on, word >> np.uint64(width), low)
            place = place + on * width
        return place

    def __getitem__(self, k: np.ndarray) -> np.ndarray:
        k = np.asarray(k, np.int64)
        high = (self._select(k, zeros=False) - k).astype(np.uint64)
        if not self.shift:
            return high
        bit = k * self.shift
        low = self.low[bit >> 3] >> (bit & 7).astype(np.uint64) & np.uint64((1 << self.shift) - 1)
        return high << np.uint64(self.shift) | low

    def successor(self, value: np.ndarray) -> np.ndarray:
        """The place of the first number that is at least value; size if there is none."""
        value = value.astype(np.uint64)
        high = (value >> np.uint64(self.shift)).astype(np.int64)
        at, end = self._first_with(high), self._first_with(high + 1)
        going = np.flatnonzero(at < end)
        while len(going):
            middle = (at[going] + end[going]) >> 1
            less = self[middle] < value[going]
            at[going] = np.where(less, middle + 1, at[going])
            end[going] = np.where(less, end[going], middle)
            going = going[at[going] < end[going]]
        return at

    def _first_with(self, high: np.ndarray) -> np.ndarray:
        """The place of the first number whose high part is at least this: those before it come before the high-th zero."""
        room = int(self.zeros[-1])
        at = np.where(high > 0, self._select(np.clip(high - 1, 0, max(room - 1, 0)), zeros=True) - high + 1, 0)
        return np.where(high > room, self.size, np.minimum(at, self.size))

    def find(self, value: np.ndarray) -> np.ndarray:
        """The place of a number that equals value, or -1."""
        at = self.successor(value)
        known = np.flatnonzero(at < self.size)
        out = np.full(len(at), -1, np.int64)
        same = known[self[at[known]] == value[known].astype(np.uint64)]
        out[same] = at[same]
        return out
