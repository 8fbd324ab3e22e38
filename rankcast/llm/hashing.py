"""Vectorised hashing of the words and shingles of whole Arrow batches of texts."""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa

SLICE_BYTES = 1 << 18
_BASE = np.uint64(0x9E3779B97F4A7C15)
_POSITION = np.random.default_rng(20240229).integers(1, 2**63, 64, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_BYTE = np.random.default_rng(20240301).integers(1, 2**63, 256, dtype=np.uint64)
_FOLDED = _BYTE.copy()
_FOLDED[65:91] = _BYTE[97:123]
_IS_SPACE = np.zeros(256, bool)
_IS_SPACE[[32, *range(9, 14)]] = True


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit hashes, so that any range of them is a fair sample."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    inverse = np.uint64(pow(int(_BASE), -1, 1 << 64))
    up, down = np.full(size + 1, _BASE), np.full(size + 1, inverse)
    up[0] = down[0] = 1
    return np.multiply.accumulate(up, out=up), np.multiply.accumulate(down, out=down)


@lru_cache(maxsize=1)
def _slice_powers() -> tuple[np.ndarray, np.ndarray]:
    return _powers(SLICE_BYTES)


def powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the hash base and of its inverse, for texts of up to size bytes.

    Only those for a slice are kept. A worker outlives its tasks, so it would hold those for a long text ever after.
    """
    return _slice_powers() if size <= SLICE_BYTES else _powers(size)


def prefix_hashes(data: np.ndarray, fold_case: bool = True) -> np.ndarray:
    """h such that (h[e] - h[s]) * base**-s depends only on the bytes s..e-1."""
    out = np.zeros(len(data) + 1, np.uint64)
    np.cumsum((_FOLDED if fold_case else _BYTE)[data] * powers(len(data))[0][: len(data)], out=out[1:])
    return out


def byte_slices(texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """The UTF-8 bytes of a text column in runs of about SLICE_BYTES: first row, bytes, row offsets.

    Null texts count as empty. A longer text comes whole, on its own.
    """
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = texts.cast(pa.large_string()).fill_null("")
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset: texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)
    row = 0
    while row < len(texts):
        end = max(row + 1, int(np.searchsorted(offsets, offsets[row] + SLICE_BYTES, "right")) - 1)
        yield row, data[offsets[row]: offsets[end]], offsets[row: end + 1] - offsets[row]
        row = end


def word_hashes(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the words of several texts, ASCII letters folded, and each text's first word."""
    if not len(data):
        return np.empty(0, np.uint64), np.zeros(len(offsets), np.int64)
    inside = ~_IS_SPACE[data]
    breaks = offsets[(offsets > 0) & (offsets < len(data))]
    first, last = inside.copy(), inside.copy()
    first[1:] &= ~inside[:-1]
    last[:-1] &= ~inside[1:]
    first[breaks] = inside[breaks]
    last[breaks - 1] = inside[breaks - 1]
    starts, ends = np.flatnonzero(first), np.flatnonzero(last) + 1
    sums = prefix_hashes(data)
    return mix((sums[ends] - sums[starts]) * powers(len(data))[1][starts]), np.searchsorted(starts, offsets)


def shingle_hashes(texts: pa.Array, size: int) -> Iterator[np.ndarray]:
    """For each text, the hashes of its runs of `size` words in order, repeats included.

    A text with fewer words gives one hash of all of them; one without words gives none.
    """
    for _, data, offsets in byte_slices(texts):
        words, bounds = word_hashes(data, offsets)
        runs = np.zeros(max(len(words) - size + 1, 0), np.uint64)
        for k in range(size):
            runs += words[k: k + len(runs)] * _POSITION[k]
        runs = mix(runs)
        for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist(), strict=True):
            if b - a >= size:
                yield runs[a: b - size + 1]
            elif b > a:
                yield mix((words[a:b] * _POSITION[: b - a]).sum(keepdims=True))
            else:
                yield runs[:0]
