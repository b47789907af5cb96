"""Words of a text as 64-bit hashes, computed with numpy on its UTF-8 bytes.

A word is a run of characters other than space and the control characters 9 to
13. Hashes are sums of per-byte random values times powers of an odd number,
modulo 2^64, so one running sum over the bytes yields every word's hash, and
one over the words yields the hash of every window of words. Long texts are
hashed in blocks cut between words; memory beyond the block is a few numbers a
word.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
BLOCK_BYTES = 1 << 20

_SEPARATOR = np.zeros(256, dtype=bool)
_SEPARATOR[[9, 10, 11, 12, 13, 32]] = True
_FACTOR = 0x9E3779B97F4A7C13 | 3
_INVERSE = pow(_FACTOR, -1, 1 << 64)
_BYTE_VALUES = np.random.Generator(np.random.PCG64(20240607)).integers(1, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_LOWER_VALUES = _BYTE_VALUES.copy()
_LOWER_VALUES[ord("A") : ord("Z") + 1] = _BYTE_VALUES[ord("a") : ord("z") + 1]

_powers = {_FACTOR: np.ones(1, np.uint64), _INVERSE: np.ones(1, np.uint64)}


def _power(base: int, n: int) -> np.ndarray:
    """The first ``n`` powers of ``base`` modulo 2^64."""
    have = _powers[base]
    while len(have) < n:
        have = np.concatenate([have, have * np.uint64(pow(base, len(have), 1 << 64))])
    _powers[base] = have
    return have[:n]


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values over all bits (the finalizer of splitmix64)."""
    z = values + np.uint64(0x9E3779B97F4A7C15)
    z = (z ^ (z >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    z = (z ^ (z >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return z ^ (z >> np.uint64(31))


def _bounds(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    inside = np.concatenate([[False], ~_SEPARATOR[data], [False]])
    edges = np.flatnonzero(inside[1:] != inside[:-1])
    return edges[::2], edges[1::2]


def words(data: np.ndarray, lower: bool = False) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(hash, first byte, end byte) of every word of the UTF-8 bytes ``data``;
    ``lower`` hashes A-Z as a-z."""
    values = _LOWER_VALUES if lower else _BYTE_VALUES
    starts, ends = _bounds(data)
    if not len(starts):
        return np.zeros(0, np.uint64), starts, ends
    hashes = np.empty(len(starts), np.uint64)
    first = 0
    while first < len(starts):
        base = starts[first]
        last = max(first + 1, int(np.searchsorted(ends, base + BLOCK_BYTES, side="right")))
        block = values[data[base : ends[last - 1]]]
        total = np.zeros(len(block) + 1, np.uint64)
        np.cumsum(block * _power(_FACTOR, len(block)), out=total[1:])
        s, e = starts[first:last] - base, ends[first:last] - base
        hashes[first:last] = (total[e] - total[s]) * _power(_INVERSE, len(block) + 1)[s]
        first = last
    return mix(hashes ^ (ends - starts).astype(np.uint64)), starts, ends


def windows(hashes: np.ndarray, size: int) -> np.ndarray:
    """The hash of every run of ``size`` consecutive words."""
    n = len(hashes) - size + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    total = np.zeros(len(hashes) + 1, np.uint64)
    np.cumsum(hashes * _power(_FACTOR, len(hashes)), out=total[1:])
    return mix((total[size:] - total[:n]) * _power(_INVERSE, n))


def covered(marked: np.ndarray, size: int, n: int) -> np.ndarray:
    """Which of ``n`` words lie in a window of ``size`` words that is ``marked``."""
    steps = np.zeros(n + 1, np.int64)
    at = np.flatnonzero(marked)
    np.add.at(steps, at, 1)
    np.subtract.at(steps, at + size, 1)
    return np.cumsum(steps[:n]) > 0


def byte_views(texts: pa.Array) -> list[np.ndarray | None]:
    """The UTF-8 bytes of each string of an Arrow array, without copies; null stays None."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    wide = pa.types.is_large_string(texts.type) or pa.types.is_large_binary(texts.type)
    _, offsets, data = texts.buffers()
    at = np.frombuffer(offsets, np.int64 if wide else np.int32)[texts.offset : texts.offset + len(texts) + 1] if len(texts) else [0]
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    valid = texts.is_valid().to_numpy(zero_copy_only=False)
    return [data[at[i] : at[i + 1]] if ok else None for i, ok in enumerate(valid)]


def spans(hashes: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """The hash of the words from each start up to its end, which is not included."""
    total = np.zeros(len(hashes) + 1, np.uint64)
    np.cumsum(hashes * _power(_FACTOR, len(hashes)), out=total[1:])
    return mix((total[ends] - total[starts]) * _power(_INVERSE, len(hashes) + 1)[starts] ^ (ends - starts).astype(np.uint64))


def sliding_min(values: np.ndarray, size: int) -> np.ndarray:
    """The least of every ``size`` consecutive values."""
    span = 1
    while 2 * span <= size:
        values, span = np.minimum(values[:-span], values[span:]), 2 * span
    return np.minimum(values[: len(values) - (size - span)], values[size - span :]) if size > span else values
