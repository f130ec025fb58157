"""Vectorised hashing of words and of sliding windows over Arrow text columns.

All hashes are 64-bit polynomials (Rabin-Karp), computed for a whole column at
once from prefix sums, so no Python code runs per word or per byte.
"""

from __future__ import annotations

import functools

import numpy as np
import pyarrow as pa

U64 = np.uint64
_BASE = 0x9E3779B97F4A7C15 | 1


def mix(h: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every bit depends on every input bit."""
    h = (h ^ (h >> U64(30))) * U64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> U64(27))) * U64(0x94D049BB133111EB)
    return h ^ (h >> U64(31))


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a string column end to end, and the n + 1 row offsets into them; null counts as empty."""
    column = column.cast(pa.large_string())
    if column.null_count:
        column = column.fill_null("")
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(column) + 1, column.offset * 8) if len(column) else np.zeros(1, np.int64)
    first, last = int(offsets[0]), int(offsets[-1])
    raw = np.frombuffer(data, np.uint8, last - first, first) if last > first else np.zeros(0, np.uint8)
    return raw, offsets - first


def slices(column: pa.Array, limit: int):
    """Cut a text column into (first row, slice) pieces of about `limit` bytes, one row at least."""
    _, offsets = text_bytes(column)
    at = 0
    while at < len(column):
        to = max(at + 1, int(np.searchsorted(offsets, offsets[at] + limit, "right")) - 1)
        yield at, column.slice(at, to - at)
        at = to


@functools.lru_cache(maxsize=4)
def _powers(n: int, base: int) -> np.ndarray:
    out = np.full(n + 1, base, U64)
    out[0] = 1
    return np.multiply.accumulate(out)


def _power_table(n: int, base: int) -> np.ndarray:
    """Powers base**0 .. base**n modulo 2**64; sizes are rounded up so that calls share tables."""
    return _powers(1 << max(16, int(n).bit_length()), base)


_INVERSE = pow(_BASE, -1, 1 << 64)


def _prefix(raw: np.ndarray) -> np.ndarray:
    out = np.zeros(len(raw) + 1, U64)
    np.cumsum(byte_values(raw) * _power_table(len(raw), _BASE)[: len(raw)], out=out[1:])
    return out


def range_hashes(raw: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """The hash of each byte range; equal ranges have equal hashes wherever they stand."""
    prefix = _prefix(raw)
    return mix((prefix[ends] - prefix[starts]) * _power_table(len(raw), _INVERSE)[starts])


def byte_values(raw: np.ndarray) -> np.ndarray:
    """A 64-bit value for each byte, to be hashed in windows."""
    return mix(np.arange(1, 257, dtype=U64))[raw]


def windows(values: np.ndarray, width: int) -> np.ndarray:
    """The Rabin-Karp hash of the `width` values from each position on; empty if there are fewer."""
    n = len(values) - width + 1
    if n <= 0:
        return np.zeros(0, U64)
    prefix = np.zeros(len(values) + 1, U64)
    np.cumsum(values * _power_table(len(values), _BASE)[: len(values)], out=prefix[1:])
    return mix((prefix[width:] - prefix[:n]) * _power_table(len(values), _INVERSE)[:n])


def words(raw: np.ndarray, offsets: np.ndarray, lower: bool = False):
    """Words (runs of bytes other than ASCII white space) of every row.

    Returns start and end positions in `raw`, the hash of each word, and the
    n + 1 row offsets into these arrays.  `lower` folds A-Z before hashing.
    """
    if lower:
        fold = np.arange(256, dtype=np.uint8)
        fold[65:91] += 32
        raw = fold[raw]
    space = np.zeros(256, bool)
    space[[9, 10, 11, 12, 13, 32]] = True
    solid = ~space[raw]
    edge = np.zeros(len(raw) + 1, bool)
    edge[offsets] = True
    before = np.ones(len(raw), bool)
    before[1:] = ~solid[:-1]
    starts = np.flatnonzero(solid & (before | edge[:-1]))
    after = np.ones(len(raw), bool)
    after[:-1] = ~solid[1:]
    ends = np.flatnonzero(solid & (after | edge[1:])) + 1
    return starts, ends, range_hashes(raw, starts, ends), np.searchsorted(starts, offsets)


def sliding_min(values: np.ndarray, width: int) -> np.ndarray:
    """The least of each `width` neighbouring values."""
    n = len(values) - width + 1
    if n <= 0:
        return values[:0]
    # Within blocks of `width`, any window is a suffix of one block and a prefix of the next.
    padded = np.full(-(-len(values) // width) * width, np.iinfo(U64).max, U64)
    padded[: len(values)] = values
    blocks = padded.reshape(-1, width)
    head = np.minimum.accumulate(blocks, axis=1).ravel()
    tail = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    return np.minimum(tail[:n], head[width - 1 : width - 1 + n])


def merge_spans(starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Join overlapping and touching spans into maximal ones, in order."""
    if not len(starts):
        return starts, ends
    order = np.argsort(starts, kind="stable")
    starts, ends = starts[order], np.maximum.accumulate(ends[order])
    new = np.concatenate([[True], starts[1:] > ends[:-1]])
    return starts[new], ends[np.concatenate([np.flatnonzero(new)[1:] - 1, [len(ends) - 1]])]
