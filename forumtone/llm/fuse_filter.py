"""Static binary-fuse filters: small approximate sets of 64-bit keys, built once and never changed.

Each key has one slot in each of three neighbouring segments, and the xor of
its slots is the key's fingerprint.  A key of the set always passes; another
one passes with a chance of about 1 in 65,536.
"""

from __future__ import annotations

import numpy as np

from forumtone.llm.rolling import mix

U64 = np.uint64
_HEAD = np.dtype([("seed", "<u8"), ("segment", "<u4"), ("segments", "<u4")])


def _places(keys: np.ndarray, seed: int, segment: int, segments: int) -> tuple[np.ndarray, np.ndarray]:
    """The three slots of each key and its fingerprint."""
    h = mix(keys ^ U64(seed))
    first = ((h >> U64(32)) * U64(segments - 2)) >> U64(32)
    low = mix(h + U64(1))
    within = np.stack([(low >> U64(shift)) & U64(segment - 1) for shift in (0, 20, 40)])
    slots = (first + np.arange(3, dtype=U64)[:, None]) * U64(segment) + within
    return slots.astype(np.int64), (h ^ (h >> U64(17))).astype(np.uint16)


def build(keys: np.ndarray) -> bytes:
    """A filter over the distinct values of `keys` (uint64); repeats and an empty set are fine."""
    keys = np.unique(keys.astype(U64))
    n = len(keys)
    segment = 1 << max(4, min(18, int(np.log(max(n, 2)) / np.log(3.33) + 2.25)))
    factor = max(1.125, 0.875 + 0.25 * np.log(1e6) / np.log(max(n, 2)))
    segments = max(3, -(-int(n * factor + 32) // segment) + 2)
    for seed in range(1, 1000):
        slots, prints = _places(keys, seed, segment, segments)
        size = segment * segments
        count = np.bincount(slots.ravel(), minlength=size)
        owner = np.zeros(size, np.int64)
        for row in slots:
            np.bitwise_xor.at(owner, row, np.arange(n))
        # Peel: a slot with one key left settles that key; the keys of a round don't depend on each other.
        rounds, ready = [], np.flatnonzero(count == 1)
        while len(ready):
            key, at = np.unique(owner[ready], return_index=True)
            rounds.append((key, ready[at]))
            for row in slots[:, key]:
                np.subtract.at(count, row, 1)
                np.bitwise_xor.at(owner, row, key)
            touched = np.unique(slots[:, key])
            ready = touched[count[touched] == 1]
        if sum(len(key) for key, _ in rounds) == n:
            break
        segments += 1 + segments // 20
    else:
        raise RuntimeError("no binary-fuse filter found for these keys")
    table = np.zeros(size, np.uint16)
    for key, slot in reversed(rounds):
        table[slot] = prints[key] ^ np.bitwise_xor.reduce(table[slots[:, key]], axis=0)
    return np.array([(seed, segment, segments)], _HEAD).tobytes() + table.tobytes()


def contains(filter: bytes, keys: np.ndarray) -> np.ndarray:
    """Which of `keys` (uint64) pass the filter."""
    head = np.frombuffer(filter, _HEAD, 1)[0]
    slots, prints = _places(keys.astype(U64), int(head["seed"]), int(head["segment"]), int(head["segments"]))
    table = np.frombuffer(filter, np.uint16, offset=_HEAD.itemsize)
    return np.bitwise_xor.reduce(table[slots], axis=0) == prints
