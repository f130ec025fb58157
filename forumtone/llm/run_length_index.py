"""A run-length compressed Burrows-Wheeler index of repetitive texts, for finding long matches.

Sorting all suffixes puts each next to those it has most in common with.  The
column of preceding bytes (the transform) has long runs in repetitive texts,
and only where a run starts or ends must a match length be worked out: within
a run, the position before shares its neighbour's predecessor and one byte
more.  So the lengths at the sampled run ends, streamed along the text, give
the longest match of every position.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from forumtone.llm.rolling import _INVERSE, _power_table, _prefix


def suffix_order(raw: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Start positions of all suffixes, sorted; each ends with its text, and the end of an earlier text is smaller."""
    n = len(raw)
    end = np.repeat(offsets[1:], np.diff(offsets))
    text = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))
    key, depth = np.zeros(n, np.int64), 7
    padded = np.concatenate([raw.astype(np.int64) + 1, np.zeros(depth, np.int64)])
    at = np.arange(n)
    for i in range(depth):
        key = key << 9 | np.where(at + i < end, padded[i : i + n], 0)
    order = np.argsort(key, kind="stable")
    key = key[order]
    new = np.append(True, key[1:] != key[:-1])
    slots = np.arange(n)
    rank = np.empty(n, np.int64)
    rank[order] = np.flatnonzero(new)[np.cumsum(new) - 1]
    while True:
        # Only slots in groups of equal suffixes are sorted on, by what follows the part that is equal.
        alone = new & np.append(new[1:], True)
        slots, first = slots[~alone], None
        if not len(slots):
            return order
        suffix = order[slots]
        follows = suffix + depth
        past = follows >= end[suffix]
        second = np.where(past, text[suffix], len(offsets) + rank[np.minimum(follows, n - 1)])
        group = rank[suffix]
        by = np.argsort(group * (n + len(offsets) + 1) + second, kind="stable")
        suffix, group, second = suffix[by], group[by], second[by]
        order[slots] = suffix
        first = np.append(True, group[1:] != group[:-1])
        new = first | np.append(True, second[1:] != second[:-1])
        rank[suffix] = slots[np.flatnonzero(new)[np.cumsum(new) - 1]]
        depth *= 2


@dataclass(frozen=True)
class RunLengthIndex:
    """The runs of the transform, and for both ends of each run its suffix and the neighbour outside the run."""

    raw: np.ndarray
    offsets: np.ndarray
    heads: np.ndarray  # first slot of each run
    symbols: np.ndarray  # preceding byte of each run; 256 at the start of a text
    above: tuple[np.ndarray, np.ndarray]  # suffixes at run starts, and those one slot before
    below: tuple[np.ndarray, np.ndarray]  # suffixes at run ends, and those one slot after

    @classmethod
    def of(cls, raw: np.ndarray, offsets: np.ndarray) -> RunLengthIndex:
        order = suffix_order(raw, offsets)
        before = np.append(raw, np.uint8(0))[order - 1].astype(np.int16)
        opens = np.zeros(len(raw) + 1, bool)
        opens[offsets] = True
        before[opens[order]] = 256
        # Starts of texts are preceded by different marks, so they never share a run.
        new = np.append(True, (before[1:] != before[:-1]) | (before[1:] == 256))
        heads = np.flatnonzero(new)
        tails = np.append(heads[1:], len(order)) - 1
        return cls(raw, offsets, heads, before[heads], (order[heads], order[heads - 1]), (order[tails], order[(tails + 1) % len(order)]))

    def matches(self, width: int) -> np.ndarray:
        """For each position, the length of its longest match elsewhere; lengths below `width` may be given as less."""
        n = len(self.raw)
        end = np.repeat(self.offsets[1:], np.diff(self.offsets))
        prefix, inverse = _prefix(self.raw), _power_table(n, _INVERSE)

        def same(a: np.ndarray, b: np.ndarray, length: np.ndarray) -> np.ndarray:
            return (prefix[a + length] - prefix[a]) * inverse[a] == (prefix[b + length] - prefix[b]) * inverse[b]

        best = np.zeros(n, np.int64)
        for suffix, neighbour in (self.above, self.below):
            room = np.minimum(end[suffix] - suffix, end[neighbour] - neighbour)
            length = np.zeros(len(suffix), np.int64)
            long = np.flatnonzero((room >= width) & (suffix != neighbour))
            long = long[same(suffix[long], neighbour[long], np.full(len(long), width))]
            a, b, low, high = suffix[long], neighbour[long], np.full(len(long), width), room[long]
            while (low < high).any():
                middle = (low + high + 1) // 2
                equal = same(a, b, middle)
                low, high = np.where(equal, middle, low), np.where(equal, high, middle - 1)
            length[long] = low
            sampled = np.full(n, -1)
            sampled[suffix] = length
            last = np.maximum.accumulate(np.where(sampled >= 0, np.arange(n), 0))
            best = np.maximum(best, sampled[last] - (np.arange(n) - last))
        return best
