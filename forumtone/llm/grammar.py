"""Re-Pair compression of token ids: frequent pairs become rules, again and again.

A compressed sequence is a list of symbols.  Symbols below `base` are token
ids; symbol base + i stands for the pair in rule i.  Each rule's expansion
length is stored, so any stretch of the sequence is found by running sums and
decoded without the rest.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

_BITS = 18
#: A pair becomes a rule if it occurs this often: a use saves one symbol, and a rule takes the room of three.
LEAST_USES = 4


@dataclass(frozen=True)
class Grammar:
    base: int
    symbols: np.ndarray  # uint32
    pairs: np.ndarray  # uint32, (rules, 2)
    lengths: np.ndarray  # uint32, ids that each rule stands for

    def symbol_lengths(self, symbols: np.ndarray) -> np.ndarray:
        """How many ids each symbol stands for."""
        out = np.ones(len(symbols), np.int64)
        rule = symbols >= self.base
        out[rule] = self.lengths[symbols[rule] - self.base]
        return out

    def expand(self, symbols: np.ndarray) -> np.ndarray:
        """The ids that `symbols` stand for."""
        while (rule := symbols >= self.base).any():
            at = np.cumsum(1 + rule) - 1 - rule
            out = np.empty(len(symbols) + int(rule.sum()), np.uint32)
            out[at[~rule]] = symbols[~rule]
            pair = self.pairs[symbols[rule] - self.base]
            out[at[rule]], out[at[rule] + 1] = pair[:, 0], pair[:, 1]
            symbols = out
        return symbols

    def ids(self) -> np.ndarray:
        """The whole sequence; each rule is expanded once and copied to all its uses."""
        rules = np.arange(self.base, self.base + len(self.pairs), dtype=np.uint32)
        parts, size = np.concatenate([self.symbols, self.expand(rules)]), self.symbol_lengths(self.symbols)
        start, rule = np.arange(len(self.symbols)), self.symbols >= self.base
        first = len(self.symbols) + np.cumsum(self.lengths, dtype=np.int64) - self.lengths
        start[rule] = first[self.symbols[rule] - self.base]
        ends = np.cumsum(size)
        return parts[np.repeat(start - ends + size, size) + np.arange(size.sum())]

    def read(self, start: int, end: int) -> np.ndarray:
        """Ids `start` to `end` of the sequence."""
        ends = np.cumsum(self.symbol_lengths(self.symbols))
        first, last = np.searchsorted(ends, start, "right"), np.searchsorted(ends, end, "left") + 1
        skipped = int(ends[first - 1]) if first else 0
        return self.expand(self.symbols[first:last])[start - skipped : end - skipped]


def _grouped(a: np.ndarray, b: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, int, np.ndarray]:
    """Sort the pairs (a, b) at the ascending positions `at`: pairs as a << bits | b, these bits, and their positions."""
    bits, room = int(max(a.max(), b.max())).bit_length(), int(at[-1]).bit_length()
    if 2 * bits + room > 64:
        keys = a.astype(np.uint64) << np.uint64(32) | b
        order = np.argsort(keys, kind="stable")
        return keys[order], 32, at[order]
    # Pair and position fit into one number, and plain numbers sort several times faster than an order of them.
    packed = a.astype(np.uint64)
    for shift, low in ((bits, b), (room, at.view(np.uint64))):
        packed <<= np.uint64(shift)
        packed |= low
    packed.sort()
    at = (packed & np.uint64((1 << room) - 1)).view(np.int64)
    packed >>= np.uint64(room)
    return packed, bits, at


def _frequent_pairs(symbols: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Count the pairs that start at the positions `at`, and pick those with LEAST_USES uses or more.

    Returns these pairs, the most frequent first; for every position which of
    them starts there, or their number if none does; and positions left out
    because they overlap the same pair (in a run of one id, every second one
    counts).
    """
    a, b = symbols[at], symbols[at + 1]
    slot = ((a * np.uint32(0x9E3779B1) + b * np.uint32(0x85EBCA77)) >> np.uint32(32 - _BITS)).astype(np.int64)
    # A slot holds all uses of a pair, so those in emptier slots need not be sorted.
    full = np.flatnonzero((np.bincount(slot, minlength=1 << _BITS) >= LEAST_USES)[slot])
    at, a, b = at[full], a[full], b[full]
    again = np.flatnonzero((at[1:] - at[:-1] == 1) & (a[1:] == a[:-1]) & (b[1:] == b[:-1])) + 1
    begins = np.append(True, np.diff(again) != 1)[: len(again)]
    since = np.arange(len(again)) - np.maximum.accumulate(np.where(begins, np.arange(len(again)), 0))
    again = again[since % 2 == 0]
    overlapping = at[again]
    if len(again):
        counts = np.ones(len(at), bool)
        counts[again] = False
        rest = np.flatnonzero(counts)
        at, a, b = at[rest], a[rest], b[rest]
    if not len(at):
        return np.zeros((0, 2), np.uint32), np.zeros(0, np.int32), overlapping
    keys, bits, at = _grouped(a, b, at)
    first = np.flatnonzero(np.append(True, keys[1:] != keys[:-1]))
    uses = np.diff(np.append(first, len(keys)))
    order = np.argsort(-uses, kind="stable")
    order = order[uses[order] >= LEAST_USES]
    number = np.full(len(first), len(order), np.int32)
    number[order] = np.arange(len(order))
    rank = np.full(len(symbols) + 1, len(order), np.int32)
    rank[at] = np.repeat(number, uses)
    keys = keys[first[order]]
    return np.stack([keys >> np.uint64(bits), keys & np.uint64((1 << bits) - 1)], 1).astype(np.uint32), rank, overlapping


def compress(ids: np.ndarray, base: int) -> Grammar:
    """Replace frequent pairs by rules until no pair is left that pays for its rule."""
    symbols, pairs = ids.astype(np.uint32), np.zeros((0, 2), np.uint32)
    live = np.arange(max(0, len(symbols) - 1))  # where pairs start that may be frequent
    while True:
        found, rank, overlapping = _frequent_pairs(symbols, live)
        if not len(found):
            break
        # Where pairs overlap, the more frequent one goes first: drop a position whose neighbour ranks higher.
        frequent = np.flatnonzero(rank < len(found))
        number = rank[frequent]
        keep = np.flatnonzero((number < rank[frequent - 1]) & (number < rank[frequent + 1]))
        at, number = frequent[keep], number[keep]
        uses = np.bincount(number, minlength=len(found))
        used = uses >= LEAST_USES  # always so for the first pair
        keep = np.flatnonzero(used[number])
        at, number = at[keep], (np.cumsum(used) - 1)[number[keep]]
        symbols[at] = base + len(pairs) + number
        pairs = np.concatenate([pairs, found[used]])
        # Only pairs with a new symbol can have become frequent; of the others, those that were may still be.
        again, stays = np.zeros(len(symbols), bool), np.ones(len(symbols), bool)
        again[frequent] = again[overlapping] = again[at] = again[np.maximum(at, 1) - 1] = True
        stays[at + 1] = False
        rest = np.flatnonzero(stays)
        symbols, live = symbols[rest], np.flatnonzero(again[rest[:-1]])
    lengths = np.ones(len(pairs), np.uint32)
    settled = 0
    while settled < len(pairs):  # a rule's parts are ids or earlier rules
        later = np.flatnonzero((pairs[settled:] >= base + settled).any(axis=1))
        end = settled + int(later[0]) if len(later) else len(pairs)
        part = pairs[settled:end]
        lengths[settled:end] = np.where(part >= base, lengths[np.maximum(part, base) - base], 1).sum(axis=1)
        settled = end
    return Grammar(base, symbols, pairs, lengths)
