"""Find passages of benchmark items in documents, with some words replaced.

A seed is a mask that looks at some of a few neighbouring words and ignores
the others, so that a replaced word breaks only the seeds that look at it.
Seeds of items and documents are joined; equal ones name a place where the two
may line up, and there the words are compared one by one.
"""

from __future__ import annotations

import itertools
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forumtone.llm.rolling import mix, text_bytes, words
from forumtone.llm.stages import map_texts, written

U64 = np.uint64
#: 1: the word counts, 0: it is ignored.
MASKS = ("11111", "1101011", "110010111", "1010011011")
#: So many neighbouring words (or the whole item, if shorter) must line up, with this share of them equal.
STRETCH, SHARE = 20, 0.8
#: Tasks get a table of 2**25 bits (4 MB), however many items there are, that tells most seeds that no item has.
_BITS = 25
_PLAIN = np.arange(256, dtype=np.uint8)
_PLAIN[[c for c in range(128) if not chr(c).isalnum()]] = 32


def _word_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words, without case and marks, and where each text's words start."""
    raw, offsets = text_bytes(texts)
    _, _, hashes, at = words(_PLAIN[raw], offsets, lower=True)
    return hashes, at


def seeds(hashes: np.ndarray, mask: str) -> np.ndarray:
    """A hash for every position: of the words that `mask` looks at from there."""
    n = len(hashes) - len(mask) + 1
    out = np.full(max(n, 0), len(mask), U64)
    for i, looks in enumerate(mask):
        if looks == "1" and n > 0:
            out *= U64(0x9E3779B97F4A7C15)
            out += hashes[i : i + n]
    return mix(out)


def _seed_rows(df: DataFrame, masks: Sequence[str], known: np.ndarray | None = None) -> DataFrame:
    """The distinct seeds of each text: rows (row, seed).  `known` has a bit for the first bits of every seed that counts."""

    def run(batch: pa.RecordBatch) -> pa.RecordBatch:
        hashes, at = _word_hashes(batch.column("text"))
        rows, found = [np.zeros(0, np.int64)], [np.zeros(0, U64)]
        for mask in masks:
            seed = seeds(hashes, mask)
            if known is None:
                place = np.arange(len(seed))
            else:
                place = np.flatnonzero(maybe_known(known, seed))
            row = np.searchsorted(at, place, "right") - 1
            inside = place + len(mask) <= at[row + 1]
            rows.append(row[inside])
            found.append(seed[place[inside]])
        both = np.unique(np.rec.fromarrays([np.concatenate(rows), np.concatenate(found)], names="row,seed"))
        return pa.record_batch([batch.column("row").take(pa.array(both.row)), pa.array(both.seed.view(np.int64))], ["row", "seed"])

    return map_texts(df, run, "row long, seed long")


def known_seeds(item_seeds: DataFrame) -> np.ndarray:
    """A table of bits, eight to a byte: those that the first bits of any seed name are set."""
    first = F.shiftrightunsigned("seed", 64 - _BITS)
    parts = item_seeds.select(F.shiftright(first, 6).alias("part"), F.expr("shiftleft(1L, cast(shiftrightunsigned(seed, %d) & 63 AS int))" % (64 - _BITS)).alias("bit"))
    parts = parts.groupBy("part").agg(F.bit_or("bit").alias("bits")).toArrow()
    out = np.zeros(1 << (_BITS - 6), "<i8")
    out[parts["part"].to_numpy()] = parts["bits"].to_numpy()
    return out.view(np.uint8)


def maybe_known(known: np.ndarray, seed: np.ndarray) -> np.ndarray:
    """1 where `known` has the bit of a seed, else 0: that seed is surely not among those that the table was made of."""
    first = seed >> U64(64 - _BITS)
    return known[(first >> U64(3)).astype(np.int64)] >> (first & U64(7)).astype(np.uint8) & 1


def _shifts(own: np.ndarray, other: np.ndarray, masks: Sequence[str]) -> np.ndarray:
    """Where two texts may line up: word q of the first meets word q + shift of the second."""
    found = np.zeros(len(own) + len(other), bool)
    for mask in masks:
        ours, theirs = seeds(own, mask), seeds(other, mask)
        order = np.argsort(theirs, kind="stable")
        first, last = (np.searchsorted(theirs[order], ours, side) for side in ("left", "right"))
        for place in np.flatnonzero(last > first).tolist():
            found[order[first[place] : last[place]] - place + len(own)] = True
    return np.flatnonzero(found) - len(own)


def best_passage(own: np.ndarray, other: np.ndarray, masks: Sequence[str], stretch: int, share: float) -> tuple[int, int, int] | None:
    """Where the words `other` hold a passage of the item `own`, if they do: start, end, and equal words along the item."""
    need, best = min(stretch, len(own)), None
    for shift in _shifts(own, other, masks).tolist():
        first, last = max(0, -shift), min(len(own), len(other) - shift)
        if last - first < need:
            continue
        equal = np.concatenate([[0], np.cumsum(own[first:last] == other[first + shift : last + shift])])
        good = np.flatnonzero(equal[need:] - equal[:-need] >= share * need)
        if len(good):
            start = first + shift
            best = max(best or (0, 0, 0), (int(equal[-1]), start + int(good[0]), start + int(good[-1]) + need))
    return best and (best[1], best[2], best[0])


def leaked_passages(
    docs: DataFrame, items: DataFrame, id: str = "doc_id", text: str = "text", item_id: str = "item_id", item_text: str = "text",
    masks: Sequence[str] = MASKS, stretch: int = STRETCH, share: float = SHARE,
) -> DataFrame:
    """Passages of items in documents: the document's id, item, start, end and equal, one row per document and item.

    A passage is `stretch` neighbouring words, or the whole item if it is
    shorter, of which at least `share` are equal; case and marks don't count.
    `start` and `end` are the words that it covers at the best place, letters
    and digits making up a word, and `equal` is how many words agree there
    along the whole item.  With the usual settings, all passages of items of
    20 words or more are found; shorter items must share a seed, and those
    shorter than the shortest mask can't be found.

    Null and empty texts, and items with a null id, have no passages.  Rows
    that share an id are searched each by itself; repeated rows give a row
    each.
    """
    def row(id: str, text: str):
        return F.xxhash64(F.col(id), F.col(text))

    docs = docs.select(row(id, text).alias("row"), F.col(id).alias("id"), F.col(text).alias("text"))
    items = items.where(F.col(item_id).isNotNull()).select(row(item_id, item_text).alias("row"), F.col(item_id).alias("item"), F.col(item_text).alias("item_text")).distinct()
    wanted = written(_seed_rows(items.select("row", F.col("item_text").alias("text")), masks), "item-seeds")
    held = _seed_rows(docs.select("row", "text"), masks, known_seeds(wanted))
    pairs = written(held.join(wanted.withColumnRenamed("row", "item_row"), "seed").select("row", "item_row").distinct(), "maybe-leaks")

    def check(batch: pa.RecordBatch) -> pa.RecordBatch:
        (other, there), (own, here) = (_word_hashes(batch.column(c)) for c in ("text", "item_text"))
        cuts = zip(itertools.pairwise(here.tolist()), itertools.pairwise(there.tolist()), strict=True)
        found = [best_passage(own[a:b], other[c:d], masks, stretch, share) for (a, b), (c, d) in cuts]
        good = batch.filter(pa.array([x is not None for x in found], pa.bool_()))
        places = [pa.array([x[i] for x in found if x], pa.int64()) for i in range(3)]
        return pa.record_batch([good.column("id"), good.column("item"), *places], ["id", "item", "start", "end", "equal"])

    both = docs.join(pairs, "row").join(items.withColumnRenamed("row", "item_row"), "item_row").select("id", "item", "text", "item_text")
    kinds = [f"{name} {both.schema[name].dataType.simpleString()}" for name in ("id", "item")]
    return map_texts(both, check, ", ".join([*kinds, "start long, end long, equal long"])).withColumnRenamed("id", id)
