"""Mine hard negatives: for anchors and their nearest rows of the same label, the nearest of other labels within a window of scores.

Scores are exact integer inner products.  They are computed by fast float32
matrix products of remainders modulo a few small primes, small enough for
every sum to be exact, and put together again by the Chinese remainder
theorem.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from forumtone.llm.stages import written
from forumtone.llm.vectors import is_finite, matrix

#: Whole numbers up to this size are exact in float32.
EXACT = 1 << 24
#: Largest scaled component, so that a hundred times any score fits in 64 bits with up to 8,192 components.
LARGEST = 1 << 20
#: Anchors that a task holds, rows that are scored in one go, and found rows that are held before only the best stay.
ANCHORS, TILE, HELD = 8_192, 1_024, 2_000_000
#: All rows are dealt into at least so many parts, and into more if a part would have more rows.
PARTS, PART_ROWS = 24, 4_000_000


def moduli(width: int, largest: int) -> list[int]:
    """Primes for products of vectors of `width` components of up to `largest` in size.

    Sums of products of remainders stay exact in float32, and the primes'
    product is above twice the largest score, so that each score, with its
    sign, has remainders of its own.
    """
    out, p = [], 2 * math.isqrt(EXACT // max(width, 1)) + 1
    while math.prod(out) <= 2 * width * largest**2 + 1:
        p -= 1
        if p < 3:
            raise ValueError(f"vectors of {width} components are too long for exact scores")
        if all(p % q for q in range(2, math.isqrt(p) + 1)):
            out.append(p)
    return out


def remainders(values: np.ndarray, primes: Sequence[int]) -> list[np.ndarray]:
    """Whole numbers modulo each prime, as float32 between -p/2 and p/2."""
    return [((values + p // 2) % p - p // 2).astype(np.float32) for p in primes]


def scores(a: Sequence[np.ndarray], b: Sequence[np.ndarray], primes: Sequence[int]) -> np.ndarray:
    """The inner products of all rows of two matrices that are given by their remainders."""
    total, unit = np.zeros((len(a[0]), len(b[0])), np.int64), 1
    for x, y, p in zip(a, b, primes, strict=True):
        # The score is total + unit * digit; the digit follows from the score's remainder modulo p.
        digit = ((x @ y.T).astype(np.int64) - total % p) * pow(unit, -1, p) % p
        total += unit * digit
        unit *= p
    return np.where(total > unit // 2, total - unit, total)


def _best(found: list[np.ndarray], most: int) -> np.ndarray:
    """Of columns (slot, score, id), the first `most` of each slot: highest scores, then smallest ids."""
    slot, score, id = table = np.concatenate(found, axis=1)
    order = np.lexsort((id, -score, slot))
    slot = slot[order]
    return table[:, order[np.arange(len(slot)) - np.searchsorted(slot, slot) < most]]


def _nearest(stream: DataFrame, width: int, primes: list[int], slots: int, most: int, low: int, high: int) -> DataFrame:
    """Per part, anchor and slot, the `most` best rows: (anchor, slot, id, score).

    `stream` has, for each (part, block), anchors and then rows.  An anchor
    without `window` looks for other rows of its own label; one with a list of
    positive scores looks, for each of these, for rows of other labels whose
    score is `low` to `high` percent of it.
    """

    def fitting(score: np.ndarray, own: pa.Table, rows: pa.Table) -> Iterator[tuple[int, np.ndarray]]:
        same = own["label"].to_numpy()[:, None] == rows["label"].to_numpy()
        if slots == 1 and own["window"].null_count:
            yield 0, same & (own["id"].to_numpy()[:, None] != rows["id"].to_numpy())
            return
        positives = own["window"].combine_chunks()
        length, target = positives.value_lengths().to_numpy(), matrix(positives, slots).astype(np.int64)
        for slot in range(slots):
            p = target[:, slot, None]
            yield slot, ~same & (slot < length)[:, None] & (low * p <= 100 * score) & (100 * score <= high * p)

    def search(own: pa.Table, ours: list[np.ndarray], rows: pa.Table) -> Iterator[np.ndarray]:
        theirs, ids = remainders(matrix(rows["vector"].combine_chunks(), width), primes), rows["id"].to_numpy()
        for at in range(0, len(own), TILE):
            part = own.slice(at, TILE)
            score = scores([x[at : at + TILE] for x in ours], theirs, primes)
            for slot, fits in fitting(score, part, rows):
                open = np.where(fits, score, np.iinfo(np.int64).min)
                if len(ids) > most:
                    fits = fits & (open >= np.partition(open, -most, axis=1)[:, -most, None])
                anchor, row = np.nonzero(fits)
                yield np.stack([(anchor + at) * slots + slot, score[anchor, row], ids[row]])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def result() -> pa.RecordBatch:
            slot, score, id = _best(found, most)
            return pa.record_batch([own["id"].to_numpy()[slot // slots], slot % slots, id, score], ["anchor", "slot", "id", "score"])

        key, own, ours, found = None, None, [], []
        for batch in batches:
            for at in range(0, len(batch), TILE):
                tile = pa.Table.from_batches([batch.slice(at, TILE)])
                place = np.stack([tile[c].to_numpy() for c in ("part", "block", "is_row")])
                cuts = [0, *(np.flatnonzero((place[:, 1:] != place[:, :-1]).any(axis=0)) + 1).tolist(), len(tile)]
                for a, b in zip(cuts[:-1], cuts[1:], strict=True):
                    piece = tile.slice(a, b - a)
                    if key != (key := tuple(place[:2, a].tolist())):
                        if found:
                            yield result()
                        own, ours, found = None, [], []
                    if not place[2, a]:
                        own, ours = piece if own is None else pa.concat_tables([own, piece]), []
                    elif own is not None:
                        ours = ours or remainders(matrix(own["vector"].combine_chunks(), width), primes)
                        found += search(own, ours, piece)
                        if sum(x.shape[1] for x in found) > HELD:
                            found = [_best(found, most)]
        if found:
            yield result()

    return stream.mapInArrow(run, "anchor long, slot long, id long, score long")


def hard_negatives(
    vectors: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 10, low: int = 30, high: int = 90,
    scale: int = 256, id: str = "vec_id", vector: str = "embedding", label: str = "label",
) -> DataFrame:
    """Hard negatives for every row of `vectors` for which `is_anchor` holds.

    Components count as floor(scale * x), and a row's score is its inner
    product with the anchor.  An anchor's positives are the `positives`
    highest-scoring other rows of its label.  For each of them, the result has
    the `negatives` highest-scoring rows of other labels whose score is `low`
    to `high` percent of the positive's: anchor_id, positive_id, rank (from
    1), negative_id, positive_score and negative_score.  Equal scores come in
    the order of ids.

    Rows take no part if their id, label or vector is null, or if a component
    is null, not finite or above 2**20 once scaled.  Rows that share an id
    count once, with their smallest label and vector.  Shorter vectors count
    as if they ended in zeros.

    All anchors meet all rows: blocks of anchors are sent to parts of the
    rows, each task streams its rows past one block, and keeps only the best.
    """
    whole = F.transform(vector, lambda x: F.floor(x.cast("double") * scale))
    good = vectors.where(is_finite(F.col(vector)) & F.col(id).isNotNull() & F.col(label).isNotNull())
    good = good.where(F.forall(vector, lambda x: F.abs(x.cast("double") * scale) < LARGEST))
    rows = good.select(F.col(id).cast("long").alias("id"), is_anchor.alias("is_anchor"), F.xxhash64(label).alias("label"), F.col(label).alias("order"), whole.alias("vector"))
    rows = rows.groupBy("id").agg(F.min(F.struct("order", "vector", "label", "is_anchor")).alias("row")).select("id", "row.label", "row.is_anchor", F.col("row.vector").cast("array<int>").alias("vector"))
    rows = written(rows, "scaled-vectors")
    size = F.array_max(F.transform("vector", F.abs))
    n, anchors, width, largest = rows.agg(F.count("*"), F.count_if("is_anchor"), F.max(F.size("vector")), F.max(size)).first()
    width, blocks, parts = max(width or 0, 1), -(-anchors // ANCHORS) or 1, max(PARTS, -(-n // PART_ROWS))
    primes = moduli(width, largest or 0)

    def numbers(count: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(count - 1)))

    def nearest(own: DataFrame, slots: int, most: int) -> DataFrame:
        own = own.withColumn("block", F.pmod(F.xxhash64("id"), F.lit(blocks)).cast("int")).withColumn("part", numbers(parts))
        every = rows.withColumn("part", F.pmod(F.xxhash64("id"), F.lit(parts)).cast("int")).withColumn("block", numbers(blocks))
        columns = ["part", "block", "is_row", "id", "label", "vector", "window"]
        both = own.withColumn("is_row", F.lit(0)).select(columns).union(every.withColumns({"is_row": F.lit(1), "window": F.lit(None)}).select(columns))
        found = _nearest(both.repartition("part", "block").sortWithinPartitions("part", "block", "is_row"), width, primes, slots, most, low, high)
        first = Window.partitionBy("anchor", "slot").orderBy(F.desc("score"), "id")
        return found.withColumn("rank", F.row_number().over(first)).where(F.col("rank") <= most)

    anchor = rows.where("is_anchor")
    positive = written(nearest(anchor.withColumn("window", F.lit(None).cast("array<long>")), 1, positives), "positives")
    listed = positive.groupBy("anchor").agg(F.transform(F.array_sort(F.collect_list(F.struct("rank", "score"))), lambda x: x["score"]).alias("window"))
    negative = nearest(anchor.join(listed, F.col("id") == F.col("anchor")), positives, negatives)
    positive = positive.select("anchor", (F.col("rank") - 1).cast("long").alias("slot"), F.col("id").alias("positive_id"), F.col("score").alias("positive_score"))
    return negative.join(positive, ["anchor", "slot"]).select(
        F.col("anchor").alias("anchor_id"), "positive_id", "rank", F.col("id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score")
    )
