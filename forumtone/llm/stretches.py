"""Find repeated windows of a corpus while shuffling only a few rows per text.

Neighbouring windows that share their smallest inner hash (the anchor) form a
stretch.  Equal windows have equal anchors, so a window can only repeat within
stretches of one anchor; and where whole stretches are equal, one row stands
for all their windows.  Single windows are looked at only where an anchor has
different stretches, and there once per distinct stretch.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forumtone.llm.rolling import mix, sliding_min, slices, windows
from forumtone.llm.stages import PIECE_BYTES, written

#: Of a text column: the values (words or bytes) of all rows, and where each row starts.
Values = Callable[[pa.Array], tuple[np.ndarray, np.ndarray]]
ROW = ("place", "version")


#: Stands for a null id, which comes after all others.
LAST = (1 << 63) - 1


def keyed(docs: DataFrame, id: str, text: str) -> DataFrame:
    """The rows of `docs` as (text, place, version): place is the id, and version tells rows of one id apart."""
    rows = docs.select(F.coalesce(F.col(text), F.lit("")).alias("text"), F.coalesce(F.col(id).cast("long"), F.lit(LAST)).alias("place"))
    return rows.withColumn("version", F.xxhash64("text"))


def find_stretches(values: np.ndarray, at: np.ndarray, width: int, inner: int) -> dict[str, np.ndarray]:
    """The stretches of all rows: row, start and number of windows, anchor, a hash of the windows.

    `looped` says that the anchor stands at several places of the stretch, as
    it does wherever the stretch repeats a window within itself.
    """
    n = max(0, len(values) - width + 1)
    owner = np.repeat(np.arange(len(at) - 1), np.diff(at))
    place = np.flatnonzero(owner[:n] == owner[width - 1 :][:n]) if n else np.zeros(0, np.int64)
    if not len(place):
        none = np.zeros(0, np.int64)
        return {"row": none, "start": none, "n": none, "anchor": none, "stretch": none, "looped": none.astype(bool)}
    within, room = windows(values, inner), width - inner
    every = sliding_min(within, room + 1)
    least = every[place]
    new = np.ones(len(place), bool)
    new[1:] = (least[1:] != least[:-1]) | (np.diff(place) != 1) | (owner[place[1:]] != owner[place[:-1]])
    first = np.flatnonzero(new)
    size = np.diff(np.append(first, len(place)))
    whole = np.add.reduceat(mix(windows(values, width)[place]), first)
    row, begin, anchor = owner[place[first]], place[first], least[first]
    # Places where an anchor opens or closes a window; a loop has one near either end of its stretch.
    anchors = np.zeros(len(within), bool)
    anchors[: len(every)] = within[: len(every)] == every
    anchors[room:] |= within[room:] == every
    spot, known = np.flatnonzero(anchors), np.unique(within[anchors])
    spots = np.sort(np.searchsorted(known, within[spot]) * len(values) + spot)
    base = np.searchsorted(known, anchor) * len(values) + begin
    looped = np.searchsorted(spots, base + size + room) - np.searchsorted(spots, base) > 1
    return {"row": row, "start": begin - at[row], "n": size, "anchor": anchor.view(np.int64), "stretch": whole.view(np.int64), "looped": looped}


def stretch_table(rows: DataFrame, values: Values, width: int, inner: int) -> DataFrame:
    """All stretches of `rows` (see `keyed`), written once: place, version, start, n, anchor, stretch, looped."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at, piece in slices(batch.column(0), PIECE_BYTES):
                found = find_stretches(*values(piece), width, inner)
                row = pa.array(at + found.pop("row"))
                yield pa.record_batch([*(batch.column(i).take(row) for i in (1, 2)), *map(pa.array, found.values())], [*ROW, *found])

    schema = "place long, version long, start long, n long, anchor long, stretch long, looped boolean"
    return written(rows.select("text", *ROW).mapInArrow(run, schema), "stretches")


def distinct_stretches(table: DataFrame) -> DataFrame:
    """One row per distinct stretch: how often it occurs, its first occurrence, and the number of its anchor's stretches."""
    each = written(
        table.groupBy("anchor", "stretch").agg(F.count("*").alias("uses"), F.min(F.struct(*ROW, "start", "n")).alias("first"), F.first("looped").alias("looped")), "distinct-stretches"
    )
    kinds = each.groupBy("anchor").agg(F.count("*").alias("kinds")).where("kinds > 1")
    return each.join(kinds, "anchor", "left").select("anchor", "stretch", "uses", "first.*", "looped", F.coalesce("kinds", F.lit(1)).alias("kinds"))


def windows_at(rows: DataFrame, places: DataFrame, values: Values, width: int) -> DataFrame:
    """The single windows of some stretches (place, version, start, n): rows (window, place, version, start)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, piece in slices(batch.column(0), PIECE_BYTES):
                numbers, at = values(piece)
                row, start, n = span_arrays(batch.column(3).slice(first, len(piece)))
                begin = np.repeat(start - np.cumsum(n) + n, n) + np.arange(n.sum())
                row = np.repeat(row, n)
                found = windows(numbers, width)[at[row] + begin].view(np.int64)
                row = pa.array(first + row)
                yield pa.record_batch([pa.array(found), batch.column(1).take(row), batch.column(2).take(row), pa.array(begin)], ["window", *ROW, "start"])

    listed = spans_by_row(places)
    return rows.join(listed, [*ROW]).select("text", *ROW, "spans").mapInArrow(run, "window long, place long, version long, start long")


def span_arrays(column: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Row, start and number of windows of all spans in a list column; a null list has none."""
    flat = column.flatten()
    sizes = np.nan_to_num(column.value_lengths().to_numpy(zero_copy_only=False)).astype(np.int64)
    start, n = (flat.field(name).to_numpy(zero_copy_only=False).astype(np.int64) for name in ("start", "n"))
    return np.repeat(np.arange(len(column)), sizes), start, n


def spans_by_row(spans: DataFrame) -> DataFrame:
    """All spans (start, n) of each row (place, version) in one list, as long as the row's text at most."""
    return spans.groupBy(*ROW).agg(F.collect_set(F.struct("start", "n")).alias("spans"))


def cut(rows: DataFrame, spans: DataFrame, width: int, values: Values, kept: Callable[[pa.Array, np.ndarray], pa.Array], id: str, counted: str, kind: str) -> DataFrame:
    """Remove what the windows in `spans` (place, version, start, n) cover.

    Returns (id, `counted`: values of the text, n_removed, n_spans: maximal
    removed runs, kept).  `kept` gets the texts and which values go.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, piece in slices(batch.column(0), PIECE_BYTES):
                numbers, at = values(piece)
                row, start, n = span_arrays(batch.column(2).slice(first, len(piece)))
                edge = np.zeros(len(numbers) + 1, np.int64)
                np.add.at(edge, at[row] + start, 1)
                np.add.at(edge, at[row] + start + n + width - 1, -1)
                gone = np.cumsum(edge[:-1]) > 0
                begins = gone.copy()
                begins[1:] &= ~gone[:-1]
                begins[at[:-1][at[:-1] < len(gone)]] = gone[at[:-1][at[:-1] < len(gone)]]
                removed, runs = (np.diff(np.concatenate([[0], np.cumsum(x)])[at]) for x in (gone, begins))
                yield pa.record_batch([batch.column(1).slice(first, len(piece)), pa.array(np.diff(at)), pa.array(removed), pa.array(runs), kept(piece, gone)], ["place", counted, "n_removed", "n_spans", "kept"])

    out = rows.join(spans_by_row(spans), [*ROW], "left").select("text", "place", "spans")
    out = out.mapInArrow(run, f"place long, {counted} long, n_removed long, n_spans long, kept {kind}")
    return out.select(F.when(F.col("place") != LAST, F.col("place")).alias(id), counted, "n_removed", "n_spans", "kept")
