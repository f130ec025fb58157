"""Remove long byte strings that occur more than once in a corpus, by a run-length compressed index.

Stretches of the texts that may repeat are gathered by their anchors, equal
ones once.  Each task sorts the suffixes of its stretches into a run-length
compressed index and streams the match lengths of all positions from it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forumtone.llm import stretches as S
from forumtone.llm.rolling import byte_values, slices, text_bytes
from forumtone.llm.run_length_index import RunLengthIndex
from forumtone.llm.stages import PIECE_BYTES, groups

#: Bytes in the inner hashes that choose anchors.
INNER = 64
#: Bytes that a task indexes at once.
INDEX_BYTES = 1_000_000
#: Stretches of one anchor that are indexed together; windows of an anchor with more are counted one by one.
INDEX_STRETCHES = 2_000


def _byte_values(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    raw, offsets = text_bytes(texts)
    return byte_values(raw), offsets


def _kept_bytes(texts: pa.Array, gone: np.ndarray) -> pa.Array:
    raw, offsets = text_bytes(texts)
    ends = np.concatenate([[0], np.cumsum(~gone)])[offsets]
    return pa.Array.from_buffers(pa.large_binary(), len(texts), [None, pa.py_buffer(ends.astype(np.int64)), pa.py_buffer(raw[~gone])]).cast(pa.binary())


def _indexed_spans(rows: DataFrame, places: DataFrame, width: int) -> DataFrame:
    """Windows that stretches of the same anchor share, as spans of those stretches that occur once."""
    columns = ["anchor", "uses", "start", "n"]

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, piece in slices(batch.column(0), PIECE_BYTES):
                raw, offsets = text_bytes(piece)
                spans = batch.column(3).slice(first, len(piece))
                row, start, n = S.span_arrays(spans)
                flat, from_row = spans.flatten(), pa.array(first + row)
                begin = offsets[row] + start
                parts = pa.array([raw[a:b].tobytes() for a, b in zip(begin, begin + n + width - 1, strict=True)], pa.binary())
                yield pa.record_batch([*(batch.column(i).take(from_row) for i in (1, 2)), *(flat.field(c) for c in columns), parts], [*S.ROW, *columns, "part"])

    def match(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in groups(batches, "anchor", "size", INDEX_BYTES):
            ends = np.concatenate([[0], np.cumsum(table["size"].to_numpy())])
            raw = np.frombuffer(b"".join(table["part"].to_pylist()), np.uint8)
            repeated = np.append(RunLengthIndex.of(raw, ends).matches(width) >= width, False)
            repeated &= np.append(np.repeat(table["uses"].to_numpy() == 1, np.diff(ends)), False)
            # The last bytes of a part start no window, so a run never reaches into the next part.
            edge = np.diff(np.concatenate([[0], repeated.astype(np.int8)]))
            begin, end = np.flatnonzero(edge == 1), np.flatnonzero(edge == -1)
            row = np.searchsorted(ends, begin, "right") - 1
            start = table["start"].to_numpy()[row] + begin - ends[row]
            yield pa.record_batch([*(pa.array(table[c].to_numpy()[row]) for c in S.ROW), pa.array(start), pa.array(end - begin)], [*S.ROW, "start", "n"])

    listed = places.groupBy(*S.ROW).agg(F.collect_list(F.struct(*columns)).alias("spans"))
    parts = rows.join(listed, [*S.ROW]).select("text", *S.ROW, "spans").mapInArrow(read, "place long, version long, anchor long, uses long, start long, n long, part binary")
    parts = parts.withColumn("size", F.length("part").cast("long")).repartition("anchor").sortWithinPartitions("anchor")
    return parts.mapInArrow(match, "place long, version long, start long, n long")


def remove_repeated_bytes(docs: DataFrame, width: int = 400, id: str = "doc_id", text: str = "text") -> DataFrame:
    """Cut every string of `width` bytes that also starts anywhere else, in the same text or another.

    Returns one row per row of `docs`: the id, n_bytes, n_removed, n_spans
    (maximal removed runs) and kept, the remaining bytes.  All occurrences go,
    the first one too; they may overlap, and are judged on the whole input.
    Matches never cross texts.  Null and empty texts have no bytes, ids may be
    null, and a repeated row counts as another text.
    """
    rows = S.keyed(docs, id, text)
    table = S.stretch_table(rows, _byte_values, width, min(INNER, width))
    each = S.distinct_stretches(table)
    whole = table.join(each.where("uses > 1").select("anchor", "stretch"), ["anchor", "stretch"], "left_semi").select(*S.ROW, "start", "n")
    open = each.where(f"(kinds > 1 OR looped) AND kinds <= {INDEX_STRETCHES}")
    alone = S.windows_at(rows, each.where(f"kinds > {INDEX_STRETCHES}"), _byte_values, width)
    often = alone.groupBy("window").agg(F.count("*").alias("n")).where("n > 1").select("window")
    counted = alone.join(often, "window").select(*S.ROW, "start", F.lit(1).cast("long").alias("n"))
    spans = whole.union(_indexed_spans(rows, open, width)).union(counted)
    return S.cut(rows, spans, width, _byte_values, _kept_bytes, id, "n_bytes", "binary")
