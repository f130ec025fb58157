"""Helpers shared by the corpus operators: written stages and Arrow batches in bounded pieces."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from forumtone.llm.rolling import slices
from forumtone.session import run_folder

#: Bytes of text that a task works on at once; a longer text is a piece of its own.
PIECE_BYTES = 1_000_000


def written(df: DataFrame, name: str, compression: str | None = None) -> DataFrame:
    """Write a stage to the shared folder and read it back, so that later steps don't compute it again.

    The table lies in the folder that `spark.checkpoint.dir` names; a lost
    executor costs no more than the tasks that it was running.
    """
    path = f"{run_folder(df.sparkSession, name)}/table"
    df.write.parquet(path, compression=compression)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def map_texts(
    df: DataFrame,
    function: Callable[..., Iterable[pa.RecordBatch] | pa.RecordBatch],
    schema: str,
    text: str = "text",
) -> DataFrame:
    """Apply `function` to pieces of `df`: record batches whose `text` column has about PIECE_BYTES."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at, piece in slices(batch.column(text), PIECE_BYTES):
                out = function(batch.slice(at, len(piece)))
                yield from [out] if isinstance(out, pa.RecordBatch) else out

    return df.mapInArrow(run, schema)


def groups(batches: Iterator[pa.RecordBatch], key: str, size: str, limit: int) -> Iterator[pa.Table]:
    """Cut batches that are sorted by `key` into tables that never part a key.

    A table ends at the first key with which its column `size` sums to `limit`.
    """
    held: pa.Table | None = None
    for batch in batches:
        table = pa.Table.from_batches([batch])
        held = table if held is None else pa.concat_tables([held, table])
        keys = held[key].to_numpy()
        ends = np.append(np.flatnonzero(keys[1:] != keys[:-1]) + 1, len(keys))[:-1]  # the last key may go on
        total, at, done = np.cumsum(held[size].to_numpy()), 0, 0
        for end in ends:
            if total[end - 1] - done >= limit:
                yield held.slice(at, end - at).combine_chunks()
                at, done = int(end), total[end - 1]
        held = held.slice(at)
    if held is not None and len(held):
        yield held.combine_chunks()
