"""Remove passages of many words that an earlier document has too.

Every window of a fixed number of words gets a Rabin-Karp hash.  Spark counts
in which document each window comes first; windows that came before merge into
maximal spans, which are cut out.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forumtone.llm import stretches as S
from forumtone.llm.rolling import text_bytes, words
from forumtone.llm.stages import written

#: Words in the inner hashes that choose anchors.
INNER = 20


def _word_values(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    _, _, hashes, at = words(*text_bytes(texts))
    return hashes, at


def _kept_words(texts: pa.Array, gone: np.ndarray) -> pa.Array:
    """The words that stay, joined by single spaces."""
    raw, offsets = text_bytes(texts)
    starts, ends, _, at = words(raw, offsets)
    starts, ends, at = starts[~gone], ends[~gone], np.concatenate([[0], np.cumsum(~gone)])[at]
    # Each word takes its bytes and one more, which becomes a space; the last one of a text is left out.
    size = ends - starts + 1
    to = np.concatenate([[0], np.cumsum(size)])
    source = np.repeat(starts - to[:-1], size) + np.arange(to[-1])
    out = np.append(raw, np.uint8(32))[source]
    out[to[1:] - 1] = 32
    last = to[at[1:]][np.diff(at) > 0] - 1
    size_of = np.maximum(to[at[1:]] - to[at[:-1]] - 1, 0)
    data = np.delete(out, last)
    buffers = [None, pa.py_buffer(np.concatenate([[0], np.cumsum(size_of)]).astype(np.int64)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_string(), len(texts), buffers).cast(pa.string())


def remove_repeated_passages(docs: DataFrame, width: int = 50, id: str = "doc_id", text: str = "text") -> DataFrame:
    """Cut every window of `width` words that also starts in a document with a smaller id.

    Returns one row per row of `docs`: the id, n_words, n_removed, n_spans and
    kept, the remaining words joined by single spaces.  Words are runs of
    characters other than ASCII white space.  Windows are judged on the whole
    input, not on what is left of it, and lie within one document.  Null and
    empty texts have no words.  Rows of the same id don't cost each other
    words; a null id comes after all others.
    """
    rows = S.keyed(docs, id, text)
    table = S.stretch_table(rows, _word_values, width, min(INNER, width))
    first = S.distinct_stretches(table).select("anchor", "stretch", F.col("place").alias("first"), "kinds")
    # Both kinds of stretches come from one join, written once, so that the table is not shuffled for each of them.
    known = table.join(first, ["anchor", "stretch"]).where("first < place OR kinds > 1")
    known = written(known.select(*S.ROW, "start", "n", (F.col("first") < F.col("place")).alias("copied")), "repeated-stretches")
    copied = known.where("copied").drop("copied")
    single = S.windows_at(rows, known.where("NOT copied"), _word_values, width)
    earliest = single.groupBy("window").agg(F.min("place").alias("earliest"), F.max("place").alias("latest")).where("earliest < latest").drop("latest")
    repeated = single.join(earliest, "window").where("earliest < place").select(*S.ROW, "start", F.lit(1).cast("long").alias("n"))
    return S.cut(rows, copied.union(repeated), width, _word_values, _kept_words, id, "n_words", "string")
