"""Count the tokens of texts by byte-pair merging, without producing the tokens.

A text starts as single characters, and the adjacent pair whose joined piece
has the lowest rank merges first.  A heap holds the pairs, a doubly linked list
the symbols; each merge makes one symbol fewer, so the count is the number of
symbols at the start minus the merges.
"""

from __future__ import annotations

import functools
import heapq
import re

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forumtone.llm.stages import map_texts

SPACE = "▁"
#: A word with the spaces before it, or spaces at the end.
UNIT = re.compile(f"{SPACE}+[^{SPACE}]*|[^{SPACE}]+")
#: Words whose counts a Python worker remembers; beyond that it starts afresh.  Longer words are counted each time.
REMEMBERED_WORDS, REMEMBERED_LENGTH = 1_000_000, 50


class TokenCounter(dict):
    """Counts tokens as the sentencepiece BPE model in `path` makes them; remembers the counts of words."""

    def __init__(self, path: str):
        model = sentencepiece.SentencePieceProcessor(model_file=path)
        size = range(model.get_piece_size())
        plain = [i for i in size if not (model.is_control(i) or model.is_unused(i) or model.is_byte(i) or model.is_unknown(i))]
        self.rank = {model.id_to_piece(i): -model.get_score(i) for i in plain}
        self.bytes = any(model.is_byte(i) for i in size)
        # No piece reaches from a word into the spaces after it, so words merge on their own.
        self.apart = not any(re.search(f"[^{SPACE}]{SPACE}", piece) for piece in self.rank)

    def merge(self, text: str) -> int:
        """The number of tokens of `text`, in which SPACE stands for each space."""
        rank = self.rank
        symbols: list[str] = list(text)
        n = len(symbols)
        after, before = list(range(1, n + 1)), list(range(-1, n - 1))
        heap = [(rank[pair], i, pair) for i, pair in enumerate(map(str.__add__, symbols, symbols[1:])) if pair in rank]
        heapq.heapify(heap)
        merges = 0
        while heap:
            _, i, pair = heapq.heappop(heap)
            j = after[i]
            if not symbols[i] or j >= n or len(symbols[i]) + len(symbols[j]) != len(pair) or symbols[i] + symbols[j] != pair:
                continue  # one of the two has merged with another symbol since
            symbols[i], symbols[j] = pair, ""
            merges += 1
            k = after[i] = after[j]
            if k < n:
                before[k] = i
                if (wider := pair + symbols[k]) in rank:
                    heapq.heappush(heap, (rank[wider], i, wider))
            h = before[i]
            if h >= 0 and (wider := symbols[h] + pair) in rank:
                heapq.heappush(heap, (rank[wider], h, wider))
        count = n - merges
        if self.bytes:
            # A character that no piece has becomes one token for each of its bytes.
            count += sum(len(s.encode()) - 1 for s in symbols if len(s) == 1 and s not in rank and ord(s) > 127)
        return count

    def __missing__(self, unit: str) -> int:
        count = self.merge(unit)
        if len(unit) <= REMEMBERED_LENGTH:
            self[unit] = count
        return count

    def count(self, text: str | None) -> int:
        """The number of tokens of a whole text."""
        if not text:
            return 0
        if len(self) > REMEMBERED_WORDS:
            self.clear()
        if not self.apart:
            return self.merge(SPACE + text.replace(" ", SPACE))
        if "  " in text or SPACE in text or text[0] == " " or text[-1] == " ":
            return sum(map(self.__getitem__, UNIT.findall(SPACE + text.replace(" ", SPACE))))
        return sum(map(self.__getitem__, (SPACE + text.replace(" ", " " + SPACE)).split(" ")))


@functools.lru_cache(maxsize=1)
def _counter(path: str) -> TokenCounter:
    return TokenCounter(path)


def count_tokens(docs: DataFrame, model: str, limit: int = 4096, id: str = "doc_id", text: str = "text") -> DataFrame:
    """Bytes and tokens of each text under the sentencepiece BPE model in the file `model`.

    Returns one row per row of `docs`: the id, n_bytes (UTF-8), n_tokens and
    over_limit (more than `limit` tokens).  No begin or end tokens are counted,
    and texts are counted whole.  Null and empty texts have 0 of each; ids are
    passed on as they are, null or repeated.  Every worker reads `model`, so it
    must lie at the same path on all machines.
    """

    def count(batch: pa.RecordBatch) -> pa.RecordBatch:
        texts = batch.column(1)
        tokens = np.fromiter(map(_counter(model).count, texts.to_pylist()), np.int64, len(texts))
        n_bytes = pc.fill_null(pc.binary_length(texts), 0).cast(pa.int64())
        return pa.record_batch([batch.column(0), n_bytes, pa.array(tokens), pa.array(tokens > limit)], ["id", "n_bytes", "n_tokens", "over_limit"])

    rows = docs.select(F.col(id).alias("id"), F.col(text).alias("text"))
    kind = rows.schema["id"].dataType.simpleString()
    return map_texts(rows, count, f"id {kind}, n_bytes long, n_tokens long, over_limit boolean").withColumnRenamed("id", id)
