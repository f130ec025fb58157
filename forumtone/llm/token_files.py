"""Write a corpus as compressed token-id files, and read any document back.

Documents are put in the order of their ids and encoded; each block of about
a million tokens is compressed by its own pair grammar.  A block is one row of
a Parquet table, which holds the documents' ids and lengths, the grammar's
rules with their expansion lengths, and the remaining symbols.
"""

from __future__ import annotations

import functools
import gc
import itertools
import os
import re
import zlib
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F

from forumtone.llm.grammar import Grammar, compress
from forumtone.llm.rolling import slices

BLOCK_BYTES = 2_000_000
BLOCK_SCHEMA = (
    "part long, block long, base long, docs array<long>, tokens array<long>, "
    "rules binary, rule_lengths binary, symbols binary"
)
#: Words whose ids a Python worker remembers, and their bytes; beyond either it starts afresh.
REMEMBERED_WORDS, REMEMBERED_BYTES = 700_000, 20_000_000
#: A word in lower case: its letters, marks after them, and anything else; only words without the last split plainly.
SPLIT = re.compile(r"([a-zß-öø-ÿ]*)([!-&(-/:-@\[-`{-~]*)([^ ]*) ")


class WordEncoder:
    """Encodes texts with the tokenizer in a file, calling it once for each new word.

    Only for tokenizers that drop white space and never join what it parts.
    Texts with special strings go to the tokenizer whole.
    """

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer, normalizers, pre_tokenizers

        self.tokenizer = Tokenizer.from_file(path)
        self.vocabulary = self.tokenizer.get_vocab_size(with_added_tokens=True)
        # Parts that are split and in lower case already need neither again.
        self.plain = Tokenizer.from_file(path)
        self.plain.normalizer = normalizers.Sequence([])
        self.plain.pre_tokenizer = pre_tokenizers.Sequence(
            [pre_tokenizers.WhitespaceSplit(), pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)]
        )
        # Where the model marks the last token of a word, that tells where each part ends.
        suffix = getattr(self.tokenizer.model, "end_of_word_suffix", None)
        self.last = np.zeros(self.vocabulary, bool)
        self.last[[i for token, i in self.tokenizer.get_vocab().items() if suffix and token.endswith(suffix)]] = True
        self.special = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.forget()

    def forget(self) -> None:
        # Many words share their letters, so ids are kept by part; a word is the numbers of two parts.
        # Both number their keys in the order in which they first come up.
        self.words, self.parts = defaultdict(itertools.count().__next__), defaultdict(itertools.count(1).__next__, {"": 0})
        self.size = 0
        self.word_parts = np.zeros((0, 2), np.int32)
        self.ids, self.ends = np.zeros(0, np.uint32), np.zeros(2, np.int64)

    def _learn(self, words: list[bytes]) -> None:
        """Note the parts of new words, and have the tokenizer encode the parts that are new."""
        plain, known = [w.decode() for w in words], len(self.parts)
        self.size += sum(map(len, words))
        split = SPLIT.findall(" ".join(plain).lower() + " ")
        part = self.parts.__getitem__
        first = [part("" if rest else letters) for letters, _, rest in split]
        second = [part("" if rest else marks) for _, marks, rest in split]
        odd_from = len(self.parts)
        for i in [i for i, (_, _, rest) in enumerate(split) if rest]:
            first[i] = part(plain[i])
        self.word_parts = np.concatenate([self.word_parts, np.array([first, second], np.int32).T])
        new = list(itertools.islice(self.parts, known, None))
        ids, sizes = [self.ids], []
        for some, is_odd in ((new[: odd_from - known], False), (new[odd_from - known :], True)):
            if some:
                some_ids, some_sizes = self._encode_parts(some, is_odd)
                ids.append(some_ids)
                sizes.append(some_sizes)
        self.ids = np.concatenate(ids)
        self.ends = np.concatenate([self.ends, self.ends[-1] + np.cumsum(np.concatenate(sizes))]) if sizes else self.ends

    def _encode_parts(self, parts: list[str], odd: bool) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all parts, and how many each has."""
        if not odd:
            # One long text costs the tokenizer less than a list of short ones.
            ids = np.array(self.plain.encode_batch_fast([" ".join(parts)], add_special_tokens=False)[0].ids, np.uint32)
            ends = np.flatnonzero(self.last[ids]) + 1
            if len(ends) == len(parts):
                return ids, np.diff(ends, prepend=0)
        e = (self.tokenizer if odd else self.plain).encode(parts, is_pretokenized=True, add_special_tokens=False)
        return np.array(e.ids, np.uint32), np.bincount(np.array(e.word_ids, np.int64), minlength=len(parts))

    def encode(self, texts: list[bytes], end: int) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts, `end` after each, and how many each has."""
        # Words are split into many short-lived tuples, which form no cycles: looking for some takes a fifth of the time.
        collects = gc.isenabled()
        gc.disable()
        try:
            return self._encode(pa.array(texts, pa.string()), end)
        finally:
            if collects:
                gc.enable()

    def _encode(self, texts: pa.Array, end: int) -> tuple[np.ndarray, np.ndarray]:
        if len(self.words) > REMEMBERED_WORDS or self.size > REMEMBERED_BYTES:
            self.forget()
        special = np.zeros(len(texts), bool)
        for s in self.special:
            special |= pc.match_substring(texts, s).to_numpy(zero_copy_only=False)
        whole = np.flatnonzero(special)
        split = pc.ascii_split_whitespace(pc.if_else(pa.array(special), "", texts) if len(whole) else texts)
        # Each different word is looked up once; an empty one, as before leading white space, has no ids.
        found = split.flatten().dictionary_encode()
        words, known = found.dictionary.cast(pa.binary()).to_numpy(zero_copy_only=False), len(self.words)
        numbers = np.fromiter(map(self.words.__getitem__, words), np.int64, len(words))
        if len(self.words) > known:
            self._learn(list(itertools.islice(self.words, known, None)))
        part = self.word_parts[numbers].ravel()
        ids, at = _gathered(self.ids, self.ends[part], self.ends[part + 1])
        # The end id stands after each text like one more word.
        starts, stops = np.append(at[:-1:2], len(ids)), np.append(at[2::2], len(ids) + 1)
        last = split.offsets.to_numpy()[1:] - split.offsets[0].as_py()
        order = np.insert(found.indices.to_numpy(), last, len(words))
        ids, at = _gathered(np.append(ids, np.uint32(end)), starts[order], stops[order])
        sizes = np.diff(at[last + np.arange(1, len(last) + 1)], prepend=0)
        if len(whole):
            pieces = np.split(ids, np.cumsum(sizes)[:-1])
            for i in whole:
                pieces[i] = np.array([*self.tokenizer.encode(texts[i].as_py(), add_special_tokens=False).ids, end], np.uint32)
            ids, sizes = np.concatenate(pieces), np.array([len(x) for x in pieces])
        return ids, sizes


def _gathered(values: np.ndarray, starts: np.ndarray, stops: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The stretches of `values` from `starts` to `stops`, one after another, and where each begins and the last ends."""
    size = stops - starts
    at = np.concatenate([[0], np.cumsum(size)])
    return values[np.repeat(starts - at[:-1], size) + np.arange(at[-1])], at


@functools.lru_cache(maxsize=1)
def _encoder(path: str) -> WordEncoder:
    return WordEncoder(path)


def write_tokens(docs: DataFrame, path: str, tokenizer: str, end: int, id: str = "doc_id", text: str = "text") -> None:
    """Write the token ids of all texts to the table `path`, which must not exist.

    Documents are in ascending order of id (null first, repeated ids next to
    each other), each with the id `end` after it; null counts as empty.
    `tokenizer` is a file that lies at the same path on all machines.
    """

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, block = TaskContext.get().partitionId(), 0
        encoder = _encoder(tokenizer)
        for batch in batches:
            for at, piece in slices(batch.column(1), BLOCK_BYTES):
                texts = piece.fill_null("").cast(pa.binary()).to_pylist()
                ids, sizes = encoder.encode(texts, end)
                g = compress(ids, encoder.vocabulary)
                row = [part, block, g.base, batch.column(0).slice(at, len(piece)).to_pylist(), sizes.tolist(), g.pairs.tobytes(), g.lengths.tobytes(), g.symbols.tobytes()]
                yield pa.record_batch([pa.array([x], t) for x, t in zip(row, kinds, strict=True)], names)
                block += 1

    names = [x.split()[0] for x in BLOCK_SCHEMA.split(", ")]
    kinds = [pa.int64()] * 3 + [pa.list_(pa.int64())] * 2 + [pa.binary()] * 3
    rows = docs.select(F.col(id).cast("long").alias("id"), F.col(text).alias("text"))
    rows.repartitionByRange("id").sortWithinPartitions("id").mapInArrow(blocks, BLOCK_SCHEMA).write.parquet(path)


def _grammar(row: dict) -> Grammar:
    numbers = [np.frombuffer(row[k], np.uint32) for k in ("symbols", "rules", "rule_lengths")]
    return Grammar(row["base"], numbers[0], numbers[1].reshape(-1, 2), numbers[2])


def read_document(spark: SparkSession, path: str, doc: int) -> list[np.ndarray]:
    """The token ids of the documents with id `doc`, decoding no other document."""
    out = []
    for row in spark.read.parquet(path).where(F.array_contains("docs", doc)).toLocalIterator():
        ends = np.cumsum(row["tokens"])
        out += [_grammar(row.asDict()).read(int(ends[i] - row["tokens"][i]), int(ends[i])) for i, d in enumerate(row["docs"]) if d == doc]
    return out


def token_index(spark: SparkSession, path: str) -> DataFrame:
    """What the table at `path` holds: one row per document, in the files' order if sorted by start.

    Columns: doc_id, start (ids of all documents before it), n_tokens (with the
    end id) and ids_crc32 (of its ids as little-endian 32-bit numbers).  All
    ids are decoded for it.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                g = _grammar(row)
                ids = g.ids().astype("<u4")
                sizes = np.array(row["tokens"], np.int64)
                ends = np.cumsum(sizes)
                place = [pa.array([row[k]] * len(sizes), pa.int64()) for k in ("part", "block")]
                sums = [zlib.crc32(ids[e - n : e]) for e, n in zip(ends, sizes, strict=True)]
                yield pa.record_batch([pa.array(row["docs"], pa.int64()), pa.array(ends - sizes), pa.array(sizes), pa.array(sums, pa.int64()), *place], ["doc_id", "start", "n_tokens", "ids_crc32", "part", "block"])

    table = spark.read.parquet(path)
    counts = table.select("part", "block", F.aggregate("tokens", F.lit(0).cast("long"), lambda a, x: a + x).alias("n"))

    def before(w: WindowSpec) -> Column:
        return F.coalesce(F.sum("n").over(w.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))

    parts = counts.groupBy("part").agg(F.sum("n").alias("n")).select("part", before(Window.orderBy("part")).alias("first"))
    starts = counts.withColumn("within", before(Window.partitionBy("part").orderBy("block"))).join(parts, "part")
    rows = table.mapInArrow(read, "doc_id long, start long, n_tokens long, ids_crc32 long, part long, block long")
    rows = rows.join(starts, ["part", "block"])
    return rows.select("doc_id", (F.col("first") + F.col("within") + F.col("start")).alias("start"), "n_tokens", "ids_crc32")
