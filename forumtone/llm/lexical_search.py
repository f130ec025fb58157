"""Rank documents for queries by the words that they share, without scoring most of them.

Each task keeps, for every term of the queries, a list of its documents in
which similar ones stand together, cut into blocks.  A block's summary has the
highest contribution of each term in any of its documents, which bounds all
their scores from above.  Blocks that can't reach a query's best documents so
far are skipped, so results are exact.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StructField, StructType

from forumtone.llm.rolling import text_bytes, words
from forumtone.llm.stages import map_texts, written

#: Distinct terms of the queries that are answered in one pass over the documents (one query at least).
QUERY_TERMS = 16_384
#: Documents times query terms that a task looks at together, and documents in a block of a term's list.
CELLS, BLOCK = 16_000_000, 32
#: Groups into which the best of all tasks are dealt before the best of all are chosen.
GROUPS = 64
_BITS = 22
_TERM_BYTES = np.arange(256, dtype=np.uint8)
_TERM_BYTES[[c for c in range(128) if not chr(c).isalnum()]] = 32


def _terms(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The hashes of all terms, A-Z in lower case, and where each text's terms start."""
    raw, offsets = text_bytes(texts)
    _, _, hashes, at = words(_TERM_BYTES[raw], offsets, lower=True)
    return hashes, at


@dataclass(frozen=True)
class Queries:
    """Some queries: their ids, the sorted hashes of all their terms, and each one's terms as places in these."""

    ids: list
    vocabulary: np.ndarray
    terms: list[np.ndarray]

    @classmethod
    def of(cls, ids: list, terms: list[np.ndarray]) -> Queries:
        vocabulary = np.unique(np.concatenate(terms))
        return cls(ids, vocabulary, [np.searchsorted(vocabulary, t) for t in terms])


def query_blocks(queries: DataFrame, id: str, text: str) -> Iterator[Queries]:
    """All queries in blocks of at most about QUERY_TERMS terms, read one after the other."""
    ids, terms, size = [], [], 0
    for row in queries.groupBy(id).agg(F.array_join(F.collect_list(text), " ")).toLocalIterator():
        own = np.unique(_terms(pa.array([row[1]], pa.string()))[0])
        if not len(own):
            continue
        if ids and size + len(own) > QUERY_TERMS:
            yield Queries.of(ids, terms)
            ids, terms, size = [], [], 0
        ids.append(row[0])
        terms.append(own)
        size += len(own)
    if ids:
        yield Queries.of(ids, terms)


def _postings(docs: DataFrame, vocabulary: np.ndarray) -> DataFrame:
    """Per document: how many terms it has, and which of the vocabulary, each with its number of uses."""
    maybe = np.zeros(1 << _BITS, bool)
    maybe[(vocabulary >> np.uint64(64 - _BITS)).astype(np.int64)] = True

    def run(batch: pa.RecordBatch) -> pa.RecordBatch:
        hashes, at = _terms(batch.column("text"))
        place = np.flatnonzero(maybe[(hashes >> np.uint64(64 - _BITS)).astype(np.int64)])
        term = np.searchsorted(vocabulary, hashes[place])
        known = vocabulary[np.minimum(term, len(vocabulary) - 1)] == hashes[place]
        doc = np.searchsorted(at, place[known], "right") - 1
        found, uses = np.unique(doc * len(vocabulary) + term[known], return_counts=True)
        ends = np.searchsorted(found, np.arange(len(at)) * len(vocabulary)).astype(np.int32)
        lists = [pa.ListArray.from_arrays(pa.array(ends), pa.array(x)) for x in ((found % len(vocabulary)).astype(np.int32), uses)]
        return pa.record_batch([batch.column("doc"), pa.array(np.diff(at)), *lists], ["doc", "n", "terms", "uses"])

    return map_texts(docs, run, "doc long, n long, terms array<int>, uses array<long>")


class _Search:
    """The best documents for each query among those seen so far."""

    def __init__(self, queries: Queries, weights: np.ndarray, most: int):
        # Terms with high weights first: few documents have them, and these score high.
        self.terms = [t[np.argsort(-weights[t], kind="stable")] for t in queries.terms]
        self.weights, self.most = weights, most
        self.best = [np.zeros((2, 0), np.int64) for _ in self.terms]
        self.users: dict[int, list[tuple[int, int]]] = {}
        for query, terms in enumerate(self.terms):
            for place, term in enumerate(terms.tolist()):
                self.users.setdefault(term, []).append((query, place))

    def add(self, ids: np.ndarray, values: np.ndarray) -> None:
        """Look at documents, given by their ids and each term's contribution in each of them."""
        # Each document goes to the most similar of some documents taken at random; similar ones then stand together.
        lengths = np.maximum(np.linalg.norm(values, axis=1, keepdims=True), 1)
        chosen = np.random.default_rng(len(ids)).permutation(len(ids))[: -(-len(ids) // BLOCK)]
        order = np.argsort((values @ (values[chosen] / lengths[chosen]).T).argmax(axis=1), kind="stable")
        ids, values = ids[order], values[order]
        highest = values.max(axis=0).astype(float) * self.weights
        term, doc = np.nonzero(values.T)
        holders = np.split(doc, np.searchsorted(term, np.arange(1, values.shape[1])))
        # Documents that have none of the terms before a place score no more than the rest of the terms can give.
        rest = [np.cumsum(highest[terms][::-1])[::-1] for terms in self.terms]
        lists: dict[int, tuple] = {}
        for query, terms in enumerate(self.terms):
            seen = np.zeros(len(ids), bool)
            for place, term in enumerate(terms.tolist()):
                if rest[query][place] < self.least(query):
                    break
                docs = holders[term]
                if not len(docs):
                    continue
                if term not in lists:
                    lists[term] = self.summarised(term, docs, values, rest)
                starts, columns, summary = lists[term]
                later = terms[place:]  # documents with an earlier term have been looked at
                open = summary[:, np.searchsorted(columns, later)] @ self.weights[later] >= self.least(query)
                fresh = docs[np.repeat(open, np.diff(starts, append=len(docs)))]
                fresh = fresh[~seen[fresh]]
                seen[fresh] = True
                if len(fresh):
                    self.keep(query, values[np.ix_(fresh, terms)].astype(float) @ self.weights[terms], ids[fresh])

    def summarised(self, term: int, docs: np.ndarray, values: np.ndarray, rest: list[np.ndarray]) -> tuple:
        """The blocks of a term's documents: their starts, and the highest contribution in each of the terms that queries may still need."""
        needed = [self.terms[query][place:] for query, place in self.users[term] if rest[query][place] >= self.least(query)]
        starts, columns = np.arange(0, len(docs), BLOCK), np.unique(np.concatenate(needed))
        return starts, columns, np.maximum.reduceat(values[np.ix_(docs, columns)], starts, axis=0)

    def least(self, query: int) -> int:
        """The score that a document needs to be among the best."""
        best = self.best[query]
        return best[0, -1] if best.shape[1] == self.most else 1

    def keep(self, query: int, scores: np.ndarray, ids: np.ndarray) -> None:
        good = scores >= self.least(query)
        both = np.concatenate([self.best[query], np.stack([scores[good].astype(np.int64), ids[good]])], axis=1)
        self.best[query] = both[:, np.lexsort((both[1], -both[0]))[: self.most]]


def _found(postings: DataFrame, queries: Queries, weights: np.ndarray, n_docs: int, n_terms: int, most: int) -> DataFrame:
    """The best documents of every task: (query, doc, score)."""
    width = len(queries.vocabulary)
    height = max(BLOCK, CELLS // width)

    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
        held: list[pa.RecordBatch] = []
        for batch in batches:
            for at in range(0, len(batch), height):
                held.append(batch.slice(at, height))
                if sum(map(len, held)) >= height:
                    yield pa.Table.from_batches(held)
                    held = []
        if held:
            yield pa.Table.from_batches(held)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        search = _Search(queries, weights, most)
        for piece in pieces(batches):
            terms, uses = (piece[c].combine_chunks() for c in ("terms", "uses"))
            doc = np.repeat(np.arange(len(piece)), terms.value_lengths().to_numpy())
            tf = uses.flatten().to_numpy()
            length = 50 + 50 * piece["n"].to_numpy() * n_docs // n_terms
            values = np.zeros((len(piece), width), np.float32)  # whole numbers below 1,000,000 are exact
            values[doc, terms.flatten().to_numpy()] = 1_000_000_000 * tf // (1000 * tf + 20 * length[doc])
            search.add(piece["doc"].to_numpy(), values)
        for query, (scores, ids) in enumerate(search.best):
            yield pa.record_batch([pa.array(np.full(len(ids), query)), pa.array(ids), pa.array(scores)], ["query", "doc", "score"])

    return postings.mapInArrow(run, "query long, doc long, score long")


def rank_documents(
    docs: DataFrame, queries: DataFrame, most: int = 50, id: str = "doc_id", text: str = "text", query_id: str = "item_id", query_text: str = "text",
) -> DataFrame:
    """The `most` documents with the highest scores for each query: the query's id, rank (from 1), the document's id and its score.

    Terms are runs of ASCII letters and digits and of all other characters
    beyond ASCII, A-Z in lower case.  A term weighs the more, the fewer
    documents have it: w = floor(1000 * ln((2N + 2) / (2 df + 1))).  It adds
    w * (10**9 tf div (1000 tf + 20 m)) to the score of a document that has it
    tf times, where m = 50 + (50 n N div L) grows with the document's number
    of terms n; N counts the documents with terms, and L all their terms.
    Equal scores come in the order of ids, null last.

    Null and empty texts have no terms and are never found; a query without
    terms finds nothing.  Queries that share an id are one query with the
    terms of all.  Rows that share a document id are ranked each by itself.
    """
    last = np.iinfo(np.int64).max
    rows = docs.select(F.coalesce(F.col(id).cast("long"), F.lit(last)).alias("doc"), F.col(text).alias("text"))
    schema = StructType([StructField("query", LongType()), StructField(query_id, queries.schema[query_id].dataType)])
    spark, out = docs.sparkSession, []
    for block in query_blocks(queries, query_id, query_text):
        postings = written(_postings(rows, block.vocabulary), "postings")
        n_docs, n_terms = postings.agg(F.count_if(F.col("n") > 0), F.sum("n")).first()
        held = dict(postings.select(F.explode("terms").alias("term")).groupBy("term").count().collect())
        df = np.array([held.get(term, 0) for term in range(len(block.vocabulary))])
        weights = np.floor(1000 * np.log((2 * n_docs + 2) / (2 * df + 1)))
        found = _found(postings, block, weights, n_docs, n_terms or 1, most).withColumn("group", F.spark_partition_id() % GROUPS)
        for keys in (["query", "group"], ["query"]):
            found = found.withColumn("rank", F.row_number().over(Window.partitionBy(*keys).orderBy(F.desc("score"), "doc"))).where(F.col("rank") <= most)
        ids = spark.createDataFrame(list(enumerate(block.ids)), schema)
        out.append(written(found.join(ids, "query").select(query_id, "rank", F.when(F.col("doc") < last, F.col("doc")).alias(id), "score"), "ranked"))
    if not out:
        return spark.createDataFrame([], StructType([schema[1], StructField("rank", IntegerType()), StructField(id, LongType()), StructField("score", LongType())]))
    return functools.reduce(DataFrame.union, out)
