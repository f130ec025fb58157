"""The corpus operators applied to a folder of tables: documents, labels, benchmark and embeddings.

Each job takes the session and the folder, and covers the whole table
documents.parquet or embeddings.parquet.  Tokenizer files come from the folder that the environment
variable TOKENIZER_DIR names, unless given.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from forumtone.llm.decontamination import leaked_passages
from forumtone.llm.embedding_groups import embedding_groups
from forumtone.llm.exact_duplicates import exact_duplicates
from forumtone.llm.hard_negatives import hard_negatives
from forumtone.llm.lexical_search import rank_documents
from forumtone.llm.mixing import mix_sources
from forumtone.llm.near_duplicates import near_duplicates
from forumtone.llm.quality import fit_quality, quality_score
from forumtone.llm.repeated_bytes import remove_repeated_bytes
from forumtone.llm.repeated_passages import remove_repeated_passages
from forumtone.llm.secrets import BASE_RULES, find_secrets
from forumtone.llm.token_counts import count_tokens
from forumtone.llm.token_files import token_index, write_tokens
from forumtone.session import run_folder

WORD_TOKENIZER, WORD_END = "word_bpe_49k.json", 2
PIECE_TOKENIZER, TOKEN_LIMIT = "piece_bpe_32k.model", 4096


def tokenizer_file(name: str, folder: str | None = None) -> str:
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def secret_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets in each document: counts of the base kinds, a digest of their spans, and all spans."""
    found = find_secrets(_table(spark, folder, "documents"))
    kinds = [rule.kind for rule in BASE_RULES]

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def of(*kinds: str) -> Column:
        return F.filter("found", lambda s: s["kind"].isin(*kinds))

    counts = [F.size(of(kind)).cast("long").alias(f"n_{kind}") for kind in kinds]
    return found.select("doc_id", *counts, F.sha2(listed(of(*kinds)), 256).alias("base_sha256"), listed(F.col("found")).alias("spans"))


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share 85% of their three-word shingles, with the smallest id of each."""
    return near_duplicates(_table(spark, folder, "documents"), shingle=3, percent=85)


def encoded_corpus(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """Write all documents as compressed token files, and list from these where each one is."""
    path = f"{run_folder(spark, 'token-files')}/tokens"
    write_tokens(_table(spark, folder, "documents"), path, tokenizer_file(WORD_TOKENIZER, tokenizers), WORD_END)
    return token_index(spark, path)


def _held_out(id: str) -> Column:
    """A third of all ids, on which no model is fitted."""
    return F.crc32(F.col(id).cast("string")) % 3 == 1


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """How likely each document is of good quality; labels of a third of the ids are held out of the fit."""
    docs, labels = _table(spark, folder, "documents"), _table(spark, folder, "labels")
    model = fit_quality(docs, labels.where(~_held_out("doc_id")))
    scored = docs.select("doc_id", _held_out("doc_id").alias("held_out"), quality_score(model, F.col("text")).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that hold passages of benchmark items: one row per document and item, with the words covered."""
    found = leaked_passages(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))
    return found.select("doc_id", F.col("item").alias("item_id"), F.col("start").alias("start_word"), F.col("end").alias("end_word"), F.col("equal").alias("equal_words"))


def token_counts(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """Bytes and tokens of each document, and whether it is longer than a training sequence."""
    return count_tokens(_table(spark, folder, "documents"), tokenizer_file(PIECE_TOKENIZER, tokenizers), TOKEN_LIMIT)


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Words that a training mix takes of each document, with sources weighted 5, 2 and 1 in turn."""
    return mix_sources(_table(spark, folder, "documents"))


def passages_removed(spark: SparkSession, folder: str) -> DataFrame:
    """Each document without passages of 50 words that an earlier one has: counts and a digest of what stays."""
    cut = remove_repeated_passages(_table(spark, folder, "documents"))
    return cut.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))


def byte_strings_removed(spark: SparkSession, folder: str) -> DataFrame:
    """Each document without 400-byte strings that occur elsewhere: counts and a digest of what stays."""
    cut = remove_repeated_bytes(_table(spark, folder, "documents"))
    return cut.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def exact_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of identical documents; the later half of the ids arrives as a new batch on top of the earlier half."""
    docs = _table(spark, folder, "documents")
    middle = docs.agg(F.floor((F.min("doc_id") + F.max("doc_id")) / 2)).first()[0] or 0
    late = F.coalesce(F.col("doc_id") > middle, F.lit(False))
    return exact_duplicates(docs.where(~late), docs.where(late))


def near_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of embeddings of the same label with a cosine of 0.98 or more, and the links of each."""
    return embedding_groups(_table(spark, folder, "embeddings"))


def benchmark_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """The 50 documents that share the most telling words with each benchmark item."""
    return rank_documents(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))


def mined_negatives(spark: SparkSession, folder: str) -> DataFrame:
    """Hard negatives for every hundredth vector; every seventh vector has a wrong label, as noisy labels would."""
    label = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    return hard_negatives(_table(spark, folder, "embeddings").withColumn("label", label), F.col("vec_id") % 100 == 0)
