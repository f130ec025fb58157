"""From raw documents to training token files: quality, near-duplicates, benchmark leaks, source mix, encoding.

Each stage takes (spark, docs, folder) and returns the documents that it keeps;
`run` writes every stage's result and hands it to the next one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forumtone.llm.decontamination import leaked_passages
from forumtone.llm.jobs import WORD_END, WORD_TOKENIZER, tokenizer_file
from forumtone.llm.mixing import mix_sources
from forumtone.llm.near_duplicates import near_duplicates
from forumtone.llm.quality import fit_quality, quality_score
from forumtone.llm.stages import written
from forumtone.llm.token_files import token_index, write_tokens
from forumtone.session import run_folder

#: For stages that hold whole texts: a third smaller than with Spark's default, and all of them stay until the end.
TEXT_COMPRESSION = "zstd"


def numbered(docs: DataFrame, name: str) -> DataFrame:
    """The documents as (row, doc), where row tells every two rows apart, also those with equal or null ids.

    They are written once, so that a row has the same number wherever it is read.
    """
    return written(docs.select(F.monotonically_increasing_id().alias("row"), F.struct("*").alias("doc")), name, TEXT_COMPRESSION)


def keep_good_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that the quality classifier scores below one half."""
    model = fit_quality(docs, spark.read.parquet(f"{folder}/labels.parquet"))
    return docs.where(quality_score(model, F.col("text")) >= 0.5)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near-duplicates: that with the smallest id, null last."""
    rows = numbered(docs, "near-duplicate-rows")
    group = near_duplicates(rows.select("row", "doc.text"), id="row").select("row", "component_id")
    order = F.struct(F.col("doc.doc_id").isNull().alias("unnamed"), "doc.doc_id", F.xxhash64("doc.text").alias("version"), "row")
    first = rows.select("row", order.alias("order")).join(group, "row").groupBy("component_id").agg(F.min("order").alias("first"))
    return rows.join(first.select("first.row"), "row", "left_semi").select("doc.*")


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that hold a passage of a benchmark item."""
    rows = docs.select(F.xxhash64("text").alias("version"), F.struct("*").alias("doc"))
    leaks = leaked_passages(rows.select("version", "doc.text"), spark.read.parquet(f"{folder}/benchmark.parquet"), id="version")
    return rows.join(leaks, "version", "left_anti").select("doc.*")


def mix_to_weights(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Repeat or leave out documents so that each source gives its share of words."""
    rows = numbered(docs, "mixing-rows")
    taken = mix_sources(rows.select("row", "doc.doc_id", "doc.text", "doc.source"), carry=("row",)).where("taken > 0")
    mixed = rows.join(taken.select("row", (F.col("taken") / F.col("size")).cast("int").alias("times")), "row")
    return mixed.select("doc", F.explode(F.sequence(F.lit(1), "times"))).select("doc.*")


def encode(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Write the documents as compressed token files, and list where each one is."""
    path = f"{run_folder(spark, 'token-files')}/tokens"
    write_tokens(docs, path, tokenizer_file(WORD_TOKENIZER), WORD_END)
    return token_index(spark, path)


STAGES = [
    ("quality", keep_good_quality),
    ("near_duplicates", drop_near_duplicates),
    ("benchmark_leaks", drop_benchmark_leaks),
    ("source_mix", mix_to_weights),
    ("token_files", encode),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents of a folder of tables; the result lists the encoded documents."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, folder), f"pipeline-{name}", TEXT_COMPRESSION)
    return docs
