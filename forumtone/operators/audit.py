"""Audits and decompositions of the wide comment and label tables.

The dump repeats community names next to community ids and author details on
every comment.  These jobs check the stated functional dependencies and split
the wide table into deduplicated dimensions and a fact table.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forumtone.functions.hashing import unit_hash

SUBREDDIT_COLUMNS = ("subreddit_id", "subreddit")
AUTHOR_COLUMNS = ("author", "can_gild", "link_id", "author_flair_text", "author_flair_css_class", "author_cakeday")
FACT_COLUMNS = (
    "id", "author", "subreddit_id", "stickied", "score", "retrieved_on", "permalink",
    "parent_id", "is_submitter", "gilded", "edited", "created_utc", "body",
)


def _value_pairs(df: DataFrame, lhs: str, rhs: Sequence[str]) -> DataFrame:
    """Distinct (lhs_value, rhs column name, value) triples; NULL is a value of its own."""
    stacked = df.select(
        F.col(lhs).cast("string").alias("lhs_value"),
        F.explode(F.array(*[
            F.struct(F.lit(c).alias("rhs"), F.col(c).cast("string").alias("value")) for c in rhs
        ])).alias("__p"),
    ).select("lhs_value", "__p.rhs", "__p.value")
    # Distinct first: a partial aggregate per map task collapses the rows of a
    # hot key before the shuffle, so a bot posting a third of all comments
    # costs one row per task and value.
    return stacked.distinct()


def dependency_violations(df: DataFrame, lhs: str, rhs: Sequence[str], skip_null_lhs: bool = True) -> DataFrame:
    """Keys that break ``lhs -> rhs``: one row per (lhs value, rhs column) with >1 values.

    Values compare as exact text; NULL counts as one value of its own.
    Output: lhs_value, rhs, n_values.
    """
    pairs = _value_pairs(df.where(F.col(lhs).isNotNull()) if skip_null_lhs else df, lhs, rhs)
    counted = pairs.groupBy("lhs_value", "rhs").agg(F.count(F.lit(1)).alias("n_values"))
    return counted.where(F.col("n_values") > 1)


def label_dependency_violations(
    labels: DataFrame, key: str = "Input_id", columns: Sequence[str] = ("labeldem", "labelgop", "labeldjt")
) -> DataFrame:
    """Labelled ids whose rows disagree on a label column.

    Output: Input_id, column, n_values, n_rows (the id's number of rows).
    Exact repeats break nothing; single-row ids never appear.
    """
    bad = dependency_violations(labels, key, columns)
    rows = labels.groupBy(F.col(key).cast("string").alias("lhs_value")).agg(F.count(F.lit(1)).alias("n_rows"))
    return bad.join(rows, "lhs_value").select(
        F.col("lhs_value").alias(key), F.col("rhs").alias("column"), "n_values", "n_rows"
    )


def comment_dependency_violations(comments: DataFrame) -> DataFrame:
    """Community ids with several names, and authors with several flairs.

    Output: lhs ('subreddit_id' or 'author'), lhs_value, rhs, n_values.
    A NULL author is skipped; '[deleted]' is an author like any other.
    """
    by_community = dependency_violations(comments, "subreddit_id", ["subreddit"]).withColumn("lhs", F.lit("subreddit_id"))
    by_author = dependency_violations(comments, "author", ["author_flair_text"]).withColumn("lhs", F.lit("author"))
    return by_community.unionByName(by_author).select("lhs", "lhs_value", "rhs", "n_values")


def subreddit_dimension(comments: DataFrame) -> DataFrame:
    """Distinct (subreddit_id, subreddit) pairs."""
    return comments.select(*SUBREDDIT_COLUMNS).distinct()


def author_dimension(comments: DataFrame) -> DataFrame:
    """Distinct combinations of the author-related columns; NULLs group together."""
    return comments.select(*AUTHOR_COLUMNS).distinct()


def comment_facts(comments: DataFrame) -> DataFrame:
    """The per-comment fact columns, one row per distinct crawled version.

    Versions equal on ``(id, retrieved_on)`` are exact copies, so a hash
    ``distinct`` over the fact columns collapses them without a sort.
    """
    return comments.select(*FACT_COLUMNS).distinct()


def sample_by_key(df: DataFrame, key: str = "id", fraction: float = 0.02, seed: str = "0") -> DataFrame:
    """Keep rows whose key hashes below ``fraction``; all rows of a key go together.

    Repeatable across runs and partitionings, unlike ``DataFrame.sample``.
    """
    return df.where(unit_hash(key, seed) < F.lit(fraction))
