"""Joins between comments, stories, labels and the small region tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forumtone.operators.filters import story_key

def attach_labels(labels: DataFrame, comments: DataFrame, key: str = "Input_id", body: str = "body") -> DataFrame:
    """Inner join of label rows to the text of the comments they label.

    One row per matching pair, so an id labelled twice, or a comment crawled
    twice, multiplies.  Labels are a few percent of the comments; adaptive
    execution turns the join into a broadcast when the label side is small
    and keeps a shuffle join otherwise.  Ids carry no hot key.
    """
    c = comments.select(F.col("id").alias("__cid"), F.col(body).alias("comment_body"), *[
        F.col(x) for x in ("retrieved_on", "score") if x in comments.columns
    ])
    joined = labels.join(c, labels[key] == c["__cid"], "inner")
    return joined.drop("__cid")


def join_comment_stories(
    comments: DataFrame,
    submissions: DataFrame,
    flair_col: str = "author_flair_text",
    carry: tuple[str, ...] = (),
) -> DataFrame:
    """Attach each comment to its story: title, and the story author's flair as ``state``.

    The story id is ``link_id`` without ``t3_``; comments whose story is
    absent vanish.  Submission ids are unique, so no rows are added.  A hot
    story (a long discussion thread) is split over several tasks by Spark's
    adaptive skew join.  Output: id, comment_timestamp, comment_body, title,
    state, then any ``carry`` columns (``story_id``, ``comment_score``,
    ``submission_score`` and comment columns such as ``retrieved_on``).
    """
    keyed = story_key(comments.select("id", "link_id", "created_utc", "body", *[
        c for c in ("retrieved_on", "score") if c in comments.columns
    ]))
    stories = submissions.select(
        F.col("id").alias("__sid"),
        F.col("title"),
        F.col(flair_col).alias("state"),
        F.col("score").alias("submission_score"),
    )
    joined = keyed.join(stories, keyed["story_id"] == stories["__sid"])
    extra = {
        "story_id": F.col("story_id"),
        "comment_score": F.col("score"),
        "submission_score": F.col("submission_score"),
        "retrieved_on": F.col("retrieved_on"),
        "created_utc": F.col("created_utc"),
    }
    return joined.select(
        "id",
        F.col("created_utc").alias("comment_timestamp"),
        F.col("body").alias("comment_body"),
        "title",
        "state",
        *[extra[c].alias(c) for c in carry],
    )


def keep_known_regions(df: DataFrame, regions: DataFrame, state_col: str = "state", name_col: str = "value") -> DataFrame:
    """Keep rows whose state equals an accepted region name exactly.

    A left-semi join, so each kept row appears once and repeated rows stay
    repeated.  Spark broadcasts the region list as long as it is small.
    """
    names = regions.select(F.col(name_col).alias("__region")).where(F.col("__region").isNotNull())
    return df.join(names, F.col(state_col) == F.col("__region"), "left_semi")


def cover_regions(
    report: DataFrame,
    outlines: DataFrame,
    state_col: str = "state",
    region_col: str = "region",
) -> DataFrame:
    """Lay per-state shares onto every outline point; points without data get NULLs.

    A report row matches a region when its state, lower-cased, equals the
    region name.  The report has one row per state.
    """
    shares = report.select(
        F.lower(F.col(state_col)).alias("__region"),
        F.col("Positive"),
        F.col("Negative"),
    )
    joined = outlines.join(shares, F.col(region_col) == F.col("__region"), "left")
    return joined.select(
        F.col(region_col),
        "piece",
        "point_order",
        "lon",
        "lat",
        "Positive",
        "Negative",
        (F.col("Positive") - F.col("Negative")).alias("Difference"),
    )
