"""Explicit schemas of the comment, story and label relations, and a folder loader."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import (
    BooleanType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
)


def _schema(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(n, t, True) for n, t in fields])


S, L, B = StringType(), LongType(), BooleanType()

# The 23 fields of a comment dump record; a field absent from a record is NULL.
COMMENT_SCHEMA = _schema(
    ("id", S), ("body", S), ("link_id", S), ("created_utc", L), ("score", L), ("author", S),
    ("parent_id", S), ("subreddit", S), ("subreddit_id", S), ("controversiality", L), ("gilded", L),
    ("retrieved_on", L), ("edited", S), ("stickied", B), ("can_gild", B), ("is_submitter", B),
    ("permalink", S), ("collapsed", B), ("subreddit_type", S), ("can_mod_post", B),
    ("author_flair_text", S), ("author_flair_css_class", S), ("author_cakeday", B),
)

# The 16 fields of a story dump record.
SUBMISSION_SCHEMA = _schema(
    ("id", S), ("title", S), ("author", S), ("author_flair_text", S), ("score", L), ("created_utc", L),
    ("retrieved_on", L), ("num_comments", L), ("subreddit", S), ("subreddit_id", S), ("domain", S),
    ("url", S), ("is_self", B), ("selftext", S), ("over_18", B), ("stickied", B),
)

# Hand labels as read from their CSV: every column is text.
LABEL_TEXT_SCHEMA = _schema(("Input_id", S), ("labeldem", S), ("labelgop", S), ("labeldjt", S))

REPORT_SCHEMAS = {
    "overall": "pos_perc double, neg_perc double",
    "by_day": "date date, Positive double, Negative double",
    "by_region": "state string, Positive double, Negative double",
    "by_comment_score": "comment_score bigint, Positive double, Negative double",
    "by_story_score": "submission_score bigint, Positive double, Negative double",
}

OUTLINE_SCHEMA = _schema(("region", S), ("piece", L), ("point_order", L), ("lon", DoubleType()), ("lat", DoubleType()))


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read table ``name`` stored as ``<folder>/<name>.parquet``."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


class TableFolder:
    """The relations of one data folder, read lazily by name.

    ``comments``, ``submissions``, ``stance_labels``, ``state_names``,
    ``state_outlines`` and ``contraction_spellings`` are the inputs of the
    sentiment jobs.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        return read_table(self.spark, self.folder, name)
