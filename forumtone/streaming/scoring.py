"""Score comments as they arrive, joined to their stories, into a Parquet sink."""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forumtone.operators import filters
from forumtone.operators.filters import story_key
from forumtone.plans.scoring import score_comments
from forumtone.streaming.ingest import read_dump_stream, read_sink, run_to_end

SCORED_SCHEMA = (
    "id string, comment_timestamp bigint, title string, state string, comment_body string, "
    "pos_probability double, neg_probability double, pos double, neg double"
)


def scored_stream(comments: DataFrame, submissions: DataFrame, model: PipelineModel) -> DataFrame:
    """Join each arriving comment to its (static) story, filter and score it.

    A stream-static inner join: comments whose story is absent vanish, as in
    the batch job.  Each record is scored on its own, so the stream needs no
    state beyond the source offsets.  A story table too large to broadcast
    is joined by a shuffle in every micro-batch.
    """
    keyed = story_key(comments.select("id", "link_id", "created_utc", "body"))
    stories = submissions.select(F.col("id").alias("__sid"), "title", F.col("author_flair_text").alias("state"))
    joined = keyed.join(stories, keyed["story_id"] == stories["__sid"], "inner")
    rows = joined.select(
        "id",
        joined["created_utc"].alias("comment_timestamp"),
        joined["body"].alias("comment_body"),
        "title",
        "state",
    )
    return score_comments(model, filters.scorable(rows))


def score_comment_stream(
    spark: SparkSession,
    source_dir: str,
    submissions: DataFrame,
    model: PipelineModel,
    sink_dir: str,
    checkpoint_dir: str,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Score every available arriving file into the Parquet sink, then return the sink."""
    stream = read_dump_stream(spark, source_dir, max_files_per_trigger=max_files_per_trigger)
    run_to_end(scored_stream(stream, submissions, model), sink_dir, checkpoint_dir)
    return read_sink(spark, sink_dir, SCORED_SCHEMA)
