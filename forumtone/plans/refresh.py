"""Nightly refresh of the sentiment reports from newly crawled comments.

The job keeps one narrow row for each comment it has seen: its latest crawl
time, whether that version counts in the reports, and its flags and report
keys.  A run scores only versions that are newer than those, merges them and
writes the five reports again from the narrow table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forumtone.operators import filters, joins
from forumtone.operators.versions import latest_versions, merge_latest, read_latest_table, read_state
from forumtone.plans import training as M
from forumtone.plans.report_jobs import read_reports, write_reports
from forumtone.plans.scoring import score_comments
from forumtone.session import run_folder
from forumtone.sources.staging import stage_parquet

CARRY = ("comment_score", "submission_score")


def unseen_versions(comments: DataFrame, seen: DataFrame | None) -> DataFrame:
    """The latest version of each comment, where it is newer than the one in ``seen`` (id, retrieved_on)."""
    new = latest_versions(comments.select("id", "link_id", "created_utc", "body", "retrieved_on", "score"))
    if seen is None:
        return new
    seen = seen.select("id", F.col("retrieved_on").alias("seen_crawl"))
    return new.join(seen, "id", "left").where("seen_crawl IS NULL OR retrieved_on > seen_crawl").drop("seen_crawl")


def refresh_reports(
    spark: SparkSession, table_dir: str, comments: DataFrame, submissions: DataFrame, regions: DataFrame, model_path: str, tz: str = "UTC"
) -> DataFrame:
    """Take in a batch of crawled comments and return the reports as they now are.

    ``table_dir`` holds what the job keeps between runs; a new folder starts
    afresh.  The reports are the same however the comments are cut into
    batches, and a batch that comes again changes nothing.  Each run writes
    the report files into a folder of its own, which ``current_reports`` reads
    from then on, so readers never meet half a set.
    """
    new = unseen_versions(comments, read_latest_table(spark, table_dir, comments.select("id")))
    stories = filters.scorable(joins.join_comment_stories(new, submissions, carry=CARRY))
    scored = score_comments(M.load_model(model_path), stories, keep=CARRY)
    scored = scored.select("id", "comment_timestamp", "state", *CARRY, "pos", "neg", F.lit(True).alias("counts"))
    # A new version that may not be scored still takes the place of the old one.
    rows = new.select("id", "retrieved_on").join(scored, "id", "left")
    rows = stage_parquet(rows, f"{run_folder(spark, 'refreshed_comments')}/scored")
    table = merge_latest(spark, table_dir, rows)
    return write_reports(table.where("counts"), regions, _reports_dir(spark, table_dir), tz)


def _reports_dir(spark: SparkSession, table_dir: str) -> str:
    return f"{table_dir}/reports/{read_state(spark, table_dir)['merges']:010d}"


def current_reports(spark: SparkSession, table_dir: str) -> DataFrame:
    """The reports that the last run of ``refresh_reports`` wrote."""
    return read_reports(spark, _reports_dir(spark, table_dir))
