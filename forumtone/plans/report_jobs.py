"""The five sentiment reports, and the whole chain from tables to report files.

``write_reports`` takes any scored frame with the columns ``comment_timestamp``,
``state``, ``comment_score``, ``submission_score``, ``pos`` and ``neg`` and
writes the overall, daily, per-state, per-comment-score and per-story-score
reports as one headed CSV file each.  ``sentiment_report_job`` builds that
frame end to end: train (or reuse) the model, keep each comment's latest
crawled version, attach its story, filter, score, stage the narrow scored
table, and report.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forumtone.functions.time import epoch_day
from forumtone.operators import filters, joins
from forumtone.operators.versions import latest_versions
from forumtone.plans import training as M
from forumtone.plans.scoring import score_comments
from forumtone.session import run_folder
from forumtone.sources import dumps, label_csv
from forumtone.sources.staging import save_bucketed_table, stage_parquet
from forumtone.sources.tables import TableFolder

#: Comment versions in a bucket of the staged copy, on average.
ROWS_PER_BUCKET = 2_000_000
#: The reports, by the column that each one groups by; the first is one row over all comments.
REPORTS = {
    "all_posts": None,
    "all_days": "day",
    "all_states": "state",
    "all_comment_score": "comment_score",
    "all_submission_score": "submission_score",
}
REPORT_COLUMNS = "key string, n_comments bigint, Positive double, Negative double"


def report_rows(scored: DataFrame, regions: DataFrame, tz: str = "UTC") -> DataFrame:
    """All five reports of a scored frame: report, key (as text), n_comments, Positive, Negative.

    One pass: each comment counts once in every report, and the counts are
    combined before the shuffle.  A state that is not in ``regions`` counts in
    the other reports only.  ``all_posts`` has its row (key NULL) even over no
    comments, with NULL shares.
    """
    names = regions.select(F.col("value").alias("region")).where("region IS NOT NULL").distinct()
    rows = scored.withColumn("day", epoch_day("comment_timestamp", tz)).join(names, F.col("state") == F.col("region"), "left")
    entries = [
        F.when(F.lit(True) if column != "state" else F.col("region").isNotNull(), F.struct(F.lit(name).alias("report"), F.col(column).cast("string").alias("key")))
        for name, column in REPORTS.items() if column
    ]
    rows = rows.select(F.explode(F.array_compact(F.array(*entries))).alias("entry"), *[(F.col(c) == 1).cast("long").alias(c) for c in ("pos", "neg")])
    groups = rows.groupBy("entry").agg(F.count("*").alias("n"), F.sum("pos").alias("pos"), F.sum("neg").alias("neg")).select("entry.*", "n", "pos", "neg")
    # Every comment has a day, so the days add up to all comments.
    total = groups.where("report = 'all_days'").agg(F.coalesce(F.sum("n"), F.lit(0)).alias("n"), F.sum("pos").alias("pos"), F.sum("neg").alias("neg"))
    both = groups.unionByName(total.select(F.lit("all_posts").alias("report"), F.lit(None).cast("string").alias("key"), "n", "pos", "neg"))
    return both.select("report", "key", F.col("n").alias("n_comments"), F.try_divide("pos", "n").alias("Positive"), F.try_divide("neg", "n").alias("Negative"))


def write_reports(scored: DataFrame, regions: DataFrame, out_folder: str, tz: str = "UTC") -> DataFrame:
    """Write the five reports, each as one headed CSV file in ``out_folder/report=<name>``.

    Returns the reports read back from their files, so using them afterwards
    does not compute them again.
    """
    report_rows(scored, regions, tz).repartition("report").write.partitionBy("report").option("header", True).csv(out_folder)
    return read_reports(scored.sparkSession, out_folder)


def read_reports(spark: SparkSession, out_folder: str) -> DataFrame:
    """The reports in ``out_folder``, in one frame: report, key, n_comments, Positive, Negative."""
    rows = spark.read.schema(f"{REPORT_COLUMNS}, report string").option("header", True).csv(out_folder)
    return rows.select("report", "key", "n_comments", "Positive", "Negative")


def scored_latest_comments(
    spark: SparkSession, comments: DataFrame, submissions: DataFrame, model_path: str
) -> DataFrame:
    """Each comment's latest version, story-joined, filtered and scored; staged as Parquet.

    Story id and both vote scores are carried through the story join, so the
    score reports need no further joins.
    """
    latest = latest_versions(comments.select("id", "link_id", "created_utc", "body", "retrieved_on", "score"))
    stories = joins.join_comment_stories(latest, submissions, carry=("story_id", "comment_score", "submission_score"))
    scored = score_comments(
        M.load_model(model_path), filters.scorable(stories), keep=("story_id", "comment_score", "submission_score")
    )
    narrow = scored.select("id", "comment_timestamp", "state", "story_id", "comment_score", "submission_score", "pos", "neg")
    return stage_parquet(narrow, f"{run_folder(spark, 'scored_latest')}/scored")


def reports_from_dumps(
    spark: SparkSession, comment_dump: str, story_dump: str, label_csv_path: str, spellings: DataFrame, regions: DataFrame
) -> DataFrame:
    """The whole chain from the two JSON-lines dumps and the label CSV to the five reports, in one frame."""
    base = run_folder(spark, "ingested")
    comments = dumps.ingest_comment_dump(spark, comment_dump, f"{base}/comments")
    stories = dumps.ingest_submission_dump(spark, story_dump, f"{base}/submissions")
    labels = label_csv.ingest_label_csv(spark, label_csv_path, f"{base}/labels")
    # As in the label table, labels are text from here on.
    labels = labels.select("Input_id", *[F.col(c).cast("string").alias(c) for c in label_csv.LABEL_COLUMNS])
    return reports_from_tables(spark, comments, stories, labels, spellings, regions)


def sentiment_report_job(spark: SparkSession, folder: str) -> DataFrame:
    """The whole chain from a folder of tables to the five reports, in one frame."""
    t = TableFolder(spark, folder)
    return reports_from_tables(spark, t.comments, t.submissions, t.stance_labels, t.contraction_spellings, t.state_names)


def reports_from_tables(
    spark: SparkSession, comments: DataFrame, stories: DataFrame, labels: DataFrame, spellings: DataFrame, regions: DataFrame
) -> DataFrame:
    """Stage, train, score and report in one run; returns the five reports in one frame.

    Comments and labels are staged once as tables bucketed by comment id, so
    the label join and the latest-version selection read co-located buckets
    instead of shuffling the comment table again.  The model is trained on
    the staged copies and saved below the shared root.
    """
    from forumtone.plans import model_jobs

    base = run_folder(spark, "report_job")
    buckets = max(spark.sparkContext.defaultParallelism, -(-comments.count() // ROWS_PER_BUCKET))
    comments = save_bucketed_table(
        comments.select("id", "link_id", "created_utc", "body", "retrieved_on", "score"),
        "staged_comment_versions", f"{base}/comments", "id", buckets, mode="overwrite",
    )
    labels = save_bucketed_table(
        labels, "staged_stance_labels", f"{base}/labels", "Input_id", buckets, mode="overwrite"
    )
    mapping, rows = model_jobs.training_rows_from(spark, labels, comments, spellings)
    data = model_jobs.TrainingData(mapping, M.split_train_test(rows))
    model_path, _, _ = model_jobs.train_and_save(spark, data)
    scored = scored_latest_comments(spark, comments, stories, model_path)
    return write_reports(scored, regions, f"{base}/reports")
