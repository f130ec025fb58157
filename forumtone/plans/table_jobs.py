"""Relational jobs over a folder of tables: filters, keys, joins, audits, samples.

Each function takes a session and the folder holding the tables and returns
a DataFrame.  Jobs whose result is meant to be reused save it as a catalog
table with its files in a fresh folder below the shared root (see
``forumtone.session``), and return the rows read back from that table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from forumtone.operators import audit, filters, joins
from forumtone.operators.versions import distinct_versions, merge_latest
from forumtone.session import run_folder
from forumtone.sources.staging import save_table
from forumtone.sources.tables import TableFolder

KEYS = ("id", "retrieved_on")
STORY_COLUMNS = ("id", "comment_timestamp", "comment_body", "title", "state")


def _versions(spark: SparkSession, folder: str, *cols: str) -> DataFrame:
    return distinct_versions(TableFolder(spark, folder).comments.select(*KEYS, *cols))


def binarize_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Every label row with 0/1 targets from the exact text of ``labeldjt``: for (1) positive, against (-1) negative."""
    labels = TableFolder(spark, folder).stance_labels
    return filters.binarize_labels(labels).select(
        "Input_id", "labeldem", "labelgop", "labeldjt", "positive", "negative"
    )


def drop_quoted(spark: SparkSession, folder: str) -> DataFrame:
    """Versions whose raw body is present and does not start with ``&gt`` (quoted replies dropped)."""
    return filters.drop_quoted(_versions(spark, folder, "body"))


def drop_sarcastic(spark: SparkSession, folder: str) -> DataFrame:
    """Versions whose raw body is present and does not contain ``/s`` (sarcasm tags dropped)."""
    return filters.drop_sarcastic(_versions(spark, folder, "body"))


def story_key(spark: SparkSession, folder: str) -> DataFrame:
    """Each version's story id: its ``link_id`` with every ``t3_`` removed."""
    return filters.story_key(_versions(spark, folder, "link_id"))


def epoch_to_date(spark: SparkSession, folder: str, tz: str = "UTC") -> DataFrame:
    """Each version's posting day in zone ``tz`` (default UTC), independent of the session zone."""
    return filters.epoch_to_date(_versions(spark, folder, "created_utc"), tz=tz)


def attach_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Label rows joined to comment text, saved as table ``labelled_comments``."""
    t = TableFolder(spark, folder)
    joined = joins.attach_labels(t.stance_labels, t.comments).select(
        "Input_id", "labeldem", "labelgop", "labeldjt", "comment_body"
    )
    return save_table(joined, "labelled_comments", run_folder(spark, "labelled_comments"), mode="overwrite")


def comment_stories(spark: SparkSession, folder: str) -> DataFrame:
    """Comments joined to their stories (title, and the story author's flair as ``state``)."""
    t = TableFolder(spark, folder)
    return joins.join_comment_stories(t.comments, t.submissions).select(*STORY_COLUMNS)


def join_comment_stories(spark: SparkSession, folder: str) -> DataFrame:
    """Comments with their story title and the story author's flair, saved as ``comment_stories``."""
    return save_table(
        comment_stories(spark, folder), "comment_stories", run_folder(spark, "comment_stories"), mode="overwrite"
    )


def scorable_comments(spark: SparkSession, folder: str) -> DataFrame:
    """Story-joined comments that may be scored, saved as ``scorable_comments``."""
    kept = filters.scorable(comment_stories(spark, folder))
    return save_table(kept, "scorable_comments", run_folder(spark, "scorable_comments"), mode="overwrite")


def keep_known_regions(spark: SparkSession, folder: str) -> DataFrame:
    """Story-joined comments whose state is exactly an accepted region name."""
    return joins.keep_known_regions(comment_stories(spark, folder), TableFolder(spark, folder).state_names)


def sample_corpus(spark: SparkSession, folder: str, fraction: float = 0.02, seed: str = "0") -> DataFrame:
    """A repeatable sample of the comment rows keyed by comment id (default 2%, seed '0')."""
    comments = TableFolder(spark, folder).comments.select("id", "retrieved_on", "link_id", "created_utc", "score", "body")
    return audit.sample_by_key(comments, "id", fraction, seed)


def check_label_dependencies(spark: SparkSession, folder: str) -> DataFrame:
    """Labelled ids whose rows disagree on a label column, with the number of values and rows."""
    return audit.label_dependency_violations(TableFolder(spark, folder).stance_labels)


def check_comment_dependencies(spark: SparkSession, folder: str) -> DataFrame:
    """Community ids with several names, and authors with several flairs."""
    return audit.comment_dependency_violations(TableFolder(spark, folder).comments)


def subreddit_dimension(spark: SparkSession, folder: str) -> DataFrame:
    """The distinct (subreddit_id, subreddit) pairs of the comment table."""
    return audit.subreddit_dimension(TableFolder(spark, folder).comments)


def author_dimension(spark: SparkSession, folder: str) -> DataFrame:
    """The distinct combinations of the author-related comment columns."""
    return audit.author_dimension(TableFolder(spark, folder).comments)


def comment_facts(spark: SparkSession, folder: str) -> DataFrame:
    """The per-comment fact columns, one row per distinct crawled version."""
    return audit.comment_facts(TableFolder(spark, folder).comments)


def upsert_comment_versions(spark: SparkSession, folder: str, table_dir: str | None = None) -> DataFrame:
    """Merge the comment dump into the latest-version table in ``table_dir`` (by default a new one)."""
    return merge_latest(spark, table_dir or run_folder(spark, "comment_versions"), TableFolder(spark, folder).comments)


# ---------------------------------------------------------------- reference SQL
#
# DuckDB statements over the tables registered as views under their own names.

_VERSIONS = "WITH v AS (SELECT DISTINCT id, retrieved_on, {cols} FROM comments) "
_STORIES = (
    "SELECT c.id, c.created_utc AS comment_timestamp, c.body AS comment_body, s.title, "
    "s.author_flair_text AS state FROM comments c JOIN submissions s ON s.id = replace(c.link_id, 't3_', '')"
)

BINARIZED_LABELS_SQL = (
    "SELECT Input_id, labeldem, labelgop, labeldjt, CASE WHEN labeldjt = '1' THEN 1 ELSE 0 END AS positive, "
    "CASE WHEN labeldjt = '-1' THEN 1 ELSE 0 END AS negative FROM stance_labels"
)
UNQUOTED_BODIES_SQL = _VERSIONS.format(cols="body") + (
    "SELECT id, retrieved_on, body FROM v WHERE body IS NOT NULL AND NOT starts_with(body, '&gt')"
)
UNTAGGED_BODIES_SQL = _VERSIONS.format(cols="body") + (
    "SELECT id, retrieved_on, body FROM v WHERE body IS NOT NULL AND NOT contains(body, '/s')"
)
STORY_KEYS_SQL = _VERSIONS.format(cols="link_id") + (
    "SELECT id, retrieved_on, link_id, replace(link_id, 't3_', '') AS story_id FROM v"
)
POSTING_DAYS_SQL = _VERSIONS.format(cols="created_utc") + (
    "SELECT id, retrieved_on, created_utc, DATE '1970-01-01' + CAST(floor(created_utc / 86400) AS INTEGER) AS date FROM v"
)
LABELLED_BODIES_SQL = (
    "SELECT l.Input_id, l.labeldem, l.labelgop, l.labeldjt, c.body AS comment_body "
    "FROM stance_labels l JOIN comments c ON l.Input_id = c.id"
)
COMMENT_STORIES_SQL = _STORIES
SCORABLE_COMMENTS_SQL = (
    f"SELECT * FROM ({_STORIES}) WHERE comment_body IS NOT NULL AND NOT starts_with(comment_body, '&gt') "
    "AND NOT contains(comment_body, '/s')"
)
KNOWN_REGION_STORIES_SQL = f"SELECT * FROM ({_STORIES}) WHERE state IN (SELECT value FROM state_names)"
KEYED_SAMPLE_SQL = (
    "SELECT id, retrieved_on, link_id, created_utc, score, body FROM comments "
    "WHERE CAST(('0x' || substr(md5('0:' || id), 1, 8)) AS UBIGINT) / 4294967296.0 < 0.02"
)
LABEL_CONFLICTS_SQL = (
    "WITH u AS (SELECT Input_id, 'labeldem' AS col, labeldem AS v FROM stance_labels "
    "UNION ALL SELECT Input_id, 'labelgop', labelgop FROM stance_labels "
    "UNION ALL SELECT Input_id, 'labeldjt', labeldjt FROM stance_labels), "
    "g AS (SELECT Input_id, col, count(DISTINCT v) + max(CASE WHEN v IS NULL THEN 1 ELSE 0 END) AS n_values "
    "FROM u GROUP BY Input_id, col), "
    "r AS (SELECT Input_id, count(*) AS n_rows FROM stance_labels GROUP BY Input_id) "
    "SELECT g.Input_id, g.col AS \"column\", g.n_values, r.n_rows FROM g JOIN r USING (Input_id) WHERE g.n_values > 1"
)
COMMENT_CONFLICTS_SQL = (
    "WITH a AS (SELECT 'subreddit_id' AS lhs, subreddit_id AS lhs_value, 'subreddit' AS rhs, "
    "count(DISTINCT subreddit) + max(CASE WHEN subreddit IS NULL THEN 1 ELSE 0 END) AS n_values "
    "FROM comments GROUP BY subreddit_id), "
    "b AS (SELECT 'author' AS lhs, author AS lhs_value, 'author_flair_text' AS rhs, "
    "count(DISTINCT author_flair_text) + max(CASE WHEN author_flair_text IS NULL THEN 1 ELSE 0 END) AS n_values "
    "FROM comments WHERE author IS NOT NULL GROUP BY author) "
    "SELECT * FROM a WHERE n_values > 1 UNION ALL SELECT * FROM b WHERE n_values > 1"
)
COMMUNITY_PAIRS_SQL = "SELECT DISTINCT subreddit_id, subreddit FROM comments"
AUTHOR_COMBINATIONS_SQL = (
    "SELECT DISTINCT author, can_gild, link_id, author_flair_text, author_flair_css_class, author_cakeday FROM comments"
)
COMMENT_FACT_ROWS_SQL = (
    "SELECT DISTINCT id, author, subreddit_id, stickied, score, retrieved_on, permalink, parent_id, "
    "is_submitter, gilded, edited, created_utc, body FROM comments"
)
LATEST_COMMENT_VERSIONS_SQL = (
    "SELECT * FROM comments QUALIFY row_number() OVER (PARTITION BY id ORDER BY retrieved_on DESC) = 1"
)
