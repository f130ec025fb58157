"""Row filters and derived keys over comments and labels."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forumtone.functions.time import epoch_day


def drop_quoted(df: DataFrame, col: str = "body", prefix: str = "&gt") -> DataFrame:
    """Drop rows whose raw text is NULL or starts with ``prefix`` (quoted replies).

    The test is case-sensitive and looks at the raw text before any decoding.
    """
    c = F.col(col)
    return df.where(c.isNotNull() & ~c.startswith(prefix))


def drop_sarcastic(df: DataFrame, col: str = "body", marker: str = "/s") -> DataFrame:
    """Drop rows whose raw text is NULL or contains ``marker`` anywhere.

    A plain, case-sensitive substring test: ``/r/science`` is dropped too.
    """
    c = F.col(col)
    return df.where(c.isNotNull() & ~c.contains(marker))


def scorable(df: DataFrame, col: str = "comment_body") -> DataFrame:
    """Rows that may be scored: a body that is neither quoted nor sarcasm-tagged."""
    return drop_sarcastic(drop_quoted(df, col), col)


def story_key(df: DataFrame, col: str = "link_id", prefix: str = "t3_", out: str = "story_id") -> DataFrame:
    """Add the story id: ``col`` with every occurrence of ``prefix`` removed."""
    return df.withColumn(out, F.replace(F.col(col), F.lit(prefix), F.lit("")))


def epoch_to_date(df: DataFrame, col: str = "created_utc", tz: str = "UTC", out: str = "date") -> DataFrame:
    """Add the calendar day, in zone ``tz``, of epoch seconds in ``col``."""
    return df.withColumn(out, epoch_day(col, tz))


def binarize_labels(
    df: DataFrame,
    col: str = "labeldjt",
    positive_value: str = "1",
    negative_value: str = "-1",
) -> DataFrame:
    """Add 0/1 targets ``positive`` and ``negative`` from a text stance label.

    Matching is on the exact text, so ``-99``, ``0``, NULL, `` 1``, ``1.0`` and
    ``n/a`` give 0 and 0 and a row is never both.
    """
    c = F.col(col).cast("string")
    return df.withColumn("positive", F.when(c == positive_value, 1).otherwise(0)).withColumn(
        "negative", F.when(c == negative_value, 1).otherwise(0)
    )


def exclude_dates(df: DataFrame, dates: list[str] | tuple[str, ...] = ("2018-12-31",), col: str = "date") -> DataFrame:
    """Drop rows whose day is in ``dates`` (known-bad days)."""
    if not dates:
        return df
    return df.where(~F.col(col).isin([F.lit(d).cast("date") for d in dates]))
