"""Sentiment shares: the fraction of scored comments flagged positive and negative.

Every report uses one measure per flag, ``avg(flag == 1 ? 1.0 : 0.0)``, which
Spark computes as a partial aggregate in each map task and a final aggregate
after the shuffle, so a hot group (a busy day, a busy story) never lands on
one task as raw rows.  The flags are independent: a comment can count in both
shares or in neither.  Output order is unspecified.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forumtone.functions.time import epoch_day
from forumtone.operators.joins import keep_known_regions


def share(flag: str) -> Column:
    """Share of rows whose ``flag`` equals 1; NULL over no rows."""
    return F.avg(F.when(F.col(flag) == 1, F.lit(1.0)).otherwise(F.lit(0.0)))


def _shares_by(df: DataFrame, key: Column, name: str, pos: str, neg: str) -> DataFrame:
    return df.groupBy(key.alias(name)).agg(share(pos).alias("Positive"), share(neg).alias("Negative"))


def share_overall(scored: DataFrame, pos: str = "pos", neg: str = "neg") -> DataFrame:
    """One row: ``pos_perc`` and ``neg_perc``; NULL in both over no rows."""
    return scored.agg(share(pos).alias("pos_perc"), share(neg).alias("neg_perc"))


def share_by_day(
    scored: DataFrame, time_col: str = "comment_timestamp", tz: str = "UTC", pos: str = "pos", neg: str = "neg"
) -> DataFrame:
    """Shares per calendar day (in ``tz``) of the posting time."""
    return _shares_by(scored, epoch_day(time_col, tz), "date", pos, neg)


def share_by_region(
    scored: DataFrame, regions: DataFrame, state_col: str = "state", pos: str = "pos", neg: str = "neg"
) -> DataFrame:
    """Shares per accepted region; states that are not listed exactly are dropped."""
    kept = keep_known_regions(scored, regions, state_col)
    return _shares_by(kept, F.col(state_col), "state", pos, neg)


def share_by_comment_score(
    scored: DataFrame, score_col: str = "comment_score", pos: str = "pos", neg: str = "neg"
) -> DataFrame:
    """Shares per exact comment vote score, negative scores included."""
    return _shares_by(scored, F.col(score_col), "comment_score", pos, neg)


def share_by_story_score(
    scored: DataFrame, score_col: str = "submission_score", pos: str = "pos", neg: str = "neg"
) -> DataFrame:
    """Shares per exact story vote score; stories sharing a score pool their comments."""
    return _shares_by(scored, F.col(score_col), "submission_score", pos, neg)


def net_sentiment(report: DataFrame, regions: DataFrame, name_col: str = "value") -> DataFrame:
    """Every accepted region with its shares and ``Difference = Positive - Negative``.

    Regions without a report row keep NULL shares and a NULL difference.
    """
    names = regions.select(F.col(name_col).alias("state"))
    joined = names.join(report, "state", "left")
    return joined.select("state", "Positive", "Negative", (F.col("Positive") - F.col("Negative")).alias("Difference"))


def daily_series(daily: DataFrame, date_col: str = "date") -> DataFrame:
    """Lay daily shares on a gap-free calendar from the first to the last day.

    Values are placed by joining on the date, never by position; days without
    a report row get NULL shares.  The calendar has one row per day of the
    span, and the report has at most that many rows.
    """
    bounds = daily.agg(F.min(date_col).alias("lo"), F.max(date_col).alias("hi"))
    calendar = bounds.select(F.explode(F.sequence("lo", "hi", F.expr("INTERVAL 1 DAY"))).alias(date_col))
    return calendar.join(daily, date_col, "left").select(date_col, "Positive", "Negative")


def top_stories(
    scored: DataFrame, k: int = 10, by: str = "Positive", story_col: str = "story_id", pos: str = "pos", neg: str = "neg"
) -> DataFrame:
    """The ``k`` stories with the highest share ``by``; ties go to the smaller id.

    The per-story aggregate is partial-then-final; the top-k keeps ``k`` rows
    per partition before the single merge.
    """
    per_story = _shares_by(scored, F.col(story_col), "ID", pos, neg)
    return per_story.orderBy(F.col(by).desc(), F.col("ID").asc()).limit(k).select("ID", by)
