"""Daily positive and negative shares kept current as comment records arrive.

A re-crawled comment replaces its earlier version, so a daily count cannot
just add each arriving record.  The stream keeps the latest version of every
comment in a merged table (id, crawl time, posting day, whether it passes the
report filters, its two flags).  For each micro-batch it looks up the versions
that are replaced, takes them out of their days' counts and adds the new ones.
The counts, one line per calendar day, are recorded together with the merge
and the number of the micro-batch, so a batch that is run again after a stop
changes nothing.  Late records count on their posting day with no limit.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forumtone.functions.time import epoch_day
from forumtone.operators.versions import merge_latest, read_latest_table, read_state


def flagged_versions(flagged: DataFrame, time_col: str = "created_utc", tz: str = "UTC") -> DataFrame:
    """The narrow form of each arriving version that the daily shares need.

    ``flagged`` has ``id``, ``retrieved_on``, ``time_col``, ``kept`` (the
    version passes the report filters) and 0/1 ``pos`` and ``neg``.
    """
    return flagged.select(
        "id",
        "retrieved_on",
        F.datediff(epoch_day(time_col, tz), F.lit("1970-01-01").cast("date")).cast("int").alias("day"),
        F.coalesce(F.col("kept").cast("boolean"), F.lit(False)).alias("kept"),
        F.col("pos").cast("int").alias("pos"),
        F.col("neg").cast("int").alias("neg"),
    )


def day_changes(new: DataFrame, before: DataFrame | None) -> dict[str, list[int]]:
    """Per day: how many comments, positive and negative ones ``new`` (one version of each comment) adds to what ``before`` holds."""
    if before is not None:
        old = before.select("id", F.col("retrieved_on").alias("old_crawl"), *[F.col(c).alias(f"old_{c}") for c in ("day", "kept", "pos", "neg")])
        new = new.join(old, "id", "left").where("old_crawl IS NULL OR retrieved_on > old_crawl")
    changes = [F.when(F.col("kept"), F.struct("day", F.lit(1).alias("n"), "pos", "neg"))]
    if before is not None:
        taken = F.struct(F.col("old_day").alias("day"), F.lit(-1).alias("n"), (-F.col("old_pos")).alias("pos"), (-F.col("old_neg")).alias("neg"))
        changes.append(F.when(F.col("old_kept"), taken))
    # Both changes of a comment come from one row, so earlier versions are looked up once.
    added = new.select(F.inline(F.array_compact(F.array(*changes))))
    return {str(r[0]): list(r[1:]) for r in added.groupBy("day").agg(F.sum("n"), F.sum("pos"), F.sum("neg")).collect()}


def daily_shares(spark: SparkSession, table_dir: str) -> DataFrame:
    """The current shares, as of the last micro-batch: date, Positive, Negative."""
    rows = [(int(day), p / n, q / n) for day, (n, p, q) in read_state(spark, table_dir).get("days", {}).items() if n]
    out = spark.createDataFrame(rows, "day int, Positive double, Negative double")
    return out.select(F.date_add(F.lit("1970-01-01").cast("date"), F.col("day")).alias("date"), "Positive", "Negative")


def daily_share_stream(spark: SparkSession, flagged: DataFrame, table_dir: str, checkpoint_dir: str) -> DataFrame:
    """Take in every version that has arrived, then return the current daily shares.

    ``table_dir`` and ``checkpoint_dir`` belong together: both are new, or both
    come from the same earlier runs.
    """

    def take_in(batch: DataFrame, number: int) -> None:
        state = read_state(spark, table_dir)
        if state.get("batch", -1) >= number:
            return

        def counted(new: DataFrame) -> dict:
            days = dict(state.get("days", {}))
            for day, change in day_changes(new, read_latest_table(spark, table_dir, new.select("id"))).items():
                days[day] = [a + b for a, b in zip(days.get(day, [0, 0, 0]), change, strict=True)]
            return {"batch": number, "days": days}

        merge_latest(spark, table_dir, batch, record=counted)

    stream = flagged_versions(flagged).writeStream.foreachBatch(take_in).option("checkpointLocation", checkpoint_dir)
    stream.trigger(availableNow=True).start().awaitTermination()
    return daily_shares(spark, table_dir)
