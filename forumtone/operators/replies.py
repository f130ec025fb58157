"""Reply trees: how deep each comment lies below its story."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forumtone.operators.shares import share
from forumtone.session import run_folder

STORY, COMMENT = "t3_", "t1_"


def reply_depths(comments: DataFrame) -> DataFrame:
    """The depth of each comment (id, parent_id; one row per id) in its reply tree: rows (id, depth).

    A comment on a story has depth 0, a reply one more than its parent.  The
    depth is NULL where the chain of parents breaks off or runs in a circle.

    Each round lets every open comment skip to its ancestor's ancestor, so a
    chain of n replies takes about log2(n) rounds.  A round writes what it
    settled and what is still open to the shared folder; a comment that is
    settled is not written again.
    """
    spark, folder = comments.sparkSession, run_folder(comments.sparkSession, "reply_depths")
    parent = F.col("parent_id")
    # up: the ancestor to ask next, NULL once settled; steps: how far up it is, or the depth itself.
    state = comments.select(
        "id",
        F.when(parent.startswith(COMMENT), F.substring(parent, len(COMMENT) + 1, 1 << 30)).alias("up"),
        F.when(parent.startswith(STORY), 0).when(parent.startswith(COMMENT), 1).cast("long").alias("steps"),
    )
    schema, folders, still_open = state.schema, [], None
    while True:
        folders.append(f"{folder}/{len(folders)}")
        state.write.parquet(folders[-1])
        settled = spark.read.schema(schema).parquet(*folders).where("up IS NULL")
        waiting = spark.read.schema(schema).parquet(folders[-1]).where("up IS NOT NULL")
        left = waiting.count()
        # Depths have no gaps: a round that settles nothing leaves only circles, and what hangs on them.
        if left in (0, still_open):
            return settled.select("id", F.col("steps").alias("depth")).union(waiting.select("id", F.lit(None).cast("long")))
        still_open = left
        ancestors = settled.union(waiting).select(F.col("id").alias("up"), F.col("up").alias("next"), F.col("steps").alias("more"))
        state = waiting.join(ancestors, "up", "left").select("id", F.col("next").alias("up"), (F.col("steps") + F.col("more")).alias("steps"))


def share_by_depth(scored: DataFrame, depths: DataFrame) -> DataFrame:
    """Comments and their positive and negative shares per reply depth, NULL included."""
    joined = scored.select("id", "pos", "neg").join(depths, "id", "left")
    return joined.groupBy("depth").agg(F.count("*").alias("n_comments"), share("pos").alias("Positive"), share("neg").alias("Negative"))
