"""Exact de-duplication of new batches against immutable snapshots.

A snapshot holds one row per distinct text, dealt into buckets by its digest,
and a binary-fuse filter for each bucket.  Digests of a new batch first meet
the filters; only those that pass are joined with the snapshot's rows, where
the texts themselves are compared.  Duplicates within the batch are grouped
before that, so each distinct text is looked up once.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forumtone.llm import fuse_filter
from forumtone.llm.stages import written

#: Distinct texts of either table in a bucket, on average; a filter takes about 2.3 bytes for each.
BUCKET_TEXTS = 100_000


def _digests(docs: DataFrame, id: str, text: str) -> DataFrame:
    return docs.select(F.col(id).alias("id"), F.coalesce(F.col(text), F.lit("")).alias("text")).withColumn("digest", F.sha2("text", 256))


def _short(digest: Column) -> Column:
    """The digest's first 60 bits."""
    return F.conv(F.substring(digest, 1, 15), 16, 10).cast("long")


def _distinct(digests: DataFrame) -> DataFrame:
    """One row per distinct digest: rows that have it and the largest id."""
    return digests.groupBy("digest").agg(F.max("id").alias("last"), F.count("*").alias("n"))


def _keys(column: pa.Array) -> np.ndarray:
    return column.to_numpy(zero_copy_only=False).astype(np.int64).view(np.uint64)


def bucket_filters(snapshot: DataFrame, buckets: int) -> DataFrame:
    """One binary-fuse filter per bucket of `snapshot` (digest): rows (bucket, filter)."""

    def build(table: pa.Table) -> pa.Table:
        return pa.table({"bucket": table["bucket"][:1], "filter": pa.array([fuse_filter.build(_keys(table["key"].combine_chunks()))], pa.binary())})

    keys = snapshot.select(_short(F.col("digest")).alias("key"))
    return keys.withColumn("bucket", F.pmod("key", F.lit(buckets))).groupBy("bucket").applyInArrow(build, "bucket long, filter binary")


def screen(batch: DataFrame, filters: DataFrame, buckets: int) -> DataFrame:
    """The rows of `batch` (digest, last, n) whose digest passes its bucket's filter."""

    def passing(rows: pa.Table, filter: pa.Table) -> pa.Table:
        if not len(rows) or not len(filter):
            return rows.slice(0, 0).drop_columns(["bucket", "key"])
        hit = fuse_filter.contains(filter["filter"][0].as_py(), _keys(rows["key"].combine_chunks()))
        return rows.filter(pa.array(hit)).drop_columns(["bucket", "key"])

    keyed = batch.withColumn("key", _short(F.col("digest"))).withColumn("bucket", F.pmod("key", F.lit(buckets)))
    return keyed.groupBy("bucket").cogroup(filters.groupBy("bucket")).applyInArrow(passing, batch.schema)


def exact_duplicates(snapshot: DataFrame, batch: DataFrame, id: str = "doc_id", text: str = "text") -> DataFrame:
    """Group the equal texts of an earlier snapshot and a new batch, and keep the row with the largest id of each.

    Returns one row per row of both tables: the id, keep_id, group_size, kept
    and text_sha256.  Texts are equal when identical; null counts as empty, and
    all empty texts are one group.  Rows that repeat the kept id are all kept.
    A null id is below any other; if a group has no other, keep_id is null and
    its rows are kept.  Either table may be empty.
    """
    old, new = _digests(snapshot, id, text), _digests(batch, id, text)
    settled, arriving = written(_distinct(old), "snapshot"), written(_distinct(new), "batch")
    buckets = 1 + max(settled.count(), arriving.count()) // BUCKET_TEXTS
    positive = written(screen(arriving, bucket_filters(settled, buckets), buckets), "positives")
    both = positive.select("digest", F.col("last").alias("new_last"), F.col("n").alias("new_n")).join(
        settled.select("digest", F.col("last").alias("old_last"), F.col("n").alias("old_n")), "digest"
    )

    def one_text(side: DataFrame, last: str) -> DataFrame:
        """The text of one row for each digest in both tables."""
        wanted = both.select(F.col(last).alias("id"), F.col("digest").alias("wanted"))
        found = side.drop("digest").join(wanted, side["id"].eqNullSafe(wanted["id"])).where(F.sha2("text", 256) == F.col("wanted"))
        return found.groupBy(F.col("wanted").alias("digest")).agg(F.min("text").alias(last))

    same = one_text(old, "old_last").join(one_text(new, "new_last"), "digest").where("old_last = new_last").select("digest")
    shared = written(
        both.join(same, "digest").select("digest", F.greatest("old_last", "new_last").alias("keep"), (F.col("old_n") + F.col("new_n")).alias("size")),
        "shared-texts",
    )

    def judged(side: DataFrame, distinct: DataFrame) -> DataFrame:
        group = distinct.join(shared, "digest", "left").select(
            "digest", F.when(F.col("size").isNull(), F.col("last")).otherwise(F.col("keep")).alias("keep_id"), F.coalesce("size", "n").alias("group_size")
        )
        return side.select("id", "digest").join(group, "digest").select(
            F.col("id").alias(id), "keep_id", "group_size", F.col("id").eqNullSafe(F.col("keep_id")).alias("kept"), F.col("digest").alias("text_sha256")
        )

    return judged(old, settled).union(judged(new, arriving))
