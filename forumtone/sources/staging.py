"""Parquet staging and catalog tables.

Staging writes a step's output to Parquet and reads it back, which both cuts
the lineage (a lost executor recomputes from the staged files, not from the
raw dump) and lets later jobs scan a columnar copy with pruning and pushed
filters.  Paths are given by the caller; callers keep them in a shared folder.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame


def stage_parquet(
    df: DataFrame,
    path: str,
    mode: str = "errorifexists",
    partition_by: Sequence[str] = (),
) -> DataFrame:
    """Write ``df`` to Parquet at ``path`` and return the rows read back.

    By default an existing ``path`` is an error; pass ``mode="overwrite"`` to
    replace a copy this run staged earlier.
    """
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return df.sparkSession.read.parquet(path)


def save_table(df: DataFrame, name: str, path: str, mode: str = "errorifexists") -> DataFrame:
    """Store ``df`` as catalog table ``name`` with its files at ``path``.

    The table is external (its data lives at the given shared path), so
    later queries in the session can read it by name with ``spark.table``.
    With ``mode="overwrite"`` an existing catalog entry of that name is
    replaced; dropping an external table leaves its files in place.
    """
    df.write.mode(mode).format("parquet").option("path", path).saveAsTable(name)
    return df.sparkSession.table(name)


def _fs(spark, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def write_small_file(spark, path: str, text: str) -> None:
    """Create ``path`` with ``text`` in one step: readers see all of it or no file."""
    fs, target = _fs(spark, path)
    _, temporary = _fs(spark, f"{path}.part-{uuid.uuid4().hex}")
    stream = fs.create(temporary, False)
    stream.write(bytearray(text.encode()))
    stream.close()
    if not fs.rename(temporary, target):
        raise FileExistsError(path)


def list_files(spark, path: str) -> list[str]:
    """Names of the files in ``path`` (empty when it does not exist)."""
    fs, p = _fs(spark, path)
    return sorted(s.getPath().getName() for s in fs.listStatus(p) if s.isFile()) if fs.exists(p) else []


def list_folders(spark, path: str) -> list[str]:
    """Names of the folders in ``path`` (empty when it does not exist)."""
    fs, p = _fs(spark, path)
    return sorted(s.getPath().getName() for s in fs.listStatus(p) if s.isDirectory()) if fs.exists(p) else []


def save_bucketed_table(
    df: DataFrame, name: str, path: str, key: str, buckets: int, mode: str = "errorifexists"
) -> DataFrame:
    """Store ``df`` as catalog table ``name`` at ``path``, hash-bucketed and sorted by ``key``.

    One shuffle at write time, so that each bucket is one file; afterwards joins, windows and aggregations
    keyed by ``key`` (against another table bucketed the same way) read
    co-located buckets with no exchange.
    """
    (
        df.repartition(buckets, key).write.mode(mode)
        .format("parquet")
        .option("path", path)
        .bucketBy(buckets, key)
        .sortBy(key)
        .saveAsTable(name)
    )
    return df.sparkSession.table(name)
