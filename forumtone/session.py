"""Session helpers: shared work folders and sensible defaults.

Jobs that stage data, save tables or cut lineage write below one shared
folder.  On a cluster that folder is the one named by ``spark.checkpoint.dir``
(it must be visible to every executor); jobs read it from the session and
never fall back to a machine-local folder there.  Only a local-mode session
without the setting gets a fresh temporary folder, as in tests.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

_LOCAL_FALLBACK: dict[str, str] = {}


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def shared_root(spark: SparkSession) -> str:
    """The shared folder for staged data and checkpoints.

    Reads ``spark.checkpoint.dir`` from the session.  When it is unset and the
    session runs in local mode, a fresh temporary folder is created once per
    application and registered as the checkpoint folder; on a cluster an unset
    value is an error, because a driver-local folder would not be visible to
    executors.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if root:
        return root.rstrip("/")
    if not _is_local(spark):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder shared by all executors"
        )
    app = spark.sparkContext.applicationId
    if app not in _LOCAL_FALLBACK:
        folder = tempfile.mkdtemp(prefix="forumtone-")
        spark.sparkContext.setCheckpointDir(os.path.join(folder, "checkpoints"))
        _LOCAL_FALLBACK[app] = folder
    return _LOCAL_FALLBACK[app]


def run_folder(spark: SparkSession, job: str) -> str:
    """A new, empty folder for one run of ``job`` below the shared root.

    Every run gets its own folder, so a job never replaces output that an
    earlier run (or a concurrent one) left behind.
    """
    return f"{shared_root(spark)}/forumtone/{job}/{uuid.uuid4().hex}"


def spread_for_cpu_work(scan):
    """Spread a bare table scan over the default parallelism before heavy work on each row.

    A small table stored as one unsplittable file would otherwise run a whole
    text-cleaning or scoring stage in one task.  A larger one arrives in enough
    splits and is returned as it is.  Pass only a scan: the number of its
    splits is known without running anything.
    """
    target = scan.sparkSession.sparkContext.defaultParallelism
    return scan if scan.rdd.getNumPartitions() >= target else scan.repartition(target)
