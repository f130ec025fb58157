"""Crawled versions of comments.

A comment id can be crawled several times (a later ``retrieved_on`` with a new
score or body), and a dump can repeat a record exactly.  Rows equal in
``(id, retrieved_on)`` are copies, so that pair identifies a version.
"""

from __future__ import annotations

import itertools
import json
import uuid
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from forumtone.sources.staging import list_files, list_folders, write_small_file

VERSION_KEY = ("id", "retrieved_on")


def distinct_versions(df: DataFrame, keys: Sequence[str] = VERSION_KEY, exact_copies: bool = True) -> DataFrame:
    """One row per distinct version; exact repeats collapse.

    When rows equal on ``keys`` are exact copies (as a crawl dump promises),
    a ``distinct`` over the projected columns gives the same rows and runs as
    a hash aggregate, partial in each map task, without sorting the corpus.
    Otherwise ``dropDuplicates`` keeps the first row seen per key (a sort
    aggregate, since text columns cannot sit in a hash aggregation buffer).
    No key is hot: a version repeats only a handful of times.
    """
    return df.distinct() if exact_copies else df.dropDuplicates(list(keys))


def latest_versions(df: DataFrame, key: str = "id", order: str = "retrieved_on") -> DataFrame:
    """One row per ``key``: the version with the greatest ``order``.

    Ranked with ``row_number`` over a window partitioned by the key; Spark
    pushes a partial per-key limit below the shuffle, so repeats and older
    versions are thinned map-side.
    """
    w = Window.partitionBy(key).orderBy(F.col(order).desc_nulls_last())
    return df.withColumn("__rank", F.row_number().over(w)).where(F.col("__rank") == 1).drop("__rank")


#: So many runs of about the same size are merged into one; a run is as large as another if neither has so many times its rows.
RUNS = 8


def read_state(spark: SparkSession, table_dir: str) -> dict:
    """What the last merge into ``table_dir`` recorded; an empty table has no runs."""
    done = [name for name in list_files(spark, f"{table_dir}/states") if name.endswith(".json")]
    return json.loads(spark.read.text(f"{table_dir}/states/{max(done)}", wholetext=True).first()[0]) if done else {"merges": 0, "runs": []}


def _read_runs(spark: SparkSession, table_dir: str, state: dict, runs: list[dict]) -> DataFrame:
    return spark.read.schema(StructType.fromJson(state["schema"])).parquet(*[f"{table_dir}/{run['folder']}" for run in runs])


def read_latest_table(spark: SparkSession, table_dir: str, keys: DataFrame | None = None) -> DataFrame | None:
    """The current contents of a table kept by ``merge_latest``, or None if empty.

    With ``keys`` (one column), only the rows of these keys.  The largest run
    is not shuffled as long as the keys, or those of all later runs, are few
    enough for Spark to broadcast.
    """
    state = read_state(spark, table_dir)
    if not state["runs"]:
        return None
    key, order = state["key"], state["order"]
    if keys is not None:
        wanted = keys.toDF("wanted").distinct()
        rows = _read_runs(spark, table_dir, state, state["runs"])
        return latest_versions(rows.join(wanted, F.col(key).eqNullSafe(F.col("wanted")), "left_semi"), key, order)
    *small, large = sorted(state["runs"], key=lambda run: run["rows"])
    large = _read_runs(spark, table_dir, state, [large])
    if not small:
        return large
    small = _read_runs(spark, table_dir, state, small)
    changed = small.select(F.col(key).alias("changed")).distinct()
    same = F.col(key).eqNullSafe(F.col("changed"))
    return large.join(changed, same, "left_anti").unionByName(latest_versions(large.join(changed, same, "left_semi").unionByName(small), key, order))


def _due(runs: list[dict]) -> int:
    """How many of the last runs are to be merged now: 1 if none of those before the last."""
    n = 1
    while True:
        size = max(1, sum(run["rows"] for run in runs[-n:]))
        alike = len(list(itertools.takewhile(lambda run: run["rows"] < RUNS * size, reversed(runs[:-n]))))
        if alike + 1 < RUNS:
            return n
        n += alike


def merge_latest(
    spark: SparkSession, table_dir: str, batch: DataFrame, key: str = "id", order: str = "retrieved_on", record: Callable[[DataFrame], dict] = lambda new: {}
) -> DataFrame:
    """Merge ``batch`` into a persistent table that keeps each key's latest version.

    The table is a log of runs.  A merge writes the batch as a run of its own,
    and once in a while merges the last runs of about the same size into one,
    so a row is written again only as often as the logarithm of the table's
    size.  Readers take each key's latest version over all runs.  Which runs
    count is recorded in one small file, with what ``record`` gives for the
    new rows.  Until that file is there, readers see the table as it was, so a
    merge stopped half-way changes nothing.  "Latest version wins" gives the
    same table however records are cut into batches, in whatever order these
    come, and if one comes again.  ``replaced_folders`` lists what the owner
    may remove.
    """
    state = read_state(spark, table_dir)
    state = {"schema": json.loads(batch.schema.json()), "key": key, "order": order} | state

    def write(rows: DataFrame) -> dict:
        folder = f"data/{uuid.uuid4().hex}"
        latest_versions(rows, key, order).write.parquet(f"{table_dir}/{folder}")
        return {"folder": folder, "rows": _read_runs(spark, table_dir, state, [{"folder": folder}]).count()}

    new = write(batch.select(*StructType.fromJson(state["schema"]).names))
    more = record(_read_runs(spark, table_dir, state, [new]))
    runs = [*state["runs"], new] if new["rows"] else state["runs"]
    if runs and (due := _due(runs)) > 1:
        runs = [*runs[:-due], write(_read_runs(spark, table_dir, state, runs[-due:]))]
    state |= {"merges": state["merges"] + 1, "runs": runs} | more
    write_small_file(spark, f"{table_dir}/states/{state['merges']:010d}.json", json.dumps(state))
    out = read_latest_table(spark, table_dir)
    return batch.limit(0) if out is None else out


def replaced_folders(spark: SparkSession, table_dir: str) -> list[str]:
    """Folders of a merged table that it no longer reads; they can be removed when no earlier reader is left."""
    used = {run["folder"] for run in read_state(spark, table_dir)["runs"]}
    return [f"{table_dir}/data/{name}" for name in list_folders(spark, f"{table_dir}/data") if f"data/{name}" not in used]
