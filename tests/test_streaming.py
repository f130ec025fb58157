"""Streams: exactly-once ingestion across restarts, and daily shares with re-crawls."""

import json
import os

from pyspark.sql import functions as F

from forumtone.operators.versions import latest_versions
from forumtone.streaming import daily, ingest

FLAG_SCHEMA = "id string, retrieved_on long, created_utc long, kept boolean, pos int, neg int"


def _write(folder, name, records):
    os.makedirs(folder, exist_ok=True)
    with open(os.path.join(folder, name), "w") as fh:
        for r in records:
            fh.write(json.dumps(r) + "\n")


def test_ingest_stream_survives_restart_without_repeats(spark, scratch):
    src, table, ckpt = (os.path.join(scratch, x) for x in ("in", "table", "ckpt"))
    # Made-up records; one exact repeat stays a repeat.
    batch1 = [{"id": "a", "retrieved_on": 1, "link_id": "t3_s", "created_utc": 1, "subreddit": "r", "subreddit_id": "t5_r"}] * 2
    batch2 = [{"id": "b", "retrieved_on": 2, "link_id": "t3_s", "created_utc": 2, "subreddit": "r", "subreddit_id": "t5_r", "body": "hi"}]
    _write(src, "f1.json", batch1)
    ingest.ingest_comment_stream(spark, src, table, ckpt)
    ingest.ingest_comment_stream(spark, src, table, ckpt)
    _write(src, "f2.json", batch2)
    out = ingest.ingest_comment_stream(spark, src, table, ckpt)
    assert sorted((r["id"], r["body"]) for r in out.collect()) == [("a", None), ("a", None), ("b", "hi")]


def _batch_daily(spark, records):
    df = spark.createDataFrame([tuple(r[k] for k in ("id", "retrieved_on", "created_utc", "kept", "pos", "neg")) for r in records], FLAG_SCHEMA)
    latest = latest_versions(df).where("kept")
    day = F.to_date(F.timestamp_seconds("created_utc"))
    return sorted(tuple(r) for r in latest.groupBy(day.alias("date")).agg(F.avg("pos"), F.avg("neg")).collect())


def test_daily_shares_count_only_latest_versions(spark, scratch):
    d = 86400
    # Made-up flagged versions: re-crawls, an older version arriving late,
    # an exact repeat, and a latest version that no longer passes the filters.
    first = [
        {"id": "a", "retrieved_on": 10, "created_utc": 0, "kept": True, "pos": 1, "neg": 0},
        {"id": "b", "retrieved_on": 10, "created_utc": d, "kept": True, "pos": 0, "neg": 1},
        {"id": "c", "retrieved_on": 10, "created_utc": d, "kept": True, "pos": 1, "neg": 1},
    ]
    second = [
        {"id": "a", "retrieved_on": 20, "created_utc": 0, "kept": True, "pos": 0, "neg": 0},
        {"id": "b", "retrieved_on": 5, "created_utc": d, "kept": True, "pos": 1, "neg": 1},
        {"id": "c", "retrieved_on": 30, "created_utc": d, "kept": False, "pos": 1, "neg": 1},
        {"id": "d", "retrieved_on": 1, "created_utc": 5 * d, "kept": True, "pos": 1, "neg": 0},
        {"id": "d", "retrieved_on": 1, "created_utc": 5 * d, "kept": True, "pos": 1, "neg": 0},
    ]
    src, sink, ckpt = (os.path.join(scratch, x) for x in ("in", "sink", "ckpt"))
    _write(src, "f1.json", first)
    stream = spark.readStream.schema(FLAG_SCHEMA).option("maxFilesPerTrigger", 1).json(src)
    daily.daily_share_stream(spark, stream, sink, ckpt)
    _write(src, "f2.json", second)
    stream = spark.readStream.schema(FLAG_SCHEMA).option("maxFilesPerTrigger", 1).json(src)
    got = sorted(tuple(r) for r in daily.daily_share_stream(spark, stream, sink, ckpt).collect())
    assert got == _batch_daily(spark, first + second)
    # A restart with no new files changes nothing.
    stream = spark.readStream.schema(FLAG_SCHEMA).json(src)
    again = sorted(tuple(r) for r in daily.daily_share_stream(spark, stream, sink, ckpt).collect())
    assert again == got
