"""Readers and writers: label CSV validation, JSON dumps, staging, report CSVs."""

import bz2
import datetime as dt
import json
import os

import pytest

from forumtone.sources import dumps, label_csv, report_csv, staging
from forumtone.sources.tables import COMMENT_SCHEMA


def test_label_csv_drops_malformed_rows_whatever_is_selected(spark, scratch):
    path = os.path.join(scratch, "labels.csv")
    # Made-up label rows, some deliberately malformed.
    lines = [
        "Input_id,labeldem,labelgop,labeldjt",
        "a,1,-1,0",
        "b,-99,,1",
        "c, 1,0,0",
        "d,1.0,0,0",
        "e,n/a,0,0",
        "f,+1,0,0",
        "g,0,0",
        "h,0,0,0,0",
        "i,,,",
    ]
    with open(path, "w") as fh:
        fh.write("\n".join(lines) + "\n")
    df = label_csv.read_labels_csv(spark, path)
    rows = sorted(tuple(r) for r in df.collect())
    assert rows == [("a", 1, -1, 0), ("b", -99, None, 1), ("i", None, None, None)]
    staged = label_csv.ingest_label_csv(spark, path, os.path.join(scratch, "staged"))
    assert sorted(tuple(r) for r in staged.collect()) == rows
    assert sorted(r["Input_id"] for r in staged.select("Input_id").collect()) == ["a", "b", "i"]
    assert staged.count() == 3


def test_json_dump_reads_absent_fields_as_null_and_keeps_text(spark, scratch):
    folder = os.path.join(scratch, "dump")
    os.makedirs(folder)
    # Made-up comment records; the second lacks most fields.
    records = [
        {"id": "a1", "body": "x &amp; y\\n\ttab 🙂 été", "link_id": "t3_s", "created_utc": 1500000000, "score": -3,
         "retrieved_on": 1600000000, "stickied": False, "edited": "false"},
        {"id": "a2", "link_id": "t3_s", "created_utc": 1500000001, "retrieved_on": 1600000001, "body": None},
    ]
    with bz2.open(os.path.join(folder, "part-0.json.bz2"), "wt", encoding="utf-8") as fh:
        for r in records:
            fh.write(json.dumps(r, ensure_ascii=False) + "\n")
    staged = dumps.ingest_comment_dump(spark, folder, os.path.join(scratch, "staged"))
    got = {r["id"]: r for r in staged.collect()}
    assert staged.columns == COMMENT_SCHEMA.fieldNames()
    assert got["a1"]["body"] == "x &amp; y\\n\ttab 🙂 été"
    assert got["a1"]["score"] == -3 and got["a1"]["stickied"] is False
    assert got["a2"]["body"] is None and got["a2"]["score"] is None and got["a2"]["author_cakeday"] is None


def test_stage_parquet_replaces_only_when_asked(spark, scratch):
    path = os.path.join(scratch, "stage")
    staging.stage_parquet(spark.range(5), path)
    with pytest.raises(Exception):
        staging.stage_parquet(spark.range(3), path)
    again = staging.stage_parquet(spark.range(3), path, mode="overwrite")
    assert again.count() == 3


def test_report_csv_roundtrip_is_exact(spark, scratch):
    rows = [(dt.date(2018, 1, 1), 1 / 3, 0.1 + 0.2), (dt.date(2016, 12, 23), 0.0, 1.0)]
    report = spark.createDataFrame(rows, "date date, Positive double, Negative double")
    path = os.path.join(scratch, "by_day")
    report_csv.write_report_csv(report, path)
    parts = [f for f in os.listdir(path) if f.startswith("part-")]
    assert len(parts) == 1
    with open(os.path.join(path, parts[0])) as fh:
        assert fh.readline().strip() == "date,Positive,Negative"
    back = report_csv.read_report_csv(spark, path, "date date, Positive double, Negative double")
    assert sorted(tuple(r) for r in back.collect()) == sorted(rows)


def test_empty_report_writes_only_a_header(spark, scratch):
    empty = spark.createDataFrame([], "date date, Positive double, Negative double")
    path = os.path.join(scratch, "empty")
    report_csv.write_report_csv(empty, path)
    back = report_csv.read_report_csv(spark, path, "date date, Positive double, Negative double")
    assert back.count() == 0
    parts = [f for f in os.listdir(path) if f.startswith("part-")]
    assert len(parts) == 1
    with open(os.path.join(path, parts[0])) as fh:
        assert fh.read().strip() == "date,Positive,Negative"


def test_sql_over_views_and_region_dimension(spark):
    from forumtone.sources.views import region_dimension, sql_over_views

    regions = region_dimension(spark, ["Texas", "Ohio"])
    got = sql_over_views(spark, {"regions_view": regions}, "SELECT count(*) AS n FROM regions_view").first()["n"]
    assert got == 2


def test_label_csv_columns_are_found_by_name(spark, scratch):
    path = os.path.join(scratch, "labels.csv")
    # Made-up rows; the last label is an integer that doesn't fit 32 bits.
    with open(path, "w") as fh:
        fh.write("note,labeldjt,Input_id,labelgop,labeldem\nx,1,a,0,-1\n,,b,,\ny,99999999999,c,0,0\n")
    staged = label_csv.ingest_label_csv(spark, path, os.path.join(scratch, "staged"))
    assert staged.columns == ["Input_id", "labeldem", "labelgop", "labeldjt"]
    assert sorted(map(tuple, staged.collect())) == [("a", -1, 0, 1), ("b", None, None, None)]


def test_broken_dump_lines_are_reported_and_left_out(spark, scratch):
    path = os.path.join(scratch, "dump.json")
    # Made-up records with one deliberately broken line between them.
    with open(path, "w") as fh:
        fh.write('{"id": "a", "score": 1}\n{"id": "b", "sco\n{"id": "c", "score": 3}\n')
    with pytest.warns(UserWarning, match="1 lines"):
        staged = dumps.ingest_comment_dump(spark, path, os.path.join(scratch, "staged"))
    assert sorted(r["id"] for r in staged.collect()) == ["a", "c"]
    assert sorted(f for f in dumps.read_json_dump(spark, path).columns) == ["broken_record", "id", "score"]


def test_dump_profile_finds_rare_fields_and_ignores_broken_lines(spark, scratch):
    path = os.path.join(scratch, "dump.json")
    # Made-up records with one deliberately broken line between them.
    with open(path, "w") as fh:
        fh.write('{"id": "a", "retrieved_on": 9, "edited": "12"}\n{"id": "b", "retr\n{"id": "", "retrieved_on": 7, "rare": true}\n')
    got = {tuple(r) for r in dumps.profile_dump(spark, path, os.path.join(scratch, "profile")).collect()}
    assert got == {("id", "string", 2, 0, 7), ("retrieved_on", "bigint", 2, 0, 7), ("edited", "string", 1, 1, 9), ("rare", "boolean", 1, 1, 7)}
    empty = os.path.join(scratch, "empty.json")
    open(empty, "w").close()
    assert dumps.profile_dump(spark, empty, os.path.join(scratch, "none")).collect() == []
