"""Filters, joins, shares, audits and versions on small rows built here."""

import datetime as dt
import os

from pyspark.sql import functions as F

from forumtone.operators import audit, filters, joins, shares
from forumtone.operators.versions import distinct_versions, latest_versions, merge_latest, read_latest_table, read_state, replaced_folders


def _bag(df, *cols):
    return sorted(tuple(r) for r in df.select(*cols).collect())


def test_quoted_and_sarcastic_filters(spark):
    df = spark.createDataFrame(
        [("&gt; x",), ("x &gt; y",), ("ok /s",), ("/r/science",), ("ok /S",), (None,), (" &gt; x",), ("&GT; x",), ("",)],
        "body string",
    )
    kept = filters.drop_sarcastic(filters.drop_quoted(df))
    assert sorted(r["body"] for r in kept.collect()) == sorted(["x &gt; y", "ok /S", " &gt; x", "&GT; x", ""])


def test_binarize_labels_on_exact_text(spark):
    df = spark.createDataFrame([("1",), ("-1",), ("0",), ("-99",), (None,), (" 1",), ("1.0",), ("n/a",)], "labeldjt string")
    got = [(r["labeldjt"], r["positive"], r["negative"]) for r in filters.binarize_labels(df).collect()]
    assert got == [("1", 1, 0), ("-1", 0, 1), ("0", 0, 0), ("-99", 0, 0), (None, 0, 0), (" 1", 0, 0), ("1.0", 0, 0), ("n/a", 0, 0)]


def test_epoch_to_date_ignores_session_zone(spark):
    df = spark.createDataFrame([(1482456914,), (1546300799,)], "created_utc long")
    old = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
        utc = [r["date"] for r in filters.epoch_to_date(df).collect()]
        la = [r["date"] for r in filters.epoch_to_date(df, tz="America/Los_Angeles").collect()]
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)
    assert utc == [dt.date(2016, 12, 23), dt.date(2018, 12, 31)]
    assert la == [dt.date(2016, 12, 22), dt.date(2018, 12, 31)]


def test_story_key_removes_every_prefix(spark):
    df = spark.createDataFrame([("t3_abc",), ("abc",), ("t3_t3_x",), ("T3_y",)], "link_id string")
    assert [r["story_id"] for r in filters.story_key(df).collect()] == ["abc", "abc", "x", "T3_y"]


def _comments(spark, rows):
    return spark.createDataFrame(rows, "id string, link_id string, created_utc long, body string, retrieved_on long, score long")


def test_story_join_drops_orphans_and_uses_story_flair(spark):
    comments = _comments(spark, [("c1", "t3_p1", 1, "a", 5, 1), ("c2", "t3_missing", 2, "b", 5, 1), ("c1", "t3_p1", 1, "a", 5, 1)])
    subs = spark.createDataFrame([("p1", "Title", "Texas", 7)], "id string, title string, author_flair_text string, score long")
    got = _bag(joins.join_comment_stories(comments, subs), "id", "comment_timestamp", "comment_body", "title", "state")
    assert got == [("c1", 1, "a", "Title", "Texas")] * 2


def test_hot_story_is_split_by_the_adaptive_join(spark, scratch):
    rows = [(f"c{i}", "t3_hot" if i % 10 else f"t3_p{i % 70}", i, f"b{i}" * 40, i, i) for i in range(20_000)]
    _comments(spark, rows).repartition(8).write.parquet(f"{scratch}/comments")
    subs = spark.createDataFrame([(s, s, "Ohio", 1) for s in ["hot", *(f"p{i}" for i in range(70))]], "id string, title string, author_flair_text string, score long")
    small = {
        "spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "20k", "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1.5",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "20k", "spark.sql.shuffle.partitions": "16",
    }
    old = {k: spark.conf.get(k, None) for k in small}
    try:
        for k, v in small.items():
            spark.conf.set(k, v)
        joined = joins.join_comment_stories(spark.read.parquet(f"{scratch}/comments"), subs)
        assert len(joined.collect()) == 20_000
        assert "skew=true" in joined._jdf.queryExecution().executedPlan().toString()
    finally:
        for k, v in old.items():
            spark.conf.unset(k) if v is None else spark.conf.set(k, v)


def test_keep_known_regions_matches_exactly(spark):
    df = spark.createDataFrame([("Texas",), ("texas",), ("Canada",), (None,), ("Texas ",), ("Texas",)], "state string")
    regions = spark.createDataFrame([("Texas",), ("Ohio",)], "value string")
    assert [r["state"] for r in joins.keep_known_regions(df, regions).collect()] == ["Texas", "Texas"]


def test_shares_and_empty_input(spark):
    scored = spark.createDataFrame([(1, 1), (1, 0), (0, 0), (1, 1)], "pos int, neg int")
    row = shares.share_overall(scored).first()
    assert (row["pos_perc"], row["neg_perc"]) == (0.75, 0.5)
    empty = scored.where("false")
    assert tuple(shares.share_overall(empty).first()) == (None, None)
    assert shares.share_by_comment_score(empty.withColumn("comment_score", F.lit(1))).count() == 0


def test_daily_series_places_values_by_date(spark):
    daily = spark.createDataFrame(
        [(dt.date(2018, 1, 3), 0.5, 0.1), (dt.date(2018, 1, 1), 1.0, 0.0)], "date date, Positive double, Negative double"
    )
    got = [tuple(r) for r in shares.daily_series(daily).orderBy("date").collect()]
    assert got == [(dt.date(2018, 1, 1), 1.0, 0.0), (dt.date(2018, 1, 2), None, None), (dt.date(2018, 1, 3), 0.5, 0.1)]
    assert shares.daily_series(daily.where("false")).count() == 0


def test_exclude_dates(spark):
    daily = spark.createDataFrame([(dt.date(2018, 12, 31), 1.0, 1.0), (dt.date(2018, 12, 30), 0.0, 0.0)], "date date, Positive double, Negative double")
    assert [r["date"] for r in filters.exclude_dates(daily).collect()] == [dt.date(2018, 12, 30)]
    assert filters.exclude_dates(daily, []).count() == 2


def test_top_stories_breaks_ties_by_id(spark):
    scored = spark.createDataFrame([(f"s{i:02d}", 1, 0) for i in range(11)] + [("zz", 0, 0)], "story_id string, pos int, neg int")
    got = [r["ID"] for r in shares.top_stories(scored).collect()]
    assert got == [f"s{i:02d}" for i in range(10)]


def test_net_sentiment_and_cover_regions_keep_regions_without_data(spark):
    report = spark.createDataFrame([("Texas", 0.5, 0.25)], "state string, Positive double, Negative double")
    regions = spark.createDataFrame([("Texas",), ("Ohio",)], "value string")
    net = {r["state"]: tuple(r)[1:] for r in shares.net_sentiment(report, regions).collect()}
    assert net == {"Texas": (0.5, 0.25, 0.25), "Ohio": (None, None, None)}
    outlines = spark.createDataFrame([("texas", 1, 1, 0.0, 0.0), ("ohio", 1, 2, 1.0, 1.0)], "region string, piece long, point_order long, lon double, lat double")
    cov = {r["point_order"]: (r["Positive"], r["Difference"]) for r in joins.cover_regions(report, outlines).collect()}
    assert cov == {1: (0.5, 0.25), 2: (None, None)}


def test_dependency_checks(spark):
    labels = spark.createDataFrame(
        [("a", "1", "1", "0"), ("a", "1", "-1", "0"), ("b", "0", "0", "0"), ("b", "0", "0", "0"), ("c", None, "1", "1"), ("c", "1", "1", "1"), ("d", " 1", "1", "1"), ("d", "1", "1", "1")],
        "Input_id string, labeldem string, labelgop string, labeldjt string",
    )
    got = _bag(audit.label_dependency_violations(labels), "Input_id", "column", "n_values", "n_rows")
    assert got == [("a", "labelgop", 2, 2), ("c", "labeldem", 2, 2), ("d", "labeldem", 2, 2)]
    comments = spark.createDataFrame(
        [("t5_1", "News", "u1", None), ("t5_1", "news", "u1", "Ohio"), ("t5_2", "X", None, "A"), ("t5_2", "X", None, "B"), ("t5_2", "X", "[deleted]", "A")],
        "subreddit_id string, subreddit string, author string, author_flair_text string",
    )
    got = _bag(audit.comment_dependency_violations(comments), "lhs", "lhs_value", "rhs", "n_values")
    assert got == [("author", "u1", "author_flair_text", 2), ("subreddit_id", "t5_1", "subreddit", 2)]


def test_versions(spark):
    rows = [("a", 1, "old"), ("a", 2, "new"), ("a", 2, "new"), ("b", 1, None)]
    df = spark.createDataFrame(rows, "id string, retrieved_on long, body string")
    assert distinct_versions(df).count() == 3
    assert _bag(latest_versions(df), "id", "retrieved_on", "body") == [("a", 2, "new"), ("b", 1, None)]


def test_merge_latest_is_order_free_and_idempotent(spark, scratch):
    rows = [("a", 1, "v1"), ("a", 3, "v3"), ("b", 2, "x"), ("a", 2, "v2"), ("b", 2, "x"), ("c", 5, None)]
    df = spark.createDataFrame(rows, "id string, retrieved_on long, body string")
    whole = f"{scratch}/whole"
    merge_latest(spark, whole, df)
    pieces = f"{scratch}/pieces"
    for part in ([rows[3], rows[5]], [rows[1]], [rows[0], rows[2], rows[4]], [rows[1]]):
        merge_latest(spark, pieces, spark.createDataFrame(part, df.schema))
    want = [("a", 3, "v3"), ("b", 2, "x"), ("c", 5, None)]
    assert _bag(read_latest_table(spark, whole), "id", "retrieved_on", "body") == want
    assert _bag(read_latest_table(spark, pieces), "id", "retrieved_on", "body") == want


def test_sample_by_key_keeps_all_rows_of_a_key(spark):
    df = spark.createDataFrame([(f"k{i % 50}", i) for i in range(500)], "id string, n long")
    kept = audit.sample_by_key(df, fraction=0.3)
    per_key = {r["id"]: r["count"] for r in kept.groupBy("id").count().collect()}
    assert all(v == 10 for v in per_key.values())
    assert 0 < len(per_key) < 50
    assert _bag(audit.sample_by_key(df.repartition(7), fraction=0.3), "id", "n") == _bag(kept, "id", "n")


def _files_below(folder):
    return {os.path.join(d, f): os.path.getsize(os.path.join(d, f)) for d, _, names in os.walk(folder) for f in names if f.endswith(".parquet")}


def test_merge_writes_about_as_much_as_comes_in(spark, scratch):
    schema = "id string, retrieved_on long, body string"
    text = F.sha2(F.col("id").cast("string"), 256).alias("body")
    merge_latest(spark, scratch, spark.range(100_000).select(F.concat(F.lit("k"), "id").alias("id"), F.lit(1).cast("long").alias("retrieved_on"), text))
    before = _files_below(scratch)
    merge_latest(spark, scratch, spark.createDataFrame([(f"k{i * 70}", 2, "new") for i in range(1_000)], schema))
    after = _files_below(scratch)
    assert before.items() <= after.items()
    assert sum(after.values()) < 1.05 * sum(before.values())
    table = read_latest_table(spark, scratch)
    assert table.count() == 100_000 and table.where("body = 'new' AND retrieved_on = 2").count() == 1_000
    few = read_latest_table(spark, scratch, spark.createDataFrame([("k70",), ("k71",), ("none",)], "id string"))
    assert _bag(few, "id", "retrieved_on") == [("k70", 2), ("k71", 1)]


def test_many_small_merges_leave_few_runs(spark, scratch):
    schema = "id string, retrieved_on long, body string"
    want = {}
    for i in range(20):
        rows = [(None if k == 3 else f"k{k}", (i * 7 + k) % 11, f"{i}-{k}") for k in range(i % 3, 9, 2)]
        merge_latest(spark, scratch, spark.createDataFrame(rows, schema))
        for key, crawl, body in rows:
            want[key] = max(want.get(key, (-1, "")), (crawl, body)) if crawl != want.get(key, (-1, ""))[0] else want[key]
    state = read_state(spark, scratch)
    assert state["merges"] == 20 and len(state["runs"]) < 8
    got = {r.id: r.retrieved_on for r in read_latest_table(spark, scratch).collect()}
    assert got == {k: v[0] for k, v in want.items()}
    replaced = replaced_folders(spark, scratch)
    assert len(replaced) + len(state["runs"]) == len(os.listdir(f"{scratch}/data"))
    assert not {f"{scratch}/{run['folder']}" for run in state["runs"]} & set(replaced)


def test_bucketed_staging_needs_no_exchange_for_id_keyed_steps(spark, scratch):
    from forumtone.plans.training import labelled_text
    from forumtone.sources.staging import save_bucketed_table

    comments = _comments(spark, [(f"c{i % 30}", "t3_s", i, f"b{i}", i, i) for i in range(120)])
    labels = spark.createDataFrame([(f"c{i}", "0", "1", "-1") for i in range(10)], "Input_id string, labeldem string, labelgop string, labeldjt string")
    c = save_bucketed_table(comments, "bucketed_comments_test", f"{scratch}/c", "id", 4)
    lab = save_bucketed_table(labels, "bucketed_labels_test", f"{scratch}/l", "Input_id", 4)
    old = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        for df in (latest_versions(c), labelled_text(lab, c)):
            assert "Exchange" not in df._jdf.queryExecution().executedPlan().toString()
        assert latest_versions(c).count() == 30
        assert labelled_text(lab, c).count() == 40
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", old)
