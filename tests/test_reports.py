"""The five reports in one frame, and their nightly refresh."""

import pytest
from pyspark.ml.classification import LogisticRegression
from pyspark.sql import functions as F

from forumtone.plans import model_jobs, refresh, report_jobs
from forumtone.sources import dumps
from forumtone.sources.tables import TableFolder

SCORED = "comment_timestamp long, state string, comment_score long, submission_score long, pos double, neg double"


def bag(df):
    return sorted(map(str, df.collect()))


def test_five_reports_by_hand(spark, scratch):
    rows = [(0, "Ohio", 5, 1, 1.0, 0.0), (86_399, "ohio", 5, None, 0.0, 0.0), (86_400, None, -2, 1, 0.0, 1.0)]
    regions = spark.createDataFrame([("Ohio",), ("Utah",)], "value string")
    got = {tuple(r) for r in report_jobs.write_reports(spark.createDataFrame(rows, SCORED), regions, f"{scratch}/reports").collect()}
    assert got == {
        ("all_posts", None, 3, 1 / 3, 1 / 3),
        ("all_days", "1970-01-01", 2, 0.5, 0.0), ("all_days", "1970-01-02", 1, 0.0, 1.0),
        ("all_states", "Ohio", 1, 1.0, 0.0),
        ("all_comment_score", "5", 2, 0.5, 0.0), ("all_comment_score", "-2", 1, 0.0, 1.0),
        ("all_submission_score", "1", 2, 0.5, 0.5), ("all_submission_score", None, 1, 0.0, 0.0),
    }
    none = report_jobs.write_reports(spark.createDataFrame([], SCORED), regions, f"{scratch}/none")
    assert [tuple(r) for r in none.collect()] == [("all_posts", None, 0, None, None)]


@pytest.fixture(scope="module")
def folder(data_root):
    return f"{data_root}/sf0.01"


def test_refreshed_reports_equal_one_full_run(spark, folder, scratch):
    t = TableFolder(spark, folder)
    model = model_jobs.saved_model_path(spark, folder)
    full = report_jobs.scored_latest_comments(spark, t.comments, t.submissions, model)
    want = bag(report_jobs.report_rows(full, t.state_names))
    # Later crawls come first, so the second batch holds old versions that must not count.
    late = F.col("retrieved_on") % 2 == 0
    for batch in (t.comments.where(late), t.comments.where(~late), t.comments.where(late)):
        refresh.refresh_reports(spark, f"{scratch}/table", batch, t.submissions, t.state_names, model)
    assert bag(refresh.current_reports(spark, f"{scratch}/table")) == want


def test_only_newer_versions_are_scored(spark):
    columns = "id string, link_id string, created_utc long, body string, retrieved_on long, score long"
    batch = spark.createDataFrame([(i, "t3_s", 1, "text", crawl, 1) for i, crawl in [("a", 5), ("b", 9), ("b", 7), ("c", 1)]], columns)
    seen = spark.createDataFrame([("a", 5), ("b", 8)], "id string, retrieved_on long")
    assert {(r["id"], r["retrieved_on"]) for r in refresh.unseen_versions(batch, seen).collect()} == {("b", 9), ("c", 1)}


def test_models_are_trained_and_used_after_an_ingest(spark, folder, scratch):
    t = TableFolder(spark, folder)
    t.comments.write.json(f"{scratch}/dump")
    dumps.ingest_comment_dump(spark, f"{scratch}/dump", f"{scratch}/staged")
    assert all(r["test_auc"] > 0.5 for r in model_jobs.train_classifiers(spark, folder).collect())


def test_term_weights_add_up_to_the_log_odds(spark, folder):
    weights = model_jobs.term_weights(spark, folder).where("classifier = 'positive'")
    known = {r["term"]: r["weight"] for r in weights.collect()}
    rows = model_jobs.training_data(spark, folder).test
    model = model_jobs.M.features_only(model_jobs.M.load_model(model_jobs.saved_model_path(spark, folder)))
    for r in model_jobs.M.score_probabilities(model, rows).select("n_grams", F.expr("ln(pos_probability / (1 - pos_probability))").alias("odds")).collect():
        assert known[""] + sum(known.get(t, 0.0) for t in set(r["n_grams"])) == pytest.approx(r["odds"])


def test_score_features_share_rows_and_terms(spark, folder):
    rows = model_jobs.compare_score_features(spark, folder).collect()
    assert len(rows) == 8 and len({(r["n_train"], r["n_test"], r["n_terms"]) for r in rows}) == 1
    alone = {r["classifier"]: r["test_auc"] for r in rows if r["features"] == "terms"}
    assert all(r["gain"] == pytest.approx(r["test_auc"] - alone[r["classifier"]]) for r in rows)


def test_fits_carry_no_description_of_the_terms(spark, folder, monkeypatch):
    # Descriptions and encoders go along with every task of every pass, so a fit must not see them.
    seen, fit = [], LogisticRegression.fit
    monkeypatch.setattr(LogisticRegression, "fit", lambda self, data, *a: seen.append(data) or fit(self, data, *a))
    model_jobs.compare_score_features(spark, folder)
    model_jobs.train_classifiers(spark, folder)
    assert len(seen) == 10
    for data in seen:
        assert data.schema["features"].metadata == {}
        assert "UDF" not in data._jdf.queryExecution().toString()
