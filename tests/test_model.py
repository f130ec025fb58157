"""Model invariants: planted signal, persistence, flags, vocabulary rules, splits."""

import random

import pytest
from pyspark.sql import functions as F

from forumtone.plans import training as M
from forumtone.plans.scoring import flag, score_comments


def _planted_rows(spark, mapping, n=400, seed=7):
    rng = random.Random(seed)
    noise = ["the", "a", "story", "today", "news", "vote", "read", "people"]
    rows = []
    for i in range(n):
        stance = rng.choice(["1", "-1", "0"])
        words = rng.sample(noise, 4)
        if stance == "1":
            words += ["great", "support"]
        elif stance == "-1":
            words += ["awful", "oppose"]
        rng.shuffle(words)
        rows.append((f"id{i}", i, stance, " ".join(words)))
    labelled = spark.createDataFrame(rows, "Input_id string, retrieved_on long, labeldjt string, comment_body string")
    return labelled, M.split_train_test(M.build_training_set(labelled, mapping))


def test_planted_signal_is_learnt_on_held_out_rows(spark, mapping, scratch):
    labelled, rows = _planted_rows(spark, mapping)
    trained = M.train_sentiment_model(rows.where("side = 'train'"), mapping, n_folds=3)
    test = rows.where("side = 'test'")
    scored = M.score_probabilities(M.features_only(trained.pipeline), test)
    assert M.roc_auc(scored, "pos_probability", "positive") > 0.95
    assert M.roc_auc(scored, "neg_probability", "negative") > 0.95
    for cv in trained.cross_validations.values():
        assert cv.best_reg == 1.0 and cv.mean_auc[0] > 0.9

    # The saved model cleans raw text itself and scores exactly as in memory.
    path = f"{scratch}/model"
    M.save_model(trained.pipeline, path)
    M.save_model(trained.pipeline, path, overwrite=True)
    reloaded = M.load_model(path)
    a = M.score_probabilities(trained.pipeline, labelled).select("Input_id", "pos_probability", "neg_probability")
    b = M.score_probabilities(reloaded, labelled).select("Input_id", "pos_probability", "neg_probability")
    assert sorted(a.collect()) == sorted(b.collect())


def test_flags_are_strictly_above_thresholds(spark):
    df = spark.createDataFrame([(0.2, 0.25), (0.2000001, 0.2500001), (0.1, 0.9)], "p double, q double")
    got = [(r["fp"], r["fq"]) for r in df.select(flag("p", 0.2).alias("fp"), flag("q", 0.25).alias("fq")).collect()]
    assert got == [(0.0, 0.0), (1.0, 1.0), (0.0, 1.0)]


def test_scored_flags_agree_with_probabilities(spark, mapping):
    labelled, rows = _planted_rows(spark, mapping, n=200)
    trained = M.train_sentiment_model(rows.where("side = 'train'"), mapping, cross_validate_folds=False)
    stories = labelled.select(
        F.col("Input_id").alias("id"), F.col("retrieved_on").alias("comment_timestamp"), "comment_body",
        F.lit("t").alias("title"), F.lit("Ohio").alias("state"),
    )
    for r in score_comments(trained.pipeline, stories).collect():
        assert r["pos"] == (1.0 if r["pos_probability"] > 0.2 else 0.0)
        assert r["neg"] == (1.0 if r["neg_probability"] > 0.25 else 0.0)
        assert 0.0 <= r["pos_probability"] <= 1.0


def test_vocabulary_counts_rows_not_occurrences(spark):
    rows = [(["a", "c"],)] * 5 + [(["b"] * 3,), (["b"] * 2,), (["b"] * 2,), (["b", "b"],)]
    df = spark.createDataFrame(rows, "n_grams array<string>")
    got = {r["term"]: (r["doc_freq"], r["total_count"]) for r in M.fit_vocabulary(df).collect()}
    assert got == {"a": (5, 5), "c": (5, 5)}


def test_vocabulary_cap_keeps_most_frequent(spark):
    rows = [(["x"] * 3 + ["y"] * 2 + ["z", "w"],)] * 5
    df = spark.createDataFrame(rows, "n_grams array<string>")
    got = {r["term"] for r in M.fit_vocabulary(df, size=3).collect()}
    assert len(got) == 3 and {"x", "y"} <= got


def test_empty_vocabulary_is_an_error(spark):
    df = spark.createDataFrame([(["a"],)] * 4, "n_grams array<string>")
    with pytest.raises(ValueError):
        M.fit_vocabulary(df)


def test_one_class_training_side_is_an_error(spark, mapping):
    rows = spark.createDataFrame([(f"i{k}", ["w", "v"], 0, 0) for k in range(20)], "Input_id string, n_grams array<string>, positive int, negative int")
    with pytest.raises(ValueError):
        M.train_sentiment_model(rows, mapping, cross_validate_folds=False)


def test_split_is_keyed_and_repeatable(spark):
    df = spark.createDataFrame([(f"k{i % 40}", i) for i in range(400)], "Input_id string, n long")
    a = M.split_train_test(df)
    b = M.split_train_test(df.repartition(5))
    assert sorted(a.collect()) == sorted(b.collect())
    sides = a.groupBy("Input_id").agg(F.countDistinct("side").alias("k")).collect()
    assert all(r["k"] == 1 for r in sides)
    assert a.count() == 400
    folds = M.add_folds(df).select("fold").distinct().collect()
    assert {r["fold"] for r in folds} <= set(range(5))


def test_exact_auc_counts_ties_half(spark):
    df = spark.createDataFrame([(1.0, 1), (1.0, 0), (2.0, 1), (0.0, 0)], "s double, y int")
    assert M.roc_auc(df, "s", "y") == pytest.approx(0.875)
    assert M.roc_auc(df.where("y = 1"), "s", "y") is None


LATER_SESSION = r"""
import json, sys
from pyspark.ml import PipelineModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import SparkSession
spark = SparkSession.builder.master("local[2]").config("spark.ui.enabled", "false").getOrCreate()
model = PipelineModel.load(sys.argv[1])
rows = spark.read.json(sys.argv[2])
out = model.transform(rows).select("Input_id", vector_to_array("positive_probability_vec")[1].alias("p"))
print(json.dumps(sorted([r["Input_id"], r["p"]] for r in out.collect())))
"""


def test_saved_model_scores_new_text_in_a_later_session(spark, mapping, scratch):
    import json
    import os
    import subprocess
    import sys

    labelled, rows = _planted_rows(spark, mapping, n=200)
    trained = M.train_sentiment_model(rows, mapping, cross_validate_folds=False)
    path = f"{scratch}/model"
    M.save_model(trained.pipeline, path)
    sample = labelled.limit(20)
    sample.select("Input_id", "comment_body").write.json(f"{scratch}/rows")
    here = M.score_probabilities(trained.pipeline, sample).select("Input_id", "pos_probability").collect()
    done = subprocess.run(
        [sys.executable, "-c", LATER_SESSION, path, f"{scratch}/rows"],
        capture_output=True, text=True, timeout=600, env=dict(os.environ),
    )
    assert done.returncode == 0, done.stderr[-2000:]
    later = json.loads(done.stdout.strip().splitlines()[-1])
    assert later == sorted([r["Input_id"], r["pos_probability"]] for r in here)
