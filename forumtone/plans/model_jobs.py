"""Model jobs over a folder of tables: training rows, vocabulary, classifiers, scoring.

Training rows are staged as a catalog table once per job and read back, so
the iterative steps (vocabulary passes, cross-validation folds) scan a
columnar copy instead of re-cleaning text, and a lost executor recomputes
from the staged files.  A model trained for a folder in this application is
saved below the shared root and reused by the scoring and evaluation jobs.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.ml import PipelineModel
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forumtone.functions import text as T
from forumtone.operators import filters, joins
from forumtone.operators.versions import latest_versions
from forumtone.plans import corpus_jobs as C
from forumtone.plans import training as M
from forumtone.plans.scoring import score_comments as score_rows
from forumtone.session import run_folder, spread_for_cpu_work
from forumtone.sources.staging import save_table
from forumtone.sources.tables import TableFolder


@dataclass
class TrainingData:
    mapping: str
    rows: DataFrame  # build_training_set rows with their side

    @property
    def train(self) -> DataFrame:
        return self.rows.where(F.col("side") == "train")

    @property
    def test(self) -> DataFrame:
        return self.rows.where(F.col("side") == "test")


def training_rows(spark: SparkSession, folder: str, save: bool = True) -> tuple[str, DataFrame]:
    """Labelled comment text and training rows of a folder, each saved as a table."""
    t = TableFolder(spark, folder)
    return training_rows_from(spark, t.stance_labels, t.comments, t.contraction_spellings, save)


def training_rows_from(
    spark: SparkSession, labels: DataFrame, comments: DataFrame, spellings: DataFrame, save: bool = True
) -> tuple[str, DataFrame]:
    """Training rows from label and comment frames (for instance, bucketed staged copies)."""
    mapping = T.contraction_map_from_table(spellings)
    labelled = M.labelled_text(labels, comments)
    if save:
        labelled = save_table(
            labelled, "labelled_comment_text", run_folder(spark, "labelled_comment_text"), mode="overwrite"
        )
        labelled = spread_for_cpu_work(labelled)
    rows = M.build_training_set(labelled, mapping)
    if save:
        rows = save_table(rows, "training_rows", run_folder(spark, "training_rows"), mode="overwrite")
    return mapping, rows


def training_data(spark: SparkSession, folder: str) -> TrainingData:
    """Training rows of a folder with their repeatable train/test side."""
    mapping, rows = training_rows(spark, folder)
    return TrainingData(mapping, M.split_train_test(rows))


def build_training_set(spark: SparkSession, folder: str) -> DataFrame:
    """Labelled comment pairs as n-gram terms with positive and negative targets (both steps saved as tables)."""
    return training_rows(spark, folder)[1]


def split_train_test(spark: SparkSession, folder: str) -> DataFrame:
    """Each training row's side, 'train' or 'test', from a hash bucket of its comment id."""
    return M.split_train_test(training_rows(spark, folder, save=False)[1]).select("Input_id", "retrieved_on", "side")


def fit_vocabulary(spark: SparkSession, folder: str) -> DataFrame:
    """The vocabulary chosen on the training side: terms in at least 5 rows, at most 262,144 by count."""
    data = training_data(spark, folder)
    return M.fit_vocabulary(data.train).select("term", "doc_freq", "total_count")


def vectorize(spark: SparkSession, folder: str) -> DataFrame:
    """Each training row's distinct vocabulary terms, sorted, and their number."""
    data = training_data(spark, folder)
    vocab = M.fit_vocabulary(data.train)
    encoded = M.active_terms(data.rows, vocab)
    return encoded.select("Input_id", "retrieved_on", "active_terms", "n_active")


def _aucs_on(model: PipelineModel, rows: DataFrame) -> dict[str, float | None]:
    """Both classifiers' ROC AUC on ``rows``, scoring the rows once."""
    scored = M.score_probabilities(M.features_only(model), rows).persist()
    try:
        return {
            "positive": M.roc_auc(scored, "pos_probability", "positive"),
            "negative": M.roc_auc(scored, "neg_probability", "negative"),
        }
    finally:
        scored.unpersist()


def train_classifiers(spark: SparkSession, folder: str) -> DataFrame:
    """Both classifiers at the default penalty on the training side, measured on the test side."""
    data = training_data(spark, folder)
    trained = M.train_sentiment_model(data.train, data.mapping, cross_validate_folds=False)
    counts = data.train.agg(
        F.count(F.lit(1)).alias("n"), F.sum("positive").alias("p"), F.sum("negative").alias("q")
    ).first()
    aucs = _aucs_on(trained.pipeline, data.test)
    out = []
    for target, ones in (("positive", counts["p"]), ("negative", counts["q"])):
        out.append((target, counts["n"], trained.vocab_size, int(ones), aucs[target]))
    return spark.createDataFrame(out, "classifier string, n_train bigint, n_terms bigint, n_ones bigint, test_auc double")


def cross_validate(spark: SparkSession, folder: str, grid: tuple[float, ...] = (1.0,), n_folds: int = 5) -> DataFrame:
    """Mean fold AUC per classifier and penalty; the best penalty is refitted."""
    data = training_data(spark, folder)
    trained = M.train_sentiment_model(data.train, data.mapping, grid=grid, n_folds=n_folds)
    rows = []
    for target, cv in trained.cross_validations.items():
        for reg, auc in zip(cv.grid, cv.mean_auc):
            rows.append((target, reg, n_folds, auc, reg == cv.best_reg))
    return spark.createDataFrame(rows, "classifier string, reg_param double, n_folds int, mean_auc double, chosen boolean")


# Models trained in this application, by data folder: saved path, summary
# rows and the fitted pipeline itself.
_TRAINED: dict[tuple[str, str], tuple[str, list[tuple], PipelineModel]] = {}


def _train_and_save(spark: SparkSession, folder: str, model_path: str | None = None) -> tuple[str, list[tuple]]:
    path, summary, pipeline = train_and_save(spark, training_data(spark, folder), model_path)
    _TRAINED[(spark.sparkContext.applicationId, folder)] = (path, summary, pipeline)
    return path, summary


def train_and_save(
    spark: SparkSession, data: TrainingData, model_path: str | None = None
) -> tuple[str, list[tuple], PipelineModel]:
    """Cross-validate and refit both classifiers on the training side, save, and summarise.

    The model goes to ``model_path``, in place of an earlier one, or to a new folder below the shared root.
    """
    trained = M.train_sentiment_model(data.train, data.mapping, grid=(1.0,), n_folds=5)
    path = model_path or run_folder(spark, "sentiment_model")
    M.save_model(trained.pipeline, path, overwrite=model_path is not None)
    sizes = data.rows.groupBy("side").count().collect()
    n = {r["side"]: r["count"] for r in sizes}
    aucs = _aucs_on(trained.pipeline, data.test)
    summary = []
    for target, cv in trained.cross_validations.items():
        summary.append((
            target, cv.best_reg, n.get("train", 0), n.get("test", 0), trained.vocab_size,
            cv.mean_auc[cv.grid.index(cv.best_reg)], aucs[target],
        ))
    return path, summary, trained.pipeline


def saved_model_path(spark: SparkSession, folder: str) -> str:
    """Path of the model trained for ``folder`` in this application, training it if needed."""
    key = (spark.sparkContext.applicationId, folder)
    if key not in _TRAINED:
        _train_and_save(spark, folder)
    return _TRAINED[key][0]


def train_sentiment_models(spark: SparkSession, folder: str, model_path: str | None = None) -> DataFrame:
    """Split, vocabulary, 5-fold cross-validation, refit and save; one row per classifier.

    Give ``model_path`` to use the model in a later session: ``score_comments``
    and ``evaluate_holdout`` take the same path.
    """
    _, summary = _train_and_save(spark, folder, model_path)
    return spark.createDataFrame(
        summary,
        "classifier string, reg_param double, n_train bigint, n_test bigint, n_terms bigint, "
        "mean_cv_auc double, test_auc double",
    )


def persist_model(spark: SparkSession, folder: str) -> DataFrame:
    """Reload the saved model and compare its probabilities with the in-memory model.

    Both models score the same labelled rows (one row per training row,
    repeats kept); ``max_abs_diff`` is the larger of the two probability
    differences and is 0 when saving loses nothing.
    """
    path = saved_model_path(spark, folder)
    in_memory = _TRAINED[(spark.sparkContext.applicationId, folder)][2]
    reloaded = M.load_model(path)
    t = TableFolder(spark, folder)
    labelled = M.labelled_text(t.stance_labels, t.comments).where(F.col("comment_body").isNotNull())
    first = M.score_probabilities(in_memory, labelled)
    first = first.withColumnRenamed("pos_probability", "mem_pos").withColumnRenamed("neg_probability", "mem_neg")
    both = M.score_probabilities(reloaded, first)
    diff = F.greatest(
        F.abs(F.col("pos_probability") - F.col("mem_pos")), F.abs(F.col("neg_probability") - F.col("mem_neg"))
    )
    return both.select("Input_id", "retrieved_on", "pos_probability", "neg_probability", diff.alias("max_abs_diff"))


def score_comments(spark: SparkSession, folder: str, model_path: str | None = None, table: str = "scored_comments") -> DataFrame:
    """Score every scorable story-joined comment with a saved model.

    The model is the one at ``model_path``, or else the one that this
    application trained for ``folder``.  The scored rows are saved as ``table``
    for the reports.
    """
    t = TableFolder(spark, folder)
    model = M.load_model(model_path or saved_model_path(spark, folder))
    stories = joins.join_comment_stories(spread_for_cpu_work(t.comments), t.submissions)
    scored = score_rows(model, filters.scorable(stories))
    return save_table(scored, table, run_folder(spark, table), mode="overwrite")


def score_comments_latest(spark: SparkSession, folder: str, model_path: str | None = None) -> DataFrame:
    """Score each comment's latest crawled version: the set that the reports count.

    An older version never stands in for a latest one that may not be scored.
    The vote scores of comment and story are carried along; the rows are saved
    as table ``scored_latest_comments``.
    """
    t = TableFolder(spark, folder)
    model = M.load_model(model_path or saved_model_path(spark, folder))
    latest = latest_versions(t.comments.select("id", "link_id", "created_utc", "body", "retrieved_on", "score"))
    carry = ("comment_score", "submission_score")
    scored = score_rows(model, filters.scorable(joins.join_comment_stories(latest, t.submissions, carry=carry)), keep=carry)
    scored = scored.select("id", "comment_timestamp", "state", *carry, "pos_probability", "neg_probability", "pos", "neg")
    return save_table(scored, "scored_latest_comments", run_folder(spark, "scored_latest_comments"), mode="overwrite")


def flag_thresholds(spark: SparkSession, folder: str, model_path: str | None = None, steps: int = 100) -> DataFrame:
    """What each flag threshold from 0 to 1 would catch and miss on the held-out side, per classifier.

    Rows are counted once per hundredth in which their probability lies; the
    counts of all thresholds are running sums over those few groups.
    """
    model = M.load_model(model_path or saved_model_path(spark, folder))
    scored = M.score_probabilities(M.features_only(model), training_data(spark, folder).test)
    both = F.explode(F.array(*[
        F.struct(F.lit(name).alias("classifier"), F.col(name).alias("target"), F.col(f"{name[:3]}_probability").alias("p"))
        for name in ("positive", "negative")
    ]))
    # The number of thresholds k / steps below the probability: exactly those flag the row.
    thresholds = F.array(*[F.lit(k / steps) for k in range(steps + 1)])
    below = F.size(F.filter(thresholds, lambda t: t < F.col("p")))
    counts = scored.select(both.alias("row")).select("row.*").groupBy("classifier", below.alias("below")).agg(
        F.sum("target").cast("long").alias("ones"), F.sum(1 - F.col("target")).cast("long").alias("zeros")
    )
    counts = counts.withColumn("k", F.explode(F.sequence(F.lit(0), F.lit(steps)))).withColumn("threshold", F.col("k") / steps)
    flagged = F.col("below") > F.col("k")
    out = counts.groupBy("classifier", "k", "threshold").agg(*[
        F.sum(F.when(flagged == caught, F.col(kind)).otherwise(0)).alias(name)
        for name, caught, kind in (("true_pos", True, "ones"), ("false_pos", True, "zeros"), ("false_neg", False, "ones"), ("true_neg", False, "zeros"))
    ])
    precision = F.try_divide("true_pos", F.col("true_pos") + F.col("false_pos"))
    recall = F.try_divide("true_pos", F.col("true_pos") + F.col("false_neg"))
    return out.select(
        "classifier", "threshold", "true_pos", "false_pos", "false_neg", "true_neg", precision.alias("precision"), recall.alias("recall")
    )


def term_weights(spark: SparkSession, folder: str, model_path: str | None = None) -> DataFrame:
    """What the saved model has learnt: each term's pull on the log-odds of each classifier, and how often it occurs.

    The empty term stands for the intercept and counts all training rows.  A
    text's log-odds are the intercept plus the weights of its distinct terms.
    """
    stages = M.load_model(model_path or saved_model_path(spark, folder)).stages[1:]
    terms, fitted = ["", *stages[0].vocabulary], stages[1:]
    learnt = zip(terms, *[[float(lr.intercept), *lr.coefficients.toArray().tolist()] for lr in fitted], strict=True)
    weights = spark.createDataFrame(list(learnt), "term string, positive_weight double, negative_weight double")
    present = F.array_distinct(F.concat("n_grams", F.array(F.lit(""))))
    counts = training_data(spark, folder).train.select(F.explode(present).alias("term"), "positive", "negative").groupBy("term").agg(
        F.count("*").alias("n_rows"), *[F.sum(c).cast("long").alias(c) for c in M.CLASSIFIERS]
    )
    rows = weights.join(counts, "term", "left").fillna(0, ["n_rows", *M.CLASSIFIERS])
    return rows.select(F.inline(F.array(*[
        F.struct(F.lit(c).alias("classifier"), "term", F.col(f"{c}_weight").alias("weight"), "n_rows", F.col(c).alias("n_ones")) for c in M.CLASSIFIERS
    ])))


#: Columns that each tried set of features has beside the terms.
SCORE_FEATURES = {
    "terms": (),
    "terms+comment_score": ("comment_score",),
    "terms+story_score": ("story_score",),
    "terms+both": ("comment_score", "story_score"),
}


def rows_with_scores(rows: DataFrame, comments: DataFrame, submissions: DataFrame) -> DataFrame:
    """Training rows with the vote scores of their comment version and its story; rows that lack one are dropped."""
    versions = comments.select(F.col("id").alias("Input_id"), "retrieved_on", F.col("score").alias("comment_score"), "link_id")
    versions = filters.story_key(versions.join(rows.select("Input_id"), "Input_id", "left_semi").distinct())
    stories = submissions.select(F.col("id").alias("story_id"), F.col("score").alias("story_score"))
    scores = versions.join(stories, "story_id").where("comment_score IS NOT NULL AND story_score IS NOT NULL")
    return rows.join(scores.drop("story_id", "link_id"), ["Input_id", "retrieved_on"])


def compare_score_features(spark: SparkSession, folder: str) -> DataFrame:
    """Held-out AUC of both classifiers with and without vote scores as features, and what each set gains over terms alone."""
    t = TableFolder(spark, folder)
    rows = rows_with_scores(training_data(spark, folder).rows, t.comments, t.submissions)
    rows = save_table(rows, "scored_training_rows", run_folder(spark, "scored_training_rows"), mode="overwrite")
    vocabulary = M.fit_vocabulary(rows.where("side = 'train'"))
    encoder = M.vocabulary_model(vocabulary, output_col="term_presence")
    vocabulary.unpersist()
    n_terms, encoded = len(encoder.vocabulary), encoder.transform(rows)
    for name, columns in SCORE_FEATURES.items():
        encoded = VectorAssembler(inputCols=["term_presence", *columns], outputCol=name).transform(encoded)
    encoded = M.save_encoded(encoded.select("side", *M.CLASSIFIERS, *SCORE_FEATURES), SCORE_FEATURES)
    train, test = encoded.where("side = 'train'"), encoded.where("side = 'test'")
    n_train, n_test = train.count(), test.count()

    def aucs(name: str) -> dict[str, float | None]:
        columns = [F.col(name).alias(M.FEATURES_COL), *M.CLASSIFIERS]
        fitted = [M.classifier(c).fit(train.select(*columns)) for c in M.CLASSIFIERS]
        return _aucs_on(PipelineModel(stages=[encoder, *fitted]), test.select(*columns))

    with ThreadPoolExecutor(max_workers=len(SCORE_FEATURES)) as pool:
        found = dict(zip(SCORE_FEATURES, pool.map(aucs, SCORE_FEATURES), strict=True))
    out = []
    for name, auc in found.items():
        for c in M.CLASSIFIERS:
            gain = None if auc[c] is None else auc[c] - found["terms"][c]
            out.append((c, name, n_train, n_test, n_terms, auc[c], gain))
    return spark.createDataFrame(
        out, "classifier string, features string, n_train bigint, n_test bigint, n_terms bigint, test_auc double, gain double"
    )


def evaluate_holdout(spark: SparkSession, folder: str, model_path: str | None = None) -> DataFrame:
    """AUC of each saved classifier on the held-out test side."""
    model = M.load_model(model_path or saved_model_path(spark, folder))
    test = training_data(spark, folder).test
    counts = test.agg(F.count(F.lit(1)).alias("n"), F.sum("positive").alias("p"), F.sum("negative").alias("q")).first()
    aucs = _aucs_on(model, test)
    rows = []
    for target, ones in (("positive", counts["p"]), ("negative", counts["q"])):
        rows.append((target, counts["n"], int(ones or 0), aucs[target]))
    return spark.createDataFrame(rows, "classifier string, n_test bigint, n_ones bigint, auc double")


# ---------------------------------------------------------------- reference SQL
#
# DuckDB statements for the jobs whose result does not depend on fitted
# coefficients; the cleaning chain is the one of ``corpus_jobs``.


_DUCK_TRAINING = (
    f"WITH {C.DUCK_DICTIONARY}, pairs AS (SELECT l.Input_id, c.retrieved_on, l.labeldjt, c.body "
    "FROM stance_labels l JOIN comments c ON l.Input_id = c.id WHERE c.body IS NOT NULL), "
    f"{C.duck_text_forms('pairs', 'Input_id, retrieved_on, labeldjt')}, "
    f"ts AS (SELECT Input_id, retrieved_on, labeldjt, {C.DUCK_TERMS} AS n_grams, "
    "CASE WHEN labeldjt = '1' THEN 1 ELSE 0 END AS positive, CASE WHEN labeldjt = '-1' THEN 1 ELSE 0 END AS negative, "
    "CASE WHEN CAST(('0x' || substr(md5('0:' || Input_id), 1, 8)) AS UBIGINT) / 4294967296.0 < 0.5 "
    "THEN 'train' ELSE 'test' END AS side FROM forms), "
    "tr AS (SELECT * FROM ts WHERE side = 'train'), "
    "dfq AS (SELECT t AS term, count(*) AS doc_freq FROM (SELECT unnest(list_distinct(n_grams)) AS t FROM tr) GROUP BY t), "
    "tcq AS (SELECT t AS term, count(*) AS total_count FROM (SELECT unnest(n_grams) AS t FROM tr) GROUP BY t), "
    "vocab AS (SELECT term, doc_freq, total_count FROM dfq JOIN tcq USING (term) WHERE doc_freq >= 5) "
)
# The training-row CTEs alone, for statements that build on them.
TRAINING_ROWS_CTE_SQL = _DUCK_TRAINING.rstrip()
TRAINING_ROWS_SQL = _DUCK_TRAINING + "SELECT Input_id, retrieved_on, labeldjt, n_grams, positive, negative FROM ts"
TRAINING_SIDES_SQL = _DUCK_TRAINING + "SELECT Input_id, retrieved_on, side FROM ts"
TRAINING_VOCABULARY_SQL = _DUCK_TRAINING + "SELECT term, doc_freq, total_count FROM vocab"
ACTIVE_TERMS_SQL = _DUCK_TRAINING + (
    ", docs AS (SELECT DISTINCT Input_id, retrieved_on, n_grams FROM ts), "
    "hits AS (SELECT Input_id, retrieved_on, list_sort(list_distinct(list(t))) AS active_terms "
    "FROM (SELECT Input_id, retrieved_on, unnest(n_grams) AS t FROM docs) d JOIN vocab ON vocab.term = d.t "
    "GROUP BY Input_id, retrieved_on) "
    "SELECT ts.Input_id, ts.retrieved_on, coalesce(hits.active_terms, []) AS active_terms, "
    "CAST(len(coalesce(hits.active_terms, [])) AS INTEGER) AS n_active "
    "FROM ts LEFT JOIN hits ON ts.Input_id = hits.Input_id AND ts.retrieved_on = hits.retrieved_on"
)
