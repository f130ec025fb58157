"""Training: labelled comments to one saved model that scores new text.

The model is a Spark ML ``PipelineModel`` with four stages:

1. a ``SQLTransformer`` that turns ``comment_body`` into feature terms with
   the native cleaning expressions (the contraction dictionary is inlined),
2. a binary ``CountVectorizerModel`` over the chosen vocabulary,
3. a logistic regression for "positive" (stance 1 against the rest),
4. a logistic regression for "negative" (stance -1 against the rest).

Saving it writes all four together, so a later session scores new text with
``PipelineModel.load`` and nothing else.

Splits and folds come from hash buckets of the comment id, so they are
repeatable and keep every row of one id on the same side.
"""

from __future__ import annotations

from collections.abc import Iterable
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field

from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import CountVectorizerModel, SQLTransformer
from pyspark.ml.functions import vector_to_array
from pyspark.ml.tuning import CrossValidator, ParamGridBuilder
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.storagelevel import StorageLevel

from forumtone.functions import text as T
from forumtone.functions.hashing import bucket_of, unit_hash
from forumtone.operators.filters import binarize_labels
from forumtone.operators.joins import attach_labels
from forumtone.session import run_folder
from forumtone.sources.staging import stage_parquet

TEXT_COL = "comment_body"
TERMS_COL = "n_grams"
FEATURES_COL = "features"
CLASSIFIERS = ("positive", "negative")
DEFAULT_MIN_DF = 5
DEFAULT_VOCAB_SIZE = 1 << 18
DEFAULT_MAX_ITER = 10
DEFAULT_REG = 1.0
SPLIT_SEED = "0"
FOLD_SEED = "fold"


# ---------------------------------------------------------------- training rows


def labelled_text(labels: DataFrame, comments: DataFrame) -> DataFrame:
    """Label rows joined to the text (and crawl time) of the comments they label."""
    return attach_labels(labels, comments).select(
        "Input_id", "labeldem", "labelgop", "labeldjt", "retrieved_on", "comment_body"
    )


def build_training_set(labelled: DataFrame, mapping: str, label_col: str = "labeldjt") -> DataFrame:
    """Training rows: n-gram terms of each labelled body and two 0/1 targets.

    Pairs with a NULL body are dropped; an empty body gives no terms.
    """
    rows = labelled.where(F.col("comment_body").isNotNull())
    rows = rows.withColumn(TERMS_COL, F.expr(T.terms_from_text_sql(T.col_sql("comment_body"), mapping)))
    return binarize_labels(rows, label_col).select(
        "Input_id", "retrieved_on", label_col, TERMS_COL, "positive", "negative"
    )


def split_train_test(df: DataFrame, seed: str = SPLIT_SEED, fraction: float = 0.5, key: str = "Input_id") -> DataFrame:
    """Add ``side``: 'train' when the key's hash bucket is below ``fraction``, else 'test'."""
    return df.withColumn("side", F.when(unit_hash(key, seed) < F.lit(fraction), "train").otherwise("test"))


def add_folds(df: DataFrame, n_folds: int = 5, seed: str = FOLD_SEED, key: str = "Input_id") -> DataFrame:
    """Add ``fold`` in ``0 .. n_folds-1`` from a hash bucket of the key."""
    return df.withColumn("fold", bucket_of(key, seed, n_folds))


# ---------------------------------------------------------------- vocabulary


def term_statistics(rows: DataFrame, col: str = TERMS_COL) -> tuple[DataFrame, DataFrame]:
    """Per term ``doc_freq`` (rows containing it), and per term ``total_count`` (occurrences).

    Two exploded aggregations, each partial-then-final; callers join them on
    the term after filtering the (much smaller) frequent side.
    """
    docs = rows.select(F.explode(F.array_distinct(col)).alias("term")).groupBy("term").agg(
        F.count(F.lit(1)).alias("doc_freq")
    )
    totals = rows.select(F.explode(col).alias("term")).groupBy("term").agg(F.count(F.lit(1)).alias("total_count"))
    return docs, totals


def fit_vocabulary(
    rows: DataFrame, min_df: int = DEFAULT_MIN_DF, size: int = DEFAULT_VOCAB_SIZE, col: str = TERMS_COL
) -> DataFrame:
    """Terms in at least ``min_df`` rows, capped at the ``size`` most frequent.

    Frequency is the total occurrence count.  When more than ``size`` terms
    qualify, the cut-off count is found from a histogram of counts (its
    length is at most sqrt(2 * occurrences)), so no global sort of the
    vocabulary is needed; terms tied at the cut-off are taken in term order.
    Raises ``ValueError`` when no term qualifies.  The result is persisted;
    callers may ``unpersist`` it once the model is built.
    """
    docs, totals = term_statistics(rows, col)
    qualified = docs.where(F.col("doc_freq") >= min_df).join(totals, "term")
    qualified = qualified.persist(StorageLevel.MEMORY_AND_DISK)
    n = qualified.count()
    if n == 0:
        qualified.unpersist()
        raise ValueError(f"no term occurs in at least {min_df} training rows")
    if n <= size:
        return qualified
    hist = qualified.groupBy("total_count").agg(F.count(F.lit(1)).alias("n_terms"))
    w = Window.orderBy(F.col("total_count").desc()).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ranked = hist.withColumn("at_or_above", F.sum("n_terms").over(w))
    cut = ranked.where(F.col("at_or_above") >= size).agg(F.max("total_count").alias("c")).first()["c"]
    above = qualified.where(F.col("total_count") > cut)
    n_above = above.count()
    at_cut = qualified.where(F.col("total_count") == cut).orderBy("term").limit(size - n_above)
    chosen = above.unionByName(at_cut).persist(StorageLevel.MEMORY_AND_DISK)
    chosen.count()
    qualified.unpersist()
    return chosen


def vocabulary_model(vocab: DataFrame, input_col: str = TERMS_COL, output_col: str = FEATURES_COL) -> CountVectorizerModel:
    """A binary ``CountVectorizerModel`` over the vocabulary's terms.

    The term list is bounded by the vocabulary size; it is ordered by total
    count, then term, so the feature index of a term is repeatable.
    """
    terms = [r["term"] for r in vocab.orderBy(F.col("total_count").desc(), F.col("term")).select("term").collect()]
    return CountVectorizerModel.from_vocabulary(terms, inputCol=input_col, outputCol=output_col, binary=True)


def save_encoded(encoded: DataFrame, vector_cols: Iterable[str] = (FEATURES_COL,)) -> DataFrame:
    """Write encoded rows to files and read them back, ready for many passes.

    The encoder carries the whole vocabulary, and a vector column a description
    of every term.  Both would go with each task of each pass over the rows,
    and sending them takes far longer than the passes themselves.
    """
    for c in vector_cols:
        encoded = encoded.withMetadata(c, {})
    return stage_parquet(encoded, run_folder(encoded.sparkSession, "encoded_training_rows"))


def active_terms(rows: DataFrame, vocab: DataFrame, keys: tuple[str, ...] = ("Input_id", "retrieved_on")) -> DataFrame:
    """Per row, the distinct vocabulary terms of its n-grams, sorted, and their number.

    Terms depend only on the comment version, so they are computed once per
    distinct key and joined back to every row (repeats kept).  A document's
    term list is bounded by its length.
    """
    docs = rows.select(*keys, TERMS_COL).distinct()
    exploded = docs.select(*keys, F.explode(F.array_distinct(TERMS_COL)).alias("term"))
    # The vocabulary is bounded by the vocabulary size parameter, so it is broadcast.
    hits = exploded.join(F.broadcast(vocab.select("term")), "term")
    per_doc = hits.groupBy(*keys).agg(F.array_sort(F.collect_list("term")).alias("active_terms"))
    out = rows.join(per_doc, list(keys), "left")
    out = out.withColumn("active_terms", F.coalesce("active_terms", F.array().cast("array<string>")))
    return out.withColumn("n_active", F.size("active_terms").cast("int"))


# ---------------------------------------------------------------- classifiers


def _probability_col(name: str) -> str:
    return f"{name}_probability_vec"


def classifier(name: str, reg: float = DEFAULT_REG, max_iter: int = DEFAULT_MAX_ITER) -> LogisticRegression:
    """L2 logistic regression with intercept and standardised features for one target."""
    return LogisticRegression(
        featuresCol=FEATURES_COL,
        labelCol=name,
        maxIter=max_iter,
        regParam=reg,
        elasticNetParam=0.0,
        standardization=True,
        fitIntercept=True,
        probabilityCol=_probability_col(name),
        rawPredictionCol=f"{name}_raw",
        predictionCol=f"{name}_prediction",
    )


def auc_evaluator(label: str, score: str) -> BinaryClassificationEvaluator:
    """Exact area under the ROC curve (no down-sampling of the curve)."""
    return BinaryClassificationEvaluator(rawPredictionCol=score, labelCol=label, metricName="areaUnderROC", numBins=0)


ROWS_PER_TRAINING_PARTITION = 50_000


def _sized_for_iteration(df: DataFrame) -> DataFrame:
    """Merge partitions so each holds about ``ROWS_PER_TRAINING_PARTITION`` rows.

    Every optimizer iteration is one pass over the training rows; a small
    training side spread over many partitions spends its time scheduling
    tasks.  Merging uses ``coalesce`` (no shuffle) and never goes below one
    partition per ``ROWS_PER_TRAINING_PARTITION`` rows, so a large training
    side keeps its parallelism.
    """
    rows = df.count()
    wanted = max(1, -(-rows // ROWS_PER_TRAINING_PARTITION))
    return df.coalesce(wanted) if wanted < df.rdd.getNumPartitions() else df


def _require_both_classes(df: DataFrame, target: str, what: str) -> None:
    row = df.agg(F.sum(F.col(target)).alias("ones"), F.count(F.lit(1)).alias("n")).first()
    ones, n = row["ones"] or 0, row["n"]
    if n == 0 or ones == 0 or ones == n:
        raise ValueError(f"{what} holds one class only for target '{target}' ({ones} of {n} rows are 1)")


@dataclass
class CrossValidation:
    classifier: str
    grid: list[float]
    mean_auc: list[float]
    best_reg: float
    model: LogisticRegressionModel


def cross_validate(
    train: DataFrame,
    target: str,
    grid: list[float] | tuple[float, ...] = (DEFAULT_REG,),
    n_folds: int = 5,
    max_iter: int = DEFAULT_MAX_ITER,
    parallelism: int = 2,
) -> CrossValidation:
    """K-fold search over the L2 penalty, then a refit of the best on all of ``train``.

    ``train`` needs ``features``, the target and an integer ``fold`` column.
    Ties in mean AUC go to the smaller penalty.
    """
    regs = sorted(set(float(g) for g in grid))
    lr = classifier(target, regs[0], max_iter)
    params = ParamGridBuilder().addGrid(lr.regParam, regs).build()
    cv = CrossValidator(
        estimator=lr,
        estimatorParamMaps=params,
        evaluator=auc_evaluator(target, f"{target}_raw"),
        numFolds=n_folds,
        foldCol="fold",
        parallelism=parallelism,
    )
    fitted = cv.fit(train)
    metrics = [float(m) for m in fitted.avgMetrics]
    best = max(range(len(regs)), key=lambda i: (metrics[i], -regs[i]))
    return CrossValidation(target, regs, metrics, regs[best], fitted.bestModel)


@dataclass
class TrainedModel:
    """The fitted pipeline and what training measured."""

    pipeline: PipelineModel
    vocab_size: int
    cross_validations: dict[str, CrossValidation] = field(default_factory=dict)


def text_stage(mapping: str, text_col: str = TEXT_COL) -> SQLTransformer:
    """The model's first stage: text to feature terms, as one SQL projection."""
    expr = T.terms_from_text_sql(T.col_sql(text_col), mapping)
    return SQLTransformer(statement=f"SELECT *, {expr} AS {TERMS_COL} FROM __THIS__")


def train_sentiment_model(
    training_rows: DataFrame,
    mapping: str,
    grid: list[float] | tuple[float, ...] = (DEFAULT_REG,),
    n_folds: int = 5,
    min_df: int = DEFAULT_MIN_DF,
    vocab_size: int = DEFAULT_VOCAB_SIZE,
    max_iter: int = DEFAULT_MAX_ITER,
    cross_validate_folds: bool = True,
) -> TrainedModel:
    """Fit vocabulary and both classifiers on ``training_rows`` (the 'train' side).

    The encoded training rows are saved, and persisted (memory, spilling to
    disk) while the classifiers iterate over them; a lost executor reads its
    blocks again.
    """
    vocab = fit_vocabulary(training_rows, min_df, vocab_size)
    cv_model = vocabulary_model(vocab)
    vocab.unpersist()
    encoded = save_encoded(
        cv_model.transform(add_folds(training_rows, n_folds)).select("Input_id", "fold", FEATURES_COL, *CLASSIFIERS)
    )
    for target in CLASSIFIERS:
        _require_both_classes(encoded, target, "the training side")
    encoded = _sized_for_iteration(encoded).persist(StorageLevel.MEMORY_AND_DISK)
    stages = [text_stage(mapping), cv_model]
    parallelism = max(1, min(n_folds * len(set(grid)), 8))

    def fit(target: str) -> CrossValidation:
        if cross_validate_folds:
            return cross_validate(encoded, target, grid, n_folds, max_iter, parallelism)
        reg = sorted(grid)[0]
        return CrossValidation(target, [reg], [float("nan")], reg, classifier(target, reg, max_iter).fit(encoded))

    # The two classifiers are independent: fit them as concurrent Spark jobs.
    try:
        with ThreadPoolExecutor(max_workers=len(CLASSIFIERS)) as pool:
            results = dict(zip(CLASSIFIERS, pool.map(fit, CLASSIFIERS)))
    finally:
        encoded.unpersist()
    stages.extend(results[t].model for t in CLASSIFIERS)
    return TrainedModel(PipelineModel(stages=stages), len(cv_model.vocabulary), results)


def features_only(model: PipelineModel) -> PipelineModel:
    """The model without its text stage, for rows that already carry ``n_grams``."""
    return PipelineModel(stages=model.stages[1:])


def score_probabilities(model: PipelineModel, df: DataFrame) -> DataFrame:
    """Apply a model and add ``pos_probability`` and ``neg_probability`` (class 1)."""
    out = model.transform(df)
    out = out.withColumn("pos_probability", vector_to_array(_probability_col("positive"))[1])
    out = out.withColumn("neg_probability", vector_to_array(_probability_col("negative"))[1])
    drop = [c for c in out.columns if c.startswith(("positive_", "negative_"))] + [FEATURES_COL, TERMS_COL]
    return out.drop(*[c for c in drop if c not in df.columns])


def save_model(model: PipelineModel, path: str, overwrite: bool = False) -> None:
    """Save the whole pipeline; with ``overwrite`` a model saved there earlier is replaced."""
    writer = model.write()
    (writer.overwrite() if overwrite else writer).save(path)


def load_model(path: str) -> PipelineModel:
    """Load a pipeline saved by ``save_model``."""
    return PipelineModel.load(path)


# ---------------------------------------------------------------- evaluation


def roc_auc(df: DataFrame, score: str, label: str) -> float | None:
    """Exact ROC AUC of ``score`` against a 0/1 ``label``; None with one class.

    Rows without a score cannot be ranked and are left out.

    Computed by Spark ML from per-score counts over a distributed sort, so
    ties count one half and nothing is sampled.
    """
    scored = df.where(F.col(score).isNotNull() & F.col(label).isin(0, 1)).select(
        F.col(score).cast("double").alias("__score"), F.col(label).cast("double").alias("__label")
    )
    counts = scored.agg(
        F.sum(F.when(F.col("__label") == 1, 1).otherwise(0)).alias("p"),
        F.sum(F.when(F.col("__label") == 0, 1).otherwise(0)).alias("n"),
    ).first()
    if not counts["p"] or not counts["n"]:
        return None
    return float(auc_evaluator("__label", "__score").evaluate(scored))
