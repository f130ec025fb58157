"""Scoring: apply the saved model to story-joined comments and flag them."""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forumtone.plans.training import score_probabilities

POS_THRESHOLD = 0.2
NEG_THRESHOLD = 0.25
SCORED_COLUMNS = (
    "id", "comment_timestamp", "title", "state", "comment_body",
    "pos_probability", "neg_probability", "pos", "neg",
)


def flag(probability: str, threshold: float):
    """1.0 when the probability is strictly above the threshold, else 0.0."""
    return F.when(F.col(probability) > F.lit(threshold), F.lit(1.0)).otherwise(F.lit(0.0))


def score_comments(
    model: PipelineModel,
    rows: DataFrame,
    pos_threshold: float = POS_THRESHOLD,
    neg_threshold: float = NEG_THRESHOLD,
    keep: tuple[str, ...] = (),
) -> DataFrame:
    """Probabilities and independent flags for every row (text in ``comment_body``).

    One pass of narrow projections: the model's text stage, the vocabulary
    lookup and both classifiers run per row, with no shuffle.  ``keep`` names
    extra input columns to carry (story id, scores) for the reports.
    """
    scored = score_probabilities(model, rows)
    scored = scored.withColumn("pos", flag("pos_probability", pos_threshold))
    scored = scored.withColumn("neg", flag("neg_probability", neg_threshold))
    return scored.select(*SCORED_COLUMNS, *keep)
