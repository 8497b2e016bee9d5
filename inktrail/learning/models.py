"""Shared ML utilities for reproducible classifier training and model evaluation."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Models are trained on revisions before this year and evaluated on the rest.
SPLIT_YEAR = 2019

_log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Predictions:
    """A model's predictions (``rows``) and evaluation metrics on held-out data (``quality``)."""

    rows: DataFrame
    quality: dict[str, float | None]

    def __post_init__(self) -> None:
        _log.info("quality on held-out data: %s", self.quality)


def steady(parameter: float) -> float:
    """Round to five significant digits to remove floating-point noise caused by task ordering."""
    return float(f"{round(float(parameter), 9):.5g}")


def feature_vector(feature_cols: Sequence[Column | str]) -> Column:
    """Assemble numeric columns into the ``features`` vector that MLlib expects."""
    return array_to_vector(F.array(*feature_cols).cast("array<double>")).alias(
        "features"
    )


def fit_classifier(
    examples: DataFrame, feature_cols: Sequence[str], label_col: str
) -> Column:
    """Fit a logistic regression and return its probability as an expression over ``feature_cols``.

    Returns a constant 0.5 if either class has no examples.
    """
    if not _has_both_classes(examples, label_col):
        return F.lit(0.5)
    training_data = examples.select(
        feature_vector(feature_cols), F.col(label_col).cast("double").alias("label")
    )
    model = LogisticRegression(regParam=0.001, maxIter=30, tol=1e-4).fit(training_data)
    terms = (
        F.col(name) * steady(weight)
        for name, weight in zip(feature_cols, model.coefficients)
    )
    return 1 / (1 + F.exp(-sum(terms, F.lit(steady(model.intercept)))))


def roc_area(predictions: DataFrame, score_col: str, label_col: str) -> float | None:
    """Return the area under the ROC curve (AUC), or None if either class has no rows."""
    if not _has_both_classes(predictions, label_col):
        return None
    evaluator = BinaryClassificationEvaluator(
        rawPredictionCol=score_col, labelCol=label_col
    )
    return evaluator.evaluate(
        predictions.select(score_col, F.col(label_col).cast("double"))
    )


def _has_both_classes(df: DataFrame, label_col: str) -> bool:
    return bool(df.agg(F.min(label_col) != F.max(label_col)).first()[0])
