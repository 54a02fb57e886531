"""Classifiers for numeric features and text."""

import logging
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF, VarianceThresholdSelector
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    avg,
    coalesce,
    col,
    count,
    count_if,
    exp,
    explode,
    get,
    greatest,
    lit,
    log1p,
    regexp_extract_all,
)

from millrace.functions.text import lower_case
from millrace.operators.regression import solve_symmetric
from millrace.plans.sizing import get_shuffle_partitions
from millrace.workspace import materialize

TERM_BUCKETS = 1 << 18

_TERM_PATTERN = r"[\p{L}\p{M}\p{N}]+|\p{So}"

# Newton step multipliers that the line search evaluates in a single pass.
_LINE_SEARCH_STEP_SIZES = (1 / 64, 1 / 8, 1 / 2, 1, 2, 8, 64)
_MAX_NEWTON_STEPS = 50
_TOLERANCE = 1e-5
# Below this loss the classes are perfectly separated, and the weights would grow without bound.
_PERFECT_SEPARATION_LOSS = 1e-9

log = logging.getLogger(__name__)


def accuracy(df: DataFrame, label_col: str, prediction_col: str) -> float | None:
    """Return the fraction of predictions that match their label, or ``None`` for empty input."""
    return df.agg(avg((col(label_col) == col(prediction_col)).cast("int"))).first()[0]


@dataclass(frozen=True)
class LogisticModel:
    """A binary logistic regression model over named feature columns."""

    weights: dict[str, float]
    intercept: float

    @classmethod
    def fit(
        cls, df: DataFrame, feature_cols: Sequence[str], label_col: str
    ) -> "LogisticModel":
        """Fit an unregularised maximum-likelihood model to the 0/1 labels in ``label_col``.

        Identical rows are aggregated into one weighted row, and each Newton iteration is one
        aggregation over those rows. MLlib's solvers stall or diverge when a hot key's count far
        exceeds all others. With empty input, both labels are equally likely.
        """
        weighted = df.groupBy(*feature_cols, label_col).agg(count("*").alias("_weight"))
        weighted = materialize(weighted, "examples")
        best = _select_best_coefficients(
            weighted, feature_cols, label_col, np.zeros((1, len(feature_cols) + 1))
        )
        if best is None:
            return cls({}, 0.0)

        for _ in range(_MAX_NEWTON_STEPS):
            step = solve_symmetric(np.array(best.curvature), np.array(best.slope))
            if (
                best.loss < _PERFECT_SEPARATION_LOSS
                or (abs(step) <= _TOLERANCE * np.abs(best.point)).all()
            ):
                break
            candidate = _select_best_coefficients(
                weighted,
                feature_cols,
                label_col,
                best.point + np.outer(_LINE_SEARCH_STEP_SIZES, step),
            )
            if not candidate.loss < best.loss:
                break
            best = candidate
        else:
            log.warning(
                "The logistic fit had not settled after %d steps", _MAX_NEWTON_STEPS
            )
        return cls(dict(zip(feature_cols, best.point)), best.point[-1])

    def probability(self) -> Column:
        """Return the probability of label 1 as a native column expression."""
        terms = (col(name) * weight for name, weight in self.weights.items())
        return _sigmoid(sum(terms, lit(self.intercept)))


def _sigmoid(log_odds: Column) -> Column:
    return 1 / (1 + exp(-log_odds))


def _select_best_coefficients(
    weighted: DataFrame,
    feature_cols: Sequence[str],
    label_col: str,
    candidates: np.ndarray,
) -> Row | None:
    """Return the candidate coefficient vector (``point``) with the lowest ``loss``.

    The result also holds its negative gradient (``slope``) and Hessian (``curvature``).
    """
    inputs = [*(col(name).cast("double") for name in feature_cols), lit(1.0)]
    sign = 2 * col(label_col) - 1
    weight = col("_weight")
    margin = col("_margin")
    log_odds = sum(value * col("_point")[i] for i, value in enumerate(inputs))
    loss = greatest(-margin, lit(0.0)) + log1p(exp(-F.abs(margin)))
    residual = sign * _sigmoid(-margin)
    variance = _sigmoid(margin) * _sigmoid(-margin)
    return (
        weighted.withColumn("_point", explode(lit(candidates.tolist())))
        .withColumn("_margin", sign * log_odds)
        .groupBy(col("_point").alias("point"))
        .agg(
            F.sum(weight * loss).alias("loss"),
            array(*(F.sum(weight * residual * a) for a in inputs)).alias("slope"),
            array(
                *(
                    array(*(F.sum(weight * variance * a * b) for b in inputs))
                    for a in inputs
                )
            ).alias("curvature"),
        )
        .orderBy("loss")
        .first()
    )


@dataclass(frozen=True)
class TextClassifier:
    """A multinomial naive Bayes document classifier over word and symbol tokens.

    Training is count-based and non-iterative. Every term is hashed into one of ``TERM_BUCKETS``
    buckets, which bounds the model size. ``labels`` are ordered by descending frequency.
    """

    labels: list[str]
    model: PipelineModel | None

    @classmethod
    def fit(
        cls, df: DataFrame, text_col: str, label_col: str, labels: Sequence[str]
    ) -> "TextClassifier":
        """Train on the rows of ``df`` whose ``label_col`` is one of ``labels``."""
        df = df.filter(col(label_col).isin(*labels))
        label_counts = df.groupBy(label_col).agg(
            count("*"), count_if(col(text_col).rlike(_TERM_PATTERN))
        )
        label_counts = sorted(label_counts.collect(), key=lambda row: (-row[1], row[0]))
        observed_labels = [name for name, _, _ in label_counts]
        if len(observed_labels) < 2 or not any(
            rows_with_terms for _, _, rows_with_terms in label_counts
        ):
            return cls(observed_labels or list(labels), None)

        label_index = (array_position(lit(observed_labels), col(label_col)) - 1).cast(
            "double"
        )
        stages = [
            HashingTF(inputCol="_terms", outputCol="_hashed", numFeatures=TERM_BUCKETS),
            # Drop empty hash buckets, which would absorb most of the smoothing mass.
            VarianceThresholdSelector(featuresCol="_hashed", outputCol="_counts"),
            NaiveBayes(
                featuresCol="_counts",
                labelCol="_index",
                predictionCol="_predicted",
                probabilityCol="",
                rawPredictionCol="",
            ),
        ]
        training_df = df.select(
            _terms(text_col).alias("_terms"), label_index.alias("_index")
        )
        # Limit the task count, since each task shuffles a full term-count vector per label.
        training_df = training_df.coalesce(get_shuffle_partitions(df.sparkSession))
        return cls(observed_labels, Pipeline(stages=stages).fit(training_df))

    def predict(self, df: DataFrame, text_col: str, output_col: str) -> DataFrame:
        """Add the predicted label as ``output_col``.

        Text with no known terms gets the most frequent label.
        """
        if self.model is None:
            return df.withColumn(output_col, lit(self.labels[0]))
        scored = self.model.transform(df.withColumn("_terms", _terms(text_col)))
        label = get(lit(self.labels), col("_predicted").cast("int"))
        return scored.select(*df.columns, label.alias(output_col))


def _terms(text_col: str) -> Column:
    return regexp_extract_all(
        lower_case(coalesce(text_col, lit(""))), lit(_TERM_PATTERN), 0
    )
