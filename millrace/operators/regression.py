"""Least-squares regression with cross-validated model selection."""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import combinations_with_replacement

import numpy as np
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, col, covar_pop

MAX_FOLDS = 100


@dataclass(frozen=True)
class LinearSpec:
    """The configuration of an unregularized linear model, including its feature columns."""

    features: tuple[str, ...]
    intercept: bool = True

    def fit(self, df: DataFrame, label_col: str) -> PipelineModel:
        """Fit using the normal equations in one pass. The model adds a ``prediction`` column."""
        assembler = VectorAssembler(inputCols=list(self.features), outputCol="features")
        regressor = LinearRegression(
            labelCol=label_col, fitIntercept=self.intercept, solver="normal", tol=1e-12
        )
        return Pipeline(stages=[assembler, regressor]).fit(df)


@dataclass(frozen=True)
class Trial:
    """A candidate model's RMSE on each validation fold, after training on the other folds."""

    spec: LinearSpec
    fold_errors: dict[int, float]

    @property
    def cv_error(self) -> float:
        """The mean RMSE across all folds."""
        return sum(self.fold_errors.values()) / len(self.fold_errors)

    @property
    def holdout_error(self) -> float:
        """The RMSE of a single train/validation split that holds out the first fold."""
        return self.fold_errors[min(self.fold_errors)]


@dataclass(frozen=True)
class Tuning:
    """All trials, the one with the lowest CV error, and its model refitted on all rows."""

    trials: list[Trial]
    best: Trial
    model: PipelineModel


def tune_linear(
    df: DataFrame, label_col: str, fold: Column, candidates: Sequence[LinearSpec]
) -> Tuning:
    """Cross-validate ``candidates`` on the low-cardinality ``fold`` column and refit the best.

    Means and covariances are sufficient statistics for a least-squares fit and its error, so one
    aggregation per fold covers the whole search. ``CrossValidator`` would scan the data twice for
    each candidate and fold. The columns must not contain nulls.
    """
    columns = [
        *dict.fromkeys(name for spec in candidates for name in spec.features),
        label_col,
    ]
    fold_moments = _moments_per_fold(df, columns, fold)

    def evaluate_fold(spec: LinearSpec, validation_fold: int) -> float:
        train_moments = _Moments.pooled(
            [
                moments
                for fold_id, moments in fold_moments.items()
                if fold_id != validation_fold
            ]
        )
        model_params = train_moments.fit(
            [columns.index(name) for name in spec.features], spec.intercept
        )
        return fold_moments[validation_fold].error(*model_params)

    trials = [
        Trial(spec, {fold_id: evaluate_fold(spec, fold_id) for fold_id in fold_moments})
        for spec in candidates
    ]
    best_trial = min(trials, key=lambda trial: trial.cv_error)
    return Tuning(trials, best_trial, best_trial.spec.fit(df, label_col))


def solve_symmetric(gram_matrix: np.ndarray, rhs: np.ndarray) -> np.ndarray:
    """Solve normal equations that may be singular.

    The system is rescaled first so that features on very different scales do not appear collinear.
    """
    scale = np.sqrt(gram_matrix.diagonal())
    scale[scale == 0] = 1
    return (
        np.linalg.lstsq(gram_matrix / np.outer(scale, scale), rhs / scale, None)[0]
        / scale
    )


@dataclass(frozen=True)
class _Moments:
    """Row count, column means and population covariance matrix. The label is the last column."""

    count: int
    mean: np.ndarray
    covariance: np.ndarray

    @classmethod
    def pooled(cls, parts: Sequence["_Moments"]) -> "_Moments":
        count = sum(part.count for part in parts)
        mean = sum(part.count * part.mean for part in parts) / count
        scatter_matrix = sum(
            part.count
            * (part.covariance + np.outer(part.mean - mean, part.mean - mean))
            for part in parts
        )
        return cls(count, mean, scatter_matrix / count)

    def fit(
        self, feature_indices: list[int], fit_intercept: bool
    ) -> tuple[np.ndarray, float]:
        """Return weights and an offset such that ``row @ weights + offset`` is a row's residual."""
        second_moments = self.covariance + (
            0 if fit_intercept else np.outer(self.mean, self.mean)
        )
        gram_matrix = second_moments[np.ix_(feature_indices, feature_indices)]
        rhs = second_moments[feature_indices, -1]
        weights = np.zeros(len(self.mean))
        weights[feature_indices] = solve_symmetric(gram_matrix, rhs)
        weights[-1] = -1
        return weights, -weights @ self.mean if fit_intercept else 0.0

    def error(self, weights: np.ndarray, offset: float) -> float:
        variance = max(0.0, weights @ self.covariance @ weights)
        return math.sqrt(variance + (weights @ self.mean + offset) ** 2)


def _moments_per_fold(
    df: DataFrame, columns: list[str], fold: Column
) -> dict[int, _Moments]:
    pairs = list(combinations_with_replacement(range(len(columns)), 2))
    fold_stats_df = df.groupBy(fold).agg(
        F.count("*"),
        array(*(avg(col(name).cast("double")) for name in columns)),
        array(*(covar_pop(columns[i], columns[j]) for i, j in pairs)),
    )
    fold_stats = fold_stats_df.limit(MAX_FOLDS + 1).collect()
    if not 2 <= len(fold_stats) <= MAX_FOLDS:
        raise ValueError(f"Cross-validation needs rows in 2 to {MAX_FOLDS} folds")
    fold_moments = {}
    for fold_id, count, means, covariances in fold_stats:
        matrix = np.empty((len(columns), len(columns)))
        for (i, j), value in zip(pairs, covariances):
            matrix[i, j] = matrix[j, i] = value
        fold_moments[fold_id] = _Moments(count, np.array(means), matrix)
    return fold_moments
