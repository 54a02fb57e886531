"""Tests for model fitting on small synthetic datasets, including degenerate cases."""

import numpy as np
import pytest
from pyspark.ml import Pipeline
from pyspark.ml.evaluation import RegressionEvaluator
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.ml.tuning import CrossValidator
from pyspark.sql.functions import col, lit, sin

from millrace.operators.classification import LogisticModel, TextClassifier
from millrace.operators.clustering import k_means
from millrace.operators.regression import LinearSpec, tune_linear
from tests.support import assert_rows, collect_rows

MIXED_LABEL_ROWS = [*[(0, 0)] * 3, (0, 1), (5, 0), *[(5, 1)] * 9]


def test_single_pass_tuning_matches_cross_validator(spark):
    train_df = spark.range(90, numPartitions=1).select(
        (col("id") % 3).cast("int").alias("fold"),
        col("id").alias("x"),
        lit(4).alias("constant"),
        (col("id") * 2 + 50 + sin("id")).alias("label"),
    )
    candidates = [
        LinearSpec(("x",), False),
        LinearSpec(("x",)),
        LinearSpec(("constant",)),
    ]
    result = tune_linear(train_df, "label", col("fold"), candidates)
    assert result.best.spec == candidates[1]
    assert result.model.stages[-1].coefficients[0] == pytest.approx(2, abs=0.01)

    stages = [
        VectorAssembler(inputCols=["x"], outputCol="features"),
        LinearRegression(),
    ]
    validator = CrossValidator(
        estimator=Pipeline(stages=stages),
        estimatorParamMaps=[{}],
        evaluator=RegressionEvaluator(),
        foldCol="fold",
    )
    assert result.best.cv_error == pytest.approx(validator.fit(train_df).avgMetrics[0])


@pytest.mark.parametrize(
    ("rows", "rates"),
    [
        (MIXED_LABEL_ROWS, {0: 0.25, 5: 0.9}),
        ([*MIXED_LABEL_ROWS * 50, (10**9, 1)], {0: 0.25, 5: 0.9, 10**9: 1}),
        ([(3, 0), (3, 0), (3, 0), (3, 1)], {3: 0.25}),
        ([(1, 0), (2, 0), (3, 1), (9, 1)], {1: 0, 2: 0, 3: 1, 9: 1}),
        ([(1, 0), (2, 0), (2, 1), (9, 1)], {1: 0, 2: 0.5, 9: 1}),
        ([*MIXED_LABEL_ROWS * 50, (10**12, 1)], {0: 0.25, 5: 0.9, 10**12: 1}),
    ],
    ids=[
        "plain",
        "hot key",
        "constant feature",
        "separable",
        "nearly separable",
        "hotter key",
    ],
)
def test_logistic_model_reproduces_observed_rates(frame, rows, rates):
    df = frame("x bigint, y int", *rows)
    model = LogisticModel.fit(df, ["x"], "y")
    assert dict(collect_rows(df.select("x", model.probability()))) == pytest.approx(
        rates, abs=1e-3
    )


@pytest.mark.parametrize(("labels", "expected"), [([], 0.5), ([0, 0], 0.0), ([1], 1.0)])
def test_logistic_model_handles_empty_or_single_class_input(frame, labels, expected):
    model = LogisticModel.fit(frame("x int, y int", *enumerate(labels)), ["x"], "y")
    assert_rows(frame("x int", 3).select(model.probability()), [(expected,)])


def test_text_classifier_learns_words_and_falls_back_to_majority_class(frame):
    examples = [
        ("Great!", "up"),
        ("fine 🙂", "up"),
        (None, "up"),
        ("awful", "down"),
        ("x", None),
    ]
    train_df = frame("text string, label string", *examples)
    test_df = frame("text string", "AWFUL, really", "🙂", "unheard of", None)

    model = TextClassifier.fit(train_df, "text", "label", ["down", "never seen", "up"])
    predicted = [
        label for _, label in collect_rows(model.predict(test_df, "text", "p"))
    ]
    assert predicted == ["down", "up", "up", "up"]
    untrained = TextClassifier.fit(train_df.limit(0), "text", "label", ["down", "up"])
    assert {
        label for _, label in collect_rows(untrained.predict(test_df, "text", "p"))
    } == {"down"}


def test_k_means_avoids_empty_clusters_with_many_duplicate_points(frame):
    points = [[0.0, 0.0]] * 500 + [[100.0, 0.0], [0.0, 0.01], None, [1.0]]
    clustering = k_means(frame("v array<float>", *points), "v", 2, k=3, seed=1)
    sizes = collect_rows(clustering.rows.groupBy("cluster").count())
    assert sorted(size for _, size in sizes) == [1, 1, 500]
    assert np.allclose(sorted(clustering.centres), [[0, 0], [0, 0.01], [100, 0]])


@pytest.mark.parametrize("copies", [0, 4])
def test_k_means_with_fewer_distinct_vectors_than_clusters(frame, copies):
    clustering = k_means(
        frame("v array<float>", *[[1.0, 2.0]] * copies), "v", 2, k=3, seed=1
    )
    assert_rows(clustering.rows.select("cluster"), [(0,)] * copies)
