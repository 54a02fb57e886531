"""Machine learning jobs that train models on sales, web logs and posts."""

import logging
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg, col, lit, pmod, when

from millrace.functions.keys import held_out
from millrace.jobs.inputs import access_log, read_landing_lines
from millrace.jobs.posts import EMBEDDING_DIMENSIONS
from millrace.jobs.retail import SALES
from millrace.jobs.web_logs import client_activity
from millrace.operators.classification import LogisticModel, TextClassifier, accuracy
from millrace.operators.clustering import k_means
from millrace.operators.regression import LinearSpec, tune_linear
from millrace.plans.sizing import repartition_if_needed
from millrace.sources.literals import create_literal_dataframe
from millrace.sources.tables import read_table
from millrace.workspace import materialize

TEST_FRACTION = 0.2
NUM_FOLDS = 3
SENTIMENTS = ("positive", "neutral", "negative")
FEATURE_SETS = {
    "quantity": ("quantity",),
    "store_id": ("store_id",),
    "both": ("quantity", "store_id"),
}
TUNING_SCHEMA = "features string, intercept boolean, cv_rmse double, holdout_rmse double, is_best boolean"

log = logging.getLogger(__name__)


def _read_non_null_sales(
    spark: SparkSession, data_dir: str, columns: Sequence[str]
) -> DataFrame:
    """Materialize sales with no nulls in ``columns`` to avoid reparsing on each training pass."""
    sales = SALES.records(
        read_landing_lines(spark, data_dir, "retail"), "file_path", "line_no"
    )
    return materialize(sales.select("file_path", "line_no", *columns).dropna(), "sales")


def sales_amount_regression(
    spark: SparkSession,
    data_dir: str,
    features: Sequence[str] = FEATURE_SETS["both"],
    label: str = "sales_amount",
) -> DataFrame:
    """Regress ``label`` on ``features`` by least squares and return a ``prediction`` per sale."""
    sales = _read_non_null_sales(spark, data_dir, [*features, label])
    if sales.isEmpty():
        scored = sales.withColumn("prediction", lit(None).cast("double"))
    else:
        scored = LinearSpec(tuple(features)).fit(sales, label).transform(sales)
    return scored.select("file_path", "line_no", label, "prediction")


def sales_model_tuning(
    spark: SparkSession,
    data_dir: str,
    feature_sets: Mapping[str, tuple[str, ...]] = FEATURE_SETS,
    intercept_options: Sequence[bool] = (True, False),
) -> DataFrame:
    """Run a grid search for the sales model and return each candidate's validation errors."""
    names, specs = zip(
        *(
            (name, LinearSpec(features, fit_intercept))
            for name, features in feature_sets.items()
            for fit_intercept in intercept_options
        )
    )
    columns = dict.fromkeys(column for spec in specs for column in spec.features)
    sales = _read_non_null_sales(spark, data_dir, [*columns, "sales_amount"])
    result = tune_linear(sales, "sales_amount", pmod("line_no", lit(NUM_FOLDS)), specs)
    model = result.model.stages[-1]
    log.info(
        "Best is %s: weights %s, %g",
        result.best.spec,
        model.coefficients,
        model.intercept,
    )
    rows = [
        (
            name,
            trial.spec.intercept,
            trial.cv_error,
            trial.holdout_error,
            trial is result.best,
        )
        for name, trial in zip(names, result.trials)
    ]
    return create_literal_dataframe(spark, rows, TUNING_SCHEMA)


def error_prone_ip_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Use a client's request count to predict whether its error count is above average."""
    activity = materialize(client_activity(access_log(spark, data_dir)), "clients")
    mean_errors = activity.agg(avg("error_count")).first()[0] or 0.0
    clients = activity.select(
        "ip",
        "req_count",
        (col("error_count") > mean_errors).cast("int").alias("label"),
        held_out(col("ip"), TEST_FRACTION).alias("is_test"),
    )
    model = LogisticModel.fit(clients.filter("NOT is_test"), ["req_count"], "label")
    scored = clients.withColumn("probability", model.probability())
    scored = scored.withColumn("prediction", (col("probability") > 0.5).cast("int"))
    test_df = scored.filter("is_test")
    log.info("Accuracy on test clients: %s", accuracy(test_df, "label", "prediction"))
    return scored


def post_clusters(
    spark: SparkSession, data_dir: str, k: int = 3, seed: int = 1
) -> DataFrame:
    """Assign a k-means ``cluster`` to each post with a complete embedding."""
    posts = read_table(spark, data_dir, "blog_posts").select("post_id", "embedding")
    clustering = k_means(posts, "embedding", EMBEDDING_DIMENSIONS, k, seed)
    for cluster_id, centroid in enumerate(clustering.centres):
        log.info("Cluster %d is centred on %s", cluster_id, centroid)
    return clustering.rows.select("post_id", "cluster")


def post_sentiment_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on 80% of the labelled posts and return a ``predicted`` sentiment for every post."""
    label = when(col("sentiment").isin(*SENTIMENTS), col("sentiment"))
    is_test = label.isNotNull() & held_out(col("post_id"), TEST_FRACTION)
    posts = repartition_if_needed(
        read_table(spark, data_dir, "blog_posts").select(
            "post_id", label.alias("label"), is_test.alias("is_test"), "content"
        )
    )
    model = TextClassifier.fit(
        posts.filter("NOT is_test"), "content", "label", SENTIMENTS
    )
    scored = materialize(
        model.predict(posts, "content", "predicted").drop("content"), "sentiments"
    )
    log.info(
        "Accuracy on test posts: %s",
        accuracy(scored.filter("is_test"), "label", "predicted"),
    )
    return scored
