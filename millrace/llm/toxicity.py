"""Toxicity detection using a convolutional classifier and per-language thresholds.

``docs`` has columns ``doc_id``, ``text`` and ``lang``. ``labels`` has ``doc_id`` and ``toxic``
(0 or 1) for a subset of the documents. Null labels are ignored, and an id with conflicting labels
is treated as toxic.
"""

from dataclasses import dataclass
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    bool_or,
    broadcast,
    col,
    count,
    explode,
    floor,
    least,
    lit,
    make_valid_utf8,
    max_by,
    octet_length,
    pmod,
    sequence,
    struct,
    try_divide,
    when,
    xxhash64,
)

from millrace.llm import columns, convnet
from millrace.llm.arrays import to_numpy
from millrace.llm.convnet import ConvNet
from millrace.llm.fingerprints import compute_ngram_fingerprints
from millrace.operators.joins import lookup_join
from millrace.plans.barrier import evaluate_once
from millrace.workspace import intermediates, materialize

DEFAULT_THRESHOLD = 0.3
_THRESHOLD_STEPS = 100
# Hold out one in this many labelled documents so thresholds are calibrated on unbiased scores.
_CALIBRATION_FOLDS = 8
_TEXTS_PER_BATCH = 100


@dataclass(frozen=True)
class TrainingConfig:
    """Per-class size limits for the training sample, and the number of epochs."""

    max_rows_per_class: int = 6_000
    max_bytes_per_class: int = 20 * 1024**2
    epochs: int = 2


@dataclass(frozen=True)
class Classifier:
    """A trained network and the ids of its training sample, which calibration must exclude."""

    net: ConvNet
    sampled_ids: pa.Table

    def score(self, text: Column | str) -> Column:
        """Return the probability that the full ``text`` is toxic. Nulls are scored as empty text."""
        net = self.net

        @arrow_udf("double")
        def predict_toxicity(texts: pa.Array) -> pa.Array:
            return pa.array(net.probabilities(texts))

        return predict_toxicity(make_valid_utf8(text))


def fit_classifier(
    docs: DataFrame, labels: DataFrame, config: TrainingConfig = TrainingConfig()
) -> Classifier:
    """Train on untruncated labelled texts, sampled in hash order up to the limits in ``config``.

    If either class has no examples, every text is scored with the fraction of toxic labels.
    """
    spark = docs.sparkSession
    docs = docs.select("doc_id", make_valid_utf8("text").alias("text"))
    doc_sizes = docs.groupBy("doc_id").agg(F.max(octet_length("text")).alias("bytes"))
    with intermediates(spark, "toxicity") as materializer:
        labelled = materializer(
            doc_sizes.join(_deduplicate_labels(labels), "doc_id").fillna({"bytes": 0})
        )
        class_counts = dict(labelled.groupBy("toxic").count().collect())
        sampled_ids = pa.concat_tables(
            _sample_class(labelled, is_toxic, config) for is_toxic in (False, True)
        )
        sample = docs.join(broadcast(spark.createDataFrame(sampled_ids)), "doc_id")
        sample = materializer(
            sample.groupBy("doc_id", "toxic").agg(F.max("text").alias("text"))
        )
        class_examples = [
            _build_training_examples(sample.filter(col("toxic") == is_toxic))
            for is_toxic in (False, True)
        ]
    prior_odds = (class_counts.get(True, 0) + 0.01) / (class_counts.get(False, 0) + 1)
    return Classifier(
        convnet.train(*class_examples, prior_odds, config.epochs),
        sampled_ids.select(["doc_id"]),
    )


def _deduplicate_labels(labels: DataFrame) -> DataFrame:
    valid_labels = labels.select("doc_id", "toxic").dropna()
    return valid_labels.groupBy("doc_id").agg(
        bool_or(col("toxic").cast("boolean")).alias("toxic")
    )


def _sample_class(
    labelled: DataFrame, is_toxic: bool, config: TrainingConfig
) -> pa.Table:
    id_hash = xxhash64("doc_id")
    eligible = labelled.filter(
        (col("toxic") == is_toxic) & (pmod(id_hash, _CALIBRATION_FOLDS) > 0)
    )
    sample = eligible.orderBy(id_hash).limit(config.max_rows_per_class).toArrow()
    within_budget = np.zeros(len(sample), bool)
    remaining_bytes = config.max_bytes_per_class
    for i, size in enumerate(to_numpy(sample["bytes"])):
        if size <= remaining_bytes:
            within_budget[i], remaining_bytes = True, remaining_bytes - size
    return sample.filter(within_budget).select(["doc_id", "toxic"])


def _build_training_examples(sample: DataFrame) -> list[np.ndarray]:
    """Tokenize the sampled texts and deduplicate them by MinHash.

    Otherwise every rare word in a heavily duplicated text would appear predictive of its label.
    """
    rows = sample.coalesce(1).sortWithinPartitions("doc_id").toLocalIterator()
    examples = {}
    while texts := [row.text for row in islice(rows, _TEXTS_PER_BATCH)]:
        for tokens in convnet.tokenize(pa.array(texts, pa.string())):
            examples.setdefault(
                compute_ngram_fingerprints(tokens, min(len(tokens), 5)).min(), tokens
            )
    return list(examples.values())


def calibrate_thresholds(
    scores: DataFrame, labels: DataFrame, classifier: Classifier, min_per_class: int = 5
) -> DataFrame:
    """Find the ``threshold`` that maximizes F1 per ``lang``, using all labels not sampled for training.

    ``scores`` has columns ``doc_id``, ``lang`` and ``score``. Ties are broken by distance to the
    default threshold. Languages with fewer than ``min_per_class`` held-out documents in either
    class are omitted. A null ``lang`` is treated as its own language.
    """
    training_ids = broadcast(
        scores.sparkSession.createDataFrame(classifier.sampled_ids)
    )
    holdout = scores.join(
        _deduplicate_labels(labels).join(training_ids, "doc_id", "anti"), "doc_id"
    )
    is_toxic = col("toxic")
    doc_count = col("docs")
    step = col("step")
    is_rejected = col("reached") >= step

    def count_docs(condition: Column) -> Column:
        return F.sum(when(condition, doc_count).otherwise(0))

    threshold = step / _THRESHOLD_STEPS
    ranking_key = struct("f1", -F.abs(threshold - DEFAULT_THRESHOLD), step)
    return (
        holdout.groupBy(
            "lang", "toxic", floor(col("score") * _THRESHOLD_STEPS).alias("reached")
        )
        .agg(count("*").alias("docs"))
        .withColumn("step", explode(sequence(lit(1), lit(_THRESHOLD_STEPS - 1))))
        .groupBy("lang", "step")
        .agg(
            try_divide(
                2 * count_docs(is_toxic & is_rejected),
                count_docs(is_toxic) + count_docs(is_rejected),
            ).alias("f1"),
            least(count_docs(is_toxic), count_docs(~is_toxic)).alias("rarer_class"),
        )
        .filter(col("rarer_class") >= min_per_class)
        .groupBy("lang")
        .agg(max_by(threshold, ranking_key).alias("threshold"))
    )


def evaluate_toxicity(
    docs: DataFrame, labels: DataFrame, config: TrainingConfig = TrainingConfig()
) -> DataFrame:
    """Return ``doc_id``, ``lang``, ``score``, ``threshold`` and a ``rejected`` flag for each row.

    Scores depend only on the text. Duplicate rows and rows with a null id are scored normally,
    and extra columns are ignored.
    """
    classifier = fit_classifier(docs, labels, config)
    scores = docs.select("doc_id", "lang", classifier.score("text").alias("score"))
    scores = materialize(scores, "toxicity_scores")
    classified = _apply_thresholds(
        scores, calibrate_thresholds(scores, labels, classifier)
    )
    return classified.select("doc_id", "lang", "score", "threshold", "rejected")


def drop_toxic(
    docs: DataFrame, labels: DataFrame, config: TrainingConfig = TrainingConfig()
) -> DataFrame:
    """Drop the rows that :func:`evaluate_toxicity` would reject, preserving all columns.

    Labelled texts are scored first to calibrate the thresholds. All rows are then scored and
    filtered in their input partitions.
    """
    classifier = fit_classifier(docs, labels, config)
    labelled_ids = labels.select("doc_id").distinct()
    labelled = lookup_join(
        docs.select("doc_id", "lang", "text"), labelled_ids, "doc_id"
    )
    scores = evaluate_once(labelled, "score", classifier.score("text")).drop("text")
    packed_docs = columns.pack_row_struct(docs, lang=col("lang"))
    packed_docs = evaluate_once(packed_docs, "score", classifier.score("row.text"))
    classified = _apply_thresholds(
        packed_docs, calibrate_thresholds(scores, labels, classifier)
    )
    return columns.unpack_row_struct(classified.filter(~col("rejected")))


def _apply_thresholds(scores: DataFrame, thresholds: DataFrame) -> DataFrame:
    join_key = columns.null_safe_key("lang").alias("language")
    thresholds = materialize(
        thresholds.select(join_key, "threshold"), "toxicity_thresholds"
    )
    joined = lookup_join(scores.select("*", join_key), thresholds, "language", "left")
    joined = joined.fillna({"threshold": DEFAULT_THRESHOLD})
    return joined.withColumn("rejected", col("score") >= col("threshold"))
