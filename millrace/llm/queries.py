"""Queries that run the corpus operators with standard settings on a directory of Parquet tables.

Each query takes ``(spark, data_dir)`` and reports on every row of its input table.
"""

import hashlib
import os
from itertools import pairwise
from pathlib import Path

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    arrow_udf,
    col,
    crc32,
    floor,
    sha2,
    size,
    transform,
    when,
)

from millrace.llm import (
    columns,
    mixing,
    near_duplicates,
    quality,
    sharding,
    substrings,
    tokenizing,
    top_k,
    toxicity,
)
from millrace.llm.arrays import from_lists
from millrace.operators.joins import lookup_join
from millrace.plans.sizing import repartition_if_needed
from millrace.sources.tables import table_path
from millrace.workspace import materialize, create_scratch_directory

TOKENIZER_FILE = "piece_bpe_32k.model"
SOURCE_WEIGHTS = (5, 2, 1)
SHARD_BYTES = 16 * 1024**2


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the Parquet table ``name`` without enforcing a schema."""
    return repartition_if_needed(spark.read.parquet(table_path(data_dir, name)))


def load_tokenizer(model_dir: str | None = None) -> tokenizing.Tokenizer:
    """Load the 32,000-piece tokenizer model from ``model_dir`` (default: ``$TOKENIZER_DIR``)."""
    return tokenizing.Tokenizer.load(
        Path(model_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    )


def compute_word_counts(docs: DataFrame) -> DataFrame:
    """Materialize each row's ``doc_id``, ``source`` and word count (``size``) for mix planning."""
    word_counts = docs.select(
        "doc_id", "source", columns.word_count("text").alias("size")
    )
    return materialize(word_counts, "sizes")


def is_held_out() -> Column:
    """Return whether ``doc_id`` is in the 25% holdout set reserved for measuring accuracy."""
    return crc32(col("doc_id").cast("string")) % 4 == 2


def embedding_neighbors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top 10 neighbors of every hundredth embedding by fixed-point inner product."""

    def to_fixed_point(x: Column) -> Column:
        return when(F.abs(x) < float("inf"), floor(x.cast("double") * 1024))

    embeddings = read_table(spark, data_dir, "embeddings")
    vectors = embeddings.select(
        "vec_id", transform("embedding", to_fixed_point).alias("vector")
    )
    return top_k.top_inner_products(
        vectors.filter(col("vec_id") % 100 == 0), vectors, k=10
    )


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's metrics, distances from its language reference, and ``kept`` flag."""
    return quality.evaluate_quality(read_table(spark, data_dir, "documents"))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words in each document that duplicate earlier text, and hash the remaining ones."""
    deduplicated = substrings.deduplicate_substrings(
        read_table(spark, data_dir, "documents")
    )
    digest = sha2(array_join(columns.words("text"), " "), 256).alias("kept_sha256")
    n_factors = size("factors").cast("bigint").alias("n_factors")
    return deduplicated.select("doc_id", "n_words", "n_removed", digest, n_factors)


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each document with the smallest id among its exact and near duplicates."""
    return near_duplicates.duplicate_classes(read_table(spark, data_dir, "documents"))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity and classify it at the default and per-language thresholds."""
    train_labels = read_table(spark, data_dir, "labels").filter(~is_held_out())
    scored = toxicity.evaluate_toxicity(
        read_table(spark, data_dir, "documents"), train_labels
    )
    predicted = (
        (col("score") >= toxicity.DEFAULT_THRESHOLD).cast("int").alias("predicted")
    )
    held_out = is_held_out().alias("held_out")
    return scored.select(
        "doc_id", held_out, "score", predicted, "threshold", "rejected"
    )


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the documents as shards of at most 16 MiB of text, and return each document's shard."""
    docs = read_table(spark, data_dir, "documents")
    output_dir = create_scratch_directory(spark, "shards")
    written_docs, shards = sharding.write_shards(docs, output_dir, SHARD_BYTES)
    assignments = written_docs.select(
        "doc_id", sharding.text_bytes().alias("n_bytes"), "shard"
    )
    return lookup_join(assignments, shards, "shard").select(
        "doc_id", "n_bytes", *shards.columns
    )


def token_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and SHA-256 digests of its token ids and decoded text."""

    @arrow_udf("string")
    def hash_token_ids(id_lists: pa.Array) -> pa.Array:
        ids, offsets = from_lists(id_lists)
        rows = (ids[start:end].astype("<u4") for start, end in pairwise(offsets))
        return pa.array([hashlib.sha256(row).hexdigest() for row in rows], pa.string())

    tokenizer = load_tokenizer()
    encoded = tokenizing.with_token_ids(
        read_table(spark, data_dir, "documents"), tokenizer
    )
    return tokenizing.with_decoded_text(encoded, tokenizer, name="decoded").select(
        "doc_id",
        size("ids").cast("bigint").alias("n_tokens"),
        hash_token_ids("ids").alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words sampled from each document for mixes of 100% and 50% of the corpus size."""
    word_counts = compute_word_counts(read_table(spark, data_dir, "documents"))
    mix = mixing.plan_mix(
        word_counts,
        mixing.assign_cyclic_weights(word_counts, SOURCE_WEIGHTS),
        budgets=(1.0, 0.5),
    )
    return mix.with_copies(word_counts).select(
        "doc_id",
        "size",
        "source_size",
        col("targets")[0].alias("target"),
        (col("copies")[0] * col("size")).alias("taken"),
        "source",
        (col("copies")[1] * col("size")).alias("taken_by_half_mix"),
    )
