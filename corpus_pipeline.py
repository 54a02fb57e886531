"""Five-stage pipeline that turns raw documents into a tokenized training mix.

    spark-submit corpus_pipeline.py DATA_DIR OUTPUT

DATA_DIR contains ``documents.parquet`` and ``labels.parquet``. Each stage takes ``(spark, docs,
sf_dir)``, and all but the last preserve the columns of ``docs``. See the operators in
``millrace.llm`` for how null, empty and duplicate rows are handled.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, size, when

from millrace.llm import (
    columns,
    mixing,
    near_duplicates,
    queries,
    substrings,
    tokenizing,
    toxicity,
)
from millrace.session import build_session
from millrace.sources.formats import write_dataset
from millrace.workspace import materialize


def drop_toxic_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents flagged by a classifier trained on ``labels``. Null text scores as empty."""
    train_labels = queries.read_table(spark, sf_dir, "labels").filter(
        ~queries.is_held_out()
    )
    return toxicity.drop_toxic(docs, train_labels)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest id per near-duplicate cluster, plus all documents with no words or no id."""
    return near_duplicates.drop_near_duplicates(docs)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove 20-word spans that occur earlier, and drop documents left empty as a result.

    Documents whose text was already null or empty are kept. If the ``n_chars`` column exists,
    it is recomputed for modified documents.
    """
    packed_df = columns.pack_row_struct(docs, doc_id=col("doc_id"), text=col("text"))
    is_unchanged = col("n_removed") == 0
    deduped_df = substrings.deduplicate_substrings(packed_df).filter(
        is_unchanged | expr("n_removed < n_words")
    )
    updates = {"text": col("text")}
    if "n_chars" in docs.columns:
        length = F.length("text").cast(docs.schema["n_chars"].dataType)
        updates["n_chars"] = when(is_unchanged, col("row.n_chars")).otherwise(length)
    return columns.unpack_row_struct(deduped_df, **updates)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample sources to cyclic 5:2:1 word-count weights, using each row at most three times."""
    word_counts = queries.compute_word_counts(docs)
    return mixing.plan_mix(
        word_counts, mixing.assign_cyclic_weights(word_counts, queries.SOURCE_WEIGHTS)
    ).take(docs)


def encode_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize with SentencePiece and return ``doc_id``, ``source``, ``n_tokens`` and ``ids``."""
    encoded_df = tokenizing.with_token_ids(docs, queries.load_tokenizer())
    return encoded_df.select(
        "doc_id", "source", size("ids").cast("bigint").alias("n_tokens"), "ids"
    )


STAGES = [
    ("toxicity", drop_toxic_documents),
    ("near_dedup", drop_near_duplicates),
    ("substring_dedup", cut_repeated_passages),
    ("source_mixing", mix_sources),
    ("sentencepiece", encode_texts),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the stages on ``documents``, materializing each as Parquet in the shared directory."""
    docs = queries.read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("data_dir", help="the folder of input tables")
    parser.add_argument("output", help="a new folder for the token ids")
    args = parser.parse_args()
    write_dataset(run(build_session("corpus pipeline"), args.data_dir), args.output)


if __name__ == "__main__":
    main()
