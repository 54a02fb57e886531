"""Word count and inverted index jobs for a text corpus."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    col,
    collect_list,
    concat,
    explode,
    lit,
    shiftright,
    sort_array,
    struct,
)
from pyspark.sql.types import StringType, StructField, StructType

from millrace.functions import text
from millrace.plans.sizing import repartition_if_needed
from millrace.sources.catalog import create_scratch_database, sql_name
from millrace.sources.delimited import declare_text_table
from millrace.sources.formats import read_dataset
from millrace.sources.tables import read_table
from millrace.sources.text import materialize_as_text, write_lines
from millrace.workspace import create_scratch_directory

# A segment of a posting list covers 2 ** 20 consecutive document ids.
SEGMENT_BITS = 20


def count_words(df: DataFrame, column: str, ignore_case: bool = False) -> DataFrame:
    """Return the ``count`` of each ``word`` in ``column``. Punctuation is not stripped."""
    content = text.lower_case(col(column)) if ignore_case else col(column)
    words = repartition_if_needed(df.select(column)).select(
        explode(text.words(content)).alias("word")
    )
    return words.groupBy("word").count()


def write_word_counts(
    df: DataFrame, column: str, output_path: str, ignore_case: bool = False
) -> DataFrame:
    """Write the counts as tab-separated text, sorted by word in each file, and return them."""
    return materialize_as_text(
        count_words(df, column, ignore_case).sortWithinPartitions("word"), output_path
    )


def write_json_word_counts(
    spark: SparkSession, path: str, field: str, output_path: str
) -> DataFrame:
    """Run :func:`write_word_counts` on one field of the JSON Lines files at ``path``."""
    records = read_dataset(
        spark, path, StructType([StructField(field, StringType())]), "json"
    )
    return write_word_counts(records, field, output_path)


def count_first_words(lines: DataFrame, table: str, location: str) -> DataFrame:
    """Load ``lines`` into a one-column, space-delimited ``table`` and count its values.

    The table keeps only the text before each line's first space, so this is not a full word count.
    """
    spark = lines.sparkSession
    write_lines(lines, location)
    declare_text_table(spark, table, location, {"word": "string"}, delimiter=" ")
    return spark.sql(f"""
        SELECT word, count(*) AS count
        FROM {sql_name(table)}
        WHERE word IS NOT NULL
        GROUP BY word
        """)


def build_posting_segments(
    documents: DataFrame, segment_bits: int = SEGMENT_BITS
) -> DataFrame:
    """Build posting lists (``doc_ids``, e.g. ``doc_2,doc_10``) per word and id range ``segment``.

    Row and group sizes stay bounded as the corpus grows, even for a word in every document.
    """

    def format_doc_ids(doc_ids: Column) -> Column:
        return concat(lit("doc_"), array_join(doc_ids.cast("array<string>"), ",doc_"))

    postings = repartition_if_needed(documents.select("doc_id", "text")).select(
        explode(array_distinct(text.words(col("text")))).alias("word"), "doc_id"
    )
    segment = shiftright("doc_id", segment_bits).alias("segment")
    doc_ids = format_doc_ids(sort_array(collect_list("doc_id")))
    return postings.groupBy("word", segment).agg(doc_ids.alias("doc_ids"))


def merge_posting_segments(segments: DataFrame) -> DataFrame:
    """Concatenate each word's segments, in order, into a single posting list.

    A value must stay under 2 GB, about 150 million documents for one word. Beyond that, serve
    the segments directly.
    """
    sorted_segments = sort_array(collect_list(struct("segment", "doc_ids")))["doc_ids"]
    return segments.groupBy("word").agg(
        array_join(sorted_segments, ",").alias("doc_ids")
    )


def word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often each word occurs in the documents, as read back from the text output."""
    output_path = f"{create_scratch_directory(spark, 'word_count')}/counts"
    return write_word_counts(
        read_table(spark, data_dir, "documents"), "text", output_path
    )


def word_count_lower(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often each word occurs in the documents, regardless of case."""
    return count_words(
        read_table(spark, data_dir, "documents"), "text", ignore_case=True
    )


def first_token_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the lines of the documents by their first word."""
    documents = repartition_if_needed(
        read_table(spark, data_dir, "documents").select("text")
    )
    lines = documents.select(explode(text.lines(col("text"))).alias("line"))
    table = f"{create_scratch_database(spark, 'text')}.first_words"
    return count_first_words(
        lines, table, f"{create_scratch_directory(spark, 'first_words')}/lines"
    )


def inverted_index_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the documents' inverted index, with posting lists split into bounded segments."""
    return build_posting_segments(read_table(spark, data_dir, "documents"))


def inverted_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the inverted index as text, with one full posting list per word, and read it back."""
    index = merge_posting_segments(inverted_index_segments(spark, data_dir))
    return materialize_as_text(
        index, f"{create_scratch_directory(spark, 'inverted_index')}/index"
    )
