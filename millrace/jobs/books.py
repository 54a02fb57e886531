"""Book catalog queries: prolific authors and price rankings per author."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, count, sort_array, struct

from millrace.operators.joins import lookup_join
from millrace.operators.ordering import with_ranks
from millrace.plans.slices import asc, desc
from millrace.sources.tables import read_table


def _read_books(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the ``part`` table as ``id``, ``title``, ``price`` and ``author``."""
    parts = read_table(spark, data_dir, "part")
    columns = {
        "p_partkey": "id",
        "p_name": "title",
        "p_retailprice": "price",
        "p_brand": "author",
    }
    return parts.select(*columns).withColumnsRenamed(columns)


def prolific_authors(
    spark: SparkSession,
    data_dir: str,
    price_threshold: float = 10,
    count_threshold: int = 5,
) -> DataFrame:
    """Return the book count, average price and distinct titles of each prolific author.

    Only books priced above ``price_threshold`` count, and an author needs more than
    ``count_threshold`` of them. Pre-aggregating by title deduplicates the titles, so each
    author's aggregation buffer holds only values that appear in the output row.
    """
    per_title = (
        _read_books(spark, data_dir)
        .filter(col("price") > price_threshold)
        .groupBy("author", "title")
        .agg(count("*").alias("books"), F.sum("price").alias("prices"))
    )
    per_author = per_title.groupBy("author").agg(
        F.sum("books").alias("book_count"),
        (F.sum("prices") / F.sum("books")).alias("avg_price"),
        sort_array(collect_list("title")).alias("titles"),
    )
    return per_author.filter(col("book_count") > count_threshold)


def prolific_author_titles(
    spark: SparkSession,
    data_dir: str,
    price_threshold: float = 10,
    count_threshold: int = 5,
) -> DataFrame:
    """Return one row per prolific author and title, which keeps the row size bounded."""
    books = _read_books(spark, data_dir).filter(col("price") > price_threshold)
    books = books.withColumn("_author", struct("author"))
    authors = books.groupBy("_author").agg(count("*").alias("book_count"))
    titles = books.select("_author", "title").distinct()
    joined = lookup_join(
        titles, authors.filter(col("book_count") > count_threshold), "_author"
    )
    return joined.select("_author.author", "book_count", "title")


def book_price_ranks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each book's row number, rank and dense rank per author, by descending price."""
    books = _read_books(spark, data_dir).select("id", "author", "price")
    return with_ranks(
        books, ["author"], [desc("price")], [asc("id")]
    ).withColumnsRenamed(
        {"row_number": "row_no", "rank": "price_rank", "dense_rank": "dense_price_rank"}
    )
