"""Blog posts: timelines, tags, keyword and vector search, and exports."""

from collections.abc import Sequence
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_distinct, col, explode, lit

from millrace.functions.keys import time_of_id
from millrace.functions.times import utc_literal
from millrace.operators.edits import concatenate
from millrace.operators.neighbors import VectorIndex, find_all_neighbors
from millrace.operators.ordering import top_per_key, with_row_number
from millrace.operators.similarity import SIMILARITY_METRICS, nearest_by_metric
from millrace.plans.concurrency import run_concurrently
from millrace.plans.slices import asc, desc
from millrace.sources.formats import store
from millrace.sources.tables import read_table
from millrace.workspace import create_scratch_directory

EMBEDDING_DIMENSIONS = 20
# Default query vector for vector searches.
EXAMPLE_QUERY = (0.5, 0.1, 0.8, 0.2, 0.9) * 4
# Save mode per format: JSON Lines exports append; the others overwrite.
EXPORT_MODES = {"orc": "overwrite", "json": "append", "csv": "overwrite"}


def _read_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "blog_posts")


def latest_posts_per_user(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """Return the latest ``k`` posts for each user."""
    posts = _read_posts(spark, data_dir).select(
        "user_id", "post_id", "posted_at", "title"
    )
    latest_posts = top_per_key(
        posts, ["user_id"], [desc("posted_at"), desc("post_id")], k
    )
    return latest_posts.select("user_id", "position", "post_id", "posted_at", "title")


def posts_since_time(
    spark: SparkSession,
    data_dir: str,
    since: datetime = datetime(2025, 1, 1),
    users: str | Sequence[str] | None = None,
) -> DataFrame:
    """Return posts at or after ``since``, optionally for ``users``. Both filters are pushed down."""
    posts = _read_posts(spark, data_dir).filter(col("posted_at") >= utc_literal(since))
    if users is not None:
        posts = posts.filter(
            col("user_id").isin([users] if isinstance(users, str) else [*users])
        )
    return posts.select("user_id", "post_id", "posted_at", "title", "content")


def post_id_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the timestamp from each post ID and check whether it matches ``posted_at``."""
    posts = _read_posts(spark, data_dir).withColumn(
        "id_time", time_of_id(col("post_id"))
    )
    timestamps_match = col("id_time").eqNullSafe(col("posted_at")).alias("agrees")
    return posts.select("post_id", "id_time", timestamps_match)


def posts_by_tag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode posts by tag, number them by date within each tag, and write them in that order."""
    columns = ["post_id", "user_id", "posted_at", "title"]
    tag = explode(array_distinct("tags")).alias("tag")
    tagged = (
        _read_posts(spark, data_dir)
        .select(tag, *columns)
        .filter(col("tag").isNotNull())
    )
    numbered = with_row_number(
        tagged, ["tag"], [asc("posted_at"), asc("post_id")], "position"
    )
    path = f"{create_scratch_directory(spark, 'posts_by_tag')}/posts"
    return store(numbered.select("tag", "position", *columns), path)


def posts_keyword_search(
    spark: SparkSession, data_dir: str, keyword: str = "Lantern"
) -> DataFrame:
    """Return posts whose content contains ``keyword`` as a case-sensitive literal substring."""
    matches = _read_posts(spark, data_dir).filter(col("content").contains(keyword))
    return matches.select("post_id", "user_id", "title")


def vector_top_k(
    spark: SparkSession,
    data_dir: str,
    query: Sequence[float] = EXAMPLE_QUERY,
    metrics: Sequence[str] = tuple(SIMILARITY_METRICS),
    k: int = 3,
) -> DataFrame:
    """Return the ``k`` posts nearest to ``query`` for each metric, using exact vector search."""
    posts = _read_posts(spark, data_dir)
    return nearest_by_metric(
        posts, "post_id", "embedding", EMBEDDING_DIMENSIONS, query, metrics, k
    )


def vector_top_k_approx(
    spark: SparkSession,
    data_dir: str,
    query: Sequence[float] = EXAMPLE_QUERY,
    k: int = 3,
) -> DataFrame:
    """Index embeddings and find the approximate top ``k`` for ``query``, pruning distant cells."""
    path = create_scratch_directory(spark, "post_index")
    posts = _read_posts(spark, data_dir)
    index = VectorIndex.build(
        posts, "post_id", "embedding", EMBEDDING_DIMENSIONS, path, k
    )
    return index.search(query, k).withColumnRenamed("id", "post_id")


def vector_neighbors_approx(
    spark: SparkSession, data_dir: str, k: int = 3
) -> DataFrame:
    """Find each post's approximate ``k`` nearest neighbors by cosine, without a full cross join."""
    return find_all_neighbors(
        _read_posts(spark, data_dir), "post_id", "embedding", EMBEDDING_DIMENSIONS, k
    )


def format_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export posts as ORC, JSON Lines and CSV shards, and return the rows read back from each."""
    export_dir = create_scratch_directory(spark, "post_exports")
    posts = _read_posts(spark, data_dir).select(
        "post_id", "user_id", "posted_at", "title", "content"
    )

    def export(file_format: str) -> DataFrame:
        exported = store(
            posts, f"{export_dir}/{file_format}", file_format, EXPORT_MODES[file_format]
        )
        return exported.select(lit(file_format).alias("format"), "*")

    return concatenate(
        run_concurrently(spark, [partial(export, fmt) for fmt in EXPORT_MODES])
    )
