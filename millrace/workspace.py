"""Scratch space on shared storage that is accessible to all executors and survives their loss."""

import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from millrace.session import is_single_machine, overridden, get_unset_settings
from millrace.sources import filesystem
from millrace.sources.formats import store

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

# Shuffle files are not reused once a result is materialized, so clean them up immediately.
_MATERIALIZE_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.parquet.compression.codec": "zstd",
}

Materializer = Callable[[DataFrame], DataFrame]


def unique_name(label: str) -> str:
    """Return ``label`` with a random suffix, usable as a directory, database or table name."""
    return f"{label}_{uuid.uuid4().hex[:12]}"


def get_shared_directory(spark: SparkSession) -> str:
    """The folder named in ``spark.checkpoint.dir``.

    Only a session on a single machine may leave it unset; it gets the temporary directory.
    """
    folder = (
        spark.conf.get(SHARED_FOLDER_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if folder:
        return folder.rstrip("/")
    if is_single_machine(spark):
        return f"file:{tempfile.gettempdir()}"
    raise RuntimeError(
        f"Set {SHARED_FOLDER_SETTING} to a folder that all executors can reach."
    )


def create_scratch_directory(spark: SparkSession, label: str) -> str:
    """Create an empty directory in shared storage that is deleted when the application exits."""
    return filesystem.create_temp_directory(
        spark, get_shared_directory(spark), f"millrace_{label}"
    )


def materialize(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` to scratch space and return a DataFrame that reads it back.

    This truncates the lineage in a way that survives executor loss, and lets subsequent reads
    use column pruning.
    """
    return _materialize_in(create_scratch_directory(df.sparkSession, label), df)


@contextmanager
def intermediates(spark: SparkSession, label: str) -> Iterator[Materializer]:
    """Yield a function like :func:`materialize` whose output is deleted when the context exits."""
    with filesystem.temporary_folder(
        spark, get_shared_directory(spark), f"millrace_{label}"
    ) as folder:
        yield lambda df: _materialize_in(folder, df)


def _materialize_in(folder: str, df: DataFrame) -> DataFrame:
    spark = df.sparkSession
    with overridden(spark, get_unset_settings(spark, _MATERIALIZE_SETTINGS)):
        return store(df, f"{folder}/{unique_name('rows')}")
