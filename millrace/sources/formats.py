"""Read and write Parquet, ORC, JSON Lines and CSV datasets."""

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from millrace.sources import filesystem

SUCCESS_MARKER_OPTIONS = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": "true"}
# Markers that Spark leaves in the output directory for complete and incomplete writes.
_OUTPUT_MARKERS = ("_SUCCESS", "_temporary")

# Spark's text formats truncate timestamps to milliseconds unless given an explicit pattern.
_LOSSLESS_TIMESTAMP_OPTIONS = {
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS][XXX]",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]",
}

# Options that let every value round-trip unchanged. CSV follows RFC 4180.
LOSSLESS_OPTIONS = {
    "parquet": {},
    "orc": {},
    "text": {},
    "json": _LOSSLESS_TIMESTAMP_OPTIONS,
    "csv": {
        **_LOSSLESS_TIMESTAMP_OPTIONS,
        "header": "true",
        "escape": '"',
        "charToEscapeQuoteEscaping": '"',
        "multiLine": "true",
        "lineSep": "\n",
        "ignoreLeadingWhiteSpace": "false",
        "ignoreTrailingWhiteSpace": "false",
    },
}


def write_dataset(
    df: DataFrame,
    path: str,
    file_format: str = "parquet",
    mode: str = "errorifexists",
    partition_by: Sequence[str] = (),
) -> None:
    """Write ``df`` losslessly as one part file per task, followed by a ``_SUCCESS`` marker.

    ``overwrite`` mode only replaces previous Spark output, complete or partial, so a mistyped
    path cannot delete an unrelated directory.
    """
    spark = df.sparkSession
    if mode == "overwrite" and not filesystem.is_missing_or_empty(spark, path):
        if not any(
            filesystem.exists(spark, f"{path}/{marker}") for marker in _OUTPUT_MARKERS
        ):
            raise FileExistsError(
                f"{path} holds something other than an earlier output"
            )
    writer = df.write.options(**SUCCESS_MARKER_OPTIONS, **LOSSLESS_OPTIONS[file_format])
    writer.save(path, file_format, mode, list(partition_by))


def read_dataset(
    spark: SparkSession,
    path: str,
    schema: StructType | str,
    file_format: str = "parquet",
) -> DataFrame:
    """Read the columns of ``schema`` from ``path``, in schema order and without inference."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    options = dict(LOSSLESS_OPTIONS[file_format])
    if file_format == "csv":
        # An unquoted empty field is always read as null. A sentinel that never occurs in the
        # data prevents quoted empty strings from being read as null too.
        options["nullValue"] = uuid.uuid4().hex
    return spark.read.load(path, file_format, schema, **options).select(schema.names)


def read_csv(
    spark: SparkSession,
    path: str,
    schema: StructType | str | None = None,
    infer: bool = False,
) -> DataFrame:
    """Read well-formed, splittable CSV with a header and one record per line.

    Uses ``schema`` if given. Otherwise types are inferred in an extra pass if ``infer`` is set,
    or default to string. For files that may contain malformed lines, see
    ``millrace.sources.delimited``.
    """
    return spark.read.csv(
        path, schema, header=True, escape='"', inferSchema=infer, mode="FAILFAST"
    )


def store(
    df: DataFrame,
    path: str,
    file_format: str = "parquet",
    mode: str = "errorifexists",
    partition_by: Sequence[str] = (),
) -> DataFrame:
    """Write ``df`` with :func:`write_dataset`, then read back the dataset at ``path``."""
    write_dataset(df, path, file_format, mode, partition_by)
    return read_dataset(df.sparkSession, path, df.schema, file_format)


def overwrite_partitions(df: DataFrame, path: str, partition_by: Sequence[str]) -> None:
    """Overwrite only the Parquet partitions at ``path`` that have rows in ``df``."""
    writer = df.write.option("partitionOverwriteMode", "dynamic")
    writer.parquet(path, mode="overwrite", partitionBy=list(partition_by))
