"""Read plain text by line or by file, and write delimited output."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    count,
    left,
    length,
    lit,
    monotonically_increasing_id,
    posexplode,
    regexp_replace,
    replace,
    split,
    struct,
    substring_index,
    url_decode,
    when,
)

from millrace.operators.joins import lookup_join
from millrace.sources.formats import write_dataset
from millrace.workspace import materialize

_BYTE_ORDER_MARK = "\ufeff"
# monotonically_increasing_id stores the row index within a partition in its lower 33 bits.
_ROWS_PER_TASK = 1 << 33


def _file_path() -> Column:
    """Return a row's decoded source path. Spark percent-encodes it but leaves ``+`` unescaped."""
    return url_decode(replace("_metadata.file_path", lit("+"), lit("%2B")))


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read the files at ``path`` into a ``line`` column, one row per line."""
    return spark.read.text(path).toDF("line")


def stream_lines(spark: SparkSession, path: str) -> DataFrame:
    """Streaming version of :func:`read_lines`. Each file is read once, when first discovered."""
    return spark.readStream.text(path).toDF("line")


def list_files(spark: SparkSession, path: str) -> DataFrame:
    """Return the ``file_path`` of each non-empty file at ``path`` without opening it."""
    return spark.read.load(path, "binaryFile").select(_file_path().alias("file_path"))


def read_whole_files(spark: SparkSession, path: str) -> DataFrame:
    """Return the ``file_path`` and ``content`` of each file at ``path``.

    Files are decompressed based on their extension. Each file becomes one row, which suits
    non-splittable formats delivered as many files.
    """
    files_df = spark.read.text(path, wholetext=True)
    return files_df.select(
        _file_path().alias("file_path"), col("value").alias("content")
    )


def read_numbered_lines(spark: SparkSession, path: str | list[str]) -> DataFrame:
    """Return ``file_path``, 1-based ``line_no`` and ``line`` for the files at ``path``.

    Large files are still read in parallel splits. The scan is materialized once, and line numbers
    in each split are then offset by the number of lines in the file's preceding splits.
    """
    lines_df = spark.read.text(path).select(
        _file_path().alias("file_path"),
        col("_metadata.file_block_start").alias("start"),
        monotonically_increasing_id().alias("serial"),
        col("value").alias("line"),
    )
    lines_df = materialize(lines_df, "lines").withColumn(
        "split", struct("file_path", "start")
    )
    cumulative_lines = F.sum("lines").over(
        Window.partitionBy("split.file_path").orderBy("split.start")
    )
    offsets_df = (
        lines_df.groupBy("split")
        .agg(count("*").alias("lines"), F.max("serial").alias("last_serial"))
        .select("split", (cumulative_lines - col("last_serial")).alias("shift"))
    )
    line_no = (col("serial") + col("shift")).alias("line_no")
    return lookup_join(lines_df, offsets_df, "split").select(
        "file_path", line_no, "line"
    )


def stream_numbered_lines(spark: SparkSession, path: str) -> DataFrame:
    """Streaming version of :func:`read_numbered_lines`, intended for small files."""
    content = regexp_replace("value", r"\r?\n\z", "")
    return (
        spark.readStream.text(path, wholetext=True)
        .filter(col("value") != "")
        .select(_file_path().alias("file_path"), posexplode(split(content, r"\r?\n")))
        .select(
            "file_path",
            (col("pos") + 1).cast("bigint").alias("line_no"),
            col("col").alias("line"),
        )
    )


def write_lines(lines_df: DataFrame, path: str) -> None:
    """Write the ``line`` column to a new directory at ``path`` so that it reads back unchanged.

    Readers strip a byte order mark (BOM) from the start of a file, so an extra BOM is prepended
    when a file's first line already starts with one.
    """
    line = col("line")
    is_first_line = monotonically_increasing_id() % _ROWS_PER_TASK == 0
    bom_prefix = when(
        is_first_line & line.startswith(_BYTE_ORDER_MARK), _BYTE_ORDER_MARK
    )
    write_dataset(lines_df.select(concat_ws("", bom_prefix, line)), path, "text")


def materialize_as_text(df: DataFrame, path: str, separator: str = "\t") -> DataFrame:
    """Write ``df`` as unquoted delimited text to a new directory at ``path`` and read it back.

    Nulls are written as empty fields. Values must not contain line feeds, and only the first
    column may contain the separator.
    """
    string_columns = [
        coalesce(col(name).cast("string"), lit("")) for name in df.columns
    ]
    write_lines(df.select(concat_ws(separator, *string_columns).alias("line")), path)

    remainder, columns = col("value"), []
    for field in reversed(df.schema.fields[1:]):
        last_value = substring_index(remainder, separator, -1)
        columns.insert(0, last_value.try_cast(field.dataType).alias(field.name))
        remainder = left(
            remainder, length(remainder) - length(last_value) - len(separator)
        )
    first_field = df.schema.fields[0]
    text_df = df.sparkSession.read.text(path, lineSep="\n")
    return text_df.select(
        remainder.try_cast(first_field.dataType).alias(first_field.name), *columns
    )
