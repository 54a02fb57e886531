"""Write files of individually gzipped records, the usual format for web archives.

Spark has no binary sink, and opening files directly in tasks would bypass its commit protocol
and storage connectors. The text sink accepts arbitrary bytes but appends a line separator to each
row. A gzip member ends with the most significant byte of its uncompressed size, which is zero
below 16 MiB. Stripping that byte and using NUL as the separator therefore produces an exact
concatenation of the members.
"""

import gzip

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, concat, endswith, length, lit, when

from millrace.sources import filesystem

_COMPRESSION_LEVEL = 4


def member(record: bytes) -> bytes:
    """Compress ``record`` into a gzip member, with a fixed timestamp for reproducibility."""
    return gzip.compress(record, _COMPRESSION_LEVEL, mtime=0)


def write_members(members: DataFrame, path: str, suffix: str) -> None:
    """Write the ``member`` column in order to the new directory ``path``, one file per task."""
    member_col = col("member")
    # For very large records, append an empty member to supply the trailing NUL without adding data.
    padded = when(endswith(member_col, lit(b"\0")), member_col).otherwise(
        concat(member_col, lit(member(b"")))
    )
    output_df = members.select(padded.alias("member"))
    output_df = output_df.select(
        member_col.substr(lit(1), length(member_col) - 1).cast("string")
    )
    output_df.write.text(path, compression="none", lineSep="\0")
    spark = members.sparkSession
    for part_file in filesystem.glob_paths(
        spark, f"{filesystem.escape_glob(path)}/part-*.txt"
    ):
        filesystem.move(spark, part_file, part_file.removesuffix(".txt") + suffix)
