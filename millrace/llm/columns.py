"""Column expressions shared by the corpus operators."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    named_struct,
    regexp_extract_all,
    size,
    struct,
)

# In Spark's regular expressions, whitespace means the space and ASCII characters 9 to 13.
WORD_PATTERN = r"\S+"


def words(text: Column | str) -> Column:
    """Split ``text`` on ASCII whitespace. A null text gives an empty array."""
    return regexp_extract_all(coalesce(text, lit("")), lit(WORD_PATTERN), 0)


def word_count(text: Column | str) -> Column:
    """Count the :func:`words` in ``text``."""
    return size(words(text)).cast("bigint")


def null_safe_key(value: Column | str) -> Column:
    """Wrap ``value`` in a struct to make a join key where null matches null."""
    return named_struct(lit("value"), value)


def pack_row_struct(df: DataFrame, **extra_columns: Column) -> DataFrame:
    """Pack ``df`` into a ``row`` struct to avoid name collisions, and add ``extra_columns``."""
    columns = [value.alias(name) for name, value in extra_columns.items()]
    return df.select(struct("*").alias("row"), *columns)


def unpack_row_struct(df: DataFrame, **added: Column) -> DataFrame:
    """Reverse :func:`pack_row_struct`, with ``added`` columns replacing any of the same name."""
    row = col("row")
    for name, value in added.items():
        row = row.withField(name, value)
    return df.select(row.alias("row")).select("row.*")
