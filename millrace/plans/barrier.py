"""Optimizer barrier that prevents repeated evaluation of an expensive expression."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, explode


def evaluate_once(df: DataFrame, col_name: str, expr: Column) -> DataFrame:
    """Add ``expr`` as the column ``col_name``, evaluated exactly once per row.

    Predicate pushdown inlines a derived column's expression at every reference in a filter, so
    a message validated on five fields would be parsed six times. A filter on a generator's
    output cannot be pushed below it, and this generator yields exactly one row. Filters on
    other columns are still pushed down to the scan.
    """
    return df.withColumn(col_name, explode(array(expr)))
