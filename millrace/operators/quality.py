"""Validate rows against named data quality rules and mask sensitive columns."""

import logging
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    count_if,
    inline,
    lit,
    size,
    struct,
    when,
)

from millrace.functions.masks import Mask
from millrace.sources.formats import store

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class QualityReport:
    """All checked rows as stored, with null counts per column and violation counts per rule."""

    rows: DataFrame
    nulls: dict[str, int]
    violations: dict[str, int]


def check_rules(df: DataFrame, rules: Mapping[str, Column]) -> DataFrame:
    """Add ``failed_rules`` (the names of violated rules, in rule order) and ``is_valid``.

    Each rule is a row-level predicate. As in a SQL CHECK constraint, false fails and null passes.
    """
    failed_rules = array_compact(
        array(*(when(~rule, name) for name, rule in rules.items()))
    )
    checked_df = df.withColumn("failed_rules", failed_rules.cast("array<string>"))
    return checked_df.withColumn("is_valid", size("failed_rules") == 0)


def count_quality_failures(df: DataFrame, rules: Mapping[str, Column]) -> DataFrame:
    """Count ``faulty_rows`` by ``kind`` (``nulls`` or ``violations``) and ``name`` in one pass."""
    conditions = {("nulls", name): col(name).isNull() for name in df.columns}
    conditions |= {("violations", name): ~rule for name, rule in rules.items()}
    counts = [
        struct(
            lit(kind).alias("kind"),
            lit(name).alias("name"),
            count_if(condition).alias("faulty_rows"),
        )
        for (kind, name), condition in conditions.items()
    ]
    return df.agg(array(*counts).alias("counts")).select(inline("counts"))


def split_by_quality(
    df: DataFrame, rules: Mapping[str, Column], path: str
) -> QualityReport:
    """Write valid rows to ``path/is_valid=true``; quarantine others in ``path/is_valid=false``."""
    stored_df = store(check_rules(df, rules), path, partition_by=["is_valid"])
    counts: dict[str, dict[str, int]] = {"nulls": {}, "violations": {}}
    for kind, name, failure_count in count_quality_failures(
        stored_df.select(df.columns), rules
    ).collect():
        counts[kind][name] = failure_count
    log.info("Nulls per column: %(nulls)s. Violations per rule: %(violations)s", counts)
    return QualityReport(stored_df, **counts)


def mask_columns(df: DataFrame, masks: Mapping[str, Mask]) -> DataFrame:
    """Apply each mask to its named column. A dotted name refers to a nested struct field."""
    for name, mask in masks.items():
        column, _, field = name.partition(".")
        masked = mask(col(name))
        if field:
            masked = col(column).withField(field, masked)
        df = df.withColumn(column, masked)
    return df
