"""Parse delimited text into typed columns using a dialect, with per-line validation.

Spark's CSV reader does not report why a line is malformed, silently skips blank lines and misses
malformed lines when columns are pruned. This parser keeps every line and returns either its
values or a rejection reason.
"""

import re
import uuid
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    get,
    length,
    lit,
    regexp_extract_all,
    replace,
    size,
    struct,
    substr,
    transform,
    when,
)
from pyspark.sql.types import StructType

from millrace.functions.parsing import parse_as, parse_as_sql
from millrace.plans.barrier import evaluate_once
from millrace.sources import filesystem
from millrace.sources.catalog import sql_name, sql_string_literal

SKIPPED = "skipped"
BAD_QUOTING = "bad_quoting"
FIELD_COUNT = "field_count"
BAD_VALUE = "bad_value"


@dataclass(frozen=True)
class Dialect:
    """Formatting rules for a delimited file. Fields are never trimmed.

    ``quote`` may enclose a field and is escaped by doubling. ``null_words`` are matched after
    unquoting. A ``tolerant`` dialect skips empty lines, reads missing fields as null, ignores
    extra fields and allows balanced quotes inside an unquoted field.
    """

    delimiter: str = ","
    quote: str | None = None
    header_lines: int = 0
    null_words: tuple[str, ...] = ("",)
    tolerant: bool = False

    def split(self, line: Column) -> Column:
        """Split ``line`` into unquoted fields, or return null if its quoting is malformed."""
        delimiter = re.escape(self.delimiter)
        if self.quote is None:
            return F.split(line, delimiter)

        # Possessive quantifiers avoid a regex stack overflow on very long fields.
        quote = re.escape(self.quote)
        quoted_pattern = f"(?:{quote}[^{quote}]*+{quote})++"
        unquoted_pattern = f"[^{delimiter}{quote}]++"
        field_pattern = (
            f"(?:{quoted_pattern}|{unquoted_pattern}){'*+' if self.tolerant else '?+'}"
        )

        def unquote(raw_field: Column) -> Column:
            inner = substr(raw_field, lit(2), length(raw_field) - 2)
            unescaped = replace(inner, lit(self.quote * 2), lit(self.quote))
            is_quoted = raw_field.startswith(self.quote) & raw_field.endswith(
                self.quote
            )
            return when(is_quoted, unescaped).otherwise(raw_field)

        terminated_line = concat(line, lit(self.delimiter))
        fields = regexp_extract_all(
            terminated_line, lit(f"({field_pattern}){delimiter}"), 1
        )
        return when(~line.contains(self.quote), F.split(line, delimiter)).when(
            terminated_line.rlike(rf"^(?:{field_pattern}{delimiter})++\z"),
            transform(fields, unquote),
        )

    def skips(self) -> Column:
        """Return whether to skip a line: a header, or an empty line in a tolerant dialect."""
        is_header = (
            col("line_no") <= self.header_lines if self.header_lines else lit(False)
        )
        return is_header | (lit(self.tolerant) & (col("line") == ""))

    def texts(self, line: Column) -> Column:
        """Split ``line`` with :meth:`split` and replace ``null_words`` with null."""
        return transform(
            self.split(line), lambda field: when(~field.isin(*self.null_words), field)
        )


@dataclass(frozen=True)
class RecordFormat:
    """A dialect plus the name and type of each field, in file order."""

    dialect: Dialect
    fields: Mapping[str, str]

    @property
    def ddl(self) -> str:
        """The schema as a Spark DDL string."""
        return ", ".join(
            f"{sql_name(name)} {data_type}" for name, data_type in self.fields.items()
        )

    def parse(self, lines_df: DataFrame) -> DataFrame:
        """Add the typed fields, ``reason`` and ``column_name`` to every row of ``lines_df``.

        ``reason`` is null for a valid line. For ``bad_value``, ``column_name`` is the first
        field that fails type conversion. ``lines_df`` must have a ``line`` column, plus
        ``line_no`` if the dialect has a header.
        """
        raw_fields = col("_texts")
        invalid_field = col("_misfit")
        values = []
        type_checks = [lit(None).cast("string")]
        for index, (name, data_type) in enumerate(self.fields.items()):
            raw_field = get(raw_fields, index)
            values.append(parse_as(raw_field, data_type).alias(name))
            if data_type != "string":
                type_checks.append(
                    when(col("_values")[name].isNull() & raw_field.isNotNull(), name)
                )
        parsed_df = evaluate_once(lines_df, "_texts", self.dialect.texts(col("line")))
        parsed_df = evaluate_once(parsed_df, "_values", struct(*values))
        parsed_df = evaluate_once(parsed_df, "_misfit", coalesce(*type_checks))

        reason = (
            when(self.dialect.skips(), SKIPPED)
            .when(raw_fields.isNull(), BAD_QUOTING)
            .when(
                lit(not self.dialect.tolerant) & (size(raw_fields) != len(values)),
                FIELD_COUNT,
            )
            .when(invalid_field.isNotNull(), BAD_VALUE)
        )
        column_name = when(col("reason") == BAD_VALUE, invalid_field).alias(
            "column_name"
        )
        parsed_df = parsed_df.withColumn("reason", reason)
        return parsed_df.select(*lines_df.columns, "_values.*", "reason", column_name)

    def records(self, lines_df: DataFrame, *keep_cols: str) -> DataFrame:
        """Return the valid records, with the input columns ``keep_cols`` before the typed fields."""
        return self.parse(lines_df).filter(is_good()).select(*keep_cols, *self.fields)


def is_good() -> Column:
    """Return whether a parsed line is a valid record."""
    return col("reason").isNull()


def is_rejected() -> Column:
    """Return whether a parsed line is malformed, as opposed to valid or skipped."""
    return col("reason").isNotNull() & (col("reason") != SKIPPED)


def declare_text_table(
    spark: SparkSession,
    name: str,
    path: str,
    fields: Mapping[str, str],
    delimiter: str = ",",
    header: bool = False,
) -> None:
    """Create the view ``name`` over the unquoted delimited files at ``path``.

    The files are not modified and the schema is applied on read: missing, empty or unparseable
    fields become null, and extra fields are ignored. Only blank lines and, with ``header``, the
    first line of each file are skipped. The raw lines remain available as ``<name>_lines``.
    """
    # Only the CSV source can skip a header. A separator that never occurs makes it read whole lines.
    csv_options = {
        "source": "csv",
        "header": "true",
        "quote": "",
        "sep": f"\x1f{uuid.uuid4().hex}",
    }
    spark.catalog.createTable(
        f"{name}_lines",
        filesystem.qualify_path(spark, path),
        schema=StructType().add("value", "string"),
        lineSep="\n",
        **(csv_options if header else {"source": "text"}),
    )
    sep_sql = sql_string_literal(delimiter)
    columns = []
    for index, (field, data_type) in enumerate(fields.items(), start=1):
        # Unlike split_part, this stops at the field instead of splitting the whole line.
        prefix_sql = (
            f"substring_index(value || repeat({sep_sql}, {index}), {sep_sql}, {index})"
        )
        field_sql = f"nullif(substring_index({prefix_sql}, {sep_sql}, -1), '')"
        columns.append(f"{parse_as_sql(field_sql, data_type)} AS {sql_name(field)}")
    spark.sql(
        f"CREATE VIEW {sql_name(name)} AS SELECT {', '.join(columns)}"
        f" FROM {sql_name(f'{name}_lines')} WHERE trim(value) != ''"
    )
