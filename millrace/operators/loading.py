"""Bulk loading of staged delimited files: dry runs, error policies and exactly-once ingestion.

A stage is a DataFrame with ``file_path``, ``line_no`` and ``line`` columns, as returned by
``millrace.sources.text.read_numbered_lines``.
"""

import logging
from collections.abc import Callable
from dataclasses import dataclass
from enum import StrEnum

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if, when

from millrace.operators.joins import lookup_join
from millrace.sources import filesystem
from millrace.sources.catalog import append_to_table, create_table
from millrace.sources.commits import COMMIT_NO, CommitLog
from millrace.sources.delimited import RecordFormat, is_good, is_rejected
from millrace.sources.text import list_files, read_numbered_lines
from millrace.workspace import materialize

REJECT_COLUMNS = ["file_path", "line_no", "line", "reason", "column_name"]

log = logging.getLogger(__name__)


class OnError(StrEnum):
    """How to handle a rejected line: skip the line, skip its file or abort the load."""

    CONTINUE = "continue"
    SKIP_FILE = "skip_file"
    ABORT = "abort"


class LoadAborted(Exception):
    """Raised when a line is rejected under ``OnError.ABORT``. No rows are written."""


def path_matches(pattern: str) -> Column:
    """Return a predicate for whether ``file_path`` fully matches the regex ``pattern``."""
    return col("file_path").rlike(rf"(?s)^(?:{pattern})\z")


def validate(
    stage: DataFrame, record_format: RecordFormat, pattern: str = ".*"
) -> DataFrame:
    """Dry-run a load and return the lines it would reject, with reasons. Nothing is written."""
    parsed = record_format.parse(stage.filter(path_matches(pattern)))
    return parsed.filter(is_rejected()).select(REJECT_COLUMNS)


@dataclass(frozen=True)
class BulkLoad:
    """Staged files that have been parsed and validated, but not yet loaded into a table.

    A file must be fully validated before any of its rows are written, so lines are parsed once
    and materialized to scratch storage. Each later step reads only the columns it needs.
    """

    parsed: DataFrame
    record_format: RecordFormat

    @classmethod
    def prepare(
        cls, stage: DataFrame, record_format: RecordFormat, pattern: str = ".*"
    ) -> "BulkLoad":
        """Parse the files of ``stage`` whose path matches ``pattern``."""
        parsed = record_format.parse(stage.filter(path_matches(pattern)))
        parsed = parsed.withColumn("line", when(is_rejected(), col("line")))
        return cls(materialize(parsed, "load"), record_format)

    def rejected_lines(self) -> DataFrame:
        """Return the rejected lines with their rejection reasons."""
        return self.parsed.filter(is_rejected()).select(REJECT_COLUMNS)

    def file_report(self) -> DataFrame:
        """Return ``rows_parsed`` and ``errors_seen`` per file, including header-only files."""
        return self.parsed.groupBy("file_path").agg(
            count_if(is_good() | is_rejected()).alias("rows_parsed"),
            count_if(is_rejected()).alias("errors_seen"),
        )

    def into(
        self, table: str, on_error: OnError = OnError.ABORT, provenance: bool = False
    ) -> int:
        """Append the typed rows to ``table``, creating it if needed, and return the row count.

        If ``provenance`` is true, ``file_path`` and ``line_no`` are the first columns.
        """
        columns = [
            *(["file_path", "line_no"] if provenance else []),
            *self.record_format.fields,
        ]
        valid_df = self.parsed.filter(is_good())
        create_table(valid_df.sparkSession, table, valid_df.select(columns).schema)

        if OnError(on_error) is OnError.ABORT:
            if (
                first_error := self.rejected_lines()
                .orderBy("file_path", "line_no")
                .first()
            ):
                raise LoadAborted(
                    f"{first_error.file_path}, line {first_error.line_no}: {first_error.reason}"
                )
        elif OnError(on_error) is OnError.SKIP_FILE:
            rejected_files = (
                self.rejected_lines().groupBy("file_path").agg(count("*").alias("_bad"))
            )
            valid_df = lookup_join(
                valid_df, rejected_files, "file_path", "left"
            ).filter(col("_bad").isNull())

        append_to_table(valid_df.select(columns), table)
        loaded_count = valid_df.count()
        log.info("Loaded %d rows into %s", loaded_count, table)
        return loaded_count


@dataclass(frozen=True)
class IncrementalTable:
    """A table at ``path`` that ingests each staged file exactly once across repeated loads.

    A load first commits a claim (a manifest of files) and then their rows, under the same commit
    number. If it is interrupted between the two, the next load completes the pending claim. A
    claim holds at most ``files_per_claim`` files, so a backlog of any size is loaded in batches.
    """

    spark: SparkSession
    path: str
    record_format: RecordFormat
    files_per_claim: int = 100_000

    @property
    def _claims(self) -> CommitLog:
        return CommitLog(self.spark, f"{self.path}/files")

    @property
    def _rows(self) -> CommitLog:
        return CommitLog(self.spark, f"{self.path}/rows")

    def load(
        self, staged_files: DataFrame, read_lines: Callable[[DataFrame], DataFrame]
    ) -> None:
        """Append the valid lines of staged files that no earlier load has claimed.

        ``staged_files`` lists files by ``file_path``. ``read_lines`` takes such a list and returns
        the files' lines, so files that are already loaded need not be reopened.
        """
        claim_numbers = self._claims.numbers()
        has_more_files = True
        while has_more_files:
            new_files = staged_files.select("file_path").distinct()
            if claim_numbers:
                new_files = new_files.join(
                    self._claimed_files(claim_numbers), "file_path", "anti"
                )
            pending_count = new_files.count()
            if pending_count or not claim_numbers:
                self._claims.write(
                    new_files.limit(self.files_per_claim), len(claim_numbers)
                )
                claim_numbers.append(len(claim_numbers))
            has_more_files = pending_count > self.files_per_claim

        for claim_number in sorted(set(claim_numbers) - set(self._rows.numbers())):
            lines = read_lines(self._claimed_files([claim_number]))
            self._rows.write(
                self.record_format.records(lines, "file_path", "line_no"), claim_number
            )

    def load_stage(self, stage: DataFrame, pattern: str = ".*") -> None:
        """Run :meth:`load` on a DataFrame of staged lines."""
        stage = stage.filter(path_matches(pattern))
        self.load(stage, lambda files: lookup_join(stage, files, "file_path"))

    def load_folder(self, path: str, pattern: str = ".*") -> None:
        """Run :meth:`load` on the text files at ``path``. Only new files are opened."""

        def read_lines(files: DataFrame) -> DataFrame:
            # Collecting is acceptable: Spark needs the file list on the driver to plan the scan.
            file_paths = [
                filesystem.escape_glob(file_path) for (file_path,) in files.collect()
            ]
            return read_numbered_lines(self.spark, file_paths)

        self.load(
            list_files(self.spark, path).filter(path_matches(pattern)), read_lines
        )

    def read(self) -> DataFrame:
        """Return all committed rows, with ``file_path`` and ``line_no`` as the first columns."""
        schema = f"file_path string, line_no bigint, {self.record_format.ddl}"
        return self._rows.read(self._rows.numbers(), schema).drop(COMMIT_NO)

    def _claimed_files(self, claim_numbers: list[int]) -> DataFrame:
        return self._claims.read(claim_numbers, "file_path string").select("file_path")
