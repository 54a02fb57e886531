"""Atomic commits stored as numbered Parquet directories."""

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import count, takewhile

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from millrace.sources import filesystem
from millrace.sources.formats import SUCCESS_MARKER_OPTIONS

COMMIT_NO = "commit_no"


@dataclass(frozen=True)
class CommitLog:
    """A log of ``commit_no=N`` directories under ``path``. Supports one writer at a time.

    A directory is committed once Spark writes its ``_SUCCESS`` marker, the last step of a write,
    and is immutable afterwards.
    """

    spark: SparkSession
    path: str

    def folder(self, commit_no: int) -> str:
        """Return the directory path for ``commit_no``."""
        return f"{self.path}/{COMMIT_NO}={commit_no}"

    def has(self, commit_no: int) -> bool:
        """Return whether the given commit is complete."""
        return filesystem.exists(self.spark, f"{self.folder(commit_no)}/_SUCCESS")

    def numbers(self) -> list[int]:
        """Return the completed commit numbers in ascending order."""
        return [commit_no for commit_no in self._begun() if self.has(commit_no)]

    def latest(self) -> int | None:
        """Return the latest completed commit number, or ``None`` if there is none."""
        return next(filter(self.has, reversed(self._begun())), None)

    def following(self, commit_no: int) -> list[int]:
        """Return consecutive completed commits after ``commit_no`` without listing older ones."""
        return list(takewhile(self.has, count(commit_no + 1)))

    def stored_bytes(self, commit_nos: Sequence[int]) -> int:
        """Return the total size of the given commits in bytes."""
        return sum(
            filesystem.stored_bytes(self.spark, self.folder(commit_no))
            for commit_no in commit_nos
        )

    def write(self, df: DataFrame, commit_no: int) -> None:
        """Commit ``df`` as ``commit_no``, overwriting partial output from an interrupted attempt."""
        if self.has(commit_no):
            raise FileExistsError(f"{self.folder(commit_no)} is already committed")
        df.write.options(**SUCCESS_MARKER_OPTIONS).parquet(
            self.folder(commit_no), mode="overwrite"
        )

    def read(
        self, commit_nos: Sequence[int], schema: StructType | str | None = None
    ) -> DataFrame:
        """Read the given commits, including the ``commit_no`` partition column."""
        reader = self.spark.read.option("basePath", self.path)
        return reader.load(
            [self.folder(commit_no) for commit_no in commit_nos], "parquet", schema
        )

    def _begun(self) -> list[int]:
        pattern = f"{filesystem.escape_glob(self.path)}/{COMMIT_NO}=*"
        commit_dirs = filesystem.glob_paths(self.spark, pattern)
        return sorted(int(commit_dir.rpartition("=")[2]) for commit_dir in commit_dirs)
