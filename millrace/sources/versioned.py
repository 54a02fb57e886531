"""Mutable catalog tables with version history and time travel."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from millrace.operators.edits import insertable_rows
from millrace.sources import filesystem
from millrace.sources.catalog import (
    create_scratch_database,
    sql_parquet_table,
    sql_name,
)
from millrace.sources.commits import CommitLog
from millrace.workspace import create_scratch_directory


@dataclass(frozen=True)
class VersionedTable:
    """A table registered as ``name``, with all its versions stored under ``path``.

    Plain Parquet cannot be updated in place, so each edit writes a new directory and then points
    a catalog view at the result. Edits are atomic: readers always see a complete version, and a
    failed edit leaves the table unchanged.

    An insert writes only the new rows. Any other edit rewrites the table, so combine multiple
    changes into one :meth:`edit` call for large tables.
    """

    spark: SparkSession
    name: str
    path: str

    @property
    def _states(self) -> CommitLog:
        return CommitLog(self.spark, f"{self.path}/states")

    @property
    def _inserts(self) -> CommitLog:
        return CommitLog(self.spark, f"{self.path}/inserts")

    def versions(self) -> list[int]:
        """Return the committed version numbers, oldest first."""
        snapshot_version = self._states.latest()
        return (
            []
            if snapshot_version is None
            else [
                *range(snapshot_version + 1),
                *self._inserts.following(snapshot_version),
            ]
        )

    def read(self, version: int | None = None) -> DataFrame:
        """Read the table as of ``version``, defaulting to the current version."""
        if version is None:
            return self.spark.table(self.name)
        if version not in self.versions():
            raise LookupError(f"{self.name} has no version {version}")
        return self.spark.sql(self._query(version))

    def publish(self, df: DataFrame) -> int:
        """Commit ``df`` as the current snapshot and return its version."""
        return self._commit(self._states, df)

    def insert(self, df: DataFrame, conflict_keys: Sequence[str] = ()) -> int:
        """Append ``df`` after preparing it with ``millrace.operators.edits.insertable_rows``."""
        return self._commit(
            self._inserts, insertable_rows(self.read(), df, conflict_keys)
        )

    def edit(self, transform: Callable[..., DataFrame], *args) -> int:
        """Publish ``transform(self.read(), *args)``. See ``millrace.operators.edits``."""
        return self.publish(transform(self.read(), *args))

    def clone(self, name: str, path: str) -> "VersionedTable":
        """Copy the current version to a new table with an independent history."""
        clone = VersionedTable(self.spark, name, path)
        clone.publish(self.read())
        return clone

    def restore(self, version: int) -> int:
        """Republish the contents of ``version`` as a new version."""
        return self.publish(self.read(version))

    def truncate(self) -> int:
        """Publish an empty snapshot."""
        return self.publish(self.read().limit(0))

    def drop(self) -> None:
        """Drop the catalog view but keep the files, so :meth:`register` can recreate it."""
        self.spark.sql(f"DROP VIEW IF EXISTS {sql_name(self.name)}")

    def register(self) -> None:
        """Register the latest version as a view, e.g. after a drop or in a new catalog."""
        query = self._query(self.versions()[-1])
        self.spark.sql(f"CREATE OR REPLACE VIEW {sql_name(self.name)} AS {query}")

    def _commit(self, commit_log: CommitLog, df: DataFrame) -> int:
        version = len(self.versions())
        commit_log.write(df, version)
        self.register()
        return version

    def _query(self, version: int) -> str:
        """Build SQL that unions the latest snapshot and subsequent inserts as of ``version``."""
        snapshot_version = next(filter(self._states.has, range(version, -1, -1)))
        insert_dirs = map(
            self._inserts.folder, range(snapshot_version + 1, version + 1)
        )
        return " UNION ALL ".join(
            f"SELECT * FROM {sql_parquet_table(filesystem.qualify_path(self.spark, directory))}"
            for directory in (self._states.folder(snapshot_version), *insert_dirs)
        )


def create_scratch_table(spark: SparkSession, name: str) -> VersionedTable:
    """Create a table with no published versions in a new scratch database."""
    database = create_scratch_database(spark, name)
    return VersionedTable(
        spark, f"{database}.{name}", create_scratch_directory(spark, name)
    )
