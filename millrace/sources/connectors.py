"""Access tables through any Spark data source, and files in S3-compatible object stores."""

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession


@dataclass(frozen=True)
class ObjectStore:
    """Connection settings for ``s3a://`` paths. Uses the default credential chain without keys."""

    endpoint: str
    access_key: str | None = field(default=None, repr=False)
    secret_key: str | None = field(default=None, repr=False)
    path_style: bool = True

    def __post_init__(self) -> None:
        if bool(self.access_key) != bool(self.secret_key):
            raise ValueError("Give both the access key and the secret key, or neither")

    def options(self) -> dict[str, str]:
        """Return the S3A options for a single read or write, or for a whole session."""
        options = {
            "fs.s3a.endpoint": self.endpoint,
            "fs.s3a.path.style.access": str(self.path_style).lower(),
            "fs.s3a.connection.ssl.enabled": str(
                not self.endpoint.startswith("http://")
            ).lower(),
            "fs.s3a.access.key": self.access_key,
            "fs.s3a.secret.key": self.secret_key,
        }
        return {key: value for key, value in options.items() if value}

    @classmethod
    def of_session(cls, spark: SparkSession) -> "ObjectStore | None":
        """Build a store from the session's S3A options, or return ``None`` if no endpoint is set."""
        endpoint, access_key, secret_key, path_style = (
            spark.conf.get(f"fs.s3a.{name}", None)
            for name in ("endpoint", "access.key", "secret.key", "path.style.access")
        )
        return (
            cls(endpoint, access_key, secret_key, path_style == "true")
            if endpoint
            else None
        )


@dataclass(frozen=True)
class Connector:
    """A table accessed through the Spark data source ``name``, whose JAR must be on the classpath.

    File formats take a ``path``. Warehouse connectors specify their table in ``options``.
    """

    name: str
    path: str | None = None
    options: Mapping[str, str] = field(default_factory=dict, repr=False)
    object_store: ObjectStore | None = None

    def _all_options(self) -> dict[str, str]:
        return {
            **(self.object_store.options() if self.object_store else {}),
            **self.options,
        }

    def read(self, spark: SparkSession) -> DataFrame:
        """Read the table, with predicate pushdown and column pruning where supported."""
        return spark.read.options(**self._all_options()).load(self.path, self.name)

    def write(self, df: DataFrame, mode: str = "errorifexists") -> None:
        """Write the partitions of ``df`` in parallel."""
        df.write.options(**self._all_options()).save(self.path, self.name, mode)
