"""Parallel reads and idempotent upserts for relational databases over JDBC."""

import math
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, field
from itertools import pairwise

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, sha2, substring, to_json, when
from pyspark.sql.types import StructType

from millrace.session import is_single_jvm
from millrace.sources.literals import create_literal_dataframe

URL_SETTING = "spark.millrace.jdbc.url"
ROW_KEY = "row_key"

_EMBEDDED_URL = "jdbc:derby:memory:millrace;create=true"
_STAGING_ATTEMPTS = 3


@dataclass(frozen=True)
class Database:
    """A JDBC database with a limit on the number of connections per read or write."""

    url: str = field(repr=False)
    properties: Mapping[str, str] = field(default_factory=dict, repr=False)
    connections: int = 8

    def write(
        self, df: DataFrame, table: str, mode: str = "errorifexists", **options
    ) -> None:
        """Write ``df`` to ``table`` from the executors."""
        writer = df.write.options(
            numPartitions=self.connections, batchsize=10_000, **options
        )
        writer.jdbc(self.url, table, mode, dict(self.properties))

    def read(self, spark: SparkSession, table: str, partition_column: str) -> DataFrame:
        """Read ``table`` in parallel over ranges of the numeric ``partition_column``.

        The ranges are disjoint, the first and last are unbounded, and nulls are included, so each
        row is read exactly once.
        """
        quoted_column = self.quote(spark, partition_column)
        low, high = self.first_row(
            spark, f"SELECT MIN({quoted_column}), MAX({quoted_column}) FROM {table}"
        )
        return self.scan(
            spark,
            table,
            column=partition_column,
            lowerBound=math.floor(low or 0),
            upperBound=math.ceil(high or 0),
            numPartitions=self.connections,
        )

    def scan(self, spark: SparkSession, table: str, **partitioning) -> DataFrame:
        """Read ``table``, passing the ``partitioning`` options to ``DataFrameReader.jdbc``.

        Timestamps without a time zone are read as ``timestamp_ntz``.
        """
        reader = spark.read.option("preferTimestampNTZ", "true")
        return reader.jdbc(
            self.url, table, properties=dict(self.properties), **partitioning
        )

    def first_row(self, spark: SparkSession, query: str) -> list:
        """Execute ``query`` in the database and return its first row."""
        with self._statement(spark) as statement:
            result_set = statement.executeQuery(query)
            result_set.next()
            return [
                result_set.getObject(i + 1)
                for i in range(result_set.getMetaData().getColumnCount())
            ]

    def execute(self, spark: SparkSession, *statements: str) -> None:
        """Execute ``statements`` in a single database transaction."""
        with self._statement(spark) as statement:
            for sql in statements:
                statement.executeUpdate(sql)

    def has_table(self, spark: SparkSession, table: str) -> bool:
        """Return whether a table exists, given an unquoted ``table`` or ``schema.table`` name."""
        with self._statement(spark) as statement:
            metadata = statement.getConnection().getMetaData()
            if metadata.storesUpperCaseIdentifiers():
                table = table.upper()
            elif metadata.storesLowerCaseIdentifiers():
                table = table.lower()
            schema, _, name = table.rpartition(".")
            matches = metadata.getTables(None, schema or None, name, None)
            while matches.next():
                if matches.getString("TABLE_NAME") == name:
                    return True
            return False

    def quote(self, spark: SparkSession, column: str) -> str:
        """Quote a column name using this database's SQL dialect."""
        dialects = spark._jvm.org.apache.spark.sql.jdbc.JdbcDialects
        return dialects.get(self.url).quoteIdentifier(column)

    @contextmanager
    def _statement(self, spark: SparkSession) -> Iterator:
        """Yield a JDBC statement, committing on success and rolling back on error."""
        jvm = spark._jvm
        settings = {**self.properties, "url": self.url, "dbtable": "unused"}
        options = jvm.org.apache.spark.sql.execution.datasources.jdbc.JDBCOptions(
            jvm.PythonUtils.toScalaMap(settings)
        )
        dialect = jvm.org.apache.spark.sql.jdbc.JdbcDialects.get(self.url)
        connection = dialect.createConnectionFactory(options).apply(-1)
        try:
            connection.setAutoCommit(False)
            yield connection.createStatement()
            connection.commit()
        except BaseException:
            connection.rollback()
            raise
        finally:
            connection.close()


def get_session_database(spark: SparkSession) -> Database:
    """Return the database configured in ``spark.millrace.jdbc.url``.

    If it is unset, a local session falls back to Spark's bundled in-memory Derby. Embedded Derby
    needs no server, but it is only visible within one JVM, so separate executors cannot use it.
    """
    url = spark.conf.get(URL_SETTING, None)
    if url:
        return Database(url)
    if not is_single_jvm(spark):
        raise RuntimeError(
            f"Set {URL_SETTING} to a database that all executors can reach."
        )
    spark._jvm.System.getProperties().putIfAbsent(
        "derby.stream.error.method", "java.io.OutputStream.nullOutputStream"
    )
    return Database(_EMBEDDED_URL)


@dataclass(frozen=True)
class LookupTable:
    """A relational table with one row per combination of ``keys``.

    SQL keys must be non-null and have a bounded length, so the table is indexed by a hash of the
    key columns. Most databases reject NaN and infinity, so those are stored as null.
    """

    database: Database
    name: str
    keys: Sequence[str]

    def create(self, spark: SparkSession, schema: StructType) -> None:
        """Create the table with the columns of ``schema`` if it does not exist."""
        if self.database.has_table(spark, self.name):
            return
        self._write(
            create_literal_dataframe(spark, [], schema), self.name, "errorifexists"
        )
        self._index(spark, self.name)

    def upsert(self, df: DataFrame) -> None:
        """Atomically insert the rows of ``df``, replacing existing rows with the same keys.

        Executors load a staging table in parallel, which is then merged in a single database
        transaction. Rows contain full values rather than increments, so the upsert is idempotent.
        """
        spark, database = df.sparkSession, self.database
        self.create(spark, df.schema)
        staging_table = self._stage(df)
        key = database.quote(spark, ROW_KEY)
        columns = ", ".join(
            database.quote(spark, name) for name in [*df.columns, ROW_KEY]
        )
        database.execute(
            spark,
            f"DELETE FROM {self.name} WHERE {key} IN (SELECT {key} FROM {staging_table})",
            f"INSERT INTO {self.name} ({columns}) SELECT {columns} FROM {staging_table}",
            f"DROP TABLE {staging_table}",
        )

    def read(self, spark: SparkSession) -> DataFrame:
        """Read the table in parallel over evenly sized ranges of the key hash."""
        key = self.database.quote(spark, ROW_KEY)
        num_partitions = self.database.connections
        bounds = [
            "0",
            *(f"{0x10000 * i // num_partitions:04x}" for i in range(1, num_partitions)),
            "g",
        ]
        predicates = [
            f"{key} >= '{low}' AND {key} < '{high}'" for low, high in pairwise(bounds)
        ]
        return self.database.scan(spark, self.name, predicates=predicates).drop(ROW_KEY)

    def _write(self, df: DataFrame, table: str, mode: str) -> None:
        key_json = to_json(array(*(col(key).cast("string") for key in self.keys)))
        keyed_df = df.withColumn(ROW_KEY, substring(sha2(key_json, 256), 1, 32))
        float_columns = [
            name for name, data_type in df.dtypes if data_type in ("float", "double")
        ]
        keyed_df = keyed_df.withColumns(
            {c: when(F.abs(c) < float("inf"), col(c)) for c in float_columns}
        )
        self.database.write(
            keyed_df, table, mode, createTableColumnTypes=f"{ROW_KEY} VARCHAR(32)"
        )

    def _index(self, spark: SparkSession, table: str) -> None:
        index_name = f"{table.rpartition('.')[2]}_key"
        key = self.database.quote(spark, ROW_KEY)
        self.database.execute(
            spark, f"CREATE UNIQUE INDEX {index_name} ON {table} ({key})"
        )

    def _stage(self, df: DataFrame) -> str:
        """Load and index the staging table, and return its name.

        Without an index, the database may scan the staging table once per target row. The unique
        index also detects duplicates from a task that was retried after committing, in which case
        the staging table is reloaded.
        """
        spark = df.sparkSession
        staging_table = f"{self.name}_staging"
        key = self.database.quote(spark, ROW_KEY)
        duplicate_count_sql = (
            f"SELECT COUNT(*) - COUNT(DISTINCT {key}) FROM {staging_table}"
        )
        for _ in range(_STAGING_ATTEMPTS):
            self._write(df, staging_table, "overwrite")
            try:
                self._index(spark, staging_table)
                return staging_table
            except Py4JJavaError:
                if self.database.first_row(spark, duplicate_count_sql) == [0]:
                    raise
        raise ValueError(
            f"The rows for {self.name} repeat a value of {list(self.keys)}"
        )
