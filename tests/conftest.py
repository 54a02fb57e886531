"""Fixtures for all tests. TEST_DATA_DIR names the folder that holds sf0.001, sf0.01 and sf0.1."""

import os
from collections.abc import Callable, Iterator
from pathlib import Path

import pytest
from hypothesis import HealthCheck, Phase, settings
from pyspark.sql import DataFrame, SparkSession

from millrace.session import build_session
from millrace.sources.catalog import create_scratch_database
from millrace.sources.literals import create_literal_dataframe
from millrace.streaming.runs import Run
from tests.odd_rows import write_tables_with_edge_cases
from tests.support import Inbox

# On tiny inputs, the overhead of the optimizing JIT compiler outweighs the speedup.
FAST_STARTUP_JVM_OPTIONS = "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m"

# Every Hypothesis example runs Spark jobs, so limit the example count and disable shrinking.
settings.register_profile(
    "spark",
    max_examples=4,
    deadline=None,
    database=None,
    derandomize=True,
    phases=[Phase.explicit, Phase.generate],
    suppress_health_check=list(HealthCheck),
)
settings.load_profile("spark")


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    base_dir = tmp_path_factory.mktemp("spark")
    session = build_session(
        "millrace tests",
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.checkpoint.dir": str(base_dir / "shared"),
            "spark.sql.warehouse.dir": str(base_dir / "warehouse"),
            # Results must not depend on the session time zone, so test with one that observes DST.
            "spark.sql.session.timeZone": "Europe/Berlin",
            "spark.driver.memory": "3g",
            "spark.driver.extraJavaOptions": FAST_STARTUP_JVM_OPTIONS,
            # The local filesystem has its own checksums, and the default manager forks on rename.
            "spark.sql.streaming.checkpoint.fileChecksum.enabled": "false",
            "spark.sql.streaming.checkpointFileManagerClass": (
                "org.apache.spark.sql.execution.streaming.checkpointing"
                ".FileSystemBasedCheckpointFileManager"
            ),
        },
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1"
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def data_dir(data_root: Path, tmp_path_factory: pytest.TempPathFactory) -> str:
    """Return a directory of sf0.01 tables with the edge-case rows from ``tests.odd_rows`` added."""
    tables_dir = tmp_path_factory.mktemp("tables")
    write_tables_with_edge_cases(data_root / "sf0.01", tables_dir)
    return str(tables_dir)


@pytest.fixture(scope="session")
def frame(spark: SparkSession) -> Callable[..., DataFrame]:
    """Return a DataFrame factory taking a schema and rows. Single-column rows may be scalars."""

    def create_df(schema: str, *rows: object) -> DataFrame:
        return create_literal_dataframe(
            spark, [r if isinstance(r, tuple) else (r,) for r in rows], schema
        )

    return create_df


@pytest.fixture
def database(spark: SparkSession) -> str:
    return create_scratch_database(spark, "test")


@pytest.fixture
def run(tmp_path: Path) -> Run:
    return Run(str(tmp_path / "checkpoint"))


@pytest.fixture
def inbox(tmp_path: Path) -> Inbox:
    return Inbox(tmp_path / "inbox")
