"""Helpers for building small inputs and comparing results."""

import gzip
import json
import math
import time
from collections import Counter
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from datetime import datetime, timedelta
from itertools import groupby
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import spark_partition_id
from pyspark.sql.pandas.types import from_arrow_type

from millrace.workspace import unique_name

MESSAGE_SCHEMA = pa.schema(
    {
        "partition_no": pa.int32(),
        "msg_offset": pa.int64(),
        "arrived_at": pa.timestamp("us"),
        "msg_key": pa.string(),
        "payload": pa.string(),
    }
)
BASE_TIME = datetime(2025, 3, 1, 10, 0)


def _sort_key(row: tuple) -> list:
    """Build a sort key with non-float values first, so rounding errors cannot reorder rows."""
    non_floats = [repr(value) for value in row if not isinstance(value, float)]
    return [non_floats, [(math.isnan(v), v) for v in row if isinstance(v, float)]]


def collect_rows(result: DataFrame | pa.Table) -> list[tuple]:
    """Collect rows as tuples, preserving their order."""
    table = result.toArrow() if isinstance(result, DataFrame) else result
    return list(zip(*(column.to_pylist() for column in table.columns)))


def _values_equal(found: object, expected: object) -> bool:
    if isinstance(found, float) and isinstance(expected, float):
        both_nan = math.isnan(found) and math.isnan(expected)
        return both_nan or math.isclose(found, expected, rel_tol=1e-9, abs_tol=1e-9)
    return found == expected


def assert_rows(result: DataFrame | pa.Table, expected: list[tuple]) -> None:
    """Assert that ``result`` contains exactly the ``expected`` rows, in any order."""
    actual = sorted(collect_rows(result), key=_sort_key)
    expected = sorted(expected, key=_sort_key)
    for row, expected_row in zip(actual, expected):
        assert len(row) == len(expected_row) and all(
            map(_values_equal, row, expected_row)
        ), f"{row} is not {expected_row}"
    assert len(actual) == len(expected), f"{len(actual)} rows, not {len(expected)}"


def run_sql(sql: str, data_dir: str | Path) -> pa.Table:
    """Run a DuckDB query against the Parquet tables in ``data_dir``."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            files = f"{path}/*.parquet" if path.is_dir() else path
            connection.execute(f"CREATE VIEW {path.stem} AS SELECT * FROM '{files}'")
        return pa.table(connection.sql(sql))


def assert_matches_sql(result: DataFrame, sql: str, data_dir: str | Path) -> None:
    """Assert that ``result`` matches the schema and rows DuckDB returns for ``sql``."""
    expected = run_sql(sql, data_dir)
    columns = [
        (field.name, from_arrow_type(field.type, True)) for field in expected.schema
    ]
    assert result.dtypes == [
        (name, data_type.simpleString()) for name, data_type in columns
    ]
    assert_rows(result, collect_rows(expected))


def event(minute: float, event_type: str = "view", **fields) -> str:
    """Build a valid JSON event payload timestamped ``minute`` minutes after ``BASE_TIME``."""
    event_time = (BASE_TIME + timedelta(minutes=minute)).isoformat() + "Z"
    body = {
        "id": f"e{minute}",
        "user_id": "u1",
        "event_type": event_type,
        "event_time": event_time,
    }
    return json.dumps(body | fields)


class Inbox:
    """A source directory that tests append messages to, one Parquet file at a time."""

    def __init__(self, folder: Path) -> None:
        folder.mkdir(parents=True)
        self.folder = folder
        self.path = str(folder)
        self.offset = 0

    def deliver(
        self, *payloads: str | None, key: str | None = None, at: datetime | None = None
    ):
        """Write one file. Offsets increase, as do arrival times unless ``at`` is given."""
        messages = [
            (0, offset, at or BASE_TIME + timedelta(seconds=offset), key, payload)
            for offset, payload in enumerate(payloads, start=self.offset)
        ]
        temp_path = self.folder / ".writing"
        pq.write_table(pa.table(list(zip(*messages)), schema=MESSAGE_SCHEMA), temp_path)
        temp_path.rename(self.folder / f"{self.offset:06}.parquet")
        self.offset += len(payloads)


def largest_partition_share(df: DataFrame) -> float:
    """Return the fraction of rows in the largest partition of ``df``."""
    partition_sizes = Counter(
        row[0] for row in collect_rows(df.select(spark_partition_id(), "*"))
    )
    return max(partition_sizes.values()) / partition_sizes.total()


@contextmanager
def finished_stages(spark: SparkSession) -> Iterator[list]:
    """Yield a list that is populated on exit with metrics for the stages run in the block."""
    sc = spark.sparkContext
    tag = unique_name("stages")
    stages = []
    sc.addJobTag(tag)
    try:
        yield stages
    finally:
        sc.removeJobTag(tag)
    jvm_sc = sc._jsc.sc()
    jvm_sc.listenerBus().waitUntilEmpty()
    jobs = map(
        sc.statusTracker().getJobInfo, jvm_sc.statusTracker().getJobIdsForTag(tag)
    )
    stage_ids = {stage_id for job in jobs for stage_id in job.stageIds}
    stages += map(jvm_sc.statusStore().lastStageAttempt, stage_ids)


def delete_last_commit(checkpoint: str) -> None:
    """Delete the latest commit to simulate a crash after the sink write and replay the batch."""
    commits_dir = Path(checkpoint, "commits")
    last_batch_id = max(
        int(path.name) for path in commits_dir.iterdir() if path.name.isdigit()
    )
    for name in (f"{last_batch_id}", f".{last_batch_id}.crc"):
        (commits_dir / name).unlink(missing_ok=True)


def wait_until(condition: Callable[[], object], seconds: float = 120) -> None:
    """Poll until ``condition`` is true, failing after ``seconds`` seconds."""
    deadline = time.monotonic() + seconds
    while not condition():
        assert time.monotonic() < deadline, "The condition never came true"
        time.sleep(0.1)


def write_files(folder: Path, files: dict[str, str]) -> str:
    """Write text files relative to ``folder`` and return its path. Gzip any ``.gz`` files."""
    for name, content in files.items():
        (folder / name).parent.mkdir(parents=True, exist_ok=True)
        data = content.encode()
        (folder / name).write_bytes(
            gzip.compress(data) if name.endswith(".gz") else data
        )
    return str(folder)


def read_sorted_lines(folder: Path | str) -> list[str]:
    """Return the sorted lines of all part files under ``folder``."""
    part_files = Path(folder).rglob("part-*")
    return sorted(
        line for path in part_files for line in path.read_text().split("\n")[:-1]
    )


def neighbor_recall(
    found: DataFrame, vectors: dict[str, list[float]], k: int = 3
) -> float:
    """Validate the ranks and cosine scores in ``found`` and return recall@k."""
    index_by_id = {key: i for i, key in enumerate(vectors)}
    normalized = np.array(list(vectors.values()))
    normalized /= np.linalg.norm(normalized, axis=1, keepdims=True)
    similarities = normalized @ normalized.T
    np.fill_diagonal(similarities, -np.inf)
    thresholds = np.sort(similarities, axis=1)[:, -k] - 1e-6

    hits = 0
    rows = sorted(collect_rows(found), key=lambda row: (row[0], row[2]))
    for query_id, group in groupby(rows, lambda row: row[0]):
        _, neighbor_ids, ranks, scores = zip(*group)
        assert (
            ranks == tuple(range(1, len(set(neighbor_ids)) + 1))
            and len(neighbor_ids) <= k
        )
        assert list(scores) == sorted(scores, reverse=True)
        assert np.allclose(
            scores,
            similarities[index_by_id[query_id], [index_by_id[n] for n in neighbor_ids]],
            0,
            1e-12,
        )
        hits += sum(score >= thresholds[index_by_id[query_id]] for score in scores)
    return hits / (k * len(vectors))
