"""Start, chain and stop streaming queries."""

import logging
import signal
import threading
from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from millrace.session import is_single_machine, overridden, get_unset_settings
from millrace.sources.formats import LOSSLESS_OPTIONS
from millrace.workspace import create_scratch_directory

BatchHandler = Callable[[DataFrame, int], None]

# Use RocksDB to keep state on disk rather than on the heap, and upload only changes on commit.
# Disable the row count metric, which requires a read before every write.
_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}

_POLL_SECONDS = 0.5

_query_start_lock = threading.Lock()
log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Run:
    """Checkpoint location and trigger settings for a streaming job.

    If ``every`` is a trigger interval such as ``"30 seconds"``, the job runs until stopped.
    Otherwise it uses an available-now trigger to process the backlog and terminate. In both
    cases, a later run with the same ``checkpoint`` resumes where it left off.

    ``batch_limit`` is the maximum number of files (for a file-based topic) or messages (for a
    Kafka topic) per micro-batch, so a large backlog can be committed incrementally. It is rejected
    for jobs with a watermark: batches are not ordered by event time, so the watermark could
    advance past unread messages.
    """

    checkpoint: str
    every: str | None = None
    batch_limit: int | None = None

    def stage(self, name: str) -> "Run":
        """Return a run for one query of a multi-query job, since each needs its own checkpoint."""
        return replace(self, checkpoint=f"{self.checkpoint}/{name}")

    def to_files(
        self,
        stream_df: DataFrame,
        path: str,
        file_format: str = "parquet",
        partition_by: Sequence[str] = (),
    ) -> StreamingQuery:
        """Append ``stream_df`` to ``path``. The sink's metadata log ensures exactly-once output."""
        writer = stream_df.writeStream.format(file_format).partitionBy(*partition_by)
        return self._start(
            stream_df, writer.options(path=path, **LOSSLESS_OPTIONS[file_format])
        )

    def to_handler(
        self, stream_df: DataFrame, handler: BatchHandler, output_mode: str = "append"
    ) -> StreamingQuery:
        """Call ``handler`` on each micro-batch. The last batch is replayed after a failure."""
        return self._start(
            stream_df,
            stream_df.writeStream.outputMode(output_mode).foreachBatch(handler),
        )

    def hand_over(self, *queries: StreamingQuery) -> list[StreamingQuery]:
        """Return ``queries``, first waiting for them to finish if this is an available-now run.

        Waiting ensures that the next stage can read all of their output.
        """
        if self.every is None:
            await_queries(queries)
        return list(queries)

    def _start(self, stream_df: DataFrame, writer: DataStreamWriter) -> StreamingQuery:
        if self.batch_limit and _has_watermark(stream_df):
            raise ValueError(
                "With a batch limit, this job's watermark would drop unread messages"
            )
        spark = stream_df.sparkSession
        defaults = dict(_STATE_SETTINGS)
        if is_single_machine(spark):
            # A stateful query's shuffle partition count is fixed on its first run, and the
            # default of 200 is far too high for a single machine.
            defaults["spark.sql.shuffle.partitions"] = str(
                spark.sparkContext.defaultParallelism
            )
        trigger = (
            {"processingTime": self.every} if self.every else {"availableNow": True}
        )
        # A query copies the session configuration at startup.
        with _query_start_lock, overridden(spark, get_unset_settings(spark, defaults)):
            return writer.trigger(**trigger).start(checkpointLocation=self.checkpoint)


def _has_watermark(stream_df: DataFrame) -> bool:
    return "EventTimeWatermark" in stream_df._jdf.queryExecution().analyzed().toString()


def create_scratch_run(spark: SparkSession, label: str) -> tuple[str, Run]:
    """Create a scratch output directory and an available-now run checkpointed inside it."""
    scratch_dir = create_scratch_directory(spark, label)
    return scratch_dir, Run(f"{scratch_dir}/checkpoint")


def await_queries(
    queries: Sequence[StreamingQuery], give_up: Callable[[], bool] = lambda: False
) -> None:
    """Wait for ``queries`` to terminate. Stop them all if one fails or ``give_up`` returns true."""
    active_queries = list(queries)
    try:
        while active_queries and not give_up():
            active_queries = [
                query
                for query in active_queries
                if not query.awaitTermination(_POLL_SECONDS)
            ]
    finally:
        for query in active_queries:
            query.stop()
    for query in queries:
        state_operators = (
            op for progress in query.recentProgress for op in progress.stateOperators
        )
        if dropped_count := sum(op.numRowsDroppedByWatermark for op in state_operators):
            log.warning(
                "Query %s dropped %d rows or partial counts as late",
                query.id,
                dropped_count,
            )


def run_until_stopped(queries: Sequence[StreamingQuery]) -> None:
    """Run :func:`await_queries`, stopping the queries cleanly on SIGINT or SIGTERM."""
    stop_event = threading.Event()
    previous_handlers = {
        signum: signal.signal(signum, lambda *_: stop_event.set())
        for signum in (signal.SIGINT, signal.SIGTERM)
    }
    try:
        await_queries(queries, stop_event.is_set)
    finally:
        for signum, handler in previous_handlers.items():
            signal.signal(signum, handler)
    if stop_event.is_set():
        log.info("Stopped on a signal. The next run resumes from the checkpoint.")
