"""Replay a topic's history in arrival order to evaluate a watermark setting."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import to_date, unix_date
from pyspark.sql.streaming import StreamingQuery

from millrace.plans.sizing import repartition_if_needed
from millrace.sources import filesystem
from millrace.sources.formats import write_dataset
from millrace.sources.tables import stream_parquet
from millrace.streaming.runs import await_queries
from millrace.workspace import create_scratch_directory


@dataclass(frozen=True)
class DailyReplay:
    """Replays stored messages into ``stream``, one ``arrived_at`` date at a time."""

    stream: DataFrame
    folder: str

    @classmethod
    def of(cls, messages_df: DataFrame) -> "DailyReplay":
        """Stage ``messages_df`` in a scratch directory, partitioned by day, in a single pass."""
        spark = messages_df.sparkSession
        replay_dir = create_scratch_directory(spark, "replay")
        dated_df = repartition_if_needed(messages_df).withColumn(
            "day", unix_date(to_date("arrived_at"))
        )
        write_dataset(dated_df, f"{replay_dir}/waiting", partition_by=["day"])
        filesystem.create_directory(spark, f"{replay_dir}/released")
        return cls(
            stream_parquet(spark, f"{replay_dir}/released/*", messages_df.schema),
            replay_dir,
        )

    def run(self, start_queries: Callable[[], Sequence[StreamingQuery]]) -> None:
        """Feed each daily partition to ``stream``, then start and await an available-now run."""
        spark = self.stream.sparkSession
        pending_dirs = filesystem.glob_paths(spark, f"{self.folder}/waiting/day=*")
        for index, partition_dir in enumerate(
            sorted(pending_dirs, key=lambda path: int(path.split("=")[-1]))
        ):
            filesystem.move(spark, partition_dir, f"{self.folder}/released/{index}")
            await_queries(start_queries())
        if not pending_dirs:
            await_queries(start_queries())
