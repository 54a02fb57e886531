"""Capture late events that a watermark would drop."""

from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import greatest, lit, unix_micros, when
from pyspark.sql.types import StructType

from millrace.sources.commits import CommitLog
from millrace.streaming.sinks import AppendFolder

ON_TIME = "on_time"
LATE = "late"


@dataclass(frozen=True)
class LateEventRouter:
    """A sink that routes events to ``path/route=on_time`` or ``path/route=late``.

    An event is late if its ``time`` column is more than ``delay`` behind the maximum event time
    of all previous batches. Spark has no side output for late rows, so this high-water mark is
    persisted after each batch. A replayed batch reads the previous batch's high-water mark, which
    makes routing deterministic.
    """

    spark: SparkSession
    path: str
    time: str
    delay: timedelta = timedelta(minutes=10)

    @property
    def _tables(self) -> AppendFolder:
        return AppendFolder(self.spark, self.path, ["route"])

    @property
    def _marks(self) -> CommitLog:
        return CommitLog(self.spark, f"{self.path}_marks")

    def route(self, batch_df: DataFrame, batch_id: int) -> None:
        """Write both outputs and compute the batch's maximum event time in a single pass."""
        event_micros = unix_micros(self.time)
        previous_max = lit(self._latest_before(batch_id)).cast("bigint")
        is_late = event_micros < previous_max - self.delay // timedelta(microseconds=1)

        observation = Observation()
        routed_df = batch_df.withColumn("route", when(is_late, LATE).otherwise(ON_TIME))
        self._tables.append(
            routed_df.observe(observation, F.max(event_micros).alias("latest")),
            batch_id,
        )
        if not self._marks.has(batch_id):
            high_water_mark = greatest(
                previous_max, lit(observation.get["latest"]).cast("bigint")
            ).alias("latest")
            self._marks.write(
                self.spark.range(0, 1, 1, 1).select(high_water_mark), batch_id
            )

    def read(self, schema: StructType | str) -> DataFrame:
        """Read both outputs with ``schema``. The ``route`` column marks rows as on time or late."""
        return self._tables.read(schema)

    def _latest_before(self, batch_id: int) -> int | None:
        if batch_id == 0:
            return None
        return self._marks.read([batch_id - 1], "latest bigint").first()["latest"]
