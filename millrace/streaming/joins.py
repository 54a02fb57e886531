"""Stream-stream interval joins."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, explode, expr, lit, pmod, unix_micros

DEFAULT_WATERMARK = "10 minutes"


def interval_join(
    earlier_df: DataFrame,
    later_df: DataFrame,
    join_key: str,
    time_columns: tuple[str, str],
    max_gap: timedelta,
    watermark: str = DEFAULT_WATERMARK,
) -> DataFrame:
    """Join on ``join_key`` where the later row follows the earlier by zero to ``max_gap``.

    ``time_columns`` names the event-time column of each side. The join key must be the only
    column name the inputs share. Rows are evicted from state once the watermark shows that they
    can no longer match. Batch DataFrames are also supported.

    Event times are grouped into buckets of width ``max_gap``, and the bucket is added to the join
    condition. This distributes a hot key across tasks and compares each row with two buckets
    instead of the key's entire history.
    """
    start, end = (col(name) for name in time_columns)
    bucket_micros = max(1, max_gap // timedelta(microseconds=1))

    def floor_to_bucket(timestamp: Column) -> Column:
        micros = unix_micros(timestamp)
        return micros - pmod(micros, lit(bucket_micros))

    candidate_bucket = explode(
        array(floor_to_bucket(end), floor_to_bucket(end) - bucket_micros)
    )
    left_df = earlier_df.withColumn("_period", floor_to_bucket(start)).withWatermark(
        time_columns[0], watermark
    )
    right_df = later_df.withColumn("_reaches", candidate_bucket).withWatermark(
        time_columns[1], watermark
    )
    join_condition = (
        (col(join_key) == col("_key"))
        & (col("_period") == col("_reaches"))
        & (end >= start)
        & (
            end
            <= start
            + expr(f"INTERVAL {max_gap // timedelta(microseconds=1)} MICROSECONDS")
        )
    )
    joined_df = left_df.join(
        right_df.withColumnRenamed(join_key, "_key"), join_condition
    )
    return joined_df.drop("_key", "_period", "_reaches")
