"""Push queries that emit a stream's rows as they arrive, with an optional row limit."""

import threading
import time

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from millrace.sources.formats import read_dataset
from millrace.streaming.runs import Run

_POLL_SECONDS = 0.5


def start_push_query(
    stream_df: DataFrame, output_path: str, run: Run, limit: int | None = None
) -> StreamingQuery:
    """Append ``stream_df`` to ``output_path``, stopping after ``limit`` rows if a limit is set.

    Spark's built-in limit persists across restarts but leaves the query running once reached.
    """
    if limit is None:
        return run.to_files(stream_df, output_path)
    query = run.to_files(stream_df.limit(limit), output_path)

    def stop_at_limit() -> None:
        last_progress_timestamp = None
        while query.isActive:
            time.sleep(_POLL_SECONDS)
            progress = query.lastProgress
            if progress and progress["timestamp"] != last_progress_timestamp:
                last_progress_timestamp = progress["timestamp"]
                if (
                    read_dataset(
                        stream_df.sparkSession, output_path, stream_df.schema
                    ).count()
                    >= limit
                ):
                    query.stop()

    if run.every:
        threading.Thread(target=stop_at_limit, daemon=True).start()
    return query
