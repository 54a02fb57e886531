"""DuckDB reference queries for the expected results of ``window_history``."""

from millrace.jobs.event_windows_sql import (
    CLOSED_WINDOW_COUNTS,
    COUNTS_WITHOUT_LATE_EVENTS,
)

CORRECTED_COUNTS = f"""
SELECT whole.window_start, whole.window_end, whole.event_type,
       coalesce(live.count, 0) AS old_count, whole.count AS new_count
FROM ({CLOSED_WINDOW_COUNTS}) whole
LEFT JOIN ({COUNTS_WITHOUT_LATE_EVENTS}) live
    ON live.window_start = whole.window_start
   AND live.event_type IS NOT DISTINCT FROM whole.event_type
WHERE old_count <> new_count
"""
