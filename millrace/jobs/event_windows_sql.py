"""DuckDB reference queries for the ``event_windows`` jobs."""

from millrace.jobs.events_sql import DAILY_DELIVERIES_CTE, EVENTS_CTE

_WINDOW = """
time_bucket(INTERVAL 5 MINUTE, event_time) AS window_start,
window_start + INTERVAL 5 MINUTE AS window_end
"""
_IS_CLOSED = (
    "window_end <= (SELECT max(event_time) - INTERVAL 10 MINUTE FROM timed_events)"
)

ALL_WINDOW_COUNTS = f"""
WITH {EVENTS_CTE}
SELECT {_WINDOW}, event_type, count(*) AS count FROM timed_events GROUP BY ALL
"""

CLOSED_WINDOW_COUNTS = f"""
WITH {EVENTS_CTE}
SELECT {_WINDOW}, event_type, count(*) AS count FROM timed_events WHERE {_IS_CLOSED} GROUP BY ALL
"""

SLIDING_WINDOW_COUNTS = f"""
WITH {EVENTS_CTE}
SELECT time_bucket(INTERVAL 5 MINUTE, event_time) - to_minutes(back) AS window_start,
       window_start + INTERVAL 10 MINUTE AS window_end, event_type, count(*) AS count
FROM (SELECT *, unnest([0, 5]) AS back FROM timed_events)
WHERE {_IS_CLOSED}
GROUP BY ALL
"""

COUNTS_WITHOUT_LATE_EVENTS = f"""
WITH {DAILY_DELIVERIES_CTE}
SELECT {_WINDOW}, event_type, count(*) AS count
FROM delivered_events
WHERE {_IS_CLOSED} AND (watermark IS NULL OR window_end > watermark)
GROUP BY ALL
"""

COUNTRY_WINDOW_COUNTS = f"""
WITH {EVENTS_CTE}
SELECT event_time::DATE AS dt, {_WINDOW}, event_type, country, count(*) AS count
FROM timed_events LEFT JOIN user_profiles USING (user_id)
WHERE {_IS_CLOSED}
GROUP BY ALL
"""
