"""DuckDB reference queries for the ``clickstream`` jobs."""

from millrace.jobs.events_sql import EVENTS_CTE

DAILY_SUMMARIES = f"""
WITH {EVENTS_CTE}
SELECT user_id, event_time::DATE AS dt, count(*) AS n_events, sum(value) AS total_value
FROM valid_events
GROUP BY ALL
"""

MOST_ACTIVE_USERS = f"""
WITH {EVENTS_CTE}
SELECT (row_number() OVER (ORDER BY count(*) DESC, user_id))::INT AS position, user_id,
       count(*) AS n_events
FROM valid_events
GROUP BY user_id
QUALIFY position <= 10
"""

USER_STATES = f"""
WITH {EVENTS_CTE}
SELECT user_id, count(*) OVER (PARTITION BY user_id) AS n_events, event_time AS last_event_time,
       event_type AS last_event_type, value AS last_value
FROM valid_events
QUALIFY row_number() OVER (
    PARTITION BY user_id ORDER BY event_time DESC, partition_no DESC, msg_offset DESC
) = 1
"""

DAILY_TOTALS = f"""
WITH {EVENTS_CTE}
SELECT event_time::DATE AS dt, event_type, count(*) AS count FROM timed_events GROUP BY ALL
"""

SERVED_TOTALS = f"""
WITH {EVENTS_CTE},
sided AS (
    SELECT *, arrived_at::DATE = (SELECT max(arrived_at)::DATE FROM event_topic) AS is_recent
    FROM timed_events
)
SELECT event_time::DATE AS dt, event_type, count(*) FILTER (NOT is_recent) AS batch_count,
       count(*) FILTER (is_recent) AS stream_count, count(*) AS total_count
FROM sided
GROUP BY ALL
"""
