"""DuckDB SQL queries that compute the expected results of ``ingestion``."""

from millrace.jobs.events_sql import DAILY_DELIVERIES_CTE, EVENTS_CTE

ARCHIVED_MESSAGES = """
SELECT arrived_at::DATE AS dt, partition_no, msg_offset, arrived_at, msg_key, payload
FROM event_topic
"""

DEAD_LETTERS = f"""
WITH {EVENTS_CTE}
SELECT partition_no, msg_offset, reason, payload FROM messages WHERE reason IS NOT NULL
"""

FIRST_DELIVERIES = f"""
WITH {EVENTS_CTE}
SELECT id, partition_no, msg_offset, arrived_at, payload
FROM messages
WHERE id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY id ORDER BY arrived_at, partition_no, msg_offset) = 1
"""

EVENT_ROUTES = f"""
WITH {DAILY_DELIVERIES_CTE}
SELECT partition_no, msg_offset, event_time,
       CASE WHEN event_time < watermark THEN 'late' ELSE 'on_time' END AS route
FROM delivered_events
"""
