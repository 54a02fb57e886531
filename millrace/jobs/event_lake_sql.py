"""DuckDB reference queries for the ``event_lake`` jobs."""

EVENTS_PER_DAY = """
SELECT strftime(ts, '%Y-%m-%d') AS dt, count(*) AS n_events, count(DISTINCT user_id) AS n_users
FROM events
GROUP BY dt
"""

COPIED_EVENTS = "SELECT event_id, ts, user_id, event_type, value, props FROM events"

FIRST_EVENTS = """
SELECT user_id, event_id, ts, event_type, value
FROM events
QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY ts, event_id, event_type, value) = 1
"""

NEXT_EVENTS = """
SELECT user_id, event_id, ts, event_type, lead(ts) OVER journey AS next_ts,
       lead(event_type) OVER journey AS next_event_type
FROM events
WHERE user_id IS NOT NULL AND ts IS NOT NULL
WINDOW journey AS (PARTITION BY user_id ORDER BY ts, event_id, event_type)
"""
