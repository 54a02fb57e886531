"""Shared DuckDB CTEs that parse the event topic for the reference queries."""

from millrace.jobs.shared_sql import as_json_object, as_utc_time, json_number

EVENTS_CTE = f"""
bodies AS (SELECT *, {as_json_object("payload")} AS body FROM event_topic),
fields AS (
    SELECT *, body ->> 'id' AS id, body ->> 'user_id' AS user_id,
           body ->> 'event_type' AS event_type, body ->> 'event_time' AS time_text,
           {json_number("body", "value")} AS value
    FROM bodies
),
messages AS (
    SELECT *, {as_utc_time("time_text")} AS event_time,
           CASE WHEN coalesce(payload, '') = '' THEN 'empty'
                WHEN body IS NULL THEN 'not_json_object'
                WHEN id || user_id || event_type || time_text IS NULL THEN 'missing_field'
                WHEN event_time IS NULL THEN 'bad_time'
                WHEN value IS NULL AND json_type(body, '$.value') <> 'NULL' THEN 'bad_value'
           END AS reason
    FROM fields
),
timed_events AS (SELECT * FROM messages WHERE event_time IS NOT NULL),
valid_events AS (SELECT * FROM messages WHERE reason IS NULL)
"""

DAILY_DELIVERIES_CTE = f"""
{EVENTS_CTE},
watermarks AS (
    SELECT arrived_at::DATE AS day,
           max(max(event_time)) OVER (
               ORDER BY arrived_at::DATE ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
           ) - INTERVAL 10 MINUTE AS watermark
    FROM timed_events
    GROUP BY arrived_at::DATE
),
delivered_events AS (SELECT * FROM timed_events JOIN watermarks ON arrived_at::DATE = day)
"""
