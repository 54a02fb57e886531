"""DuckDB reference queries for the expected results of ``topic_upkeep``."""

from millrace.jobs.shared_sql import json_integer
from millrace.jobs.shop_orders_sql import SHOP_OBJECTS_CTE

COMPACTED_LOG = """
SELECT topic, partition_no, msg_key, msg_offset, payload
FROM shop_topics
WHERE msg_key IS NOT NULL
QUALIFY msg_offset = max(msg_offset) OVER (PARTITION BY topic, partition_no, msg_key)
    AND payload IS NOT NULL
"""

RETENTION_REPORT = """
SELECT topic, partition_no, count(*) FILTER (expired) AS expired_messages,
       count(*) FILTER (NOT expired) AS retained_messages,
       min(msg_offset) FILTER (NOT expired) AS start_offset
FROM (SELECT *, arrived_at < max(arrived_at) OVER () - INTERVAL 1 DAY AS expired FROM shop_topics)
GROUP BY ALL
"""

CONSUMER_LAG = f"""
WITH {SHOP_OBJECTS_CTE},
commits AS (
    SELECT body ->> 'group' AS group_name, {json_integer("body", "partition", "INT")} AS consumed,
           {json_integer("body", "offset")} AS committed_offset
    FROM objects
    WHERE topic = 'commits'
      AND group_name IS NOT NULL AND consumed IS NOT NULL AND committed_offset IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY group_name, consumed
        ORDER BY arrived_at DESC, partition_no DESC, msg_offset DESC
    ) = 1
),
ends AS (SELECT partition_no, max(msg_offset) + 1 AS end_offset FROM event_topic GROUP BY ALL)
SELECT group_name, consumed AS partition_no, committed_offset, end_offset,
       end_offset - committed_offset AS lag
FROM commits LEFT JOIN ends ON consumed = ends.partition_no
"""

ALL_MESSAGES = """
SELECT 'events' AS topic, arrived_at, msg_key, payload FROM event_topic
UNION ALL
SELECT topic, arrived_at, msg_key, payload FROM shop_topics
"""

MESSAGES_WITH_PROFILES = """
SELECT partition_no, msg_offset, user_id, username, country
FROM event_topic JOIN user_profiles ON msg_key = user_id
"""
