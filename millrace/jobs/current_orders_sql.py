"""DuckDB reference query for the ``current_orders`` job."""

from millrace.jobs.shared_sql import as_json_object, json_number

CURRENT_ITEM_TOTALS = f"""
WITH last_changes AS (
    SELECT {as_json_object("payload")} AS body
    FROM shop_topics
    WHERE topic = 'orders' AND msg_key IS NOT NULL AND (payload IS NULL OR body IS NOT NULL)
    QUALIFY row_number() OVER (
        PARTITION BY msg_key ORDER BY arrived_at DESC, partition_no DESC, msg_offset DESC
    ) = 1
)
SELECT body ->> 'item' AS item, count(*) AS order_count,
       sum({json_number("body", "price")}) AS total_price
FROM last_changes
WHERE body IS NOT NULL
GROUP BY ALL
"""
