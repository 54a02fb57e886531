"""DuckDB reference queries for the expected results of ``shop_orders``."""

from millrace.jobs.shared_sql import as_json_object, json_integer, json_number

SHOP_OBJECTS_CTE = f"""
objects AS (SELECT *, {as_json_object("payload")} AS body FROM shop_topics WHERE body IS NOT NULL)
"""

_ORDERS_CTE = f"""
{SHOP_OBJECTS_CTE},
shop_orders AS (
    SELECT *, {json_integer("body", "order_id")} AS order_id, body ->> 'item' AS item,
           {json_number("body", "price")} AS price
    FROM objects
    WHERE topic = 'orders'
)
"""

TYPED_ORDERS = f"""
WITH {_ORDERS_CTE}
SELECT partition_no, msg_offset, order_id, item, price FROM shop_orders
"""

ITEM_TOTALS = f"""
WITH {_ORDERS_CTE}
SELECT item, count(*) AS order_count, avg(price) AS avg_price
FROM shop_orders
WHERE item IS NOT NULL
GROUP BY item
"""

HOURLY_ORDER_COUNTS = f"""
WITH {_ORDERS_CTE},
named AS (SELECT * FROM shop_orders WHERE item IS NOT NULL)
SELECT date_trunc('hour', arrived_at) AS window_start, window_start + INTERVAL 1 HOUR AS window_end,
       item, count(*) AS count
FROM named
WHERE window_end <= (SELECT max(arrived_at) - INTERVAL 10 MINUTE FROM named)
GROUP BY ALL
"""

DAILY_ITEM_CHANGES = f"""
WITH {_ORDERS_CTE},
batches AS (
    SELECT DISTINCT arrived_at::DATE AS day, dense_rank() OVER (ORDER BY day) - 1 AS batch_no
    FROM shop_topics
    WHERE topic = 'orders'
)
SELECT DISTINCT ON (batch_no, item)
       batch_no, item, count(*) OVER so_far AS order_count, avg(price) OVER so_far AS avg_price
FROM shop_orders JOIN batches ON arrived_at::DATE = day
WHERE item IS NOT NULL
WINDOW so_far AS (PARTITION BY item ORDER BY batch_no)
"""

PAID_ORDERS = f"""
WITH {_ORDERS_CTE}
SELECT o.partition_no AS order_partition, o.msg_offset AS order_offset,
       p.partition_no AS payment_partition, p.msg_offset AS payment_offset, o.msg_key AS order_key,
       o.arrived_at AS ordered_at, p.arrived_at AS paid_at, o.price,
       {json_number("p.body", "amount")} AS amount
FROM shop_orders o JOIN objects p ON p.topic = 'payments' AND p.msg_key = o.msg_key
WHERE p.arrived_at BETWEEN o.arrived_at AND o.arrived_at + INTERVAL 1 HOUR
"""

RELAYED_ORDER_LINES = """
SELECT file_path, line_no, split_part(line, ':', 1) AS msg_key,
       substr(line, strpos(line, ':') + 1) AS payload
FROM landing_lines
WHERE folder = 'order_feed' AND contains(line, ':')
"""
