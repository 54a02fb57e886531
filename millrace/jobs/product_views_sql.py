"""DuckDB SQL queries that compute the expected results of the ``product_views`` jobs."""

from millrace.jobs.shop_orders_sql import SHOP_OBJECTS_CTE

VIEWS_PER_USER = f"""
WITH {SHOP_OBJECTS_CTE}
SELECT body ->> 'user_id' AS user_id, body ->> 'product' AS product, count(*) AS views
FROM objects
WHERE topic = 'views' AND user_id IS NOT NULL AND product IS NOT NULL
GROUP BY ALL
"""

MOST_VIEWED_PAIRS = f"""
SELECT (row_number() OVER (ORDER BY views DESC, user_id, product))::INT AS position, user_id,
       product, views AS total_views
FROM ({VIEWS_PER_USER})
QUALIFY position <= 10
"""

VIEWS_PER_PRODUCT = f"""
SELECT product, sum(views)::BIGINT AS total FROM ({VIEWS_PER_USER}) GROUP BY product
"""
