"""DuckDB SQL queries that compute the expected results of ``keyed_rows``."""


def _writes_since_delete(target: str, keys: str) -> str:
    return f"""
        (SELECT * FROM row_writes
         WHERE target = '{target}'
         QUALIFY count(*) FILTER (op = 'delete') OVER (
             PARTITION BY {keys} ORDER BY written_at DESC, write_id DESC
         ) = 0)"""


def _last_written(column: str) -> str:
    return f"""
        last({column} ORDER BY written_at, write_id)
            FILTER (op <> 'delete' AND list_contains(set_columns, '{column}')) AS {column}"""


USERS = f"""
SELECT user_id, {_last_written("username")}, {_last_written("email")}, {_last_written("age")}
FROM {_writes_since_delete("users", "user_id")}
GROUP BY user_id
"""

LIVE_AGES = """
WITH last_writes AS (
    SELECT *, CASE WHEN ttl_seconds > 0 THEN epoch_us(written_at + to_seconds(ttl_seconds)) END
              - epoch_us(TIMESTAMP '2025-03-31') AS micros_left
    FROM row_writes
    WHERE target = 'users' AND written_at <= TIMESTAMP '2025-03-31'
      AND (op = 'delete' OR list_contains(set_columns, 'age'))
    QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY written_at DESC, write_id DESC) = 1
)
SELECT user_id, age, written_at AS write_time, micros_left // 1000000 AS ttl_remaining
FROM last_writes
WHERE op <> 'delete' AND age IS NOT NULL AND coalesce(micros_left > 0, true)
"""

GROUP_MEMBERS = f"""
SELECT group_id, user_id, group_name, age
FROM (SELECT group_id, user_id, {_last_written("age")}
      FROM {_writes_since_delete("groups", "group_id, user_id")}
      GROUP BY ALL)
JOIN (SELECT group_id, {_last_written("group_name")}
      FROM row_writes
      WHERE target = 'groups'
      GROUP BY ALL) USING (group_id)
"""

COUNTER_TOTALS = """
SELECT user_id, sum(delta)::BIGINT AS total
FROM (SELECT DISTINCT ON (write_id) * FROM row_writes WHERE target = 'counters')
WHERE delta IS NOT NULL
GROUP BY user_id
"""
