"""DuckDB SQL queries that compute the expected results of the ``profile_history`` jobs."""


def _last_changes(condition: str = "true") -> str:
    return f"""
        last_changes AS (
            SELECT * FROM row_writes
            WHERE target = 'profiles' AND {condition}
            QUALIFY row_number() OVER (
                PARTITION BY user_id ORDER BY written_at DESC, write_id DESC
            ) = 1
        )"""


MERGED_PROFILES = f"""
WITH {_last_changes()}
SELECT user_id, username, email, age, country, 'kept' AS action
FROM user_profiles ANTI JOIN last_changes USING (user_id)
UNION ALL
SELECT c.user_id, c.username, c.email, c.age, country, if(p.user_id IS NULL, 'inserted', 'updated')
FROM last_changes c LEFT JOIN user_profiles p ON c.user_id = p.user_id
WHERE op <> 'delete'
"""

MID_MARCH_PROFILES = f"""
WITH {_last_changes("written_at <= TIMESTAMP '2025-03-16'")}
SELECT user_id, username, email, age, written_at AS changed_at
FROM last_changes
WHERE op <> 'delete'
UNION ALL
SELECT user_id, username, email, age, NULL FROM user_profiles ANTI JOIN last_changes USING (user_id)
"""

NET_PROFILE_CHANGES = f"""
SELECT coalesce(o.user_id, n.user_id) AS user_id,
       CASE WHEN o.user_id IS NULL THEN 'insert' WHEN n.user_id IS NULL THEN 'delete'
            ELSE 'update' END AS action,
       o.username AS old_username, o.email AS old_email, o.age AS old_age,
       n.username AS new_username, n.email AS new_email, n.age AS new_age
FROM user_profiles o FULL JOIN ({MERGED_PROFILES}) n ON o.user_id = n.user_id
WHERE (o.user_id, o.username, o.email, o.age) IS DISTINCT FROM
      (n.user_id, n.username, n.email, n.age)
"""

REPLICATED_PROFILES = f"""
WITH {_last_changes()}
SELECT user_id, username, email, age, write_id FROM last_changes WHERE op <> 'delete'
"""

SOURCE_AND_EDITED_CLONE = """
SELECT 'source' AS table_name, user_id, username, age FROM user_profiles
UNION ALL
SELECT 'clone', user_id, if(age > 60, 'Updated', username), age
FROM user_profiles
WHERE age >= 18 OR age IS NULL
UNION ALL
SELECT 'clone', 'TEST', NULL, NULL WHERE 'TEST' NOT IN (SELECT user_id FROM user_profiles)
"""
