"""DuckDB SQL queries that compute the expected results of the ``profiles`` jobs."""

_VIOLATIONS = r"""
(SELECT *, coalesce(age < 0 OR age > 120, false) AS age_range,
        coalesce(email NOT LIKE '_%@%_' OR email LIKE '%@%@%' OR regexp_matches(email, '[\s\v]'),
                 false) AS email_shape,
        coalesce(trim(username, ' '), '') = '' AS username_present
 FROM user_profiles)
"""

COLLECTION_MATCHES = """
SELECT 'hobby' AS search, user_id FROM user_profiles WHERE list_contains(hobbies, 'coding')
UNION ALL
SELECT 'tag', user_id FROM user_profiles WHERE list_contains(tags, 'tech')
UNION ALL
SELECT 'metadata_key', user_id FROM user_profiles WHERE map_contains(metadata, 'version')
UNION ALL
SELECT 'phone', user_id FROM user_profiles WHERE list_contains([p.kind FOR p IN phones], 'mobile')
"""

FLAT_ENTRIES = """
SELECT user_id, 'hobbies' AS source, generate_subscripts(hobbies, 1)::INT AS position,
       NULL::VARCHAR AS entry_key, unnest(hobbies) AS entry_value
FROM user_profiles
UNION ALL
SELECT user_id, 'tags', generate_subscripts(tag_set, 1)::INT, NULL, unnest(tag_set)
FROM (SELECT user_id, list_sort(list_distinct(tags)) AS tag_set FROM user_profiles)
UNION ALL
SELECT user_id, 'metadata', generate_subscripts(pairs, 1)::INT, unnest(pairs, recursive := true)
FROM (SELECT user_id, list_sort(map_entries(metadata)) AS pairs FROM user_profiles)
UNION ALL
SELECT user_id, 'phones', generate_subscripts(phones, 1)::INT, unnest(phones, recursive := true)
FROM user_profiles
UNION ALL
SELECT user_id, 'addr', unnest([1, 2, 3]), unnest(['street', 'city', 'zip']),
       unnest([addr.street, addr.city, addr.zip::VARCHAR])
FROM user_profiles
WHERE addr IS NOT NULL
"""

QUALITY_CHECK_RESULTS = f"""
SELECT user_id,
       concat_ws(',', if(age_range, 'age_range', NULL), if(email_shape, 'email_shape', NULL),
                 if(username_present, 'username_present', NULL)) AS failed_rules,
       failed_rules = '' AS is_valid
FROM {_VIOLATIONS}
"""

QUALITY_VIOLATION_COUNTS = f"""
SELECT 'nulls' AS kind, *
FROM (UNPIVOT (SELECT count(*) - count(COLUMNS(*)) FROM user_profiles)
      ON COLUMNS(*) INTO NAME name VALUE faulty_rows)
UNION ALL
SELECT 'violations', *
FROM (UNPIVOT (SELECT count(*) FILTER (age_range) AS age_range,
                      count(*) FILTER (email_shape) AS email_shape,
                      count(*) FILTER (username_present) AS username_present
               FROM {_VIOLATIONS})
      ON COLUMNS(*) INTO NAME name VALUE faulty_rows)
"""
