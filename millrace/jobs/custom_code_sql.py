"""DuckDB reference queries for the ``custom_code`` jobs."""

import string

from millrace.jobs.shared_sql import words

EMAIL_PARTS = rf"""
SELECT unnest(['row', 'batch']) AS mode, user_id, split_part(address, '@', 1) AS local_part,
       translate(substr(address, strpos(address, '@') + 1),
                 '{string.ascii_uppercase}', '{string.ascii_lowercase}') AS domain
FROM (SELECT user_id,
             if(contains(email, '@'), regexp_replace(email, '^[\s\v]+|[\s\v]+$', '', 'g'), NULL)
                 AS address
      FROM user_profiles)
"""

TAGGED_TITLE_WORDS = f"""
SELECT post_id, position, if(regexp_full_match(word, '[0-9]+'), 'number', 'word') AS tag, word
FROM (SELECT post_id, generate_subscripts({words("title")}, 1)::INT AS position,
             unnest({words("title")}) AS word
      FROM blog_posts)
"""

TRAFFIC_PER_STATUS = r"""
SELECT status, count(*) AS requests, sum(size)::BIGINT AS total_bytes, max(size) AS max_bytes
FROM (SELECT try_cast(regexp_extract(line, '" (\d\d\d) ', 1) AS INT) AS status,
             regexp_extract(line, '" \d\d\d ([^ ]*)', 1) AS text,
             if(regexp_full_match(text, '\d{1,15}'), try_cast(text AS BIGINT), 0) AS size
      FROM access_log)
WHERE status IS NOT NULL
GROUP BY status
"""
