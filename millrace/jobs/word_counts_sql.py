"""DuckDB reference queries for the expected results of ``word_counts``."""

from millrace.jobs.shared_sql import words

_POSTINGS = f"(SELECT DISTINCT unnest({words('text')}) AS word, doc_id FROM documents)"

WORD_COUNTS = f"""
SELECT word, count(*) AS count
FROM (SELECT unnest({words("text")}) AS word FROM documents)
GROUP BY word
"""

LOWER_CASE_WORD_COUNTS = f"""
SELECT word, count(*) AS count
FROM (SELECT unnest({words("lower(text)")}) AS word FROM documents)
GROUP BY word
"""

FIRST_WORD_COUNTS = r"""
SELECT split_part(line, ' ', 1) AS word, count(*) AS count
FROM (SELECT unnest(regexp_split_to_array(text, '[\n\r]')) AS line FROM documents)
WHERE word <> ''
GROUP BY word
"""

POSTING_LISTS = f"""
SELECT word, string_agg('doc_' || doc_id, ',' ORDER BY doc_id) AS doc_ids
FROM {_POSTINGS}
GROUP BY word
"""

POSTING_SEGMENTS = f"""
SELECT word, doc_id >> 20 AS segment, string_agg('doc_' || doc_id, ',' ORDER BY doc_id) AS doc_ids
FROM {_POSTINGS}
GROUP BY word, segment
"""
