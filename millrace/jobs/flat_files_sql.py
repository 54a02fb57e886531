"""DuckDB SQL queries that compute the expected results of ``flat_files``."""

from millrace.jobs.shared_sql import as_integer

_SPLIT_LINES_CTE = (
    "split_lines AS (SELECT folder, string_split(line, ',') AS f FROM landing_lines)"
)

YEARLY_MAXIMA = f"""
WITH {_SPLIT_LINES_CTE}
SELECT f[1] AS year, max({as_integer("f[4]")}) AS max_temp
FROM split_lines
WHERE folder = 'weather' AND len(f) = 4
GROUP BY year
HAVING max_temp IS NOT NULL
"""

TOP_PATENTS = f"""
WITH {_SPLIT_LINES_CTE},
patents AS (
    SELECT {as_integer("f[1]")} AS patent_id, max({as_integer("f[2]")}) AS claims
    FROM split_lines
    WHERE folder = 'patents' AND len(f) = 2
    GROUP BY patent_id
)
SELECT (row_number() OVER (ORDER BY claims DESC, patent_id))::INT AS position, patent_id, claims
FROM patents
WHERE patent_id IS NOT NULL AND claims IS NOT NULL
QUALIFY position <= 10
"""

GRADED_STUDENTS = f"""
WITH {_SPLIT_LINES_CTE},
records AS (
    SELECT folder, {as_integer("f[1]")} AS id, nullif(f[2], '') AS detail
    FROM split_lines
    WHERE len(f) = 2
)
SELECT id, s.detail AS name, g.detail AS grade
FROM records s JOIN records g USING (id)
WHERE s.folder = 'students' AND g.folder = 'grades'
"""
