"""DuckDB SQL queries that compute the expected results of ``filings``."""

from millrace.jobs.shared_sql import as_number, as_utc_time, json_number

_ELEMENTS = """
(SELECT file_path, kind, (generate_subscripts(items, 1) - 1)::INT AS element_no, unnest(items) AS e
 FROM (SELECT *, json_extract(try_cast(content AS JSON), '$[*]') AS items FROM filing_files))
"""

FILING_INDEX = rf"""
SELECT file_path, element_no, e ->> 'CIK' AS cik, e ->> 'COMPANY_NAME' AS company_name,
       e ->> 'ADSH' AS adsh, {as_utc_time("accepted")} AS timestamp_accepted
FROM (SELECT *, regexp_replace(replace(e ->> 'TIMESTAMP_ACCEPTED', ' ', 'T'),
                               '^(.{{10}})$', '\1T00:00:00') AS accepted
      FROM {_ELEMENTS})
WHERE kind = 'index'
"""

FILING_ATTRIBUTES = rf"""
SELECT file_path, element_no, e ->> 'CIK' AS cik, e ->> 'TAG' AS tag,
       coalesce({json_number("e", "VALUE")}, {as_number("(e ->> 'VALUE')")}) AS value,
       try_cast(regexp_extract(e ->> 'PERIOD_END_DATE', '^\d{{4}}-\d\d-\d\d$') AS DATE)
           AS period_end_date
FROM {_ELEMENTS}
WHERE kind = 'attributes'
"""

AVERAGE_REVENUES = f"""
SELECT cik, company_name, avg(value) AS avg_revenue
FROM (SELECT DISTINCT cik, company_name FROM ({FILING_INDEX}))
JOIN ({FILING_ATTRIBUTES}) USING (cik)
WHERE tag = 'Revenues'
GROUP BY ALL
"""
