"""DuckDB SQL queries that compute the expected results of ``invoices``."""

from millrace.jobs.shared_sql import as_integer, as_number, csv_fields

_HIGH_VALUE_LINES_CTE = f"""
split_lines AS (
    SELECT {csv_fields("line")} AS f
    FROM landing_lines
    WHERE folder = 'invoices' AND line_no > 1
      AND regexp_full_match(line || ',', '(("([^"]|"")*"|[^,"]*),){{6}}')
),
kept AS (
    SELECT {as_integer("f[4]")} AS quantity, {as_number("f[5]")} AS amount,
           nullif(f[6], '') AS country
    FROM split_lines
    WHERE amount >= 1000 AND (f[4] = '' OR quantity IS NOT NULL)
)
"""

COUNTRY_SUMMARY = f"""
WITH {_HIGH_VALUE_LINES_CTE}
SELECT country, avg(amount) AS avg_amount, round(sum(quantity * amount), 2) AS total_sales
FROM kept
GROUP BY country
"""

COUNTRY_RANKING = f"""
WITH {_HIGH_VALUE_LINES_CTE}
SELECT (row_number() OVER (ORDER BY total_amount DESC, country NULLS LAST))::INT AS position, *
FROM (SELECT country, count(*) AS total_transactions, round(sum(amount), 2) AS total_amount
      FROM kept
      GROUP BY country)
"""
