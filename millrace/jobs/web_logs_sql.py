"""DuckDB reference queries for the expected results of ``web_logs``."""

REQUESTS_CTE = r"""
requests AS (
    SELECT *, regexp_extract(line, '^[^\s\v]+') AS ip,
           try_cast(regexp_extract(line, '" (\d\d\d) ', 1) AS INT) AS status
    FROM access_log
    WHERE ip <> '' AND status IS NOT NULL
)
"""

ERRORS_PER_CLIENT = f"""
WITH {REQUESTS_CTE}
SELECT ip, count(*) AS error_count FROM requests WHERE status >= 400 GROUP BY ip
"""

TOP_ERROR_CLIENTS = f"""
SELECT (row_number() OVER (ORDER BY error_count DESC, ip))::INT AS position, ip, error_count
FROM ({ERRORS_PER_CLIENT})
WHERE error_count > 1
QUALIFY position <= 5
"""

REQUESTS_PER_CLIENT = f"""
WITH {REQUESTS_CTE}
SELECT ip, count(*) AS req_count, count(*) OVER () AS distinct_ips FROM requests GROUP BY ip
"""

CLIENT_ACTIVITY = f"""
WITH {REQUESTS_CTE}
SELECT ip, count(*) AS req_count, count(*) FILTER (status >= 400) AS error_count
FROM requests
GROUP BY ip
"""
