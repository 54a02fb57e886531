"""DuckDB SQL queries that compute the expected results of the ``retail`` jobs."""

from millrace.jobs.shared_sql import as_integer, as_number

SALES_CTE = f"""
split_lines AS (
    SELECT *, string_split(line, ',') AS f
    FROM landing_lines
    WHERE folder = 'retail' AND line_no > 1
),
sales_lines AS (
    SELECT file_path, line_no, line, f, {as_integer("f[1]")} AS sales_id,
           nullif(f[2], '') AS transaction_date, {as_integer("f[3]")} AS customer_id,
           {as_integer("f[4]")} AS product_id, {as_integer("f[5]")} AS quantity,
           {as_number("f[6]")} AS sales_amount, {as_integer("f[7]")} AS store_id,
           CASE WHEN len(f) <> 7 THEN NULL
                WHEN f[1] <> '' AND sales_id IS NULL THEN 'sales_id'
                WHEN f[3] <> '' AND customer_id IS NULL THEN 'customer_id'
                WHEN f[4] <> '' AND product_id IS NULL THEN 'product_id'
                WHEN f[5] <> '' AND quantity IS NULL THEN 'quantity'
                WHEN f[6] <> '' AND sales_amount IS NULL THEN 'sales_amount'
                WHEN f[7] <> '' AND store_id IS NULL THEN 'store_id'
           END AS column_name,
           len(f) = 7 AND column_name IS NULL AS is_good
    FROM split_lines
),
sales AS (SELECT * FROM sales_lines WHERE is_good)
"""

SALES_PER_PRODUCT = f"""
WITH {SALES_CTE}
SELECT product_id, round(sum(sales_amount), 2) AS total_sales FROM sales GROUP BY product_id
"""

RAW_SALES_PER_PRODUCT = rf"""
SELECT f[4] AS product_id, round(sum({as_number("f[6]")}), 2) AS total_sales
FROM (SELECT string_split(regexp_replace(line, '^[\s\v]+|[\s\v]+$', '', 'g'), ',') AS f
      FROM landing_lines
      WHERE folder = 'retail')
GROUP BY product_id
HAVING total_sales IS NOT NULL
"""

HIGH_VALUE_SALES = f"""
WITH {SALES_CTE}
SELECT sales_id, flagged.sales_amount, true AS high_value
FROM sales flagged JOIN sales USING (sales_id)
WHERE flagged.sales_amount > 50
"""

TEXT_TABLE_TOTALS = f"""
WITH {SALES_CTE}
SELECT count(*) AS row_count, count(sales_amount) AS amount_count,
       sum(sales_amount) AS total_amount, avg(sales_amount) AS avg_amount,
       min(sales_amount) AS min_amount, max(sales_amount) AS max_amount
FROM sales_lines
WHERE trim(line, ' ') <> ''
"""

REJECTED_SALES_LINES = f"""
WITH {SALES_CTE}
SELECT file_path, line_no, line,
       CASE WHEN len(f) <> 7 THEN 'field_count' ELSE 'bad_value' END AS reason, column_name
FROM sales_lines
WHERE NOT is_good AND file_path LIKE '%.csv'
"""

LOADS_PER_POLICY = f"""
WITH {SALES_CTE},
files AS (
    SELECT file_path, count(is_good) AS rows_parsed, count(*) FILTER (NOT is_good) AS errors_seen
    FROM landing_lines LEFT JOIN sales_lines USING (file_path, line_no)
    WHERE folder = 'retail' AND file_path LIKE '%.csv'
    GROUP BY file_path
)
SELECT *, CASE WHEN policy = 'skip_file' AND errors_seen > 0 THEN 0
               WHEN policy = 'abort' AND sum(errors_seen) OVER () > 0 THEN 0
               ELSE rows_parsed - errors_seen END AS rows_loaded
FROM (SELECT unnest(['continue', 'skip_file', 'abort']) AS policy, * FROM files)
"""
