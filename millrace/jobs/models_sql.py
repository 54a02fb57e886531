"""DuckDB SQL queries for the expected results of ``models`` that have a closed-form solution."""

from millrace.jobs.retail_sql import SALES_CTE

LEAST_SQUARES_PREDICTIONS = f"""
WITH {SALES_CTE},
moments AS (
    SELECT file_path, line_no, sales_amount, avg(sales_amount) OVER () AS mean_amount,
           quantity - avg(quantity) OVER () AS q, store_id - avg(store_id) OVER () AS s,
           var_pop(quantity) OVER () AS qq, var_pop(store_id) OVER () AS ss,
           covar_pop(quantity, store_id) OVER () AS qs,
           covar_pop(quantity, sales_amount) OVER () AS qy,
           covar_pop(store_id, sales_amount) OVER () AS sy
    FROM sales
    WHERE quantity IS NOT NULL AND store_id IS NOT NULL AND sales_amount IS NOT NULL
)
SELECT file_path, line_no, sales_amount,
       mean_amount + (q * (qy * ss - sy * qs) + s * (sy * qq - qy * qs)) / (qq * ss - qs * qs)
           AS prediction
FROM moments
"""
