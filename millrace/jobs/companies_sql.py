"""DuckDB reference queries for the ``companies`` jobs."""

from millrace.jobs.shared_sql import csv_fields

LOADED_COMPANIES = f"""
SELECT f[1] AS company_id, f[2] AS company_name, f[3] AS security_id, f[4] AS primary_ticker,
       f[5] AS security_name, f[6] AS asset_class, f[7] AS primary_exchange_code,
       f[8] AS primary_exchange_name, f[9] AS security_status,
       json(f[10])::VARCHAR AS global_tickers, json(f[11])::VARCHAR AS exchange_code,
       json(f[12])::VARCHAR AS quote_id
FROM (SELECT [CASE WHEN t NOT IN ('NULL', 'null', '') THEN t END FOR t IN {csv_fields("line")}] AS f
      FROM landing_lines
      WHERE folder = 'companies' AND contains(file_path, 'csv') AND line_no > 1 AND line <> ''
        AND len(regexp_extract_all(line, '"')) % 2 = 0)
WHERE len([t FOR t IN f[10:12] IF NOT json_valid(t)]) = 0
"""

DISTINCT_PRICES = (
    "SELECT DISTINCT ticker, variable_name, trade_date, value FROM stock_prices"
)

DAILY_RETURNS = """
SELECT *, lag(close_price) OVER (PARTITION BY ticker ORDER BY trade_date) AS prev_close,
       (close_price - prev_close) / nullif(prev_close, 0) AS daily_return
FROM (SELECT ticker, trade_date, max(value) AS close_price
      FROM stock_prices
      WHERE variable_name = 'Post-Market Close'
      GROUP BY ALL)
"""

LATEST_FOOD_RETURNS = f"""
SELECT (row_number() OVER (ORDER BY primary_ticker, trade_date DESC, company_name))::INT
           AS position,
       primary_ticker, company_name, trade_date, close_price, prev_close, daily_return
FROM (SELECT DISTINCT primary_ticker, company_name FROM ({LOADED_COMPANIES}))
JOIN ({DAILY_RETURNS}) ON ticker = primary_ticker
WHERE contains(company_name, 'Foods')
QUALIFY position <= 20
"""
