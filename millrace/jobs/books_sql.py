"""DuckDB reference queries for the ``books`` jobs."""

PROLIFIC_AUTHORS = """
SELECT p_brand AS author, count(*) AS book_count, avg(p_retailprice) AS avg_price,
       list_sort(list_distinct(list(p_name))) AS titles
FROM part
WHERE p_retailprice > 10
GROUP BY author
HAVING book_count > 5
"""

PRICE_RANKS = """
SELECT p_partkey AS id, p_brand AS author, p_retailprice AS price,
       row_number() OVER (PARTITION BY author ORDER BY price DESC NULLS LAST, id) AS row_no,
       rank() OVER by_price AS price_rank, dense_rank() OVER by_price AS dense_price_rank
FROM part
WINDOW by_price AS (PARTITION BY author ORDER BY price DESC NULLS LAST)
"""

TITLES_OF_PROLIFIC_AUTHORS = """
SELECT DISTINCT p_brand AS author, count(*) OVER (PARTITION BY p_brand) AS book_count,
       p_name AS title
FROM part WHERE p_retailprice > 10
QUALIFY book_count > 5
"""
