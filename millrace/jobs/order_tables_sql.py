"""DuckDB SQL queries that compute the expected results of ``order_tables``."""

LINES_WITH_SUPPLIERS = """
SELECT l_orderkey, l_linenumber, l_extendedprice, s_suppkey, s_name, s_nationkey
FROM lineitem JOIN supplier ON l_suppkey = s_suppkey
"""

LINES_WITH_ORDERS = """
SELECT l_orderkey, l_linenumber, l_extendedprice, o_custkey, o_orderdate
FROM lineitem JOIN orders ON l_orderkey = o_orderkey
"""

LOW_QUANTITY_LINES_1997 = """
SELECT l_orderkey, l_linenumber, l_partkey, l_quantity, l_extendedprice, l_shipdate
FROM lineitem
WHERE year(l_shipdate) = 1997 AND l_quantity IN (10, 11, 12)
"""

SORTED_ORDERS = """
SELECT row_number() OVER (ORDER BY o_orderpriority, o_totalprice DESC NULLS LAST, o_orderkey)
           AS position,
       o_orderkey, o_orderpriority, o_totalprice
FROM orders
"""

ORDERS_AFTER_SCHEMA_CHANGE = """
SELECT o_orderkey, o_custkey::VARCHAR AS o_custkey, o_totalprice,
       if(o_orderdate < TIMESTAMP '1998-01-01', NULL, o_orderpriority) AS o_orderpriority
FROM orders
"""
