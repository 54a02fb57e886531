"""Monetary sums that are exact to the cent, regardless of row order."""

from pyspark.sql import Column
from pyspark.sql.functions import expr


def money_total_sql(amount_expr: str) -> str:
    """Build a SQL aggregate that sums ``amount_expr`` to a double rounded to two decimal places.

    Floating-point error exceeds a cent over billions of additions, so the sum uses decimal
    arithmetic. It falls back to floating point only when the decimal type cannot represent the
    values: magnitudes of 1e28 or more, NaN or infinity.
    """
    decimal_sum = f"try_sum(try_cast({amount_expr} AS DECIMAL(38, 10)))"
    in_range_sum = (
        f"if(max(abs({amount_expr})) < 1e28, double(round({decimal_sum}, 2)), NULL)"
    )
    return f"coalesce({in_range_sum}, round(sum({amount_expr}), 2))"


def money_total(amount_expr: str) -> Column:
    """Return :func:`money_total_sql` as a column expression."""
    return expr(money_total_sql(amount_expr))
