"""General helpers for composing column expressions."""

import operator
from collections.abc import Callable, Iterable
from functools import reduce

from pyspark.sql import Column
from pyspark.sql.functions import array, coalesce, lit, transform


def all_conditions(conditions: Iterable[Column]) -> Column:
    """Combine ``conditions`` with AND. An empty iterable evaluates to true."""
    return reduce(operator.and_, conditions, lit(True))


def holds(condition: Column) -> Column:
    """Coalesce a null ``condition`` to false so that it can be negated safely."""
    return coalesce(condition, lit(False))


def bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once per row however often it is referenced."""
    return transform(array(value), lambda x: func(x))[0]
