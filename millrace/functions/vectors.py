"""Similarity metrics between an array column and a constant vector, in double precision."""

import math
from collections.abc import Callable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_contains,
    array_max,
    array_min,
    lit,
    size,
    sqrt,
    try_divide,
    zip_with,
)

from millrace.functions.expressions import holds

# Sums are unrolled up to this many dimensions so that they use codegen. Higher-order functions
# are interpreted and about ten times slower, but their plans do not grow with the vector.
_UNROLLED_DIMENSIONS = 64


def _sum_elementwise(
    vector: Column, query: Sequence[float], func: Callable[..., Column]
) -> Column:
    """Apply ``func`` elementwise to two vectors of equal length and sum the results."""
    query = [float(value) for value in query]
    if len(query) <= _UNROLLED_DIMENSIONS:
        return sum(
            (func(vector[i].cast("double"), q) for i, q in enumerate(query)), lit(0.0)
        )
    terms = zip_with(vector.cast("array<double>"), lit(query), func)
    return aggregate(terms, lit(0.0), lambda acc, x: acc + x)


def is_valid_vector(vector: Column, dimensions: int) -> Column:
    """Check that ``vector`` has exactly ``dimensions`` elements, none null, NaN or infinite."""
    # With no match, array_contains returns false only if no element is null.
    # NaN sorts above infinity, so the bounds check rejects it too.
    has_no_nulls = ~array_contains(vector, lit(math.inf).cast("float"))
    is_finite = (array_min(vector) > -math.inf) & (array_max(vector) < math.inf)
    return holds((size(vector) == dimensions) & has_no_nulls & is_finite)


def is_nonzero_vector(vector: Column) -> Column:
    """Check that a valid ``vector`` has at least one nonzero element."""
    return (array_max(vector) != 0) | (array_min(vector) != 0)


def norm(vector: Column, dimensions: int) -> Column:
    """Return the Euclidean (L2) norm of ``vector``."""
    return sqrt(_sum_elementwise(vector, [0] * dimensions, lambda x, _: x * x))


def dot_product(vector: Column, query: Sequence[float]) -> Column:
    """Return the dot product of ``vector`` and ``query``."""
    return _sum_elementwise(vector, query, lambda x, q: x * q)


def cosine_similarity(vector: Column, query: Sequence[float]) -> Column:
    """Return the cosine similarity of ``vector`` and ``query``, or null if either is all zeros."""
    return try_divide(
        dot_product(vector, query), norm(vector, len(query)) * math.hypot(*query)
    )


def euclidean_distance(vector: Column, query: Sequence[float]) -> Column:
    """Return the Euclidean distance between ``vector`` and ``query``."""
    return sqrt(_sum_elementwise(vector, query, lambda x, q: F.pow(x - q, 2)))
