"""Numeric predicates and sort keys."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# A power of two, so that scaling is exact, and small enough that no sum of scaled weights overflows.
OVERFLOW_SCALE = 2.0**-64


def is_finite(column: Column | str) -> Column:
    """Return true for finite numbers and false for null, NaN and positive or negative infinity."""
    # Spark orders NaN above infinity, so one comparison rejects both.
    return F.isnotnull(column) & (F.abs(column) < float("inf"))


def is_valid_weight(column_name: str) -> Column:
    """Return true for finite, non-negative numbers. The result is never null."""
    weight = F.col(column_name)
    return weight.isNotNull() & (weight >= 0) & (weight < float("inf"))


def descending(column: Column | str) -> Column:
    """Return a descending sort key for an integer column, for use in a struct. Unlike negation, it cannot overflow."""
    return F.bitwise_not(column)
