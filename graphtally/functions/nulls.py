"""Null-check predicates."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def all_not_null(*column_names: str) -> Column:
    """Check that all the columns are non-null. Unlike ``dropna``, this predicate is pushed down to the Parquet scan."""
    return F.expr(" AND ".join(f"{name} IS NOT NULL" for name in column_names))
