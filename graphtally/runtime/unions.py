"""A union that is safe to use more than once in a plan."""

from pyspark.sql import DataFrame

_MAX_INT = 2**31 - 1


def union_without_partitioning(left_df: DataFrame, right_df: DataFrame) -> DataFrame:
    """Union two DataFrames that may be partitioned by the same key, without propagating that partitioning.

    Spark 4.1 assumes that such a union preserves the partitioning, but can lose it at run time when one of its
    shuffles is reused, which makes a downstream join fail. Coalescing to more partitions than exist moves no rows,
    but stops the planner from relying on the partitioning.
    """
    return left_df.union(right_df.coalesce(_MAX_INT))
