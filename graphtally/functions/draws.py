"""Deterministic pseudo-random values.

Each value is a hash of a seed and a key. Unlike ``rand()``, it does not depend on partitioning or task retries, and
both endpoints of an edge can compute each other's value without a join.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F


def random_hash(*parts: Column | int) -> Column:
    """Return a uniformly distributed 64-bit hash. Inputs that differ only in their last part never collide."""
    return F.xxhash64(*(F.lit(part).cast("long") for part in parts))


def portable_random_hash(*parts: Column | int) -> Column:
    """Return the MD5 hex digest of the colon-joined parts. Slower than ``random_hash``, but reproducible anywhere."""
    return F.md5(F.concat_ws(":", *(F.lit(part) for part in parts)))


def random_uniform(*parts: Column | int) -> Column:
    """Return a uniformly distributed number in [0, 1)."""
    return F.shiftrightunsigned(random_hash(*parts), 11) * 2.0**-53
