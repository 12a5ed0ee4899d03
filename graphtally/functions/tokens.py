"""Tokenization and strict numeric parsing of text lines."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from graphtally.functions.numbers import is_finite

# Spark's casts also accept forms such as "1.5f", "NaN" and "0x1p3", so the format is validated first.
INTEGER_PATTERN = r"\A[+-]?+[0-9]++\z"
DECIMAL_PATTERN = r"\A[+-]?+(?:[0-9]++\.?+[0-9]*+|\.[0-9]++)(?:[eE][+-]?+[0-9]++)?+\z"


def split_tokens(line: Column | str) -> Column:
    """Split a line into tokens on runs of ASCII spaces and tabs."""
    # Splitting on a literal character is about three times faster than on a regex, which is compiled for every row.
    return F.array_remove(F.split(F.replace(line, F.lit("\t"), F.lit(" ")), " "), "")


def to_integer(token: Column) -> Column:
    """Parse ``token`` as a 64-bit integer in ASCII digits, or return null if it is invalid."""
    return F.when(token.rlike(INTEGER_PATTERN), token.try_cast("long"))


def to_decimal(token: Column) -> Column:
    """Parse ``token`` as a finite double in decimal notation, or return null if it is invalid."""
    number = token.try_cast("double")
    return F.when(token.rlike(DECIMAL_PATTERN) & is_finite(number), number)
