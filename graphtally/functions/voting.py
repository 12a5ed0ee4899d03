"""Vote-counting expressions shared by both phases of a ballot."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def majority_threshold(electorate: Column | str) -> Column:
    """Return the number of votes needed for a strict majority of ``electorate``, with a minimum of one."""
    return F.shiftright(F.greatest(electorate, F.lit(0)), 1) + 1


def is_on_time() -> Column:
    """Check that the response has a non-null voter and ``opened_at <= ts < deadline``."""
    return F.expr(
        "voter IS NOT NULL AND ts IS NOT NULL AND opened_at <= ts AND ts < deadline"
    )


def is_on_time_vote() -> Column:
    """Check that the response is on time and has a non-null value."""
    return is_on_time() & F.isnotnull("val")


def response_latency_micros() -> Column:
    """Return the time from the start of the phase to the response, in microseconds."""
    return F.unix_micros("ts") - F.unix_micros("opened_at")
