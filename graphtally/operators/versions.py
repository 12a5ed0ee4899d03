"""Operations on version logs: ``seq, record_id, version_no, val`` rows, where ``seq`` is the arrival order.

A row has a *versioned value* if both ``version_no`` and ``val`` are non-null. Among such rows the highest version is
the latest, with ties broken by earliest arrival. Rows with the same ``seq`` are duplicates.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from graphtally.functions.nulls import all_not_null
from graphtally.functions.numbers import descending
from graphtally.runtime.ordered import OrderedGroups
from graphtally.runtime.skew import Grouping


def has_versioned_value() -> Column:
    return all_not_null("version_no", "val")


def _version_precedence() -> Column:
    return F.when(
        has_versioned_value(),
        F.struct("version_no", descending("seq").alias("earliness"), "val", "seq"),
    )


def newest() -> Column:
    """Aggregate to the latest row as a struct with ``version_no, val, seq``, or null. Newer structs compare greater."""
    return F.max(_version_precedence())


def latest_value(versions: DataFrame, default: Column | int | None = None) -> DataFrame:
    """Return ``record_id, version_no, val, seq`` of each record's latest value, from a batch or a stream.

    A record with no versioned value gets ``default`` and a null version. The result is itself a version log, so
    it can be compacted again together with later rows.
    """
    return (
        versions.groupBy("record_id")
        .agg(newest().alias("newest"))
        .select(
            "record_id",
            "newest.version_no",
            F.coalesce("newest.val", F.lit(default)).alias("val"),
            "newest.seq",
        )
    )


def get_latest_value_updates(
    current_state: DataFrame, versions: DataFrame
) -> DataFrame:
    """Return the ``latest_value`` rows that are inserted or updated when ``versions`` is merged into ``current_state``."""
    incoming = versions.groupBy("record_id").agg(newest().alias("newest"))
    existing = current_state.select(
        "record_id", _version_precedence().alias("held"), F.lit(True).alias("known")
    )
    return (
        incoming.join(existing, "record_id", "left")
        .filter("known IS NULL OR greatest(newest, held) IS DISTINCT FROM held")
        .select("record_id", "newest.version_no", "newest.val", "newest.seq")
    )


def drop_stale_versions(
    versions: DataFrame, keys: Sequence[str] = ("record_id",)
) -> DataFrame:
    """Return ``seq``, ``keys``, ``version_no, val`` for the rows that raise their key's running maximum version.

    The maximum starts at 0. Only the first arrival of a version can raise it, so versions are deduplicated before
    sorting.
    """
    first_arrivals = (
        versions.filter("version_no > 0")
        .groupBy(*keys, "version_no")
        .agg(F.min("seq").alias("seq"), F.min_by("val", "seq").alias("val"))
    )
    return (
        OrderedGroups(first_arrivals, Grouping.measure(versions, *keys), ["seq"])
        .with_earlier_max("version_no", "highest_before")
        .filter("version_no > coalesce(highest_before, 0)")
        .select("seq", *keys, "version_no", "val")
    )


def version_history(versions: DataFrame) -> DataFrame:
    """Return each record's history as ``record_id, version_no, val, next_version_no, disputed``.

    Each value is valid from ``version_no`` until ``next_version_no``. A version is disputed if it was reported with
    conflicting values, in which case the first to arrive is used.
    """
    deduplicated_versions = (
        versions.filter(has_versioned_value())
        .groupBy("record_id", "version_no")
        .agg(
            F.min_by("val", "seq").alias("val"),
            F.expr("min(val) <> max(val) AS disputed"),
        )
    )
    ordered_versions = OrderedGroups(
        deduplicated_versions, Grouping.measure(versions, "record_id"), ["version_no"]
    )
    return ordered_versions.with_adjacent("version_no").select(
        "record_id", "version_no", "val", "next_version_no", "disputed"
    )
