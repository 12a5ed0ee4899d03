"""Versioned change feeds for link tables.

A change has ``seq, src, dst, version_no, is_deleted, weight``. For each pair the highest version wins, with ties going
to the lowest ``seq``. A *link state* has one ``src, dst, weight, version_no, seq`` row per pair. A deleted pair remains
as a tombstone with a null weight, so a late-arriving older version cannot restore it. If the sum of a pair's initial
weights overflows, ``weight`` is infinite and ``scaled_weight`` holds the sum times ``OVERFLOW_SCALE``.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from graphtally.functions.nulls import all_not_null
from graphtally.functions.numbers import OVERFLOW_SCALE, descending, is_valid_weight
from graphtally.runtime.skew import Grouping
from graphtally.runtime.unions import union_without_partitioning

LINK_KEY = ["src", "dst"]
STATE_SCHEMA = "src BIGINT, dst BIGINT, weight DOUBLE, version_no BIGINT, seq BIGINT, scaled_weight DOUBLE"


def _precedence() -> Column:
    # Nulls sort first, so any change takes precedence over a pair that has no version yet.
    return F.struct("version_no", descending("seq").alias("earliness"))


def build_initial_state(links: DataFrame) -> DataFrame:
    """Build the initial link state by summing the valid weights per pair. Self-loops are retained."""
    scaled_weight = F.when(
        F.sum("weight") == float("inf"), F.sum(F.col("weight") * OVERFLOW_SCALE)
    )
    return (
        links.filter(all_not_null("src", "dst") & is_valid_weight("weight"))
        .groupBy(LINK_KEY)
        .agg(F.sum("weight").alias("weight"), scaled_weight.alias("scaled_weight"))
        .selectExpr(
            "*", "CAST(NULL AS BIGINT) AS version_no", "CAST(NULL AS BIGINT) AS seq"
        )
    )


def get_latest_changes(changes: DataFrame) -> DataFrame:
    """Return the latest change per pair as a link state. A change without a valid weight is treated as a delete."""
    weight = F.when(
        ~F.col("is_deleted") & is_valid_weight("weight"), F.col("weight")
    ).alias("weight")
    latest = F.max_by(F.struct(weight, "version_no", "seq"), _precedence())
    return (
        changes.groupBy(LINK_KEY)
        .agg(latest.alias("winner"))
        .select(*LINK_KEY, "winner.*")
    )


def compute_state_upserts(state: DataFrame, changes: DataFrame) -> DataFrame:
    """Return the rows to upsert: the latest change per pair, if the pair is new or it supersedes the ``state`` row."""
    current = state.select(*LINK_KEY, _precedence().alias("held"))
    is_newer = F.isnull("held") | (_precedence() > F.col("held"))
    updates = (
        get_latest_changes(changes)
        .join(current, LINK_KEY, "left")
        .filter(is_newer)
        .drop("held")
    )
    return updates.withColumn("scaled_weight", F.lit(None).cast("double"))


def get_active_links(state: DataFrame) -> DataFrame:
    """Return ``src, dst, weight, version_no`` from a link state, excluding tombstones."""
    return state.filter("weight IS NOT NULL").select(*LINK_KEY, "weight", "version_no")


def split_overflowing_links(state: DataFrame) -> DataFrame:
    """Return ``src, dst, weight`` for ranking a link state, splitting overflowing weights across parallel links."""
    n_splits = F.ceil(F.col("scaled_weight") / (2.0**1023 * OVERFLOW_SCALE))
    weight = F.coalesce(F.col("scaled_weight") / n_splits / OVERFLOW_SCALE, "weight")
    split_weights = F.array_repeat(weight, F.coalesce(n_splits, F.lit(1)).cast("int"))
    return state.filter("weight IS NOT NULL").select(
        *LINK_KEY, F.explode(split_weights).alias("weight")
    )


def apply_changes(links: DataFrame, changes: DataFrame) -> DataFrame:
    """Replace each changed pair's rows with its latest change and return ``src, dst, weight``."""
    changed = get_active_links(get_latest_changes(changes)).drop("version_no")
    unchanged = Grouping.measure(links, *LINK_KEY).join(
        links, changes.select(LINK_KEY).distinct(), "anti"
    )
    return union_without_partitioning(unchanged.select(changed.columns), changed)


def get_invalid_changes(changes: DataFrame) -> DataFrame:
    """Return the distinct non-delete changes that have an invalid weight."""
    # Parquet statistics exclude NaN, so a pushed-down range filter alone would let the reader skip those rows.
    has_invalid_weight = F.isnan("weight") | ~is_valid_weight("weight")
    return changes.filter(~F.col("is_deleted") & has_invalid_weight).distinct()
