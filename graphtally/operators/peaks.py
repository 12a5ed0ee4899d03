"""Local peaks: rows whose value is strictly greater than all others within a radius. Ties do not count as peaks."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from graphtally.functions.nulls import all_not_null
from graphtally.functions.numbers import is_finite
from graphtally.operators.rings import MEMBER_COLUMNS, ordered_rings
from graphtally.runtime.ordered import OrderedGroups
from graphtally.runtime.skew import Grouping

SEGMENT_SIZE = 4096


def _filter_peaks(
    numbered: DataFrame,
    group_col: str,
    value_col: str,
    radius: int,
    circular: bool,
    segment: int,
) -> DataFrame:
    """Return the peaks in ``numbered``, which must have ``place`` and ``size`` columns.

    Groups are split into segments. Each segment is padded with copies of the ``radius`` rows on either side, so its
    window needs no data from another partition.
    """
    if radius < 1:
        raise ValueError(f"the radius must be at least 1, not {radius}")
    segment_size = max(segment, radius)
    position = F.col("place") - 1
    if circular:
        # Skip wraparound for rings no longer than the radius: all members are already in range, and a row would be
        # compared with its own copy.
        wrap_offsets = F.expr(
            f"if(size > {radius} AND least(place - 1, size - place) < {radius}, array(-1, 0, 1), array(0))"
        )
        numbered = numbered.withColumn("lap", F.explode(wrap_offsets))
        position = position + F.col("lap") * F.col("size")
    first_segment = f"greatest(spot - {radius}, 0) DIV {segment_size}"
    last_segment = f"least(spot + {radius}, size - 1) DIV {segment_size}"
    padded = (
        numbered.withColumn("spot", position)
        .filter(f"spot >= -{radius} AND spot < size + {radius}")
        .withColumn(
            "segment", F.expr(f"explode(sequence({first_segment}, {last_segment}))")
        )
    )
    window = Window.partitionBy(group_col, "segment").orderBy("spot")
    preceding = window.rowsBetween(-radius, -1)
    following = window.rowsBetween(1, radius)
    neighbour_max = F.greatest(
        F.max(value_col).over(preceding), F.max(value_col).over(following)
    )
    return padded.withColumn("rival", neighbour_max).filter(
        f"spot = place - 1 AND segment = spot DIV {segment_size} AND (rival IS NULL OR {value_col} > rival)"
    )


def window_peaks(
    members: DataFrame, radius: int, circular: bool = True, segment: int = SEGMENT_SIZE
) -> DataFrame:
    """Return ``ring_id, pos, uid`` for the members whose uid is a local peak.

    With a radius of ``2 ** k`` these are the candidates that survive phase k of a ring election. The cost per row
    grows with the radius; ``count_phases_won`` covers all powers of two at once, however large.
    """
    return _filter_peaks(
        ordered_rings(members).with_place(), "ring_id", "uid", radius, circular, segment
    ).select(MEMBER_COLUMNS)


def find_series_peaks(
    events: DataFrame, radius: int, segment: int = SEGMENT_SIZE
) -> DataFrame:
    """Return ``user_id, pos, event_id, value`` for the peaks in each user's series, ordered by ``ts, event_id, value``.

    Rows without a user, a timestamp or a finite value are dropped, and the rest are deduplicated.
    """
    valid_events = events.filter(all_not_null("user_id", "ts") & is_finite("value"))
    order_cols = ["ts", "event_id", "value"]
    user_grouping = Grouping.measure(events, "user_id")
    series = OrderedGroups(
        valid_events.select("user_id", *order_cols),
        user_grouping,
        order_cols,
        DataFrame.distinct,
    )
    peaks = _filter_peaks(
        series.with_place(), "user_id", "value", radius, circular=False, segment=segment
    )
    return peaks.selectExpr("user_id", "place AS pos", "event_id", "value")
