"""Count the phases of a Hirschberg-Sinclair ring election that each member wins.

A ring has a phase k for every ``2 ** k`` below its size. A member wins that phase if its uid is strictly the largest
within ``2 ** k`` hops in both directions.

Rings are split into segments, each stored as one row with an array of uids, and most members are eliminated within
their own segment. A remaining candidate whose radius crosses the segment boundary sends a *probe* to the segments
in range. There are at most two such candidates per segment and phase, and the winners of a phase are more than
``2 ** k`` apart, so all phases are resolved together with only a few probe rows per segment and phase.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from graphtally.operators.rings import MEMBER_COLUMNS, ordered_rings
from graphtally.runtime.scratch import save
from graphtally.runtime.sizing import estimate_task_count

SEGMENT_SIZE = 1024
_VISITS_PER_ROW = 4096


def _phase_count_sql(max_radius: str) -> str:
    """Return SQL for the number of phases whose radius is at most ``max_radius``."""
    return f"if({max_radius} > 0, length(bin({max_radius})), 0)"


def _has_competitor_sql(radius: int | str) -> str:
    """Return SQL that checks ``uids`` for another entry >= ``uid`` within ``radius`` of index ``at``.

    ``at`` may be outside the bounds of the array.
    """

    def range_check_sql(first: str, last: str) -> str:
        first = f"greatest({first}, 0)"
        last = f"least({last}, cardinality(uids) - 1)"
        slice_sql = f"slice(uids, int({first} + 1), int({last} - {first} + 1))"
        return f"if({first} <= {last}, array_max({slice_sql}) >= uid, false)"

    return f"({range_check_sql(f'at - {radius}', 'at - 1')} OR {range_check_sql('at + 1', f'at + {radius}')})"


def _build_segments(members: DataFrame, segment_size: int) -> DataFrame:
    return (
        ordered_rings(members)
        .with_place()
        .groupBy(
            "ring_id", "size", F.expr(f"(place - 1) DIV {segment_size} AS segment")
        )
        .agg(
            F.expr("sort_array(collect_list(struct(pos, uid))) AS members"),
            F.max("uid").alias("top"),
        )
        .selectExpr(
            "ring_id",
            "size",
            "segment",
            "top",
            "members.pos AS positions",
            "members.uid AS uids",
        )
    )


def _evaluate_segments(segments: DataFrame, segment_size: int) -> DataFrame:
    """Compute lower (``won``) and upper (``standing``) bounds on each member's wins from its own segment alone."""
    # Repeat the uids of a single-segment ring three times so that slices can wrap around.
    padded = segments.selectExpr("*", f"size <= {segment_size} AS whole").withColumn(
        "uids", F.expr("if(whole, concat(uids, uids, uids), uids)")
    )
    exploded = padded.select(
        "*", F.posexplode("positions").alias("offset", "pos")
    ).selectExpr("*", "uids[offset] AS uid", "if(whole, offset + size, offset) AS at")
    first_loss = " ".join(
        f"WHEN {_has_competitor_sql(2**k)} THEN {k}"
        for k in range((segment_size - 1).bit_length() + 1)
    )
    local_phase_count = _phase_count_sql(
        "least(offset, cardinality(uids) - 1 - offset)"
    )
    return exploded.selectExpr(
        "*", f"least(CASE {first_loss} END, {_phase_count_sql('size - 1')}) AS standing"
    ).selectExpr(
        *MEMBER_COLUMNS,
        "size",
        f"segment * {segment_size} + offset AS spot",
        "standing",
        f"if(whole, standing, least(standing, {local_phase_count})) AS won",
    )


def _build_probes(local_results: DataFrame) -> DataFrame:
    """Build probes for the unresolved (member, phase) pairs.

    Only the largest uid in each bucket of ``radius`` positions can still win, so the others are dropped.
    """
    return (
        local_results.selectExpr(
            "*",
            "explode(if(standing > won, sequence(won, standing - 1), NULL)) AS phase",
        )
        .groupBy(
            "ring_id",
            "size",
            F.expr("shiftleft(1L, phase) AS radius"),
            F.expr("shiftright(spot, phase)"),
        )
        .agg(F.expr("max(struct(uid, spot)) AS best"))
        .select("ring_id", "size", "radius", "best.*")
    )


def _expand_probes_to_segments(
    probes: DataFrame, segment_size: int, num_partitions: int
) -> DataFrame:
    """Return one row per probe and segment in range; ``at`` is the sender's index relative to that segment."""
    segment_ranges = (
        probes.selectExpr(
            "*", "explode(array(spot - size, spot, spot + size)) AS centre"
        )
        .filter("centre + radius >= 0 AND centre - radius < size")
        .selectExpr(
            "*",
            f"greatest(centre - radius, 0) DIV {segment_size} AS first",
            f"least(centre + radius, size - 1) DIV {segment_size} AS last",
        )
    )
    # Explode in two steps with a shuffle in between, so that no single task expands all of a large range.
    return (
        segment_ranges.selectExpr(
            "*", f"explode(sequence(first, last, {_VISITS_PER_ROW})) AS start"
        )
        .repartition(num_partitions, "ring_id", "start")
        .selectExpr(
            "*",
            f"explode(sequence(start, least(start + {_VISITS_PER_ROW - 1}, last))) AS segment",
        )
        .selectExpr(
            "ring_id",
            "segment",
            "spot",
            "uid",
            "radius",
            f"centre - segment * {segment_size} AS at",
        )
    )


def count_phases_won(members: DataFrame, segment_size: int = SEGMENT_SIZE) -> DataFrame:
    """Return ``ring_id, pos, uid, phases_won`` for every member."""
    segments = save(_build_segments(members, segment_size))
    num_partitions = estimate_task_count(
        members.sparkSession, segments.count * segments.count.bit_length()
    )
    large_ring_segments = segments.rows.filter(F.col("size") > segment_size)
    probe_wins = (
        _expand_probes_to_segments(
            _build_probes(_evaluate_segments(large_ring_segments, segment_size)),
            segment_size,
            num_partitions,
        )
        .join(large_ring_segments, ["ring_id", "segment"])
        .groupBy("ring_id", "spot", "radius")
        .agg(
            F.expr(f"bool_or(top >= uid AND {_has_competitor_sql('radius')}) AS beaten")
        )
        .groupBy("ring_id", "spot")
        .agg(F.expr("count_if(NOT beaten) AS returned"))
    )
    return (
        _evaluate_segments(segments.rows, segment_size)
        .join(probe_wins, ["ring_id", "spot"], "left")
        .selectExpr(*MEMBER_COLUMNS, "int(won + coalesce(returned, 0)) AS phases_won")
    )


def election_message_stats(members: DataFrame) -> DataFrame:
    """Return the message cost of each election phase as ``ring_id, phase, n_candidates, n_winners, max_messages``.

    A candidate has won all earlier phases. Its two probes and their replies each travel at most ``2 ** phase`` hops.
    """
    # This leaves one row per ring and win count, so window partitions stay small regardless of ring size.
    win_histogram = (
        count_phases_won(members)
        .groupBy("ring_id", "phases_won")
        .agg(F.count("*").alias("n"))
    )
    last_phase = f"least(phases_won, {_phase_count_sql('size - 1')} - 1)"
    return (
        win_histogram.withColumn("size", F.sum("n").over(Window.partitionBy("ring_id")))
        .filter("size > 1")
        .selectExpr("*", f"explode(sequence(0, {last_phase})) AS phase")
        .groupBy("ring_id", "phase")
        .agg(
            F.sum("n").alias("n_candidates"),
            F.expr("sum(if(phases_won > phase, n, 0)) AS n_winners"),
        )
        .withColumn("max_messages", F.expr("n_candidates * shiftleft(4L, phase)"))
    )
