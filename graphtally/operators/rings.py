"""Neighbour links and leader election for ring topologies.

Inputs are ``ring_id, pos, uid`` rows with no nulls. Members are ordered by ascending ``pos``, gaps in ``pos`` are
ignored, and duplicate rows count as one member.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from graphtally.runtime.ordered import OrderedGroups
from graphtally.runtime.scratch import save
from graphtally.runtime.skew import Grouping

MEMBER_COLUMNS = ["ring_id", "pos", "uid"]


@dataclass(frozen=True)
class ElectionResult:
    """``members`` has ``ring_id, pos, uid, leader, is_leader``; ``invalid_rings`` has ``ring_id, problem``."""

    members: DataFrame
    invalid_rings: DataFrame


def ordered_rings(members: DataFrame) -> OrderedGroups:
    """Return the distinct members of each ring, ordered by position."""
    return OrderedGroups(
        members.select(MEMBER_COLUMNS),
        Grouping.measure(members, "ring_id"),
        ["pos"],
        DataFrame.distinct,
    )


def ring_links(members: DataFrame) -> DataFrame:
    """Add ``next_uid`` and ``prev_uid`` to every member. The member of a single-member ring links to itself."""
    return ordered_rings(members).with_adjacent("uid", circular=True)


def _verdicts(members: DataFrame) -> DataFrame:
    """Validate each ring and return ``ring_id, leader, problem``; ``problem`` is null for a valid ring."""
    problem = F.expr(
        "CASE WHEN bool_or(uid = 0) THEN 'zero_uid' WHEN bool_or(shared) THEN 'duplicate_uid' END"
    )
    return (
        members.groupBy("ring_id", "uid")
        .agg(F.expr("min(pos) <> max(pos) AS shared"))
        .groupBy("ring_id")
        .agg(F.max("uid").alias("leader"), problem.alias("problem"))
    )


def elect_ring_leaders(members: DataFrame) -> ElectionResult:
    """Elect the largest uid of each valid ring as its leader and attach it to every member.

    A ring is invalid if a uid is 0 (``zero_uid``) or is shared by two members (``duplicate_uid``).
    """
    validation_results = save(_verdicts(members)).rows
    leaders = validation_results.filter("problem IS NULL").select("ring_id", "leader")
    members_with_leader = Grouping.measure(members, "ring_id").join(
        members.select(MEMBER_COLUMNS).distinct(), leaders
    )
    return ElectionResult(
        members_with_leader.withColumn("is_leader", F.expr("uid = leader")),
        validation_results.filter("problem IS NOT NULL").select("ring_id", "problem"),
    )


def _probe_durations(followers: DataFrame) -> DataFrame:
    """Compute ``ring_id, n_phases, probing`` from each follower's ``delay`` and offset from the leader (``ahead``).

    A member is counted once per direction, in the first phase that reaches it, so the window has one row per phase.
    """
    cumulative_window = Window.partitionBy("ring_id", "forward").orderBy("phase")
    # The probe and its reply both pass through every member in range, except the last, which only sends the reply.
    round_trip = (
        F.col("leader_delay")
        + 2 * F.sum("reached").over(cumulative_window)
        - F.col("turning")
    )
    return (
        followers.selectExpr(
            "*", "stack(2, true, ahead, false, size - ahead) AS (forward, steps)"
        )
        .selectExpr("*", "if(steps > 1, length(bin(steps - 1)), 0) AS phase")
        .filter("shiftleft(1L, phase) < size")
        .groupBy("ring_id", "leader_delay", "forward", "phase")
        .agg(
            F.sum("delay").alias("reached"),
            F.expr("sum(if(bit_count(steps) = 1, delay, 0)) AS turning"),
        )
        .withColumn("round_trip", round_trip)
        .groupBy("ring_id", "phase")
        .agg(F.max("round_trip").alias("slower_side"))
        .groupBy("ring_id")
        .agg(
            F.count("*").cast("int").alias("n_phases"),
            F.sum("slower_side").alias("probing"),
        )
    )


def election_durations(members: DataFrame) -> DataFrame:
    """Return ``ring_id, leader, n_members, n_phases, elected_after, completed_after`` for each valid ring.

    Each hop takes the sender's ``delay`` (0 if null or negative), and messages do not block each other. In phase k
    the leader waits for replies from ``2 ** k`` hops away in both directions, as long as that is less than the ring
    size. It is elected once its next probe has traversed the whole ring, and the election is complete once its
    announcement has done the same.
    """
    ring_grouping = Grouping.measure(members, "ring_id")
    members_with_delay = members.selectExpr(
        *MEMBER_COLUMNS, "bigint(greatest(delay, 0)) AS delay"
    )
    numbered_members = save(
        OrderedGroups(
            members_with_delay, ring_grouping, ["pos"], DataFrame.distinct
        ).with_place()
    ).rows
    ring_stats = numbered_members.groupBy("ring_id").agg(
        F.count("*").alias("n_members"),
        F.sum("delay").alias("lap"),
        *(F.max_by(name, "uid").alias(f"leader_{name}") for name in ("place", "delay")),
    )
    valid_rings = save(
        ring_stats.join(
            _verdicts(numbered_members).filter("problem IS NULL"), "ring_id"
        )
    ).rows
    followers = (
        ring_grouping.join(
            numbered_members,
            valid_rings.select("ring_id", "leader_place", "leader_delay"),
        )
        .withColumn("ahead", F.expr("pmod(place - leader_place, size)"))
        .filter("ahead > 0")
    )
    return valid_rings.join(_probe_durations(followers), "ring_id", "left").selectExpr(
        "ring_id",
        "leader",
        "n_members",
        "coalesce(n_phases, 0) AS n_phases",
        "coalesce(probing, 0) + lap AS elected_after",
        "coalesce(probing, 0) + 2 * lap AS completed_after",
    )
