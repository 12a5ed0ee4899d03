"""Greedy graph colouring: assign vertices to slots so that neighbours never share one.

Every vertex takes the lowest slot not used by a previously assigned neighbour. Slot 1 is therefore a maximal
independent set, slot 2 is one of the remaining graph, and so on, but all slots are filled concurrently.
"""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from graphtally.functions.draws import random_hash
from graphtally.operators.components import component_labels
from graphtally.operators.kernels import lowest_free_slots
from graphtally.operators.undirected import (
    all_vertices,
    join_endpoint_attribute,
    symmetrize_edges,
    find_hubs,
    deduplicate_edges,
)
from graphtally.runtime.scratch import IterationResults, ScratchTable, save
from graphtally.runtime.sizing import get_rows_per_task
from graphtally.runtime.skew import Grouping

# Iteration i can claim at most slot i, and the slots used by a vertex's neighbours must fit a positive BIGINT bitmask.
MAX_CLAIM_ITERATIONS = 62
# Claiming has stalled once an iteration grants no more claims than the previous one, and at most this fraction of them.
STALL_THRESHOLD = 0.1


def _claim_slots(
    pending: DataFrame, active_edges: DataFrame, hubs: Grouping, seed: int
) -> DataFrame:
    """Grant each pending vertex its claimed slot, unless a neighbour with a higher random priority also claims it.

    ``claim`` and ``taken`` are sets of slots encoded as bitmasks. Vertices that lose a conflict are returned with
    ``waits`` set and a new claim.
    """
    loser_id = F.when(
        random_hash(seed, F.col("src")) < random_hash(seed, F.col("dst")), F.col("src")
    ).otherwise(F.col("dst"))
    losers = (
        active_edges.filter("src_claim = dst_claim")
        .select(loser_id.alias("id"))
        .distinct()
    )
    claims = active_edges.selectExpr(
        "stack(2, src, src_claim, dst, dst, dst_claim, src) AS (id, claim, neighbour)"
    )
    state_updates = (
        pending.selectExpr("id", "claim", "taken", "false AS waits")
        .union(
            hubs.join(claims, losers, "anti").selectExpr(
                "neighbour", "0L", "claim", "false"
            )
        )
        .union(losers.selectExpr("id", "0L", "0L", "true"))
    )
    return (
        state_updates.groupBy("id")
        .agg(
            F.max("claim").alias("claim"),
            F.bit_or("taken").alias("taken"),
            F.bool_or("waits").alias("waits"),
        )
        .withColumn("claim", F.expr("if(waits, ~taken & (taken + 1), claim)"))
    )


def _granted_slots(vertices: DataFrame) -> DataFrame:
    return vertices.selectExpr("id", "bit_count(claim - 1) + 1 AS slot")


def _learn(
    dependencies: DataFrame, assignments: DataFrame, hubs: Grouping
) -> DataFrame:
    """Resolve ``src, dst, slot, turn`` dependencies by replacing each assigned neighbour ``dst`` with its slot."""
    unresolved = dependencies.filter("slot IS NULL").drop("slot")
    joined = hubs.on("dst").join(
        unresolved, assignments.selectExpr("id AS dst", "slot"), "left"
    )
    updated = joined.selectExpr(
        "src", "if(slot IS NULL, dst, NULL) AS dst", "slot", "turn"
    )
    return updated.union(dependencies.filter("slot IS NOT NULL"))


def _compute_sweep_order(active_edges: DataFrame, seed: int) -> ScratchTable:
    """Return ``id, turn`` for the endpoints of ``active_edges``; ``turn`` sorts by component, then descending degree.

    A vertex then depends only on neighbours of equal or higher degree, of which there are fewer than sqrt(2 m) in a
    graph with m edges.
    """
    labels = component_labels(active_edges)
    degrees = labels.rows.join(
        symmetrize_edges(active_edges).groupBy(F.col("src").alias("id")).count(), "id"
    )
    is_large = (
        F.sum("count") / 2 > get_rows_per_task(active_edges.sparkSession)
    ).alias("is_large")
    with_size_flag = Grouping.measure(labels, "label").join(
        degrees, degrees.groupBy("label").agg(is_large)
    )
    sort_key = F.struct(
        "label",
        "is_large",
        (-F.col("count")).alias("rank"),
        random_hash(seed, F.col("id")).alias("draw"),
    )
    sweep_order = save(with_size_flag.select("id", sort_key.alias("turn")))
    labels.discard()
    return sweep_order


def _assign_remaining_slots(
    edges: DataFrame,
    sweep_order: DataFrame,
    assignments: IterationResults,
    hubs: Grouping,
) -> None:
    """Assign slots in the remaining dense subgraphs and add them to ``assignments``.

    In such subgraphs, for example cliques, claiming would assign only one vertex per iteration. Vertices are instead
    processed in ``sweep_order``, in task-sized range partitions, and a component is split only if it is too large for
    one task. Each sweep assigns the entire first partition of every component, plus any vertices in later partitions
    that do not depend on an earlier one.
    """
    directed_edges = hubs.on("src").join(
        symmetrize_edges(edges), sweep_order.toDF("src", "turn")
    )
    edges_with_order = hubs.on("dst").join(
        directed_edges, sweep_order.toDF("dst", "other_turn"), "left"
    )
    predecessor_edges = edges_with_order.filter(
        "other_turn IS NULL OR other_turn < turn"
    )
    initial_dependencies = _learn(
        predecessor_edges.selectExpr("src", "dst", "int(NULL) AS slot", "turn"),
        assignments.rows(),
        hubs,
    )
    # Slot 0 is a placeholder that blocks nothing; it ensures that vertices without dependencies still have a row.
    dependencies = save(
        initial_dependencies.union(
            sweep_order.selectExpr("id", "NULL", "0", "turn")
        ).distinct()
    )
    while dependencies.count:
        num_partitions = math.ceil(
            dependencies.count / get_rows_per_task(edges.sparkSession)
        )
        partitioned = dependencies.rows.repartitionByRange(
            num_partitions, "turn.label", F.expr("if(turn.is_large, turn, NULL)")
        )
        new_assignments = save(
            partitioned.selectExpr("bigint(src)", "bigint(dst)", "slot").mapInArrow(
                lowest_free_slots, "id BIGINT, slot INT"
            )
        )
        assignments.add(new_assignments.rows, new_assignments)
        remaining = hubs.on("src").join(
            dependencies.rows, new_assignments.rows.selectExpr("id AS src"), "anti"
        )
        previous_dependencies = dependencies
        dependencies = save(_learn(remaining, new_assignments.rows, hubs).distinct())
        previous_dependencies.discard()


def conflict_free_slots(
    edges: DataFrame,
    vertices: DataFrame | None = None,
    seed: int = 42,
    claim_iterations: int = 20,
) -> DataFrame:
    """Return ``id, slot`` for every endpoint in ``edges`` and every id in ``vertices``.

    Vertices claim slots in parallel, which is enough to colour a sparse graph. Once that stalls, or after
    ``claim_iterations``, greedy sweeps assign the rest. The result depends only on the graph, ``seed`` and
    ``claim_iterations``.
    """
    if not 1 <= claim_iterations <= MAX_CLAIM_ITERATIONS:
        raise ValueError(
            f"claim_iterations must lie between 1 and {MAX_CLAIM_ITERATIONS}"
        )
    hubs = find_hubs(edges)
    pending = all_vertices(edges, vertices).selectExpr(
        "id", "1L AS claim", "0L AS taken"
    )
    active_edges = save(
        deduplicate_edges(edges).selectExpr(
            "src", "dst", "1L AS src_claim", "1L AS dst_claim"
        )
    )
    assignments = IterationResults()
    previous_grant_count = 0
    for _ in range(claim_iterations):
        if not active_edges.count:
            break
        claim_results = save(
            _claim_slots(pending, active_edges.rows, hubs, seed),
            granted="count_if(NOT waits)",
        )
        assignments.add(
            _granted_slots(claim_results.rows.filter("NOT waits")), claim_results
        )
        pending = claim_results.rows.filter("waits")
        previous_edges = active_edges
        active_edges = save(
            join_endpoint_attribute(
                active_edges.rows.select("src", "dst"), pending, "claim", hubs
            )
        )
        previous_edges.discard()
        if claim_results["granted"] <= min(
            previous_grant_count, STALL_THRESHOLD * claim_results.count
        ):
            break
        previous_grant_count = claim_results["granted"]
    if not active_edges.count:
        return assignments.rows(_granted_slots(pending))

    sweep_order = _compute_sweep_order(active_edges.rows.select("src", "dst"), seed)
    uncontested_assignments = save(
        _granted_slots(pending.join(sweep_order.rows, "id", "anti"))
    )
    _assign_remaining_slots(
        deduplicate_edges(edges), sweep_order.rows, assignments, hubs
    )
    sweep_order.discard()
    return assignments.rows(uncontested_assignments.rows)
