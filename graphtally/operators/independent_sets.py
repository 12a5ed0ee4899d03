"""Maximal independent sets: no two members are adjacent, and every non-member has a neighbour in the set.

All variants follow Luby (1986). Each edge between undecided vertices is oriented as an *arc* from its
higher-priority endpoint to its lower-priority one. In each round, vertices with no incoming arc join the set, their
neighbours are excluded, and both are removed from the graph. The variants differ in how they assign priorities.
"""

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from graphtally.errors import NotConverged
from graphtally.functions.draws import random_hash, portable_random_hash
from graphtally.operators.chains import resolve_chains, sweep_blocks
from graphtally.operators.undirected import (
    all_vertices,
    join_endpoint_attribute,
    find_hubs,
    deduplicate_edges,
)
from graphtally.runtime.scratch import IterationResults, ScratchTable, save
from graphtally.runtime.sizing import get_rows_per_task
from graphtally.runtime.skew import Grouping

# A round that leaves more than this fraction of the vertices undecided is stalled on long dependency chains.
STALL_THRESHOLD = 0.75

_JOINS, _WAITS, _RULED_OUT = range(3)
_UNDECIDED_COUNT_SQL = "count_if(in_set IS NULL)"


def _orient_edges(edges: DataFrame, src_has_priority: Column) -> DataFrame:
    return edges.withColumn("forward", src_has_priority).selectExpr(
        "if(forward, src, dst) AS src", "if(forward, dst, src) AS dst"
    )


def _induced_arcs(arcs: DataFrame, vertices: DataFrame, hubs: Grouping) -> DataFrame:
    for endpoint in ("src", "dst"):
        arcs = hubs.on(endpoint).join(
            arcs, vertices.selectExpr(f"id AS {endpoint}"), "semi"
        )
    return arcs


def _run_round(undecided: DataFrame, arcs: DataFrame, hubs: Grouping) -> DataFrame:
    """Run one round and return ``id, in_set`` for ``undecided``, with a null ``in_set`` if still undecided."""
    has_predecessor = (
        arcs.selectExpr("dst AS src").distinct().withColumn("beaten", F.lit(True))
    )
    effects = (
        hubs.on("src")
        .join(arcs, has_predecessor, "left")
        .selectExpr("dst", f"if(beaten, {_WAITS}, {_RULED_OUT})")
    )
    return (
        undecided.selectExpr("id", f"{_JOINS} AS effect")
        .union(effects)
        .groupBy("id")
        .agg(F.expr(f"nullif(max(effect), {_WAITS}) = {_JOINS} AS in_set"))
    )


def _resolve_stalled_vertices(
    undecided: DataFrame, arcs: ScratchTable, hubs: Grouping, strengths: DataFrame
) -> ScratchTable:
    excluded_tables = [sweep_blocks(arcs, hubs, strengths)]
    # If the arcs fit in one block, there are no cross-block dependencies and the sweep alone is enough.
    if arcs.count > get_rows_per_task(undecided.sparkSession):
        excluded_tables.append(resolve_chains(arcs.rows))
    excluded = (
        reduce(DataFrame.union, (table.rows for table in excluded_tables))
        .distinct()
        .withColumn("in_set", F.lit(False))
    )
    round_result = save(
        undecided.join(excluded, "id", "left"), waiting=_UNDECIDED_COUNT_SQL
    )
    for table in excluded_tables:
        table.discard()
    return round_result


def _run_until_decided(
    vertices: DataFrame,
    arcs: ScratchTable,
    hubs: Grouping,
    max_rounds: int | None,
    redraw: Callable[[DataFrame, int], DataFrame] | None = None,
    strengths: DataFrame | None = None,
) -> DataFrame:
    """Run rounds until every vertex is decided and return ``id, in_set, round_no``. Each round decides at least one.

    Pass either ``redraw`` to reorient the arcs each round, or ``strengths`` with the fixed priorities they follow.
    With fixed priorities, a stalled round is followed by a chain-resolution round, which only excludes vertices.
    """
    initial_arcs = arcs
    undecided = vertices
    results = IterationResults()
    round_no, stalled = 1, False
    while arcs.count:
        if max_rounds is not None and round_no > max_rounds:
            raise NotConverged(
                f"{arcs.count} edges still join undecided vertices after {max_rounds} rounds"
            )
        if stalled:
            round_result = _resolve_stalled_vertices(undecided, arcs, hubs, strengths)
        else:
            round_result = save(
                _run_round(undecided, arcs.rows, hubs), waiting=_UNDECIDED_COUNT_SQL
            )
        results.add(
            round_result.rows.filter("in_set IS NOT NULL").withColumn(
                "round_no", F.lit(round_no)
            ),
            round_result,
        )
        undecided = round_result.rows.filter("in_set IS NULL").select("id")
        stalled = (
            strengths is not None
            and not stalled
            and round_result["waiting"] > STALL_THRESHOLD * round_result.count
        )

        round_no += 1
        if not round_result["waiting"]:
            break
        remaining = _induced_arcs(arcs.rows, undecided, hubs)
        previous_arcs = arcs
        arcs = save(redraw(remaining, round_no) if redraw else remaining)
        if previous_arcs is not initial_arcs:
            previous_arcs.discard()
    return results.rows(
        undecided.select(
            "id", F.lit(True).alias("in_set"), F.lit(round_no).alias("round_no")
        )
    )


def maximal_independent_set(
    edges: DataFrame,
    vertices: DataFrame | None = None,
    seed: int = 42,
    max_rounds: int | None = None,
) -> DataFrame:
    """Return ``id, in_set, round_no`` for every endpoint in ``edges`` and every id in ``vertices``.

    A vertex's priority in round r is the MD5 of ``seed:r:id``. The larger hash wins and ties go to the larger id, so
    the result depends only on the graph and the seed. The expected number of rounds is logarithmic.
    """

    def orient_randomly(pairs: DataFrame, round_no: int) -> DataFrame:
        src_priority, dst_priority = (
            F.struct(
                portable_random_hash(seed, round_no, F.col(endpoint)).alias("draw"),
                F.col(endpoint).alias("id"),
            )
            for endpoint in ("src", "dst")
        )
        return _orient_edges(pairs, src_priority > dst_priority)

    arcs = save(orient_randomly(deduplicate_edges(edges), 1))
    return _run_until_decided(
        all_vertices(edges, vertices),
        arcs,
        find_hubs(edges),
        max_rounds,
        redraw=orient_randomly,
    )


def mis_round_stats(
    edges: DataFrame, vertices: DataFrame | None = None, seed: int = 42
) -> DataFrame:
    """Return ``round_no, n_vertices, n_edges, n_joined, n_ruled_out`` for each round of ``maximal_independent_set``.

    ``n_vertices`` and ``n_edges`` describe the undecided subgraph at the start of the round. Each of its edges
    carries one priority in each direction, so these counts also measure the cost of the round.
    """
    status = maximal_independent_set(edges, vertices, seed)
    edge_rounds = join_endpoint_attribute(
        deduplicate_edges(edges), status, "round_no", find_hubs(edges)
    )
    removal_rounds = status.selectExpr("round_no AS last", "in_set").union(
        edge_rounds.selectExpr("least(src_round_no, dst_round_no)", "NULL")
    )
    count_conditions = {
        "n_vertices": "in_set IS NOT NULL",
        "n_edges": "in_set IS NULL",
        "n_joined": "round_no = last AND in_set",
        "n_ruled_out": "round_no = last AND NOT in_set",
    }
    return (
        removal_rounds.groupBy("last", "in_set")
        .count()
        .selectExpr("*", "explode(sequence(1, last)) AS round_no")
        .groupBy("round_no")
        .agg(
            *(
                F.expr(f"sum(if({condition}, count, 0)) AS {name}")
                for name, condition in count_conditions.items()
            )
        )
    )


def compute_membership_updates(
    added_edges: DataFrame,
    lookup_status: Callable[[DataFrame], DataFrame],
    lookup_edges: Callable[[DataFrame], DataFrame],
    seed: int = 42,
) -> DataFrame:
    """Return the ``id, in_set`` rows to upsert so that a set stays maximal and independent after adding edges.

    Given ids, ``lookup_status`` returns their ``id, in_set`` rows and ``lookup_edges`` returns their outgoing edges,
    including ``added_edges``. Among members that became adjacent, a maximal independent subset is retained. Only new
    vertices and neighbours of evicted members can then join, so only the affected part of the graph is looked up.
    """
    endpoints = save(all_vertices(added_edges)).rows
    current_status = save(lookup_status(endpoints)).rows
    conflicts = save(
        _induced_arcs(
            deduplicate_edges(added_edges),
            current_status.filter("in_set"),
            find_hubs(added_edges),
        )
    ).rows
    evicted = (
        maximal_independent_set(conflicts, seed=seed).filter("NOT in_set").select("id")
    )
    new_vertices = endpoints.join(current_status, "id", "anti")
    candidates = save(
        lookup_edges(evicted).selectExpr("dst AS id").union(new_vertices).distinct()
    ).rows

    candidate_edges = save(lookup_edges(candidates)).rows
    hubs = find_hubs(candidate_edges)
    members = save(
        lookup_status(all_vertices(candidate_edges)).filter("in_set"), ["id"]
    ).rows
    retained = members.join(evicted, "id", "anti").selectExpr("id AS dst")
    covered = (
        hubs.on("dst")
        .join(candidate_edges, retained, "semi")
        .selectExpr("src AS id")
        .distinct()
    )
    eligible = save(candidates.join(members.union(covered), "id", "anti")).rows
    new_members = maximal_independent_set(
        save(_induced_arcs(candidate_edges, eligible, hubs)).rows, eligible, seed
    ).filter("in_set")

    updates = (
        evicted.union(new_vertices)
        .selectExpr("id", "false AS in_set")
        .union(new_members.select("id", "in_set"))
    )
    return updates.groupBy("id").agg(F.bool_or("in_set").alias("in_set"))


def _greedy_mis(
    edges: DataFrame, strengths: DataFrame, hubs: Grouping, max_rounds: int | None
) -> tuple[DataFrame, DataFrame]:
    """Return the greedy set for descending ``strength``, which must be unique, and the arcs of the whole graph."""
    edges_with_strength = join_endpoint_attribute(
        deduplicate_edges(edges), strengths, "strength", hubs
    )
    arcs = save(
        _orient_edges(edges_with_strength, F.expr("src_strength > dst_strength"))
    )
    status = _run_until_decided(
        strengths.select("id"), arcs, hubs, max_rounds, strengths=strengths
    )
    return status.drop("round_no"), arcs.rows


def independent_set_by_priority(
    edges: DataFrame, priorities: DataFrame, max_rounds: int | None = None
) -> DataFrame:
    """Return ``id, in_set, kept_id``, keeping each vertex unless a higher-priority neighbour is kept.

    ``priorities`` has at most one ``id, priority`` row per vertex. Higher values win, vertices without one come
    last, and ties go to the larger id. ``kept_id`` is the vertex itself or its highest-priority kept neighbour.
    """
    vertex_priorities = all_vertices(edges, priorities).join(priorities, "id", "left")
    strengths = save(
        vertex_priorities.select("id", F.struct("priority", "id").alias("strength"))
    ).rows
    hubs = find_hubs(edges)
    status, arcs = _greedy_mis(edges, strengths, hubs, max_rounds)

    members = strengths.join(status.filter("in_set"), "id", "semi")
    excluded = (
        hubs.on("src")
        .join(arcs, members.withColumnRenamed("id", "src"))
        .groupBy("dst")
        .agg(F.max("strength").alias("best"))
        .selectExpr("dst AS id", "false AS in_set", "best.id AS kept_id")
    )
    return excluded.union(status.filter("in_set").select("id", "in_set", "id"))


def repair_independent_set(
    edges: DataFrame,
    initial_members: DataFrame,
    vertices: DataFrame | None = None,
    seed: int = 42,
    max_rounds: int | None = None,
) -> DataFrame:
    """Repair the ids in ``initial_members`` into a maximal independent set and return ``id, was_member, in_set``.

    Initial members have priority over all other vertices, so one is dropped only if an adjacent one is retained.
    """
    flags = (
        initial_members.select("id").distinct().withColumn("was_member", F.lit(True))
    )
    flagged = (
        all_vertices(edges, vertices)
        .join(flags, "id", "full")
        .fillna({"was_member": False})
    )
    strength = F.struct("was_member", random_hash(seed, F.col("id")).alias("draw"))
    strengths = save(flagged.select("id", strength.alias("strength"))).rows
    status, _ = _greedy_mis(edges, strengths, find_hubs(edges), max_rounds)
    return strengths.join(status, "id").select("id", "strength.was_member", "in_set")
