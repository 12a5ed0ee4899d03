"""Connected components, with the largest id in each component as its leader.

Label propagation needs one iteration per hop, which is too slow on long paths. This module uses randomised
contraction instead (Bögeholz, Brand and Todor, 2020): every vertex merges into the vertex with the highest random
priority (``draw``) that it is known to be connected to, and the merged graph is contracted again. Each pass removes a
constant fraction of the vertices in expectation, regardless of the diameter or the id assignment.

Known connectivity extends beyond direct neighbours, because each task first computes the components of its own edges.
This acts as a map-side combine: a task emits one row for a hub, however many of the hub's edges it read.
"""

from functools import partial

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from graphtally.errors import NotConverged
from graphtally.functions.draws import random_hash
from graphtally.operators.kernels import local_roots
from graphtally.operators.pagerank import MAX_ITERATIONS, TELEPORT_PROBABILITY, pagerank
from graphtally.operators.undirected import (
    symmetrize_edges,
    find_hubs,
    remove_vertices,
    deduplicate_edges,
)
from graphtally.runtime.overlap import run_concurrently
from graphtally.runtime.scratch import ScratchTable, save
from graphtally.runtime.sizing import get_rows_per_task, estimate_task_count
from graphtally.runtime.skew import Grouping, join_scratch_table
from graphtally.sources.edge_files import TIMEOUT_DELAY_MULTIPLIER

MAX_PASSES = 200


def _null_endpoints_to_self_loops(edges: DataFrame) -> DataFrame:
    """Convert edges with one null endpoint to self-loops, so the other endpoint is kept as a vertex."""
    return edges.filter("src IS NOT NULL OR dst IS NOT NULL").selectExpr(
        "bigint(coalesce(src, dst)) AS src", "bigint(coalesce(dst, src)) AS dst"
    )


def _merge_local_components(edges: DataFrame, pass_no: int) -> ScratchTable:
    """Return ``id, root, parent, is_first`` for each local root of a vertex; ``parent`` is the highest-priority one."""
    src_priority = random_hash(pass_no, F.col("src"))
    dst_priority = random_hash(pass_no, F.col("dst"))
    oriented_edges = edges.select(
        "src", "dst", src_priority.alias("a"), dst_priority.alias("b")
    ).selectExpr(
        "if(a < b, src, dst) AS src",
        "if(a < b, dst, src) AS dst",
        "greatest(a, b) AS draw",
    )
    # Sort for determinism: a task retried after an executor loss must split its edges into the same chunks.
    sorted_edges = oriented_edges.sortWithinPartitions("draw", "src")
    find_roots = partial(
        local_roots, chunk_rows=5 * get_rows_per_task(edges.sparkSession)
    )
    priority_window = (
        Window.partitionBy("id")
        .orderBy(F.desc("draw"))
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    merged = sorted_edges.mapInArrow(
        find_roots, "id BIGINT, root BIGINT, draw BIGINT"
    ).select(
        "id",
        "root",
        F.first("root").over(priority_window).alias("parent"),
        (F.row_number().over(priority_window) == 1).alias("is_first"),
    )
    return save(merged, bridges="count_if(root <> parent)")


def _select_parents(level: ScratchTable) -> DataFrame:
    return level.rows.filter("is_first").select("id", "parent")


def _contract_edges(level: ScratchTable) -> DataFrame:
    """Return the edges between parents. A hub is rarely a root, so the join on roots has no hot key."""
    roots = (
        level.rows.filter("id = root").selectExpr("root", "parent AS dst").distinct()
    )
    non_roots = (
        level.rows.filter("id <> root").selectExpr("root", "parent AS src").distinct()
    )
    edges = deduplicate_edges(non_roots.join(roots, "root"))
    return edges.coalesce(estimate_task_count(edges.sparkSession, level["bridges"]))


def component_labels(
    edges: DataFrame, vertices: DataFrame | None = None, max_passes: int = MAX_PASSES
) -> ScratchTable:
    """Return ``id, label``, where the label is an arbitrary member of the vertex's component."""
    if vertices is not None:
        edges = edges.select("src", "dst").union(vertices.select("id", "id"))

    levels = [_merge_local_components(_null_endpoints_to_self_loops(edges), 0)]
    while levels[-1]["bridges"]:
        if len(levels) >= max_passes:
            raise NotConverged(
                f"components are still merging after {max_passes} passes"
            )
        levels.append(_merge_local_components(_contract_edges(levels[-1]), len(levels)))

    labels = _select_parents(levels[-1]).withColumnRenamed("parent", "label")
    for level in reversed(levels[:-1]):
        labels = (
            _select_parents(level)
            .join(labels.withColumnRenamed("id", "parent"), "parent", "left")
            .selectExpr("id", "coalesce(label, parent) AS label")
        )
    saved_labels = save(labels)
    for level in levels:
        level.discard()
    return saved_labels


def components(
    edges: DataFrame, vertices: DataFrame | None = None, max_passes: int = MAX_PASSES
) -> DataFrame:
    """Return ``id, leader, size`` for every endpoint in ``edges`` and every id in ``vertices``."""
    labels = component_labels(edges, vertices, max_passes)
    summary = labels.rows.groupBy("label").agg(
        F.max("id").alias("leader"), F.count("*").alias("size")
    )
    return (
        Grouping.measure(labels, "label")
        .join(labels.rows, summary)
        .select("id", "leader", "size")
    )


def component_leaders(
    edges: DataFrame, vertices: DataFrame | None = None, max_passes: int = MAX_PASSES
) -> DataFrame:
    """Return ``id, leader, is_leader``, where the leader is the largest id in the vertex's connected component."""
    return components(edges, vertices, max_passes).selectExpr(
        "id", "leader", "id = leader AS is_leader"
    )


def component_summary(edges: DataFrame, vertices: DataFrame | None = None) -> DataFrame:
    """Return ``leader, n_vertices, n_edges, round_timer`` per component.

    Duplicate edges keep their minimum ``delay``. ``round_timer`` is a timeout based on the component's slowest edge.
    """
    edge_stats = (
        deduplicate_edges(edges, F.min("delay").alias("delay"))
        .groupBy(F.col("src").alias("id"))
        .agg(F.count("*").alias("n_edges"), F.max("delay").cast("long").alias("delay"))
    )
    return (
        component_labels(edges, vertices)
        .rows.join(edge_stats, "id", "left")
        .groupBy("label")
        .agg(
            F.max("id").alias("leader"),
            F.count("*").alias("n_vertices"),
            F.coalesce(F.sum("n_edges"), F.lit(0)).alias("n_edges"),
            (F.max("delay") * TIMEOUT_DELAY_MULTIPLIER).alias("round_timer"),
        )
        .drop("label")
    )


def leaders_after_failures(
    edges: DataFrame, failed: DataFrame, vertices: DataFrame | None = None
) -> DataFrame:
    """Return ``id, old_leader, new_leader, leader_changed`` for every vertex that is not in ``failed``."""
    before, after = run_concurrently(
        edges.sparkSession,
        lambda: components(edges, vertices),
        lambda: components(remove_vertices(edges.select("src", "dst"), failed)),
    )
    return (
        before.selectExpr("id", "leader AS old_leader")
        .join(failed, "id", "anti")
        .join(after, "id", "left")
        .selectExpr("id", "old_leader", "coalesce(leader, id) AS new_leader")
        .withColumn("leader_changed", F.expr("old_leader <> new_leader"))
    )


def compute_leader_updates(
    leaders: DataFrame, endpoint_leaders: DataFrame, edges: DataFrame
) -> DataFrame:
    """Return the ``id, leader`` rows to upsert when ``edges`` are added to a graph with these ``leaders``.

    ``endpoint_leaders`` holds the rows of ``leaders`` for the endpoints of ``edges``. Endpoints are mapped to their
    leaders first, so the graph to contract is no larger than the new edges. ``leaders`` is scanned once if an existing
    leader is replaced, and not at all otherwise.
    """
    hubs = find_hubs(edges)
    endpoint_leaders = save(endpoint_leaders).rows
    leader_edges = _null_endpoints_to_self_loops(edges)
    for endpoint in ("src", "dst"):
        with_leader = hubs.on(endpoint).join(
            leader_edges, endpoint_leaders.withColumnRenamed("id", endpoint), "left"
        )
        leader_edges = with_leader.withColumn(
            endpoint, F.coalesce("leader", endpoint)
        ).drop("leader")
    merged = save(components(leader_edges), ["id", "leader"]).rows

    old_leaders = endpoint_leaders.selectExpr("leader AS id").distinct()
    new_vertices = merged.join(old_leaders, "id", "anti")
    replaced_leaders = save(
        merged.join(old_leaders, "id", "semi")
        .filter("id <> leader")
        .toDF("leader", "successor")
    )
    if not replaced_leaders.count:
        return new_vertices
    return new_vertices.union(
        join_scratch_table(leaders, replaced_leaders, "leader").selectExpr(
            "id", "successor AS leader"
        )
    )


def pagerank_per_component(
    edges: DataFrame,
    vertices: DataFrame | None = None,
    teleport: float = TELEPORT_PROBABILITY,
    iterations: int = MAX_ITERATIONS,
) -> DataFrame:
    """Return ``id, leader, score``, with PageRank scores normalized to sum to 1 within each component.

    An undirected graph has no dangling vertices, so no rank flows between components and each keeps its initial
    mass. A single run over the whole graph therefore ranks every component, and the scores only need rescaling.
    """
    links = symmetrize_edges(save(deduplicate_edges(edges)).rows).withColumn(
        "weight", F.lit(1.0)
    )
    members, ranks = run_concurrently(
        edges.sparkSession,
        lambda: components(edges, vertices),
        lambda: pagerank(links, teleport, iterations, tolerance=0.0).ranks,
    )
    rescaled = F.col("score") * ranks.count() / F.col("size")
    return members.join(ranks, "id", "left").select(
        "id", "leader", F.coalesce(rescaled, F.lit(1.0)).alias("score")
    )
