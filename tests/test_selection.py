"""Tests for independent sets, slot assignment (graph coloring) and matchings."""

import random
from itertools import combinations

import pytest

from graphtally.errors import NotConverged
from graphtally.jobs.edge_files import compute_mis_from_edge_files
from graphtally.operators.independent_sets import (
    independent_set_by_priority,
    maximal_independent_set,
    repair_independent_set,
)
from graphtally.operators.matching import maximal_matching
from graphtally.operators.slots import conflict_free_slots
from graphtally.operators.undirected import local_maxima, symmetrize
from graphtally.plans import selection as queries
from graphtally.runtime.sizing import ROWS_PER_TASK_KEY
from graphtally.sources.tables import load_network
from tests.brute_force import greedy_independent_set
from tests.helpers import (
    assert_maximal_independent,
    assert_rows,
    data_dir,
    ids,
    build_adjacency_sets,
    collect_sorted_rows,
    settings,
    table,
)

FIVE_VERTEX_EDGES = [(0, 2), (1, 2), (1, 3), (0, 1), (1, 4), (3, 2), (4, 3)]
ELEVEN_VERTEX_EDGES = [
    *[(0, 1), (0, 2), (1, 2), (1, 2), (1, 3), (2, 4), (4, 5), (4, 7)],
    *[(5, 6), (7, 8), (7, 9), (9, 8), (9, 10), (9, 5), (1, 8), (1, 4)],
]


@pytest.fixture(params=["sample", "dirty"])
def network(request, spark, dirty_dir):
    """Return the dataset directory, its peer rows and the adjacency set of each vertex."""
    dataset_dir = data_dir("sf0.001")
    if request.param == "dirty":
        request.getfixturevalue("as_if_large")
        dataset_dir = dirty_dir
    edges, peers = (df.collect() for df in load_network(spark, dataset_dir))
    return dataset_dir, peers, build_adjacency_sets(edges, [peer.id for peer in peers])


def assert_slots_are_nested_maximal_sets(adjacency, slots):
    assert sorted(vertex for vertex, _ in slots) == sorted(adjacency)
    slot_by_vertex = dict(slots)
    for vertex, slot in slots:
        neighbour_slots = {slot_by_vertex[neighbour] for neighbour in adjacency[vertex]}
        assert slot == min(set(range(1, len(neighbour_slots) + 2)) - neighbour_slots)


@pytest.mark.parametrize(
    "edges, members, last",
    [(FIVE_VERTEX_EDGES, {0, 4}, 1), (ELEVEN_VERTEX_EDGES, {0, 3, 4, 6, 8, 10}, 3)],
)
def test_seeded_mis_is_reproducible(spark, edges, members, last):
    status_rows = maximal_independent_set(table(spark, "peer_links", edges)).collect()
    assert {row.id for row in status_rows if row.in_set} == members
    assert max(row.round_no for row in status_rows) == last


def test_raises_not_converged_at_iteration_limit(spark):
    edges_df = table(
        spark, "peer_links", [*ELEVEN_VERTEX_EDGES, *combinations(range(20, 32), 2)]
    )
    with pytest.raises(NotConverged):
        maximal_independent_set(edges_df, max_rounds=1)
    with pytest.raises(NotConverged):
        maximal_matching(edges_df, max_iterations=1)


def test_mis_from_edge_files_ignores_line_order_and_file_layout(spark, tmp_path):
    lines = [f"{src} {dst} 1" for src, dst in ELEVEN_VERTEX_EDGES] + [
        "12 12 1",
        "3",
        "",
    ]
    results = []
    for layout_index, files in enumerate([[lines], [lines[:5:-1], lines[5::-1]]]):
        (tmp_path / f"in{layout_index}").mkdir()
        for file_index, file_lines in enumerate(files):
            (tmp_path / f"in{layout_index}" / f"{file_index}.txt").write_text(
                "\n".join(file_lines)
            )
        results.append(
            collect_sorted_rows(
                compute_mis_from_edge_files(
                    spark, f"{tmp_path}/in{layout_index}", f"{tmp_path}/out", seed=7
                )
            )
        )
    assert results[0] == results[1]
    assert_maximal_independent(
        build_adjacency_sets(ELEVEN_VERTEX_EDGES, [12]), dict(results[0])
    )


def test_local_maxima_excludes_tied_neighbours(spark):
    edges_df = table(spark, "peer_links", [(1, 2), (3, 4), (5, 6), (7, 7)])
    peers_df = table(
        spark,
        "peers",
        [(1, 5), (2, 5), (3, 2**60), (4, 2**60 + 1), (5, -9), (6, None), (7, 0)],
    )
    assert_rows(local_maxima(edges_df, peers_df), [(4, 2**60 + 1), (5, -9), (7, 0)])


def test_symmetrize_is_idempotent(spark):
    symmetric_df = symmetrize(
        table(
            spark,
            "peer_links",
            [(1, 2, 9), (2, 1, 4), (2, 1, None), (3, 1, None), (4, 4, 1)],
        )
    )
    assert (
        collect_sorted_rows(symmetrize(symmetric_df))
        == collect_sorted_rows(symmetric_df)
        == [(1, 2, 4), (1, 3, None), (2, 1, 4), (3, 1, None)]
    )


@pytest.mark.parametrize("block_rows", [200_000, 1500])
def test_long_priority_chains_converge_in_few_rounds(spark, block_rows):
    path_edges = [(i, i + 1) for i in range(3000)]
    band_edges = [(i, i + offset) for i in range(5000, 7000) for offset in (1, 2)]
    edges = [*path_edges, *band_edges, *[(-1, i) for i in range(0, 3000, 7)]]
    empty_priorities_df = table(spark, "peers", [])
    with settings(spark, {ROWS_PER_TASK_KEY: block_rows}):
        result_df = independent_set_by_priority(
            table(spark, "peer_links", edges), empty_priorities_df, max_rounds=12
        )
    adjacency = build_adjacency_sets(edges)
    dominators = greedy_independent_set(adjacency, sorted(adjacency, reverse=True))
    assert_rows(
        result_df,
        [
            (vertex, vertex == dominator, dominator)
            for vertex, dominator in dominators.items()
        ],
    )


def test_quadrupling_tree_depth_adds_few_passes(spark, plans_run):
    pass_counts = []
    for depth in (600, 2400):
        edges = [(i, i + 1) for i in range(depth)] + [
            (-i, i) for i in range(1, depth, 5)
        ]
        plans_run.clear()
        with settings(spark, {ROWS_PER_TASK_KEY: 200}):
            result_df = independent_set_by_priority(
                table(spark, "peer_links", edges), table(spark, "peers", []), 2
            )
        pass_counts.append(sum("CollectMetrics" in plan for plan in plans_run))
        adjacency = build_adjacency_sets(edges)
        dominators = greedy_independent_set(adjacency, sorted(adjacency, reverse=True))
        assert_rows(
            result_df,
            [
                (vertex, vertex == dominator, dominator)
                for vertex, dominator in dominators.items()
            ],
        )
    assert pass_counts[1] <= pass_counts[0] + 4


def test_disjoint_cliques_are_assigned_slots_in_parallel(spark, plans_run):
    edges = [
        pair for start in range(40) for pair in combinations(range(start, 1200, 40), 2)
    ]
    with settings(spark, {ROWS_PER_TASK_KEY: 1000}):
        slots = collect_sorted_rows(
            conflict_free_slots(table(spark, "peer_links", edges))
        )
    assert_slots_are_nested_maximal_sets(build_adjacency_sets(edges), slots)
    assert sum("bit_or" in plan for plan in plans_run) == 2
    assert sum("lowest_free_slots" in plan for plan in plans_run) == 1


def test_repair_removes_member_only_if_adjacent_to_retained_member(spark, network):
    dataset_dir, peers, adjacency = network
    repaired_rows = queries.independent_set_repair(spark, dataset_dir).collect()
    assert len(repaired_rows) == len(adjacency)
    assert_maximal_independent(adjacency, {row.id: row.in_set for row in repaired_rows})
    initial_members = {peer.id for peer in peers if peer.on_duty}
    retained_members = {row.id for row in repaired_rows if row.in_set} & initial_members
    assert {row.id for row in repaired_rows if row.was_on_duty} == initial_members
    assert all(
        adjacency[vertex] & retained_members
        for vertex in initial_members - retained_members
    )


def test_repair_leaves_valid_mis_unchanged(spark):
    repaired_df = repair_independent_set(
        table(spark, "peer_links", FIVE_VERTEX_EDGES), ids(spark, [1])
    )
    assert_rows(
        repaired_df, [(vertex, vertex == 1, vertex == 1) for vertex in range(5)]
    )


def test_each_slot_is_mis_of_remaining_vertices(spark, network):
    dataset_dir, _, adjacency = network
    assert_slots_are_nested_maximal_sets(
        adjacency, collect_sorted_rows(queries.conflict_free_slots(spark, dataset_dir))
    )


def test_sweeps_complete_dense_graph_slots_regardless_of_block_size(spark):
    rng = random.Random(5)
    edges = [
        *combinations(range(90), 2),
        *(pair for pair in combinations(range(80, 160), 2) if rng.random() < 0.5),
    ]
    slots = collect_sorted_rows(
        conflict_free_slots(table(spark, "peer_links", edges), claim_iterations=2)
    )
    assert_slots_are_nested_maximal_sets(build_adjacency_sets(edges), slots)
    with settings(spark, {ROWS_PER_TASK_KEY: 2000}):
        assert (
            collect_sorted_rows(
                conflict_free_slots(
                    table(spark, "peer_links", edges), claim_iterations=2
                )
            )
            == slots
        )


def test_matching_is_disjoint_and_maximal(spark, network):
    dataset_dir, _, adjacency = network
    pairs = collect_sorted_rows(queries.maximal_matching(spark, dataset_dir))
    matched_vertices = {endpoint for pair in pairs for endpoint in pair}
    assert len(matched_vertices) == 2 * len(pairs)
    assert all(src < dst and dst in adjacency[src] for src, dst in pairs)
    assert all(
        neighbours <= matched_vertices
        for vertex, neighbours in adjacency.items()
        if vertex not in matched_vertices
    )


@pytest.mark.parametrize("operator", [conflict_free_slots, maximal_matching])
def test_results_do_not_depend_on_order_direction_or_partitioning(spark, operator):
    reversed_df = table(
        spark, "peer_links", [edge[::-1] for edge in reversed(ELEVEN_VERTEX_EDGES)]
    ).repartition(5)
    assert collect_sorted_rows(operator(reversed_df)) == collect_sorted_rows(
        operator(table(spark, "peer_links", ELEVEN_VERTEX_EDGES))
    )


def test_random_graph_mis_covers_all_generated_vertices(spark):
    dataset_dir = data_dir("sf0.001")
    result_rows = queries.random_graph_independent_set(spark, dataset_dir).collect()
    adjacency = build_adjacency_sets(
        collect_sorted_rows(queries.random_graph(spark, dataset_dir)),
        range(load_network(spark, dataset_dir)[1].count()),
    )
    assert sorted((row.id, row.neighbours) for row in result_rows) == [
        (v, sorted(adjacency[v])) for v in sorted(adjacency)
    ]
    assert_maximal_independent(adjacency, {row.id: row.in_set for row in result_rows})
