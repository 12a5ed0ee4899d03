"""Test operators on synthetic data against expected values computed by hand or by brute force, without SQL."""

import math
from hashlib import md5
from itertools import count, islice, pairwise

import pyarrow.parquet as pq
import pytest

from graphtally.operators.components import component_summary, pagerank_per_component
from graphtally.operators.independent_sets import mis_round_stats
from graphtally.operators.links import (
    adjacency,
    dangling_vertices,
    drop_self_loops,
    vertices,
)
from graphtally.operators.pagerank import (
    dangling_shares,
    explain_ranks,
    pagerank_step,
    compare_ranks_after_changes,
    teleport_sweep,
)
from graphtally.operators.peaks import find_series_peaks
from graphtally.operators.replicas import reconcile_replicas, plan_replica_repairs
from graphtally.operators.undirected import (
    audit_independent_set,
    neighbours_of,
    remove_vertices,
)
from graphtally.operators.vectors import (
    add_vectors,
    l1_distance,
    propagate,
    uniform_vector,
)
from graphtally.plans.ranking import pagerank_without_spam
from tests.brute_force import distance, iterate_pagerank
from tests.helpers import (
    make_arrow_table,
    assert_rows,
    at,
    ids,
    build_adjacency_sets,
    table,
)

VECTOR_SCHEMA = "id BIGINT, score DOUBLE"
# Vertex 1 sends 3/4 of its score to 2 and 1/4 to 3. Vertex 2 sends all to 3 and none to 4. Vertices 3 and 4 are dangling.
VALID_LINKS = [(1, 2, 2.0), (1, 2, 1.0), (1, 3, 1.0), (2, 3, 5.0), (2, 4, 0.0)]
INVALID_LINKS = [
    (1, 1, 9.0),
    (8, 8, 1.0),
    (4, 5, 0.0),
    (3, 6, -1.0),
    (3, 1, math.nan),
    (7, None, 1.0),
]
TRIANGLE_WITH_TAIL = [(1, 2, 2.0), (2, 3, 1.0), (3, 1, 1.0), (3, 4, 3.0), (1, 3, 1.0)]
PATH_EDGES = [
    (1, 2, 7),
    (2, 1, 4),
    (3, 2, 5),
    (3, 4, None),
    (4, 4, 99),
    (5, None, 1),
    (6, 7, None),
]


@pytest.fixture
def links(spark):
    return table(spark, "links", VALID_LINKS + INVALID_LINKS)


@pytest.fixture
def mass(spark):
    return table(
        spark,
        VECTOR_SCHEMA,
        [(1, 5.0), (1, 3.0), (2, 1.0), (3, 12.0), (4, 3.0), (4, -1.0), (9, 50.0)],
    )


def converged_ranks(link_rows) -> dict[int, float]:
    steps = enumerate(pairwise(iterate_pagerank(link_rows)), 1)
    return next(
        curr
        for iteration, (prev, curr) in steps
        if distance(prev, curr) < 0.01 or iteration == 10
    )


def test_self_loop_removal_uniform_vector_and_dangling_vertices(links):
    loop_free_df = drop_self_loops(links)
    assert_rows(loop_free_df, VALID_LINKS + INVALID_LINKS[2:5])
    assert_rows(
        uniform_vector(vertices(loop_free_df)),
        [(vertex, 1 / 6) for vertex in range(1, 7)],
    )
    assert_rows(dangling_vertices(links), [(3,), (4,)])


def test_adjacency_is_sorted_and_keeps_parallel_and_zero_weight_links(links):
    adjacency_lists = {
        row.id: [tuple(entry) for entry in row.neighbours]
        for row in adjacency(links).collect()
    }
    assert adjacency_lists == {
        1: [(2, 1.0), (2, 2.0), (3, 1.0)],
        2: [(3, 5.0), (4, 0.0)],
        4: [(5, 0.0)],
    }


def test_propagate_returns_only_targets_of_scored_sources(spark, links):
    assert_rows(
        propagate(links, table(spark, VECTOR_SCHEMA, [(1, 8.0), (4, 1.0)]), scale=0.5),
        [(2, 3.0), (3, 1.0)],
    )


def test_pagerank_step_sums_link_dangling_and_teleport_contributions(links, mass):
    assert_rows(
        dangling_shares(links, mass, scale=0.5),
        [(1, 2.5), (2, 2.5), (3, 0.5), (4, 2.0)],
    )
    assert_rows(
        pagerank_step(links, mass, teleport=0.25),
        [(1, 5.25), (2, 9.75), (3, 4.5), (4, 4.5)],
    )
    assert_rows(
        explain_ranks(links, mass, teleport=0.25),
        [
            (1, 0.0, 3.75, 1.5, 0, 0.0),
            (2, 4.5, 3.75, 1.5, 1, 4.5),
            (3, 2.25, 0.75, 1.5, 2, 1.5),
            (4, 0.0, 3.0, 1.5, 0, 0.0),
        ],
    )


def test_add_vectors_and_l1_distance_skip_invalid_entries(spark):
    left_df = table(
        spark,
        VECTOR_SCHEMA,
        [(1, 1.0), (1, 2.0), (2, -4.0), (None, 5.0), (5, math.inf)],
    )
    right_df = table(
        spark, VECTOR_SCHEMA, [(1, 7.0), (3, 0.5), (2, math.nan), (6, None)]
    )
    assert_rows(add_vectors(left_df, right_df), [(1, 10.0), (2, -4.0), (3, 0.5)])
    assert_rows(l1_distance(left_df, right_df), [(8.5, 3)])


def test_teleport_sweep_matches_separate_runs(spark):
    expected = []
    for teleport in (0.05, 0.5):
        for iteration, (prev, curr) in enumerate(
            islice(pairwise(iterate_pagerank(TRIANGLE_WITH_TAIL, teleport)), 4), 1
        ):
            expected.append(
                (teleport, iteration, distance(prev, curr), max(curr.values()))
            )
            if distance(prev, curr) < 0.05:
                break
    assert 4 < len(expected) < 8
    assert_rows(
        teleport_sweep(table(spark, "links", TRIANGLE_WITH_TAIL), [0.05, 0.5], 4, 0.05),
        expected,
    )


def test_rank_comparison_applies_only_highest_precedence_change_per_link(spark):
    changes = [
        (1, 3, 4, 2, True, None),
        (2, 3, 4, 1, False, 9.0),
        (3, 2, 5, 1, False, 4.0),
        (4, 2, 5, 1, False, 8.0),
    ]
    before = converged_ranks(TRIANGLE_WITH_TAIL)
    after = converged_ranks(
        [(1, 2, 2.0), (2, 3, 1.0), (3, 1, 1.0), (1, 3, 1.0), (2, 5, 4.0)]
    )
    comparison_df = compare_ranks_after_changes(
        table(spark, "links", TRIANGLE_WITH_TAIL), table(spark, "link_changes", changes)
    )
    assert_rows(
        comparison_df,
        [(vertex, before.get(vertex), after.get(vertex)) for vertex in range(1, 6)],
    )


def test_spam_filter_drops_spam_vertices_and_links_but_keeps_null_labels(
    spark, tmp_path
):
    pq.write_table(
        make_arrow_table("links", [*TRIANGLE_WITH_TAIL, (9, 1, 5.0), (4, 9, 1.0)]),
        tmp_path / "links.parquet",
    )
    pq.write_table(
        make_arrow_table("link_labels", [(9, True), (1, None), (2, False)]),
        tmp_path / "link_labels.parquet",
    )
    assert_rows(
        pagerank_without_spam(spark, str(tmp_path)),
        converged_ranks(TRIANGLE_WITH_TAIL).items(),
    )


def test_components_are_summarised_and_ranked_independently(spark):
    edges_df = table(spark, "peer_links", PATH_EDGES)
    extra_vertices_df = ids(spark, [1, 8])
    assert_rows(
        component_summary(edges_df, extra_vertices_df),
        [(4, 4, 3, 15), (5, 1, 0, None), (7, 2, 1, None), (8, 1, 0, None)],
    )
    symmetric_links = [
        (src, dst, 1)
        for src in range(1, 5)
        for dst in range(1, 5)
        if abs(src - dst) == 1
    ]
    path_ranks = [
        (vertex, 4, score)
        for vertex, score in next(
            islice(iterate_pagerank(symmetric_links), 3, None)
        ).items()
    ]
    other_ranks = [(5, 5, 1.0), (6, 7, 0.5), (7, 7, 0.5), (8, 8, 1.0)]
    assert_rows(
        pagerank_per_component(edges_df, extra_vertices_df, iterations=3),
        path_ranks + other_ranks,
    )


def test_neighbour_lookup_vertex_removal_and_independent_set_audit(spark):
    edges_df = table(spark, "peer_links", PATH_EDGES)
    assert_rows(neighbours_of(edges_df, ids(spark, [2, 2, 4, 5])), [(1,), (3,)])
    assert_rows(
        remove_vertices(edges_df, ids(spark, [3, 7])),
        [(1, 2, 7), (2, 1, 4), (4, 4, 99)],
    )
    violations = [
        (1, "clash", 1),
        (2, "clash", 2),
        (3, "clash", 1),
        (5, "uncovered", 0),
        (8, "uncovered", 0),
    ]
    assert_rows(
        audit_independent_set(edges_df, ids(spark, [1, 2, 3, 6]), ids(spark, [8])),
        violations,
    )


def test_mis_round_stats_match_brute_force(spark):
    edges = [(vertex, vertex * vertex % 41) for vertex in range(41)] + [
        (vertex, vertex + 1) for vertex in range(40)
    ]
    adjacency_sets, expected = build_adjacency_sets(edges), []
    for round_num in count(1):
        if not adjacency_sets:
            break
        priority = {
            vertex: md5(f"5:{round_num}:{vertex}".encode()).hexdigest()
            for vertex in adjacency_sets
        }
        selected = {
            vertex
            for vertex, neighbours in adjacency_sets.items()
            if all(priority[vertex] > priority[neighbour] for neighbour in neighbours)
        }
        removed = selected.union(*(adjacency_sets[vertex] for vertex in selected))
        expected.append(
            (
                round_num,
                len(adjacency_sets),
                sum(map(len, adjacency_sets.values())) // 2,
                len(selected),
                len(removed - selected),
            )
        )
        adjacency_sets = {
            vertex: neighbours - removed
            for vertex, neighbours in adjacency_sets.items()
            if vertex not in removed
        }
    assert_rows(mis_round_stats(table(spark, "peer_links", edges), seed=5), expected)


def test_series_peaks_skip_invalid_and_duplicate_readings(spark):
    values = [9.0, 1.0, math.nan, 5.0, 5.0, 2.0, 7.0, 3.0, 8.0]
    readings = [
        (100 + second, at(second), 1, value) for second, value in enumerate(values)
    ]
    events_df = table(
        spark,
        "events",
        [*readings, readings[6], (1, None, 1, 99.0), (2, at(0), 2, -1.0)],
    )
    assert_rows(
        find_series_peaks(events_df, 1),
        [(1, 1, 100, 9.0), (1, 6, 106, 7.0), (1, 8, 108, 8.0), (2, 1, 2, -1.0)],
    )


def test_replicas_are_reconciled_by_majority_and_repaired_to_latest_version(spark):
    key1_reports = [(2, 20, 1), (2, 20, 2), (1, 10, 2), (3, 30, 3)]
    key2_reports = [(5, 51, 1), (5, 50, 2), (9, None, 3), (5, 50, 4)]
    reports = [(1, *report, 3) for report in key1_reports] + [
        (2, *report, 5) for report in key2_reports
    ]
    version_log_df = table(
        spark, "version_log", [(seq, *report) for seq, report in enumerate(reports)]
    )
    assert_rows(
        reconcile_replicas(version_log_df),
        [(1, 2, True, 2, 20), (2, 2, False, None, None)],
    )
    assert_rows(
        plan_replica_repairs(version_log_df),
        [
            (1, 1, 2, 20, 3, 30, "behind"),
            (1, 2, 2, 20, 3, 30, "behind"),
            (2, 2, 5, 50, 5, 51, "diverged"),
            (2, 3, None, None, 5, 51, "empty"),
            (2, 4, 5, 50, 5, 51, "diverged"),
        ],
    )
