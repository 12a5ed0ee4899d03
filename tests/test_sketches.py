"""Tests that compare sketch-based estimates with exact results."""

import math

import pytest

from graphtally.operators.sketches import (
    approx_graph_size,
    approx_two_hop_reach,
    approx_latency_quantiles,
)
from graphtally.sources.tables import load_table
from tests.helpers import (
    data_dir,
    connect_duckdb,
    build_adjacency_sets,
    collect_sorted_rows,
)


@pytest.fixture(params=["sample", "dirty"])
def folder(request, dirty_dir):
    if request.param == "sample":
        return data_dir("sf0.1")
    request.getfixturevalue("as_if_large")
    return dirty_dir


def test_graph_size_estimates_are_within_tolerance_and_ignore_duplicates(spark, folder):
    links_df = load_table(spark, folder, "links")
    edges = (
        connect_duckdb(folder)
        .sql("SELECT src, dst FROM links WHERE src <> dst")
        .fetchall()
    )
    exact_counts = [
        len({endpoint for edge in edges for endpoint in edge}),
        len({src for src, _ in edges}),
        len(set(edges)),
    ]
    n_rows, *estimates = approx_graph_size(links_df).first()
    assert n_rows == len(edges)
    assert estimates == pytest.approx(exact_counts, rel=0.05, abs=2)
    assert list(approx_graph_size(links_df.union(links_df).repartition(7)).first()) == [
        2 * n_rows,
        *estimates,
    ]


def test_two_hop_reach_is_within_tolerance_for_high_and_low_degree_vertices(
    spark, folder
):
    edges_df = load_table(spark, folder, "peer_links")
    adjacency = {
        vertex: neighbours
        for vertex, neighbours in build_adjacency_sets(edges_df.collect()).items()
        if neighbours
    }
    estimates = collect_sorted_rows(approx_two_hop_reach(edges_df))
    assert sorted(vertex for vertex, *_ in estimates) == sorted(adjacency)
    n_within_tolerance = 0
    for vertex, degree, approx_reach in estimates:
        exact_reach = len(
            adjacency[vertex].union(
                *(adjacency[neighbour] for neighbour in adjacency[vertex])
            )
        )
        assert degree == len(adjacency[vertex]) and abs(
            approx_reach - exact_reach
        ) <= max(0.25 * exact_reach, 3)
        n_within_tolerance += abs(approx_reach - exact_reach) <= max(
            0.1 * exact_reach, 2
        )
    assert n_within_tolerance >= 0.99 * len(estimates)


def test_latency_quantiles_are_observed_values_within_rank_error(spark, folder):
    latencies_by_voter = dict(
        connect_duckdb(folder).sql("""SELECT voter, list(wait ORDER BY wait) FROM (
                   SELECT voter, min(epoch_us(ts) - epoch_us(opened_at)) AS wait FROM votes
                   WHERE voter IS NOT NULL AND ts >= opened_at GROUP BY voter, decree_id, ballot
               ) GROUP BY voter""").fetchall()
    )
    for voter, n_samples, *quantiles in collect_sorted_rows(
        approx_latency_quantiles(load_table(spark, folder, "votes"))
    ):
        latencies = latencies_by_voter.pop(voter)
        assert n_samples == len(latencies) and quantiles == sorted(quantiles)
        for q, estimate in zip((0.5, 0.9, 0.99), quantiles):
            assert (
                estimate
                in latencies[
                    max(0, math.floor((q - 0.005) * n_samples) - 1) : math.ceil(
                        (q + 0.005) * n_samples
                    )
                ]
            )
    assert not latencies_by_voter
