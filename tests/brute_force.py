"""Naive reference implementations of the graph algorithms, for small inputs."""

import math
from collections.abc import Iterator

import numpy as np


def exact_pagerank(links, teleport: float = 0.15) -> dict[int, float]:
    """Compute exact PageRank scores by solving the linear system."""
    valid_links = [
        row
        for row in links
        if None not in row and row[0] != row[1] and 0 <= row[2] < math.inf
    ]
    sources = {src for src, _, weight in valid_links if weight > 0}
    graph_links = [row for row in valid_links if row[0] in sources]
    index = {
        vertex: i
        for i, vertex in enumerate(
            {endpoint for row in graph_links for endpoint in row[:2]}
        )
    }
    n = len(index)
    transitions = np.zeros((n, n))
    for src, dst, weight in graph_links:
        transitions[index[src], index[dst]] += weight
    dangling = transitions.sum(axis=1) == 0
    transitions[dangling] = (1 - np.eye(n))[dangling]
    transitions /= transitions.sum(axis=1, keepdims=True)
    return dict(
        zip(
            index,
            np.linalg.solve(
                np.eye(n) - (1 - teleport) * transitions.T, np.full(n, teleport / n)
            ),
        )
    )


def distance(scores: dict[int, float], other: dict[int, float]) -> float:
    assert scores.keys() == other.keys()
    return sum(abs(scores[vertex] - other[vertex]) for vertex in scores)


def leaders(adjacency: dict[int, set[int]]) -> dict[int, int]:
    leader_by_vertex: dict[int, int] = {}
    for leader in sorted(adjacency, reverse=True):
        stack = [leader]
        while stack:
            vertex = stack.pop()
            if vertex not in leader_by_vertex:
                leader_by_vertex[vertex] = leader
                stack += adjacency[vertex]
    return leader_by_vertex


def greedy_independent_set(
    adjacency: dict[int, set[int]], order: list[int]
) -> dict[int, int]:
    """Select vertices greedily in ``order``, mapping each to itself if selected or to the neighbour that excluded it."""
    covered_by: dict[int, int] = {}
    for vertex in order:
        if vertex not in covered_by:
            for covered in {vertex} | adjacency[vertex]:
                covered_by.setdefault(covered, vertex)
    return covered_by


def iterate_pagerank(links, teleport: float = 0.15) -> Iterator[dict[int, float]]:
    """Yield the initial scores and the scores after each power iteration. ``links`` must already be cleaned."""
    vertices = {endpoint for link in links for endpoint in link[:2]}
    scores = dict.fromkeys(vertices, 1 / len(vertices))
    while True:
        yield scores
        next_scores = dict.fromkeys(vertices, teleport / len(vertices))
        for vertex, score in scores.items():
            targets = [link[1:] for link in links if link[0] == vertex] or [
                (other, 1) for other in vertices - {vertex}
            ]
            for target, weight in targets:
                next_scores[target] += (
                    (1 - teleport)
                    * score
                    * weight
                    / sum(link_weight for _, link_weight in targets)
                )
        scores = next_scores
