"""Maximal matchings: independent sets of edges."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from graphtally.errors import NotConverged
from graphtally.functions.draws import random_hash
from graphtally.operators.undirected import (
    symmetrize_edges,
    find_hubs,
    remove_vertices,
    deduplicate_edges,
)
from graphtally.runtime.scratch import save

MAX_ITERATIONS = 200


def maximal_matching(
    edges: DataFrame, seed: int = 42, max_iterations: int = MAX_ITERATIONS
) -> DataFrame:
    """Return vertex-disjoint ``src, dst`` pairs, with ``src < dst``, such that every edge has a matched endpoint.

    In each iteration every edge gets a random priority, every vertex selects its highest-priority edge, and edges
    selected by both endpoints are matched. Each iteration is expected to remove half of the edges. Edges are never
    compared pairwise, which would be quadratic at a hub.
    """
    hubs = find_hubs(edges)
    remaining = save(deduplicate_edges(edges))
    matches = []
    while remaining.count:
        if len(matches) >= max_iterations:
            raise NotConverged(
                f"{remaining.count} edges are still free after {max_iterations} iterations"
            )
        prioritized = remaining.rows.withColumn(
            "draw", random_hash(seed, len(matches), F.col("src"), F.col("dst"))
        )
        proposals = (
            symmetrize_edges(prioritized)
            .groupBy("src")
            .agg(F.max_by("dst", "draw").alias("dst"))
        )
        pairs = save(
            deduplicate_edges(proposals, F.count("*").alias("picks"))
            .filter("picks = 2")
            .drop("picks")
        ).rows
        matches.append(pairs)
        matched_vertices = pairs.selectExpr("explode(array(src, dst)) AS id")
        previous = remaining
        remaining = save(remove_vertices(remaining.rows, matched_vertices, hubs))
        previous.discard()
    return reduce(DataFrame.union, matches or [remaining.rows])
