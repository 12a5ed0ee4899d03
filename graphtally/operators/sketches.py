"""Approximate aggregations using mergeable sketches, whose size is fixed regardless of the row count per key."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from graphtally.functions.voting import response_latency_micros
from graphtally.operators.links import drop_self_loops
from graphtally.operators.quorums import BALLOT_KEY
from graphtally.operators.undirected import (
    symmetrize_edges,
    find_hubs,
    deduplicate_edges,
)


def approx_graph_size(links: DataFrame, lg_entries: int = 14) -> DataFrame:
    """Return one row with the exact ``n_rows`` and estimated ``n_vertices, n_sources, n_pairs``, in a single scan.

    The standard error is ``2 ** (-lg_entries / 2)``. A theta sketch keeps the smallest hashes it has seen, so
    the estimates are unaffected by row order and duplicates.
    """
    sketches = drop_self_loops(links).agg(
        F.count("*").alias("n_rows"),
        F.theta_sketch_agg("src", lg_entries).alias("sources"),
        F.theta_sketch_agg("dst", lg_entries).alias("targets"),
        F.theta_sketch_agg(F.xxhash64("src", "dst"), lg_entries).alias("pairs"),
    )
    return sketches.select(
        "n_rows",
        F.theta_sketch_estimate(F.theta_union("sources", "targets", lg_entries)).alias(
            "n_vertices"
        ),
        F.theta_sketch_estimate("sources").alias("n_sources"),
        F.theta_sketch_estimate("pairs").alias("n_pairs"),
    )


def approx_two_hop_reach(edges: DataFrame, lg_buckets: int = 11) -> DataFrame:
    """Estimate the number of vertices within two hops of each vertex, including itself, as ``id, degree, reach``.

    Every vertex sends a HyperLogLog sketch of its neighbours along its edges, so a hub of degree d
    produces d small rows instead of d * d pairs. The standard error is ``1.04 * 2 ** (-lg_buckets / 2)``.
    """
    directed_edges = symmetrize_edges(deduplicate_edges(edges))
    neighbour_sketches = directed_edges.groupBy("src").agg(
        F.hll_sketch_agg("dst", lg_buckets).alias("sketch")
    )
    two_hop_sketch = F.hll_union(
        F.hll_sketch_agg("src", lg_buckets), F.hll_union_agg("sketch")
    )
    return (
        find_hubs(edges)
        .on("src")
        .join(directed_edges, neighbour_sketches.hint("merge"))
        .groupBy(F.col("dst").alias("id"))
        .agg(
            F.count("*").alias("degree"),
            F.hll_sketch_estimate(two_hop_sketch).alias("reach"),
        )
    )


def approx_latency_quantiles(votes: DataFrame, accuracy: int = 1000) -> DataFrame:
    """Return ``voter, n_waits, p50, p90, p99`` for each voter's first-response latency per ballot, in microseconds.

    Each quantile is one of the voter's observed latencies, with a rank error of at most ``n_waits / accuracy``.
    """
    responses = votes.filter("voter IS NOT NULL AND ts >= opened_at")
    latencies = responses.groupBy("voter", *BALLOT_KEY).agg(
        F.min(response_latency_micros()).alias("wait")
    )
    return (
        latencies.groupBy("voter")
        .agg(
            F.count("*").alias("n_waits"),
            F.percentile_approx("wait", [0.5, 0.9, 0.99], accuracy).alias("at"),
        )
        .selectExpr("voter", "n_waits", "at[0] AS p50", "at[1] AS p90", "at[2] AS p99")
    )
