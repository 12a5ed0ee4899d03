"""Tests that PageRank shuffle size stays bounded and that partitioning a graph into blocks preserves scores."""

import random

import pytest

from graphtally.jobs.ranking import rank_resumably
from graphtally.operators.pagerank import (
    pagerank,
    pagerank_step,
    pagerank_to_error_bound,
)
from tests.helpers import assert_rows, collect_sorted_rows, measure_shuffle_bytes, table

NUM_LINKS = 200_000


@pytest.fixture
def scattered(spark):
    """Return links with hashed vertex IDs, so ID order has no correlation with graph structure."""
    endpoint_exprs = (
        f"xxhash64(pmod(xxhash64(id, '{col_name}'), {NUM_LINKS // 8})) AS {col_name}"
        for col_name in ("src", "dst")
    )
    return spark.range(0, NUM_LINKS, 1, 4).selectExpr(
        *endpoint_exprs, "double(id % 7 + 1) AS weight"
    )


def test_rank_resumably_stays_within_shuffle_budget(spark, scattered, tmp_path):
    shuffle_bytes = measure_shuffle_bytes(
        spark, lambda: rank_resumably(scattered, str(tmp_path), 4)
    )
    assert 0 < shuffle_bytes < (20 + 4 * 6) * NUM_LINKS


@pytest.mark.parametrize("id_type", ["BIGINT", "STRING"])
def test_splitting_hubs_across_blocks_preserves_scores(spark, as_if_large, id_type):
    rng = random.Random(0)
    rows = [
        (rng.randrange(60), rng.randrange(90), rng.choice([0.0, 0.5, 3.0]))
        for _ in range(100)
    ]
    # Add three hubs: one with all-zero weights, one whose total weight overflows, and one with many duplicate links.
    rows += [(-1, dst, 0.0) for dst in range(100, 300)]
    rows += [(20, dst, rng.choice([0.0, 1.0, 1e270, 1e308])) for dst in range(200)]
    rows += [(40, 5, 0.1)] * 200 + [(40, 999, 0.0)]
    links_df = table(spark, "links", rows).selectExpr(
        f"{id_type}(src) AS src", f"{id_type}(dst) AS dst", "weight"
    )
    expected_df = pagerank_step(links_df, pagerank(links_df, max_iterations=1).ranks)
    assert_rows(
        pagerank(links_df, max_iterations=2, tolerance=0.0).ranks,
        collect_sorted_rows(expected_df),
    )


def test_pagerank_to_error_bound_stays_within_shuffle_budget(spark, scattered):
    results = []
    shuffle_bytes = measure_shuffle_bytes(
        spark, lambda: results.append(pagerank_to_error_bound(scattered, error=0.1))
    )
    assert 0 < shuffle_bytes < (20 + results[0].iterations * 6) * NUM_LINKS
