import math

import numpy as np
import pytest

from graphtally.llm.top_k import NormSortedBlock, quantize, top_inner_products
from tests.helpers import assert_rows, get_physical_plan, table
from tests.llm import brute_force
from tests.llm.samples import with_conflicting_columns

VECTORS_SCHEMA = "vec_id BIGINT, vector ARRAY<BIGINT>"


def test_pruning_skips_most_products_and_matches_brute_force():
    rng = np.random.default_rng(0)
    vectors = (
        rng.normal(size=(5000, 32)) * rng.lognormal(3, 0.3, size=(5000, 1))
    ).astype(np.int64)
    ids = rng.permutation(5000)
    block = NormSortedBlock(ids, vectors)
    actual = np.stack(block.search(ids[:20], vectors[:20], 5)).T.tolist()
    vectors_by_id = dict(zip(ids.tolist(), vectors.tolist()))
    expected = brute_force.top_k_dot_products(
        vectors_by_id, dict(list(vectors_by_id.items())[:20]), 5
    )
    assert actual == [
        [query_id, candidate_id, score] for query_id, _, candidate_id, score in expected
    ]
    assert block.exact_products < 0.05 * 20 * 5000


@pytest.mark.parametrize("block_rows", [9, 1000])
def test_handles_ties_duplicates_and_malformed_rows(spark, block_rows):
    vectors_by_id = dict(
        enumerate(np.random.default_rng(1).integers(-2, 3, size=(120, 4)).tolist(), -20)
    )
    vectors_by_id |= {200 + i: [2, 2, 2, 2] for i in range(12)} | {
        300: [],
        305: [0] * 4,
        310: [-9],
        311: [1] * 6,
    }
    vectors_by_id[313] = [2**40, 0, -(2**40), 1]
    rows = [
        *vectors_by_id.items(),
        (None, [9] * 4),
        (400, None),
        (405, [9, None, 9, 9]),
        (200, [2] * 4),
        (201, [1] * 4),
    ]
    vectors = with_conflicting_columns(
        table(spark, VECTORS_SCHEMA, rows), "score", "rank", "row"
    )
    result = top_inner_products(
        vectors, vectors.filter("vec_id % 5 = 0"), 5, block_rows
    )
    assert_rows(
        result,
        brute_force.top_k_dot_products(
            vectors_by_id,
            {
                vec_id: vectors_by_id[vec_id]
                for vec_id in vectors_by_id
                if vec_id % 5 == 0
            },
            5,
        ),
    )
    assert "Broadcast" not in get_physical_plan(result)


def test_handles_fewer_than_k_candidates_and_int64_overflow(spark):
    vectors = table(spark, VECTORS_SCHEMA, [(1, [2**62]), (2, [2**62]), (3, [-1])])
    result = top_inner_products(vectors, vectors.filter("vec_id = 1"), 5)
    assert_rows(result, [(1, 1, 2, 2**63 - 1), (1, 2, 3, -(2**62))])


def test_quantize_floors_values_and_drops_invalid_vectors(spark):
    rows = [
        (1, [0.5, -0.001]),
        (2, None),
        (3, [None]),
        (4, [math.nan]),
        (5, [-math.inf]),
        (6, []),
    ]
    embeddings = table(spark, "vec_id BIGINT, embedding ARRAY<FLOAT>", rows)
    assert_rows(quantize(embeddings, 256), [(1, [128, -1]), (6, [])])


def test_empty_tables(spark):
    empty_df = table(spark, VECTORS_SCHEMA, [])
    single_row_df = table(spark, VECTORS_SCHEMA, [(1, [1])])
    for candidates, queries in (
        (empty_df, single_row_df),
        (single_row_df, empty_df),
        (single_row_df, single_row_df),
    ):
        assert top_inner_products(candidates, queries, 5).collect() == []
