import random

import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import settings as hypothesis_settings
from hypothesis import strategies as st

from graphtally.errors import NotConverged
from graphtally.operators.components import (
    _merge_local_components,
    component_leaders,
    leaders_after_failures,
)
from graphtally.operators.kernels import local_roots
from graphtally.runtime.sizing import ROWS_PER_TASK_KEY
from tests.brute_force import leaders
from tests.helpers import (
    MAX_LONG,
    MIN_LONG,
    assert_rows,
    ids,
    build_adjacency_sets,
    collect_sorted_rows,
    settings,
    table,
)

ARROW_BATCH_SIZE_KEY = "spark.sql.execution.arrow.maxRecordsPerBatch"


@hypothesis_settings(database=None, deadline=None)
@given(
    st.lists(
        st.tuples(*[st.integers(0, 25) | st.sampled_from([MIN_LONG, MAX_LONG])] * 2),
        min_size=1,
    )
)
def test_local_roots_fully_resolves_single_chunk(edges):
    low, high = zip(*map(sorted, edges))
    (roots,) = local_roots(
        [pa.record_batch([low, high, high], ["src", "dst", "draw"])], chunk_rows=1000
    )
    assert dict(zip(roots["id"].to_pylist(), roots["root"].to_pylist())) == leaders(
        build_adjacency_sets(edges)
    )


def test_long_paths_cycles_and_hubs_converge_in_few_passes_with_small_partitions(spark):
    path = [(i, i + 1) for i in range(8000)]
    cycle = [(10_000 + i, 10_000 + (i + 1) % 3000) for i in range(3000)]
    star = [(-1, -2 - i) for i in range(6000)]
    edges = [
        *path,
        *cycle,
        *star,
        (MIN_LONG, MAX_LONG),
        (77_000, 77_000),
        (None, 78_000),
        (None, None),
    ]
    random.Random(0).shuffle(edges)
    with settings(spark, {ROWS_PER_TASK_KEY: 20, ARROW_BATCH_SIZE_KEY: 100}):
        result = component_leaders(
            table(spark, "peer_links", edges), ids(spark, [5, 79_000]), max_passes=20
        )
    expected = leaders(build_adjacency_sets(edges, [79_000]))
    assert_rows(
        result,
        [(vertex, leader, vertex == leader) for vertex, leader in expected.items()],
    )


def test_retried_task_finds_same_roots_regardless_of_row_order(spark):
    edges = [(i, i + 1) for i in range(500)]
    with settings(spark, {ROWS_PER_TASK_KEY: 10, ARROW_BATCH_SIZE_KEY: 50}):
        first, rerun = (
            collect_sorted_rows(
                _merge_local_components(
                    table(spark, "peer_links", rows).coalesce(1), 0
                ).rows
            )
            for rows in (edges, random.Random(0).sample(edges, len(edges)))
        )
    assert first == rerun and len(first) > 501


def test_raises_when_not_converged(spark):
    path = table(spark, "peer_links", [(i, i + 1) for i in range(200)]).repartition(8)
    with pytest.raises(NotConverged):
        component_leaders(path, max_passes=1)


def test_failed_vertex_splits_component(spark):
    path = table(spark, "peer_links", [(1, 2), (2, 9), (9, 3), (5, 6)])
    assert_rows(
        leaders_after_failures(path, ids(spark, [9, 8]), ids(spark, [7, 8])),
        [
            (1, 9, 2, True),
            (2, 9, 2, True),
            (3, 9, 3, True),
            (5, 6, 6, False),
            (6, 6, 6, False),
            (7, 7, 7, False),
        ],
    )
