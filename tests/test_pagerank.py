import re

import pyarrow.parquet as pq
import pytest

from graphtally.jobs.ranking import rank_edge_files, rank_link_table, rank_resumably
from graphtally.operators.links import (
    paginate_adjacency,
    dangling_vertices,
    normalize_weights,
    out_degrees,
)
from graphtally.operators.pagerank import (
    dangling_shares,
    explain_ranks,
    pagerank,
    pagerank_step,
    pagerank_to_error_bound,
    top_ranked,
)
from graphtally.operators.walk import Scores, Walk
from graphtally.plans import ranking as queries
from graphtally.sources.stored import read_table
from graphtally.sources.tables import load_table
from tests.brute_force import distance, exact_pagerank
from tests.helpers import (
    make_arrow_table,
    assert_rows,
    data_dir,
    ids,
    get_physical_plan,
    collect_sorted_rows,
    settings,
    table,
)

# Four vertices: vertex 1 has a self-loop and vertex 4 is dangling.
SAMPLE_LINKS = [
    (1, 2, 5.2),
    (1, 4, 3.0),
    (1, 3, 2.5),
    (1, 1, 2.0),
    (2, 3, 1.0),
    (2, 4, 4.3),
    (3, 1, 2.0),
    (3, 2, 2.3),
]
SCORES_AFTER_5_ITERATIONS = {
    1: 0.202398576,
    2: 0.297610352,
    3: 0.208439470,
    4: 0.291551602,
}
SCORES_AFTER_10_ITERATIONS = {
    1: 0.202315157,
    2: 0.298224506,
    3: 0.208070084,
    4: 0.291390252,
}
VECTOR_SCHEMA = "id BIGINT, score DOUBLE"


@pytest.fixture
def sample(spark):
    return table(spark, "links", SAMPLE_LINKS)


def scores(ranks) -> dict[int, float]:
    return dict(collect_sorted_rows(ranks.select("id", "score")))


def test_sample_graph_converges_after_five_iterations(sample):
    ranking = pagerank(sample)
    assert (ranking.iterations, ranking.converged) == (5, True)
    assert ranking.l1 == pytest.approx(0.006338050, abs=1e-9)
    assert scores(ranking.ranks) == pytest.approx(SCORES_AFTER_5_ITERATIONS, abs=1e-9)


def test_zero_tolerance_runs_to_max_iterations(sample):
    ranking = pagerank(sample, tolerance=0.0)
    assert (ranking.iterations, ranking.converged) == (10, False)
    assert scores(ranking.ranks) == pytest.approx(SCORES_AFTER_10_ITERATIONS, abs=1e-9)


def test_zero_iterations_returns_uniform_scores(sample):
    ranking = pagerank(sample, max_iterations=0)
    assert (ranking.iterations, ranking.l1, scores(ranking.ranks)) == (
        0,
        None,
        dict.fromkeys(SCORES_AFTER_5_ITERATIONS, 0.25),
    )


def test_rejects_out_of_range_teleport_probability(sample):
    with pytest.raises(ValueError):
        pagerank(sample, teleport=1.5)


def test_iteration_does_not_shuffle_links(spark, either_size, dirty_dir):
    with settings(spark, {"spark.sql.shuffle.partitions": 50}), Walk(
        load_table(spark, dirty_dir, "links")
    ) as walk:
        plan = get_physical_plan(walk.step(Scores.starting(walk.roles)))
    join_to_cache_plan = plan[
        plan.index("ShuffledHashJoin") : plan.index("InMemoryTableScan")
    ]
    assert join_to_cache_plan and "Exchange" not in join_to_cache_plan
    last_links_shuffle = re.search(
        "Exchange.*", plan[plan.index("InMemoryRelation") :]
    ).group()
    assert (
        "REPARTITION_BY_NUM" in last_links_shuffle and ", 50)" not in last_links_shuffle
    )


def test_sample_graph_out_degrees_and_dangling_vertices(sample):
    assert_rows(out_degrees(sample), [(1, 3, 10.7), (2, 2, 5.3), (3, 2, 4.3)])
    assert_rows(dangling_vertices(sample), [(4,)])


def test_zero_weight_link_adds_vertex_only_if_source_has_positive_out_weight(spark):
    links = table(
        spark,
        "links",
        [(1, 2, 1.0), (1, 3, 0.0), (2, 4, 0.0), (5, 5, 1.0), (6, None, 1.0)],
    )
    assert_rows(dangling_vertices(links), [(2,), (3,)])
    assert scores(pagerank(links, max_iterations=1).ranks).keys() == {1, 2, 3}


def test_negative_zero_weight_in_parquet_is_treated_as_zero(spark, tmp_path):
    pq.write_table(
        make_arrow_table("links", [(1, 2, 1.0), (1, 3, -0.0)]),
        tmp_path / "links.parquet",
    )
    assert_rows(
        dangling_vertices(load_table(spark, str(tmp_path), "links")), [(2,), (3,)]
    )


def test_normalizes_weights_when_sum_overflows(spark):
    links = table(
        spark,
        "links",
        [(1, 2, 1.5e308), (1, 3, 0.5e308), (2, 1, 5e-324), (2, 3, 5e-324)],
    )
    assert_rows(
        normalize_weights(links).drop("weight"),
        [(1, 2, 0.75), (1, 3, 0.25), (2, 1, 0.5), (2, 3, 0.5)],
    )
    rescaled_links = table(
        spark, "links", [(1, 2, 3.0), (1, 3, 1.0), (2, 1, 1.0), (2, 3, 1.0)]
    )
    assert_rows(
        pagerank(links, max_iterations=2).ranks,
        collect_sorted_rows(pagerank(rescaled_links, max_iterations=2).ranks),
    )


def test_hub_adjacency_pages_are_full_and_sorted(spark, either_size):
    targets = sorted([*range(2, 40), *[7] * 30])
    pages = paginate_adjacency(
        table(spark, "links", [(1, dst, 1.0) for dst in targets]).repartition(4),
        page_size=5,
    )
    actual = [
        [entry.dst for entry in row.neighbours]
        for row in pages.orderBy("page").collect()
    ]
    assert actual == [targets[start : start + 5] for start in range(0, len(targets), 5)]


def test_invalid_start_vector_and_trusted_set_fall_back_to_uniform(spark, sample):
    ranking = pagerank(
        sample,
        start=table(spark, VECTOR_SCHEMA, [(1, 0.0), (2, -4.0), (99, 5.0)]),
        trusted=ids(spark, [99]),
    )
    assert scores(ranking.ranks.filter("trusted")) == pytest.approx(
        SCORES_AFTER_5_ITERATIONS, abs=1e-9
    )


def test_error_bound_holds_on_slow_mixing_graph(spark):
    linked_cycles = [(1, 2, 1.0), (2, 1, 1.0), (3, 4, 1.0), (4, 3, 1.0), (4, 1, 0.2)]
    ranking = pagerank_to_error_bound(table(spark, "links", linked_cycles), error=0.02)
    assert distance(scores(ranking.ranks), exact_pagerank(linked_cycles)) <= 0.02


def test_error_bound_holds_on_dirty_links(spark, dirty_dir):
    for input_dir in (dirty_dir, data_dir("sf0.001")):
        ranks = scores(queries.pagerank_to_error_bound(spark, input_dir))
        assert (
            distance(
                ranks,
                exact_pagerank(
                    collect_sorted_rows(load_table(spark, input_dir, "links"))
                ),
            )
            <= 1e-4
        )
        assert (
            sum(ranks.values()) == pytest.approx(1, abs=1e-9)
            and min(ranks.values()) > 0
        )


def test_top_ranked_breaks_near_ties_by_id_across_cutoff(spark):
    ranks = table(
        spark,
        VECTOR_SCHEMA,
        [(9, 0.5), (8, 0.1 + 3e-16), (7, 0.1 + 1e-16), (2, 0.1), (1, 0.1 - 1e-8)],
    )
    assert_rows(top_ranked(ranks, 3).select("place", "id"), [(1, 9), (2, 2), (3, 7)])


def test_rank_edge_files_quarantines_invalid_lines_and_logs_summary(
    spark, tmp_path, caplog
):
    # The last two lines are synthetic invalid records that should be quarantined.
    lines = [f"{src} {dst} {weight}" for src, dst, weight in SAMPLE_LINKS] + [
        "4 1 -2",
        "src dst weight",
    ]
    (tmp_path / "graph.txt").write_text("\n".join(lines))
    with caplog.at_level("INFO", "graphtally"):
        run = rank_edge_files(spark, str(tmp_path / "graph.txt"), str(tmp_path / "out"))
    assert scores(run.ranking.ranks) == pytest.approx(
        SCORES_AFTER_5_ITERATIONS, abs=1e-9
    )
    assert "5 iterations" in caplog.text and run.seconds > 0
    assert_rows(
        read_table(spark, f"{tmp_path}/out/quarantine"),
        [
            (4, 1, -2.0, "negative_weight", None),
            (None, None, None, "bad_id", "src dst weight"),
        ],
    )


def test_rank_link_table_overwrites_previous_ranks(spark, sample, tmp_path):
    rank_link_table(sample, str(tmp_path), max_iterations=1)
    rank_link_table(
        table(spark, "links", [(7, 8, 1.0), (7, None, 1.0), (7, 9, None)]),
        str(tmp_path),
    )
    assert_rows(
        read_table(spark, f"{tmp_path}/ranks"),
        [(7, 0.5, 1, 0.0, True), (8, 0.5, 1, 0.0, True)],
    )
    assert_rows(
        read_table(spark, f"{tmp_path}/quarantine"),
        [(7, None, 1.0, "null_end"), (7, 9, None, "bad_weight")],
    )


@pytest.mark.parametrize("stop_after, restarts_after", [(2, 0), (7, 6)])
def test_resumed_run_matches_uninterrupted_run(
    sample, tmp_path, caplog, stop_after, restarts_after
):
    assert (
        rank_resumably(sample, str(tmp_path), 10, save_every=3, stop_after=stop_after)
        is None
    )
    # Simulate a partially written checkpoint left by a crash.
    partial_checkpoint = tmp_path / "progress" / "00000002-snapshot-9-torn"
    partial_checkpoint.mkdir(parents=True)
    (partial_checkpoint / "part-0.parquet").write_bytes(b"PAR1")
    with caplog.at_level("INFO", "graphtally"):
        ranks = rank_resumably(sample, str(tmp_path), 10, save_every=3)
    assert f"starting after iteration {restarts_after} " in caplog.text
    assert scores(ranks) == pytest.approx(SCORES_AFTER_10_ITERATIONS, abs=1e-9)


def test_rejects_checkpoint_from_different_run(sample, tmp_path):
    rank_resumably(sample, str(tmp_path), 10, save_every=1, stop_after=1)
    for links, teleport in [(sample.filter("src <> 3"), 0.15), (sample, 0.3)]:
        with pytest.raises(ValueError, match="different run"):
            rank_resumably(links, str(tmp_path), 10, teleport)


@pytest.mark.parametrize(
    "operator",
    [
        lambda links, _: dangling_vertices(links),
        dangling_shares,
        pagerank_step,
        explain_ranks,
        lambda links, _: Walk(links).roles,
    ],
    ids=[
        "dangling_vertices",
        "dangling_shares",
        "pagerank_step",
        "explain_ranks",
        "walk",
    ],
)
def test_links_are_scanned_only_twice_even_with_hubs(
    spark, as_if_large, dirty_dir, plans_run, operator
):
    operator(
        load_table(spark, dirty_dir, "links"), table(spark, VECTOR_SCHEMA, [(1, 1.0)])
    ).collect()
    assert (
        len(
            re.findall(
                r"FileScan parquet \[src#\d+L,dst#\d+L,weight#", "".join(plans_run)
            )
        )
        == 2
    )
