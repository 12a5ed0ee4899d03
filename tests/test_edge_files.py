"""Tests for the text file formats and the random graph generator. All malformed lines are synthetic."""

import math
from collections import Counter
from itertools import combinations
from statistics import fmean

import pytest

from graphtally.jobs.edge_files import load_edge_files, load_undirected_edge_files
from graphtally.plans.selection import random_graph_to_files
from graphtally.runtime.sizing import ROWS_PER_TASK_KEY
from graphtally.sources import rank_files
from graphtally.sources.edge_blocks import audit_timers
from graphtally.sources.edge_files import (
    read_edges,
    read_undirected_edges,
    sound_lines,
    write_edges,
)
from graphtally.sources.random_graph import random_graph
from graphtally.sources.rank_files import read_ranks, write_ranks
from graphtally.sources.tables import load_table
from tests.helpers import (
    MAX_LONG,
    MIN_LONG,
    assert_rows,
    data_dir,
    collect_sorted_rows,
    settings,
    table,
)

LINK_LINES = {
    "1 2 5.2": (1, 2, 5.2),
    " \t01\t+2  .5 ": (1, 2, 0.5),
    "3 3 7. and three more": (3, 3, 7.0),
    f"{MIN_LONG} {'0' * 30}{MAX_LONG} -1E2": (MIN_LONG, MAX_LONG, -100.0),
    "1 2 1e-999": (1, 2, 0.0),
}
BAD_LINK_LINES = {
    "short": ["1 2", "1,2,3", "1 2 3", " "],
    "bad_id": [
        "1.0 2 3",
        f"{MAX_LONG + 1} 2 NaN",
        "# a comment",
        "٣ 2 1",
        "1  2 3",
        "\x0c1 2 3",
    ],
    "bad_weight": [
        "1 2 NaN",
        "1 2 inf",
        "1 2 1e999",
        "1 2 1.5f",
        "1 2 2,5",
        "1 2 .",
        "1 2 0x1p3",
        "1 2 3\u0085",
    ],
}


def read_text_in_name_order(directory) -> str:
    return "".join(path.read_text() for path in sorted(directory.glob("[!._]*")))


def test_directed_loader_parses_or_quarantines_every_non_blank_line(spark, tmp_path):
    invalid_rows = [
        (reason, line) for reason, lines in BAD_LINK_LINES.items() for line in lines
    ]
    (tmp_path / "in.txt").write_text(
        "\n".join(
            [*LINK_LINES, "", " \t", *LINK_LINES, *(line for _, line in invalid_rows)]
        )
    )
    edges, quarantine = load_edge_files(
        spark, str(tmp_path / "in.txt"), str(tmp_path / "out")
    )
    assert_rows(edges, 2 * list(LINK_LINES.values()))
    assert_rows(quarantine, invalid_rows)


def test_undirected_loader_skips_headers_and_reads_appended_blocks(spark, tmp_path):
    (tmp_path / "in.txt").write_text(
        "9\r\n0 2 1\r\n2 0 3\n\n 12 \n4\t4 -04\n1 2\n1 2 3 ms\n1 x 3\n1 2 2.5\n\n"
    )
    edges, quarantine = load_undirected_edge_files(
        spark, str(tmp_path / "in.txt"), str(tmp_path / "out")
    )
    assert_rows(edges, [(0, 2, 1), (2, 0, 3), (4, 4, -4)])
    assert_rows(
        quarantine,
        [
            ("short", "1 2"),
            ("long", "1 2 3 ms"),
            ("bad_id", "1 x 3"),
            ("bad_delay", "1 2 2.5"),
        ],
    )


def test_timers_are_audited_per_block_across_file_splits(spark, either_size, tmp_path):
    input_dir = tmp_path / "in ü"
    (input_dir / "b").mkdir(parents=True)
    (input_dir / "a+1 %.txt").write_text(
        "\n9\n" + "1 2 3\n" * 40 + "77\n \t\n\n+08\n1 1 3\n1 2 9 ms\n\n1 2 1\n5"
    )
    (input_dir / "b" / "c").write_text(f"{MAX_LONG}\n1 2 {MAX_LONG}\n\n0\nx 2 3\n")
    with settings(spark, {"spark.sql.files.maxPartitionBytes": 50}):
        audit = audit_timers(spark, str(input_dir))
    first_file_blocks = [
        (1, 9, 40, 3, "ok"),
        (2, 8, 1, 3, "too_short"),
        (3, None, 1, 1, "no_timer"),
    ]
    second_file_blocks = [
        (1, MAX_LONG, 1, MAX_LONG, "too_short"),
        (2, 0, 0, None, "ok"),
    ]
    assert_rows(
        audit,
        [("a+1 %.txt", *block) for block in first_file_blocks]
        + [("b/c", *block) for block in second_file_blocks],
    )


def test_exported_files_form_one_block_in_filename_order(spark, tmp_path):
    valid_rows = [(1, 2, 3), (1, 2, 3), (MIN_LONG, MIN_LONG, 2**31 - 1)]
    write_edges(
        table(
            spark, "peer_links", [*valid_rows, (None, 1, 1), (1, 2, None)]
        ).repartition(3),
        str(tmp_path),
    )
    header, *lines, blank = read_text_in_name_order(tmp_path).splitlines()
    assert (header, len(lines), blank) == (str(3 * (2**31 - 1)), 3, "")
    assert_rows(sound_lines(read_undirected_edges(spark, str(tmp_path))), valid_rows)


def test_export_without_edges_has_no_header(spark, tmp_path):
    write_edges(table(spark, "peer_links", [(1, 2, None)]), str(tmp_path))
    assert read_text_in_name_order(tmp_path) == "\n"


def test_export_rejects_non_empty_directory(spark, tmp_path):
    (tmp_path / "other.txt").touch()
    with pytest.raises(FileExistsError):
        write_edges(table(spark, "peer_links", [(1, 2, 3)]), str(tmp_path))


def test_weighted_links_round_trip_exactly(spark, tmp_path):
    links = table(spark, "links", [(1, 2, 0.1 + 0.2), (2, 1, 5e-324), (3, 4, 1.7e308)])
    write_edges(links, str(tmp_path), value="weight", header=False)
    assert collect_sorted_rows(
        sound_lines(read_edges(spark, str(tmp_path)))
    ) == collect_sorted_rows(links)


def test_ranks_are_overwritten_and_round_trip_exactly(spark, tmp_path):
    write_ranks(table(spark, "id BIGINT, score DOUBLE", [(9, 1.0)]), str(tmp_path))
    ranks = table(
        spark, "id BIGINT, score DOUBLE", [(MIN_LONG, 1 / 3), (2, 0.25), (3, 1.2e-300)]
    )
    output_dir = write_ranks(ranks, str(tmp_path))
    assert "(2, 0.25)" in read_text_in_name_order(tmp_path / output_dir).splitlines()
    assert collect_sorted_rows(read_ranks(spark, str(tmp_path))) == collect_sorted_rows(
        ranks
    )


def test_rank_directory_reads_as_plain_text_and_preserves_existing_files(
    spark, tmp_path
):
    (tmp_path / "_notes").write_text("keep me")
    for run in (1, 2, 3):
        write_ranks(
            spark.range(0, 2, 1, 2).selectExpr("id", f"{run}D AS score"), str(tmp_path)
        )
    for recursive in (False, True):
        assert collect_sorted_rows(
            spark.read.text(str(tmp_path), recursiveFileLookup=recursive)
        ) == [("(0, 3.0)",), ("(1, 3.0)",)]
    assert (tmp_path / "_notes").exists() and len(
        list(tmp_path.glob("_exports/*/part-*"))
    ) == 4

    (tmp_path / "other.txt").write_text("not ours")
    with pytest.raises(FileExistsError, match="other.txt"):
        write_ranks(spark.range(1).selectExpr("id", "1D AS score"), str(tmp_path))


@pytest.mark.parametrize("moves", [1, 3])
def test_ranks_stay_consistent_after_crash_between_file_moves(
    spark, tmp_path, monkeypatch, moves
):
    def export_ranks(score):
        write_ranks(
            spark.range(0, 2, 1, 2).selectExpr("id", f"{score}D AS score"),
            str(tmp_path),
        )

    export_ranks(1)
    remaining_moves = [rank_files.move_file] * moves
    with monkeypatch.context() as patch, pytest.raises(IndexError):
        patch.setattr(
            rank_files, "move_file", lambda *paths: remaining_moves.pop()(*paths)
        )
        export_ranks(2)
    assert collect_sorted_rows(read_ranks(spark, str(tmp_path))) == [(0, 2.0), (1, 2.0)]
    export_ranks(3)
    assert collect_sorted_rows(spark.read.text(str(tmp_path))) == [
        ("(0, 3.0)",),
        ("(1, 3.0)",),
    ]


@pytest.mark.parametrize("job", [load_edge_files, load_undirected_edge_files])
def test_edges_and_quarantine_share_one_file_scan(spark, tmp_path, plans_run, job):
    (tmp_path / "in.txt").write_text("1 2 3\nnot an edge\n")
    assert [
        len(df.collect()) for df in job(spark, f"{tmp_path}/in.txt", f"{tmp_path}/out")
    ] == [1, 1]
    assert "".join(plans_run).count("FileScan text") == 1


def assert_random_graph_statistics(edges, n, p):
    """Assert that each graph statistic is within five standard deviations of its expected value."""
    n_pairs = n * (n - 1) // 2
    n_edges = len(edges)
    max_delay = n // 2
    assert len({edge[:2] for edge in edges}) == n_edges
    assert all(
        0 <= src < dst < n and 1 <= delay <= max_delay for src, dst, delay in edges
    )
    assert abs(n_edges - n_pairs * p) <= 5 * math.sqrt(n_pairs * p * (1 - p))
    assert abs(
        fmean(dst - src for src, dst, _ in edges) - (n + 1) / 3
    ) <= 5 * n / math.sqrt(18 * n_edges)
    assert abs(
        fmean(delay for *_, delay in edges) - (max_delay + 1) / 2
    ) <= 5 * max_delay / math.sqrt(12 * n_edges)
    n_isolated = n - len({vertex for edge in edges for vertex in edge[:2]})
    expected_isolated = n * (1 - p) ** (n - 1)
    assert abs(n_isolated - expected_isolated) <= 5 * math.sqrt(2 * expected_isolated)


@pytest.mark.parametrize(
    "n, p", [(20_000, 0.0002), (2001, 0.02), (300, 0.5), (200, 0.999), (10**6, 1e-8)]
)
def test_random_graph_has_expected_statistics(spark, n, p):
    assert_random_graph_statistics(collect_sorted_rows(random_graph(spark, n, p)), n, p)


def test_random_graph_samples_vertex_pairs_uniformly(spark):
    n, p, seeds = 1000, 0.3, range(4)
    offset_counts = Counter(
        min(dst - src, n - dst + src)
        for seed in seeds
        for src, dst, _ in random_graph(spark, n, p, seed).collect()
    )
    for offset in range(1, n // 2 + 1):
        trials = len(seeds) * (n // 2 if offset == n // 2 else n)
        assert abs(offset_counts[offset] - trials * p) <= 5 * math.sqrt(
            trials * p * (1 - p)
        )


@pytest.mark.parametrize("n", [0, 1, 2, 3, 8])
def test_extreme_probabilities(spark, n):
    assert collect_sorted_rows(random_graph(spark, n, 0.0)) == []
    assert_rows(
        random_graph(spark, n, 1.0).select("src", "dst"), combinations(range(n), 2)
    )


def test_random_graph_depends_on_seed_but_not_on_partitioning(spark):
    edges = collect_sorted_rows(random_graph(spark, 50, 0.2, seed=1))
    with settings(spark, {ROWS_PER_TASK_KEY: 3}):
        assert collect_sorted_rows(random_graph(spark, 50, 0.2, seed=1)) == edges
    assert collect_sorted_rows(random_graph(spark, 50, 0.2, seed=2)) != edges


def test_random_graph_files_are_sized_from_peers_table(spark):
    n = load_table(spark, data_dir("sf0.01"), "peers").count()
    assert_random_graph_statistics(
        collect_sorted_rows(random_graph_to_files(spark, data_dir("sf0.01"))),
        n,
        4.35 / (n - 1),
    )
