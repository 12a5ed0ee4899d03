import pytest

from graphtally.cli import main
from graphtally.sources.rank_files import read_ranks
from graphtally.sources.stored import read_table, write_table
from tests.helpers import assert_rows, collect_sorted_rows, table


def test_file_commands_accept_generated_edge_files(spark, tmp_path):
    edges_dir = f"{tmp_path}/files"
    assert (
        main(["random-graph", edges_dir, "--vertices", "12", "--probability", "1"]) == 0
    )
    assert main(["independent-set", edges_dir, f"{tmp_path}/set", "--seed", "3"]) == 0
    assert read_table(spark, f"{tmp_path}/set/status").filter("in_set").count() == 1
    assert main(["load-edges", edges_dir, f"{tmp_path}/loaded", "--undirected"]) == 0
    assert read_table(spark, f"{tmp_path}/loaded/edges").count() == 66
    assert main(["audit-timers", edges_dir, f"{tmp_path}/audit"]) == 0
    assert (
        sum(
            block.n_edges
            for block in read_table(spark, f"{tmp_path}/audit/blocks").collect()
        )
        == 66
    )
    assert main(["rank-files", edges_dir, f"{tmp_path}/ranked", "--teleport", "1"]) == 0
    assert_rows(
        read_ranks(spark, f"{tmp_path}/ranked/ranks"),
        [(vertex, 1 / 12) for vertex in range(12)],
    )


@pytest.mark.parametrize(
    "command, inputs, result",
    [
        ("rank-links --max-iterations 1", "links", "ranks"),
        ("rank-resumably --iterations 1", "links", "ranks"),
        ("ring-leaders", "ring_members", "leaders"),
        ("component-leaders", "peer_links", "leaders"),
        ("tally-votes", "votes", "decided_ballots"),
        ("settle-decrees", "prepare_replies votes", "decisions"),
        ("plan-retries", "prepare_replies votes", "retries"),
        ("compact-versions", "version_log", "latest"),
        ("version-history", "version_log", "history"),
        ("start-links", "links", "links"),
        ("merge-links", "link_changes", "links"),
        ("spam-model", "links link_labels", "scores"),
        ("timeout-model", "prepare_replies votes", "scores"),
    ],
)
def test_table_commands_write_output_table(
    spark, dirty_dir, tmp_path, command, inputs, result
):
    assert (
        main(
            [
                *command.split(),
                *(f"{dirty_dir}/{name}.parquet" for name in inputs.split()),
                str(tmp_path),
            ]
        )
        == 0
    )
    assert read_table(spark, f"{tmp_path}/{result}").count() > 0


def test_stream_processes_backlog_and_output_can_be_exported(
    spark, dirty_dir, tmp_path
):
    assert (
        main(["export-edges", f"{dirty_dir}/peer_links.parquet", f"{tmp_path}/inbox"])
        == 0
    )
    assert (
        main(
            [
                "stream",
                "edge-files",
                f"{tmp_path}/inbox",
                f"{tmp_path}/out",
                "--files-per-batch",
                "1",
            ]
        )
        == 0
    )
    assert main(["table", f"{tmp_path}/out/links", "--to", f"{tmp_path}/plain"]) == 0
    assert (
        collect_sorted_rows(spark.read.parquet(f"{tmp_path}/plain"))
        == collect_sorted_rows(read_table(spark, f"{tmp_path}/out/links"))
        != []
    )


def test_republishing_reports_rank_changes(spark, tmp_path):
    snapshots = [[(1, 0.5), (2, 0.5), (3, 0.1)], [(2, 0.2), (3, 0.7), (4, 0.2)]]
    for snapshot in snapshots:
        write_table(
            table(spark, "id BIGINT, score DOUBLE", snapshot), f"{tmp_path}/scores"
        )
        assert main(["publish-ranks", f"{tmp_path}/scores", f"{tmp_path}/site"]) == 0
    expected = [
        (1, 0.5, 1, None, None),
        (2, 0.5, 1, 0.2, 2),
        (3, 0.1, 3, 0.7, 1),
        (4, None, None, 0.2, 2),
    ]
    assert_rows(read_table(spark, f"{tmp_path}/site/moves"), expected)


def test_query_command_prints_result(spark, dirty_dir, capsys):
    assert main(["query", "link_graph_profile", dirty_dir]) == 0
    assert "max_in_degree" in capsys.readouterr().out


def test_missing_input_is_reported_without_traceback(spark, tmp_path, capsys):
    assert main(["rank-files", f"{tmp_path}/nowhere", str(tmp_path)]) == 1
    assert "nowhere" in capsys.readouterr().err


def test_schema_mismatch_is_rejected_before_writing(spark, dirty_dir, tmp_path, capsys):
    assert main(["rank-links", f"{dirty_dir}/peer_links.parquet", str(tmp_path)]) == 1
    assert "lacks weight" in capsys.readouterr().err
    assert not list(tmp_path.iterdir())


@pytest.mark.parametrize(
    "job", ["quorum", "expired-ballots", "first-decision", "fresh-versions"]
)
def test_ordered_streams_reject_files_per_batch(spark, tmp_path, capsys, job):
    assert (
        main(
            ["stream", job, str(tmp_path), f"{tmp_path}/out", "--files-per-batch", "1"]
        )
        == 1
    )
    assert "needs its rows in order" in capsys.readouterr().err


def test_stream_rejects_unsupported_options(spark, tmp_path, capsys):
    assert (
        main(
            [
                "stream",
                "latest-value",
                str(tmp_path),
                f"{tmp_path}/out",
                "--disorder-seconds",
                "5",
            ]
        )
        == 1
    )
    assert "no setting for disorder" in capsys.readouterr().err
