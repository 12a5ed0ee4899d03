"""Tests for streaming jobs, run one file at a time with restarts and injected crashes. All input is synthetic."""

from collections import Counter
from datetime import timedelta
from functools import partial
from itertools import groupby

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from graphtally.jobs.links import init_link_table
from graphtally.jobs.versions import compact_versions
from graphtally.operators.link_changes import (
    apply_changes,
    get_active_links,
    get_latest_changes,
)
from graphtally.operators.links import out_degrees
from graphtally.operators.versions import drop_stale_versions, latest_value
from graphtally.sources.commits import CommitFolder
from graphtally.sources.edge_files import read_lines_stream
from graphtally.sources.stored import read_table
from graphtally.sources.tables import read_parquet_stream
from graphtally.streaming import ballots, graphs, versions
from tests.brute_force import distance, leaders, exact_pagerank
from tests.dirty_tables import make_tables
from tests.helpers import (
    make_arrow_table,
    assert_maximal_independent,
    assert_rows,
    at,
    build_adjacency_sets,
    collect_sorted_rows,
    table,
)


class StreamFeeder:
    """Feeds a streaming job one input file at a time, restarting it from its checkpoint for each file."""

    def __init__(self, spark, base_dir, job, schema=None):
        self.spark = spark
        self.job = job
        self.schema = schema
        self.inbox = base_dir / "inbox"
        self.output = str(base_dir / "output")
        self.inbox.mkdir()

    def deliver(self, rows):
        path = self.inbox / f"file-{len(list(self.inbox.iterdir()))}"
        if self.schema:
            pq.write_table(make_arrow_table(self.schema, rows), path)
            stream_df = read_parquet_stream(self.spark, str(self.inbox), self.schema)
        else:
            path.write_text("\n".join(rows))
            stream_df = read_lines_stream(self.spark, str(self.inbox))
        while True:
            query = self.job(stream_df, self.output).trigger(availableNow=True).start()
            try:
                query.awaitTermination()
                return query
            except StreamingQueryException as exc:
                if "injected crash" not in str(exc):
                    raise

    def read(self, name):
        return read_table(self.spark, f"{self.output}/{name}")


@pytest.fixture(autouse=True)
def crash_once_after_every_write_of_a_batch(monkeypatch):
    crashed_commits = set()
    original_commit = CommitFolder.commit

    def commit_and_crash(folder, kind, write, step=None):
        original_commit(folder, kind, write, step)
        if step and (folder.path, step) not in crashed_commits:
            crashed_commits.add((folder.path, step))
            raise RuntimeError("injected crash")

    monkeypatch.setattr(CommitFolder, "commit", commit_and_crash)
    yield
    assert crashed_commits


def vote(decree_id, voter, ts, received, val=7, ballot=1, n_voters=3, deadline=5):
    return (
        decree_id,
        ballot,
        val,
        voter,
        n_voters,
        at(ts),
        at(0),
        at(deadline),
        at(received),
    )


def make_heartbeat_row(seconds):
    return *[None] * 8, at(seconds)


def split_into_thirds(rows):
    return [rows[i * len(rows) // 3 : (i + 1) * len(rows) // 3] for i in range(3)]


def count_state_rows(query) -> int:
    return query.lastProgress.stateOperators[0].numRowsTotal


def test_decision_is_appended_once_when_ballot_closes(spark, tmp_path):
    feeder = StreamFeeder(spark, tmp_path, ballots.stream_quorum, "votes")
    future_vote = vote(2, "a", ts=10**6, received=4, deadline=10**7, n_voters=1)
    feeder.deliver([vote(1, "a", 3, 3), vote(1, "b", 4, 4), future_vote])
    feeder.deliver([vote(1, "a", 3, 3), vote(1, "c", 1, 604.999999)])
    assert feeder.read("decisions").count() == 0

    query = feeder.deliver([vote(1, "b", 0, 605)])
    assert_rows(feeder.read("decisions"), [(1, 1, at(5), 7, at(3))])
    assert count_state_rows(query) == 1

    query = feeder.deliver([make_heartbeat_row(10**7 + 600)])
    assert_rows(
        feeder.read("decisions"),
        [(1, 1, at(5), 7, at(3)), (2, 1, at(10**7), 7, at(10**6))],
    )
    assert count_state_rows(query) == 0


def test_ballot_close_time_has_microsecond_precision(spark, tmp_path):
    feeder = StreamFeeder(spark, tmp_path, ballots.stream_quorum, "votes")
    feeder.deliver([vote(1, "a", 1, 605.0003, deadline=5.0005)])
    feeder.deliver(
        [vote(1, "b", 2, 605.000499, deadline=5.0005), make_heartbeat_row(606)]
    )
    assert_rows(feeder.read("decisions"), [(1, 1, at(5.0005), 7, at(2))])


def test_expired_ballots_emit_one_alert_without_further_rows(spark, tmp_path):
    feeder = StreamFeeder(spark, tmp_path, ballots.stream_expired_ballots, "votes")
    feeder.deliver(
        [
            vote(1, "a", 1, 1),
            vote(1, "b", 1, 1, val=8),
            vote(2, None, 1, 1),
            vote(3, "a", 1, 1),
        ]
    )
    query = feeder.deliver(
        [vote(3, "b", 2, 600), vote(1, "c", 2, 700), vote(4, "a", 2, 700)]
    )
    assert_rows(feeder.read("alerts"), [(1, 1, at(5), 2, 1), (2, 1, at(5), 2, 0)])
    assert count_state_rows(query) == 0


def test_first_decision_is_emitted_in_batch_that_reaches_quorum(
    spark, either_size, tmp_path
):
    feeder = StreamFeeder(spark, tmp_path, ballots.stream_first_decision, "votes")
    feeder.deliver(
        [
            vote(1, "a", 1, 1),
            vote(1, "a", 1, 2),
            vote(1, "a", 1, 2, ballot=2),
            vote(1, "a", 1, 2, val=9),
        ]
    )
    assert feeder.read("announcements").count() == 0

    feeder.deliver(
        [
            vote(1, "b", 0, 30, ballot=2),
            vote(1, "b", 0, 30, val=9),
            *[vote(1, "b", 4, 30)] * 9,
        ]
    )
    assert_rows(feeder.read("announcements"), [(1, 1, 7, at(30))])

    feeder.deliver(
        [
            vote(1, "c", 1, 40, ballot=0, n_voters=1),
            vote(2, "a", 1, 50),
            vote(2, "b", 1, 605),
        ]
    )
    assert_rows(feeder.read("announcements"), [(1, 1, 7, at(30))])
    assert feeder.read("open_tallies").count() == 0


def test_latest_values_match_batch_result_after_each_micro_batch(spark, tmp_path):
    feeder = StreamFeeder(spark, tmp_path, versions.stream_latest_value, "version_log")
    delivered_rows = []
    for batch in split_into_thirds(make_tables(seed=2)["version_log"]):
        feeder.deliver(batch)
        delivered_rows += batch
        assert collect_sorted_rows(feeder.read("latest")) == collect_sorted_rows(
            latest_value(table(spark, "version_log", delivered_rows))
        )


def test_batch_and_streaming_merges_can_interleave_on_same_table(spark, tmp_path):
    feeder = StreamFeeder(spark, tmp_path, versions.stream_latest_value, "version_log")
    for record_id in (1, 3):
        compact_versions(
            table(spark, "version_log", [(record_id, record_id, 1, 10)]), feeder.output
        )
        feeder.deliver(
            [(record_id + 1, record_id + 1, 1, 10), (record_id + 10, record_id, 0, 5)]
        )
    assert collect_sorted_rows(feeder.read("latest")) == [
        (record_id, 1, 10, record_id) for record_id in range(1, 5)
    ]


def test_fresh_versions_match_batch_result(spark, as_if_large, tmp_path):
    log_rows = sorted(make_tables(seed=2)["version_log"], key=lambda row: row[0])
    feeder = StreamFeeder(
        spark, tmp_path, versions.stream_fresh_versions, "version_log"
    )
    for batch in split_into_thirds(log_rows + log_rows[:20]):
        feeder.deliver(batch)
    expected_df = drop_stale_versions(
        table(spark, "version_log", log_rows), versions.REPLICA_KEY
    )
    assert collect_sorted_rows(feeder.read("fresh")) == collect_sorted_rows(expected_df)


def test_edge_files_are_ingested_exactly_once(spark, tmp_path):
    feeder = StreamFeeder(spark, tmp_path, graphs.stream_edge_file_ingest)
    for extra_lines in (["5 6 0"], ["01 2 1e1", "3 3 1"], ["2 1 4"]):
        feeder.deliver(["1 2 0.5", "1 2 0.5", "", "1 2 -1", "broken", *extra_lines])
    assert_rows(feeder.read("links"), [(1, 2, 7, 13.0), (2, 1, 1, 4.0), (5, 6, 1, 0.0)])
    assert Counter(row.problem for row in feeder.read("quarantine").collect()) == {
        "negative_weight": 3,
        "short": 3,
    }


def test_degrees_match_batch_result_after_each_micro_batch(
    spark, as_if_large, tmp_path
):
    feeder = StreamFeeder(spark, tmp_path, graphs.stream_out_degrees, "link_changes")
    delivered_rows = []
    for batch in split_into_thirds(
        sorted(make_tables(seed=2)["link_changes"], key=lambda row: row[0])
    ):
        feeder.deliver(batch)
        delivered_rows += batch
        expected_df = out_degrees(
            get_active_links(
                get_latest_changes(table(spark, "link_changes", delivered_rows))
            )
        )
        assert_rows(feeder.read("degrees"), collect_sorted_rows(expected_df))


def test_adding_then_deleting_large_weight_does_not_lose_precision(spark, tmp_path):
    feeder = StreamFeeder(spark, tmp_path, graphs.stream_out_degrees, "link_changes")
    feeder.deliver(
        [(1, 1, 2, 1, False, 1e-9), (2, 1, 3, 1, False, 1e30), (3, 4, 5, 1, False, 1.0)]
    )
    feeder.deliver([(4, 1, 3, 3, True, None), (5, 4, 5, 3, True, None)])
    feeder.deliver([(6, 4, 5, 2, False, 1.0)])
    assert collect_sorted_rows(feeder.read("degrees")) == [(1, 1, 1e-9)]


def test_merged_components_use_larger_leader_id(spark, either_size, tmp_path):
    feeder = StreamFeeder(
        spark, tmp_path, graphs.stream_component_leaders, "peer_links"
    )
    delivered_rows = []
    merge_edge_batches = [
        [(500, 501), (501, 502), (600, 601)],
        [(500, 600)],
        [(502, 700)],
    ]
    for batch, extra_edges in zip(
        split_into_thirds(make_tables(seed=2)["peer_links"]), merge_edge_batches
    ):
        feeder.deliver(batch + extra_edges)
        delivered_rows += batch + extra_edges
        assert_rows(
            feeder.read("leaders"),
            leaders(build_adjacency_sets(delivered_rows)).items(),
        )


def test_streaming_mis_removes_member_only_if_adjacent_to_retained_member(
    spark, as_if_large, tmp_path
):
    feeder = StreamFeeder(spark, tmp_path, graphs.stream_independent_set, "peer_links")
    isolated_vertex_rows = [(500, None), (600, 600)]
    new_neighbour_edges = [
        (500, 501),
        (500, 502),
        (501, 502),
        (600, 601),
        (500, 700),
        (600, 700),
    ]
    delivered_rows, members = [], set()
    for batch, extra_edges in zip(
        split_into_thirds(make_tables(seed=2)["peer_links"]),
        [isolated_vertex_rows, new_neighbour_edges, [(600, 500)]],
    ):
        feeder.deliver(batch + extra_edges)
        delivered_rows += batch + extra_edges
        adjacency, status_rows = build_adjacency_sets(
            delivered_rows
        ), collect_sorted_rows(feeder.read("status"))
        assert len(status_rows) == len(adjacency)
        assert_maximal_independent(adjacency, dict(status_rows))
        prev_members, members = members, {
            vertex for vertex, in_set in status_rows if in_set
        }
        assert all(
            adjacency[vertex] & prev_members & members
            for vertex in prev_members - members
        )


def test_published_ranks_stay_within_error_bound(spark, tmp_path):
    tables, delivered_rows = make_tables(seed=2), []
    links_df = table(spark, "links", tables["links"])
    feeder = StreamFeeder(spark, tmp_path, graphs.stream_rank_refresh, "link_changes")
    init_link_table(links_df, feeder.output)
    for _, batch in groupby(
        sorted(tables["link_changes"], key=lambda row: row[0]),
        key=lambda row: row[0] < 800,
    ):
        batch = list(batch)
        feeder.deliver(batch)
        delivered_rows += batch
        edges = collect_sorted_rows(
            apply_changes(links_df, table(spark, "link_changes", delivered_rows))
        )
        assert (
            distance(
                dict(collect_sorted_rows(feeder.read("ranks"))), exact_pagerank(edges)
            )
            <= 1e-3
        )


def test_rank_refresh_retains_edge_whose_weight_sum_overflows(spark, tmp_path):
    feeder = StreamFeeder(spark, tmp_path, graphs.stream_rank_refresh, "link_changes")
    init_link_table(
        table(
            spark, "links", [(1, 2, 1e308), (1, 2, 1e308), (1, 3, 1.0), (1, 4, 1e308)]
        ),
        feeder.output,
    )
    feeder.deliver([(1, 3, 1, 1, False, 1.0)])
    expected = exact_pagerank([(1, 2, 2.0), (1, 3, 1e-308), (1, 4, 1.0), (3, 1, 1.0)])
    assert distance(dict(collect_sorted_rows(feeder.read("ranks"))), expected) <= 1e-3


@pytest.mark.parametrize(
    "job",
    [
        ballots.stream_quorum,
        ballots.stream_expired_ballots,
        ballots.stream_first_decision,
    ],
)
def test_on_time_vote_behind_watermark_fails_stream(spark, tmp_path, job):
    feeder = StreamFeeder(spark, tmp_path, job, "votes")
    feeder.deliver([vote(1, "a", 1, 1), make_heartbeat_row(605)])
    with pytest.raises(StreamingQueryException, match="out of received_at order"):
        feeder.deliver([vote(1, "b", 2, 2)])


def test_watermark_delay_keeps_ballots_open_and_non_strict_mode_only_warns(
    spark, tmp_path, caplog
):
    feeder = StreamFeeder(
        spark,
        tmp_path,
        partial(ballots.stream_quorum, disorder=timedelta(seconds=100), strict=False),
        "votes",
    )
    feeder.deliver([vote(1, "a", 1, 1), make_heartbeat_row(704)])
    feeder.deliver([vote(1, "b", 2, 2), make_heartbeat_row(705)])
    assert "out of received_at order" not in caplog.text
    feeder.deliver([vote(1, "c", 0, 0)])
    assert "out of received_at order" in caplog.text
    assert_rows(feeder.read("decisions"), [(1, 1, at(5), 7, at(2))])


def test_out_of_order_version_fails_stream_unless_stale(spark, tmp_path):
    feeder = StreamFeeder(
        spark, tmp_path, versions.stream_fresh_versions, "version_log"
    )
    feeder.deliver([(1, 7, 2, 20, 1), (9, 7, 5, 50, 1)])
    feeder.deliver([(1, 7, 2, 20, 1), (3, 7, 1, 10, 1)])
    with pytest.raises(StreamingQueryException, match="out of seq order"):
        feeder.deliver([(4, 7, 3, 30, 1)])
    assert feeder.read("fresh").count() == 2
