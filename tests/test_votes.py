"""Tests for ballot quorums, decree decisions and vote audits, using synthetic voters."""

import pyarrow.parquet as pq

from graphtally.jobs.decrees import settle_decrees, tally_votes
from graphtally.operators.decrees import (
    decree_decisions,
    proposal_values,
    build_retry_plan,
)
from graphtally.operators.quorums import (
    ballot_outcomes,
    quorum,
    quorum_by_deadline,
    simulate_timeouts,
)
from graphtally.operators.vote_audits import (
    find_conflicting_decisions,
    find_unreported_votes,
    find_preempted_ballots,
    audit_proposals,
    find_stale_promises,
    unpromised_votes,
    compute_voter_stats,
)
from graphtally.sources.stored import read_table
from tests.helpers import (
    MAX_LONG,
    make_arrow_table,
    assert_rows,
    at,
    get_physical_plan,
    collect_sorted_rows,
    table,
)


def ballot(decree_id, ballot_num, val, n_voters, opened, deadline, vote_times):
    """Build vote rows for one ballot from ``vote_times``, a list of ``(voter, time in seconds)`` pairs."""
    return [
        (decree_id, ballot_num, val, voter, n_voters, at(ts), at(opened), at(deadline))
        for voter, ts in vote_times
    ]


def make_prepare_replies(decree_id, ballot_num, proposer, n_voters, replies):
    """Build reply rows from ``(voter, time, prior_ballot, prior_val)`` for a prepare phase from second 0 to 5."""
    return [
        (decree_id, ballot_num, proposer, voter, n_voters, *prior, at(ts), at(0), at(5))
        for voter, ts, *prior in replies
    ]


def make_two_second_ballot(decree_id, proposer, val, opened, timer):
    """Build a four-voter ballot in which the proposer votes immediately and the others after two seconds."""
    vote_times = [
        (str(voter), opened + 2 * (voter != proposer)) for voter in range(1, 5)
    ]
    return ballot(decree_id, proposer, val, 4, opened, opened + timer, vote_times)


SCENARIOS = [
    *ballot(1, 1, 3, 3, 12.2, 17.2, [("1", 12.2), ("3", 14.4), ("2", 14.7)]),
    *make_two_second_ballot(2, 1, 4, opened=3, timer=1.5),
    *make_two_second_ballot(2, 2, 4, opened=10, timer=1.5),
    *make_two_second_ballot(2, 3, 4, opened=17, timer=1.5),
    *make_two_second_ballot(2, 4, 4, opened=27, timer=5),
    *make_two_second_ballot(3, 2, 8, opened=10, timer=1.5),
    *make_two_second_ballot(3, 3, 8, opened=17, timer=1.5),
    *make_two_second_ballot(3, 4, 8, opened=27, timer=5),
]


def test_quorum_by_deadline_excludes_timed_out_ballots(spark):
    votes_df = table(spark, "votes", SCENARIOS)
    assert quorum(votes_df).count() == 8
    assert_rows(
        quorum_by_deadline(votes_df),
        [(1, 1, 3, at(14.4)), (2, 4, 4, at(29)), (3, 4, 8, at(29))],
    )


def test_accepted_values_carry_over_to_later_ballots_until_decided(spark):
    """Proposer p runs ballot p. Other voters respond after two seconds, so a phase with a one-second timeout fails."""
    voter_counts = {1: 3, 2: 4, 3: 4}
    timeouts = {
        1: [(5, 5)],
        2: [(5, 1), (5, 1), (5, 1), (5, 5)],
        3: [(1, 1), (5, 1), (5, 1), (5, 5)],
    }
    replies = []
    votes = []
    accepted = dict.fromkeys(voter_counts, (0, -1))

    def get_response_times(decree_id, proposer, opened):
        return [
            (str(voter), opened + 2 * (voter != proposer))
            for voter in range(1, voter_counts[decree_id] + 1)
        ]

    for proposer in range(1, 5):
        opened = 10 * proposer
        round_replies = [
            (
                decree_id,
                proposer,
                proposer,
                voter,
                n_voters,
                *accepted[decree_id],
                at(ts),
                at(opened),
                at(opened + timer),
            )
            for decree_id, n_voters in voter_counts.items()
            for timer, _ in timeouts[decree_id][proposer - 1 : proposer]
            for voter, ts in get_response_times(decree_id, proposer, opened)
        ]
        replies += round_replies
        for decree_id, val in collect_sorted_rows(
            proposal_values(table(spark, "prepare_replies", round_replies)).select(
                "decree_id", "val"
            )
        ):
            accepted[decree_id], deadline = (proposer, val), opened + 2 + timeouts[
                decree_id
            ][proposer - 1][1]
            vote_times = get_response_times(decree_id, proposer, opened + 2)
            votes += ballot(
                decree_id,
                proposer,
                val,
                voter_counts[decree_id],
                opened + 2,
                deadline,
                vote_times,
            )

    decisions_df = decree_decisions(
        table(spark, "prepare_replies", replies), table(spark, "votes", votes)
    )
    assert_rows(
        decisions_df, [(1, 1, 1, 3, at(14)), (2, 4, 4, 4, at(44)), (3, 4, 4, 8, at(44))]
    )


def test_undecided_decrees_retry_with_next_ballot_and_highest_accepted_value(spark):
    replies = make_prepare_replies(
        1, 1, 1, 1, [("a", 1, 0, -1)]
    ) + make_prepare_replies(2, 9, 1, 3, [(None, 1, 0, -1)])
    votes = [
        *ballot(1, 1, 7, 1, 0, 5, [("a", 1)]),
        *ballot(2, 1, 5, 1, 0, 5, [("a", 1)]),
        *ballot(2, 2, 6, 3, 0, 5, [("a", None)]),
        *ballot(2, 2, 8, 3, 0, 5, [("b", 60)]),
        *ballot(2, 3, -1, 3, 0, 5, [("a", 1)]),
        *ballot(3, -4, 7, 3, 0, 5, [(None, 1)]),
        *ballot(4, MAX_LONG, None, 3, 0, 5, [("a", 1)]),
    ]
    retry_plan_df = build_retry_plan(
        table(spark, "prepare_replies", replies), table(spark, "votes", votes)
    )
    assert_rows(
        retry_plan_df, [(2, 10, 2, 8), (3, 1, None, None), (4, None, None, None)]
    )


def test_longer_timeouts_decide_more_ballots(spark):
    votes = [
        *ballot(1, 1, 7, 3, 0, 1, [("a", 0.5), ("a", 0.6), ("b", 2)]),
        *ballot(2, 1, 7, 3, 10, 11, [("a", 9), ("b", 10)]),
        *ballot(2, 1, 8, 3, 10, 11, [("c", 10)]),
        *ballot(3, 1, 7, 1, 0, 1, [("a", 1.999)]),
    ]
    expected = [(1, 2000, 1, 1), (1, 2001, 1, 1), (3, 2000, 2, 0), (3, 2001, 2, 1)]
    assert_rows(simulate_timeouts(table(spark, "votes", votes), [2000, 2001]), expected)


def test_voter_stats_and_proposal_audit(spark):
    votes = [
        *ballot(1, 3, 7, 3, 0, 5, [("a", 1), ("a", 2), ("b", 6), (None, 1)]),
        *ballot(1, 3, 9, 3, 0, 5, [("a", 3)]),
        *ballot(2, 1, 7, 3, 0, 5, [("a", 4)]),
    ]
    replies = make_prepare_replies(
        1, 3, 2, 3, [("a", 1, 1, 7), ("b", 2, 2, 9)]
    ) + make_prepare_replies(2, 1, 1, 1, [("a", 1, 0, -1)])
    votes_df = table(spark, "votes", votes)
    assert_rows(
        compute_voter_stats(votes_df), [("a", 2, 2, 1, 2.5), ("b", 1, 0, 0, None)]
    )
    assert_rows(
        audit_proposals(table(spark, "prepare_replies", replies), votes_df),
        [(1, 3, 2, 7, 9, 2)],
    )


def test_quorum_by_deadline_uses_one_shuffle_for_small_ballots(spark):
    assert (
        get_physical_plan(quorum_by_deadline(table(spark, "votes", SCENARIOS))).count(
            "Exchange"
        )
        == 1
    )


def test_ballot_outcomes_edge_cases(spark):
    votes = [
        *ballot(1, 1, 7, 3, 0, 5, [("a", 0), ("b", 4.999999)]),
        *ballot(2, 1, 7, 3, 0, 5, [("a", 1), ("b", 5)]),
        *ballot(3, 1, 7, 4, 0, 5, [("a", 1), ("b", 1)]),
        *ballot(3, 1, 8, 4, 0, 5, [("c", 1), ("d", 1)]),
        *ballot(4, 1, 7, 3, 0, 5, [("a", 1), ("a", 2), (None, 2)]),
        *ballot(5, 1, 7, 3, 0, 5, [("a", 1), ("A", 2)]),
        *ballot(5, 1, None, 5, 0, 5, [(None, None)]),
    ]
    assert_rows(
        ballot_outcomes(table(spark, "votes", votes)).drop("ballot"),
        [
            (1, 2, 2, "decided"),
            (2, 2, 2, "too_late"),
            (3, 3, 4, "split"),
            (4, 2, 1, "too_few"),
            (5, 3, 2, "too_few"),
        ],
    )


def test_large_ballot_reaches_quorum_at_median_vote_time(spark, either_size):
    vote_times = [(f"voter {i}", i // 3 / 1000) for i in range(3001)]
    votes_df = table(
        spark, "votes", ballot(1, 1, 7, 3001, 0, 5, vote_times + vote_times[:500])
    )
    assert_rows(quorum_by_deadline(votes_df), [(1, 1, 7, at(0.5))])


def test_quorum_size_uses_voter_count_from_quarantined_votes(spark, tmp_path):
    votes = ballot(1, 1, 7, 1, 0, 5, [("a", 1)]) + ballot(
        1, 1, 7, 3, 0, 5, [(None, 1), ("b", None)]
    )
    assert tally_votes(table(spark, "votes", votes), str(tmp_path)).count() == 0
    assert_rows(
        read_table(spark, f"{tmp_path}/quarantine").select("problem"),
        [("null_voter",), ("null_ts",)],
    )


def test_proposal_values_ignore_replies_after_quorum(spark):
    replies = [
        *make_prepare_replies(
            1,
            2,
            2,
            4,
            [("a", 0, 0, -1), ("b", 1, None, None), ("c", 2, 0, -1), ("d", 3, 1, 99)],
        ),
        *make_prepare_replies(
            2,
            9,
            1,
            3,
            [("a", 0, 3, 30), ("b", 1, 5, 51), ("c", 1, 5, 50), ("c", 2, 8, 80)],
        ),
        *make_prepare_replies(3, 1, 1, 3, [("a", 0, 0, -1), ("b", 5, 0, -1)]),
    ]
    assert_rows(
        proposal_values(table(spark, "prepare_replies", replies)),
        [(1, 2, 2, at(2), 8, None), (2, 9, 1, at(1), 50, 5)],
    )


def test_repeated_decision_with_same_value_is_not_a_conflict(spark):
    decisions = [(1, 1, 7), (1, 2, 7), (2, 1, 7), (2, 2, 7), (2, 3, 5), (2, 4, 6)]
    votes = [
        row
        for decree_id, ballot_num, val in decisions
        for row in ballot(decree_id, ballot_num, val, 1, 0, 9, [("a", ballot_num)])
    ]
    assert_rows(
        find_conflicting_decisions(table(spark, "votes", votes)),
        [(2, 3, 7, at(1), 5, at(3))],
    )


def test_promise_applies_to_votes_at_or_after_its_timestamp(spark):
    replies = make_prepare_replies(
        1, 1, 1, 3, [("a", 1, 0, -1)]
    ) + make_prepare_replies(1, 2, 1, 3, [("a", 3, 0, -1)])
    votes = ballot(1, 1, 7, 3, 0, 5, [("a", 0), ("a", 1), ("a", 3)])
    assert_rows(
        unpromised_votes(
            table(spark, "prepare_replies", replies), table(spark, "votes", votes)
        ),
        [(1, 1, "a", at(0), None, "not_promised"), (1, 1, "a", at(3), 2, "superseded")],
    )


def test_resent_promise_is_not_stale(spark):
    replies = [
        *make_prepare_replies(
            1,
            1,
            1,
            3,
            [("a", 0, 0, -1), ("a", 4, 0, -1), ("b", 3, 0, -1), ("c", 2, 0, -1)],
        ),
        *make_prepare_replies(
            1, 2, 2, 3, [("a", 2, 0, -1), ("b", 2, 0, -1), ("c", 2, 0, -1)]
        ),
        *make_prepare_replies(
            1, 2, 3, 3, [("a", 3, 0, -1), ("b", None, 0, -1), (None, 3, 0, -1)]
        ),
    ]
    assert_rows(
        find_stale_promises(table(spark, "prepare_replies", replies)),
        [
            (1, 1, 1, "b", at(3), 2, "lower_ballot"),
            (1, 2, 3, "a", at(3), 2, "same_ballot"),
        ],
    )


def test_flags_replies_that_omit_highest_prior_vote(spark):
    votes = ballot(1, 2, 7, 5, 0, 5, [("a", 1), ("b", 1), ("c", 1), ("d", 3)]) + ballot(
        1, 2, None, 5, 0, 5, [("e", 1)]
    )
    replies = make_prepare_replies(
        1,
        3,
        1,
        5,
        [
            ("a", 3, 2, 7),
            ("b", 3, 1, 6),
            ("c", 3, 0, -1),
            ("d", 3, 0, -1),
            ("e", 3, 0, -1),
        ],
    )
    assert_rows(
        find_unreported_votes(
            table(spark, "prepare_replies", replies), table(spark, "votes", votes)
        ),
        [(1, 3, 1, "b", at(3), 1, 2), (1, 3, 1, "c", at(3), None, 2)],
    )


def test_ballot_is_preempted_only_while_undecided(spark, either_size):
    votes = [
        *ballot(1, 1, 7, 1, 0, 5, [("a", 1)]),
        *ballot(1, 2, 7, 3, 2, 7, [("a", 3)]),
        *ballot(1, 3, 7, 1, 6, 11, [("a", 8)]),
        *ballot(1, 4, 7, 3, 4, 9, [("a", 5)]),
        *ballot(1, 5, 7, 3, 9, 14, [("a", 9)]),
    ]
    assert_rows(
        find_preempted_ballots(
            table(spark, "prepare_replies", []), table(spark, "votes", votes)
        ),
        [(1, 2, False, 4, at(4)), (1, 3, True, 4, at(4))],
    )


def test_settle_decrees_upserts_by_decree_and_is_idempotent(spark, tmp_path):
    def run_job(run_name, replies, votes):
        replies_path = f"{tmp_path}/{run_name}-replies"
        votes_path = f"{tmp_path}/{run_name}-votes"
        pq.write_table(make_arrow_table("prepare_replies", replies), replies_path)
        pq.write_table(make_arrow_table("votes", votes), votes_path)
        return collect_sorted_rows(
            settle_decrees(spark, replies_path, votes_path, f"{tmp_path}/out")
        )

    promises = make_prepare_replies(1, 1, 1, 1, [("a", 0, 0, -1)])
    unprepared_votes = ballot(2, 1, 9, 1, 0, 5, [("a", 1)])
    assert run_job("early", promises, unprepared_votes) == [
        (1, 1, None, None, None),
        (2, 1, None, None, None),
    ]
    deciding_votes = ballot(1, 1, 7, 1, 0, 5, [("a", 2)])
    for run_name in ("later", "again"):
        assert run_job(run_name, promises, deciding_votes) == [
            (1, 1, 1, 7, at(2)),
            (2, 1, None, None, None),
        ]
        assert len(list(tmp_path.glob("out/decisions/0*"))) == 2
