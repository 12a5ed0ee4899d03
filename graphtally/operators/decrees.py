"""Log analysis for the two phases of single-decree Paxos (Lamport, 2001).

A proposer first collects promises; a reply row has ``decree_id, ballot, proposer, voter, n_voters, prior_ballot,
prior_val, ts, opened_at, deadline``. It then collects votes. These functions derive outcomes from the logged
messages. They do not run the protocol.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from graphtally.functions.numbers import descending
from graphtally.functions.voting import is_on_time, majority_threshold
from graphtally.operators.quorums import (
    BALLOT_KEY,
    get_max_vote_counts,
    get_first_responses,
    get_quorum_times,
    quorum_by_deadline,
    get_on_time_responses,
)
from graphtally.runtime.skew import Grouping

REQUEST_KEY = [*BALLOT_KEY, "proposer"]
# Sentinel prior value reported by a voter that has not accepted any proposal yet.
NO_VALUE = -1


def has_prior_proposal() -> Column:
    """Return whether a reply reports a proposal that its voter previously accepted."""
    return F.isnotnull("prior_ballot") & (F.col("prior_val") != NO_VALUE)


def proposal_values(replies: DataFrame) -> DataFrame:
    """Return ``decree_id, ballot, proposer, promised_at, val, from_ballot`` for requests with an on-time majority.

    The proposer must adopt the value of the highest prior ballot reported by ``promised_at``; ties are broken by
    the earliest reply, then the smallest value. If none was reported, it proposes ``proposer * n_voters``, and
    ``from_ballot`` is null.
    """
    requests = Grouping.measure(replies, *REQUEST_KEY)
    responses = replies.withColumn("answered_at", F.when(is_on_time(), F.col("ts")))
    quorum_times = get_quorum_times(responses, requests).withColumnRenamed(
        "answered_at", "promised_at"
    )

    # The salted join emits a hot request once per shard. Aggregating with min collapses it back to one row.
    priors = replies.filter(is_on_time() & has_prior_proposal()).select(
        *REQUEST_KEY, "ts", "prior_ballot", "prior_val"
    )
    with_priors = requests.replicate(quorum_times).join(
        requests.scatter(priors), requests.salted_columns, "left"
    )
    sort_key = F.struct(descending("prior_ballot"), "ts", "prior_val", "prior_ballot")
    highest_prior = F.min(F.when(F.expr("ts <= promised_at"), sort_key))
    return (
        with_priors.groupBy(*REQUEST_KEY, "promised_at", "n_voters")
        .agg(highest_prior.alias("prior"))
        .selectExpr(
            *REQUEST_KEY,
            "promised_at",
            "coalesce(prior.prior_val, bigint(proposer) * n_voters) AS val",
            "prior.prior_ballot AS from_ballot",
        )
    )


def prepared_ballots(replies: DataFrame) -> DataFrame:
    """Return ``decree_id, ballot`` for ballots in which a single proposer received an on-time majority of promises."""

    def check_quorum(df: DataFrame) -> DataFrame:
        return (
            get_first_responses(df, REQUEST_KEY, is_on_time())
            .groupBy(REQUEST_KEY)
            .agg(
                F.count("answered_at").alias("promises"),
                F.max("n_voters").alias("n_voters"),
            )
            .groupBy(BALLOT_KEY)
            .agg(
                (F.max("promises") >= majority_threshold(F.max("n_voters"))).alias(
                    "prepared"
                )
            )
        )

    return (
        Grouping.measure(replies, *BALLOT_KEY)
        .aggregate(replies, check_quorum)
        .filter("prepared")
        .select(BALLOT_KEY)
    )


def decree_decisions(replies: DataFrame, votes: DataFrame) -> DataFrame:
    """Return ``decree_id, n_ballots, ballot, val, decided_at`` for every decree in either log.

    The last three columns describe the earliest decision of a prepared ballot (ties are broken by lowest ballot, then
    smallest value), and are null for an undecided decree.
    """
    # Avoid a semi join: the optimizer would push it down to the votes, where a ballot can be a hot key.
    decisions = quorum_by_deadline(votes).join(prepared_ballots(replies), BALLOT_KEY)
    first_decisions = decisions.groupBy("decree_id").agg(
        F.min(F.struct("decided_at", "ballot", "val")).alias("first")
    )
    ballots = replies.select(BALLOT_KEY).union(votes.select(BALLOT_KEY))
    return (
        ballots.groupBy("decree_id")
        .agg(F.count_distinct("ballot").alias("n_ballots"))
        .join(first_decisions, "decree_id", "left")
        .select(
            "decree_id", "n_ballots", "first.ballot", "first.val", "first.decided_at"
        )
    )


def build_retry_plan(replies: DataFrame, votes: DataFrame) -> DataFrame:
    """Return ``decree_id, next_ballot, from_ballot, val`` for decrees in either log that no prepared ballot decided.

    ``next_ballot`` is greater than every ballot seen and at least 1, or null on overflow. ``val`` is the value to
    carry over, taken from the highest-ballot vote with a non-null voter, whether on time or late. Ties are broken by
    the earliest vote, then the smallest value. If there is no such vote, ``from_ballot`` and ``val`` are null.
    """
    max_counts = Grouping.measure(votes, *BALLOT_KEY).aggregate(
        votes, lambda df: get_max_vote_counts(get_on_time_responses(df))
    )
    decided = (
        max_counts.filter("n_timely >= needed")
        .join(prepared_ballots(replies), BALLOT_KEY)
        .groupBy("decree_id")
        .count()
    )
    sort_key = F.struct(descending("ballot"), F.isnull("ts"), "ts", "val", "ballot")
    accepted_vote = F.when(F.isnotnull("voter") & (F.col("val") != NO_VALUE), sort_key)
    return (
        votes.select(*BALLOT_KEY, accepted_vote.alias("vote"))
        .unionByName(replies.select(BALLOT_KEY), allowMissingColumns=True)
        .groupBy("decree_id")
        .agg(
            F.expr("try_add(greatest(max(ballot), 0), 1) AS next_ballot"),
            F.min("vote").alias("vote"),
        )
        # Avoid an anti join: the optimizer would push it down to the logs, where a decree can be a hot key.
        .join(decided, "decree_id", "left")
        .filter("count IS NULL")
        .selectExpr(
            "decree_id", "next_ballot", "vote.ballot AS from_ballot", "vote.val"
        )
    )
