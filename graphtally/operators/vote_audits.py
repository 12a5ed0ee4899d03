"""Audits of recorded ballots and voter behaviour for protocol violations."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from graphtally.functions.nulls import all_not_null
from graphtally.functions.numbers import descending
from graphtally.functions.voting import is_on_time, response_latency_micros
from graphtally.operators.decrees import (
    REQUEST_KEY,
    has_prior_proposal,
    proposal_values,
)
from graphtally.operators.quorums import BALLOT_KEY, quorum_by_deadline
from graphtally.runtime.ordered import OrderedGroups
from graphtally.runtime.scratch import save
from graphtally.runtime.skew import Grouping


def find_conflicting_decisions(votes: DataFrame) -> DataFrame:
    """Return the decrees for which more than one value reached a quorum by the deadline.

    Output columns: ``decree_id, n_values``, then ``first_val, first_at`` from the first decision and
    ``other_val, other_at`` from the first conflicting one.
    """

    def get_first_decision_per_value(decisions: DataFrame) -> DataFrame:
        first_decision = F.min(F.struct("decided_at", "ballot")).alias("first")
        return (
            decisions.groupBy("decree_id", "val")
            .agg(first_decision)
            .select("decree_id", "val", "first.*")
        )

    decisions = save(quorum_by_deadline(votes))
    decree_grouping = Grouping.measure(decisions, "decree_id")
    return (
        OrderedGroups(
            decisions.rows,
            decree_grouping,
            ["decided_at", "ballot", "val"],
            get_first_decision_per_value,
        )
        .with_place()
        .filter("size > 1 AND place <= 2")
        .groupBy("decree_id", F.col("size").alias("n_values"))
        .agg(
            F.min_by("val", "place").alias("first_val"),
            F.min("decided_at").alias("first_at"),
            F.max_by("val", "place").alias("other_val"),
            F.max("decided_at").alias("other_at"),
        )
    )


def unpromised_votes(replies: DataFrame, votes: DataFrame) -> DataFrame:
    """Return the votes cast for a ballot other than the highest one the voter had promised at that time.

    Output columns: ``decree_id, ballot, voter, ts, promised_ballot, fault``. ``fault`` is ``superseded`` if a higher
    ballot was promised, otherwise ``not_promised``. Promises and votes are unioned into one timeline per decree and
    voter to avoid joining each vote to every promise.
    """
    event_cols = ["decree_id", "ballot", "voter", "ts"]
    promises = replies.selectExpr(*event_cols, "false AS is_vote", "ballot AS promise")
    timeline = promises.union(votes.selectExpr(*event_cols, "true", "NULL")).filter(
        all_not_null("voter", "ts")
    )
    voter_grouping = Grouping.measure(timeline, "decree_id", "voter")
    return (
        OrderedGroups(
            timeline, voter_grouping, ["ts", "is_vote", "ballot"], DataFrame.distinct
        )
        .with_earlier_max("promise", "promised_ballot")
        .filter("is_vote AND promised_ballot IS DISTINCT FROM ballot")
        .selectExpr(
            *event_cols,
            "promised_ballot",
            "if(promised_ballot > ballot, 'superseded', 'not_promised') AS fault"
        )
    )


def _deduplicate_messages(messages: DataFrame) -> DataFrame:
    """Deduplicate messages, keeping the earliest ``ts``. A retransmission does not count as a new event."""
    return messages.groupBy(messages.drop("ts").columns).agg(F.min("ts").alias("ts"))


def find_stale_promises(replies: DataFrame) -> DataFrame:
    """Return the promises a voter should have rejected because it had already promised an equal or higher ballot.

    Output columns: ``decree_id, ballot, proposer, voter, ts, promised_ballot, fault``. ``fault`` is
    ``lower_ballot``, or ``same_ballot`` if the ballot was already promised to another proposer. Promises with the
    same timestamp are ordered by ballot, then proposer, ascending.
    """
    promises = replies.filter(all_not_null("voter", "ts")).select(
        *REQUEST_KEY, "voter", "ts"
    )
    voter_grouping = Grouping.measure(promises, "decree_id", "voter")
    return (
        OrderedGroups(
            promises,
            voter_grouping,
            ["ts", "ballot", "proposer"],
            _deduplicate_messages,
        )
        .with_earlier_max("ballot", "promised_ballot")
        .filter("promised_ballot >= ballot")
        .withColumn(
            "fault",
            F.expr("if(promised_ballot > ballot, 'lower_ballot', 'same_ballot')"),
        )
    )


def find_unreported_votes(replies: DataFrame, votes: DataFrame) -> DataFrame:
    """Return the replies that omit the voter's highest prior vote, which can cause a decided value to be overwritten.

    Output columns: ``decree_id, ballot, proposer, voter, ts, reported_ballot, voted_ballot``. ``reported_ballot`` is
    null if the reply has no prior value. A vote with the same timestamp as the reply need not be reported.
    """
    reports = replies.select(
        *REQUEST_KEY,
        "voter",
        "ts",
        F.when(has_prior_proposal(), F.col("prior_ballot")).alias("reported")
    )
    valid_votes = votes.filter(all_not_null("val")).selectExpr(
        "decree_id", "voter", "ts", "ballot AS voted"
    )
    timeline = reports.unionByName(valid_votes, allowMissingColumns=True).filter(
        all_not_null("voter", "ts")
    )
    voter_grouping = Grouping.measure(timeline, "decree_id", "voter")
    # Nulls sort first, so replies come before votes with the same timestamp.
    return (
        OrderedGroups(
            timeline,
            voter_grouping,
            ["ts", "voted", "ballot", "proposer"],
            _deduplicate_messages,
        )
        .with_earlier_max("voted", "voted_ballot")
        .filter(
            "voted IS NULL AND voted_ballot IS NOT NULL AND (reported IS NULL OR reported < voted_ballot)"
        )
        .selectExpr(
            *REQUEST_KEY, "voter", "ts", "reported AS reported_ballot", "voted_ballot"
        )
    )


def find_preempted_ballots(replies: DataFrame, votes: DataFrame) -> DataFrame:
    """Return the ballots that had not ended when a higher one opened. Many in one decree indicate dueling proposers.

    A ballot opens at its earliest ``opened_at`` in either log, and ends at its first on-time quorum of votes, or
    otherwise at its latest ``deadline``. Output columns: ``decree_id, ballot, decided, by_ballot, overtaken_at``.
    The last two describe the higher ballot that opened first, with ties broken by lowest ballot.
    """
    ballot_cols = [*BALLOT_KEY, "opened_at", "deadline"]
    ballot_times = replies.select(ballot_cols).union(votes.select(ballot_cols))
    ballots = (
        ballot_times.unionByName(quorum_by_deadline(votes), allowMissingColumns=True)
        .groupBy(BALLOT_KEY)
        .agg(
            F.min("opened_at").alias("opened_at"),
            F.coalesce(F.min("decided_at"), F.max("deadline")).alias("ended_at"),
            (F.count("decided_at") > 0).alias("decided"),
        )
        .withColumn("lowness", descending("ballot"))
        .withColumn(
            "start",
            F.struct(
                descending(F.unix_micros("opened_at")), "lowness", "ballot", "opened_at"
            ),
        )
    )
    ballots = save(ballots).rows
    return (
        OrderedGroups(ballots, Grouping.measure(ballots, "decree_id"), ["lowness"])
        .with_earlier_max("start", "rival")
        .filter("rival.opened_at < ended_at")
        .selectExpr(
            *BALLOT_KEY,
            "decided",
            "rival.ballot AS by_ballot",
            "rival.opened_at AS overtaken_at"
        )
    )


def audit_proposals(replies: DataFrame, votes: DataFrame) -> DataFrame:
    """Return the values that received votes although a proposer of the ballot had to propose a different, prior value.

    Output columns: ``decree_id, ballot, proposer, val, required_val, n_votes``.
    """
    required_values = (
        proposal_values(replies)
        .filter("from_ballot IS NOT NULL")
        .selectExpr(*REQUEST_KEY, "val AS required_val")
    )
    valid_votes = votes.filter(all_not_null("val", "voter"))
    vote_counts = valid_votes.groupBy(*BALLOT_KEY, "val").agg(
        F.count_distinct("voter").alias("n_votes")
    )
    return (
        Grouping.measure(votes, *BALLOT_KEY)
        .join(vote_counts, required_values)
        .filter("val <> required_val")
        .select(*REQUEST_KEY, "val", "required_val", "n_votes")
    )


def compute_voter_stats(votes: DataFrame) -> DataFrame:
    """Return per-voter statistics: ``voter, n_ballots, n_timely, n_double, mean_wait``.

    ``n_double`` counts the ballots in which the voter voted for more than one value. ``mean_wait`` is the mean
    response latency in seconds over the ballots it answered on time.
    """
    per_ballot = (
        votes.filter(all_not_null("val", "voter"))
        .groupBy("voter", *BALLOT_KEY)
        .agg(
            F.min(F.when(is_on_time(), response_latency_micros())).alias("wait"),
            F.expr("min(val) <> max(val) AS is_double"),
        )
    )
    return per_ballot.groupBy("voter").agg(
        F.count("*").alias("n_ballots"),
        F.count("wait").alias("n_timely"),
        F.count_if("is_double").alias("n_double"),
        (F.avg("wait") / 1e6).alias("mean_wait"),
    )
