"""Vote counting and quorum detection.

A vote row has ``decree_id, ballot, val, voter, n_voters, ts, opened_at, deadline``. A ballot needs a strict
majority of its electorate, whose size is the largest ``n_voters`` among its rows. Duplicate votes are ignored: a
voter counts once per ballot and value.

Every tally first deduplicates by voter and then counts. For ordinary ballots both steps share one shuffle. Very
large ballots are partitioned by voter to avoid skew, and only their partial counts are merged.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from graphtally.functions.nulls import all_not_null
from graphtally.functions.voting import (
    is_on_time_vote,
    majority_threshold,
    response_latency_micros,
)
from graphtally.runtime.ordered import OrderedGroups
from graphtally.runtime.skew import Grouping

BALLOT_KEY = ["decree_id", "ballot"]


def get_first_responses(
    df: DataFrame, keys: Sequence[str], condition: Column, time: str = "ts"
) -> DataFrame:
    """Return the earliest ``time`` matching ``condition`` as ``answered_at``, and ``n_voters``, per ``keys`` and voter.

    Voters with no matching row are kept with a null time, because their rows still determine the electorate size.
    """
    return df.groupBy(*keys, "voter").agg(
        F.min(F.when(condition, F.col(time))).alias("answered_at"),
        F.max("n_voters").alias("n_voters"),
    )


def get_on_time_responses(
    votes: DataFrame, ballot_key: Sequence[str] = BALLOT_KEY
) -> DataFrame:
    """Apply ``get_first_responses`` per ballot and value, with on-time votes as the condition."""
    return get_first_responses(votes, [*ballot_key, "val"], is_on_time_vote())


def get_quorum_times(
    responses: DataFrame, grouping: Grouping, choice_columns: Sequence[str] = ()
) -> DataFrame:
    """Return the key, ``choice_columns``, ``n_voters`` and ``answered_at`` of each response that completes a majority.

    Each group is one electorate. Its distinct voters are counted per ``choice_columns``, each at their earliest
    ``answered_at``. Rows with a null ``answered_at`` are not counted, but still determine the electorate size, which
    is the group's largest ``n_voters``.
    """
    tally_keys = [*grouping.columns, *choice_columns]

    def deduplicate_voters(df: DataFrame) -> DataFrame:
        first_responses = get_first_responses(
            df, tally_keys, F.lit(True), time="answered_at"
        )
        return first_responses.withColumn(
            "queue", F.struct(*choice_columns, F.isnull("answered_at").alias("void"))
        )

    return (
        OrderedGroups(
            responses,
            grouping,
            ["answered_at", "voter"],
            deduplicate_voters,
            within=["queue"],
        )
        .with_place(electorate="n_voters")
        .filter(
            all_not_null("answered_at")
            & (F.col("place") == majority_threshold("electorate"))
        )
        .selectExpr(*tally_keys, "electorate AS n_voters", "answered_at")
    )


def count_votes_by_value(
    responses: DataFrame, ballot_key: Sequence[str] = BALLOT_KEY
) -> DataFrame:
    """Aggregate the output of ``get_on_time_responses`` per ballot and ``val``.

    Returns ``n_votes`` (regardless of timing), ``n_timely`` and ``n_voters``.
    """
    return responses.groupBy(*ballot_key, "val").agg(
        F.expr("if(val IS NULL, 0, count(voter)) AS n_votes"),
        F.count("answered_at").alias("n_timely"),
        F.max("n_voters").alias("n_voters"),
    )


def get_max_vote_counts(
    responses: DataFrame, ballot_key: Sequence[str] = BALLOT_KEY
) -> DataFrame:
    """Aggregate the output of ``get_on_time_responses`` per ballot.

    Returns the majority threshold ``needed`` and the maximum ``n_votes`` and ``n_timely`` across values.
    """
    max_counts = (F.max(name).alias(name) for name in ("n_votes", "n_timely"))
    return (
        count_votes_by_value(responses, ballot_key)
        .groupBy(*ballot_key)
        .agg(majority_threshold(F.max("n_voters")).alias("needed"), *max_counts)
    )


def get_incomplete_votes(votes: DataFrame) -> DataFrame:
    """Return the rows with a null value, voter or timestamp, with the reason in ``problem``."""
    problem = (
        F.when(F.isnull("val"), "null_val")
        .when(F.isnull("voter"), "null_voter")
        .when(F.isnull("ts"), "null_ts")
    )
    return votes.filter(~all_not_null("val", "voter", "ts")).withColumn(
        "problem", problem
    )


def quorum(votes: DataFrame) -> DataFrame:
    """Return ``decree_id, ballot, val, n_votes`` for the values that have a majority, regardless of vote timing."""
    thresholds = votes.groupBy(BALLOT_KEY).agg(
        majority_threshold(F.max("n_voters")).alias("needed")
    )
    vote_counts = Grouping.measure(votes, *BALLOT_KEY).aggregate(
        votes, lambda df: count_votes_by_value(get_on_time_responses(df))
    )
    # Pre-filter on each value's own n_voters, a lower bound on the ballot's, to leave few rows per ballot to join.
    candidates = vote_counts.filter(F.col("n_votes") >= majority_threshold("n_voters"))
    return (
        candidates.join(thresholds, BALLOT_KEY)
        .filter("n_votes >= needed")
        .select(*BALLOT_KEY, "val", "n_votes")
    )


def quorum_by_deadline(votes: DataFrame) -> DataFrame:
    """Return ``decree_id, ballot, val, decided_at`` for the values that reached a majority before the deadline.

    ``decided_at`` is the time of the vote that completed the majority.
    """
    responses = votes.withColumn("answered_at", F.when(is_on_time_vote(), F.col("ts")))
    decisions = get_quorum_times(
        responses, Grouping.measure(votes, *BALLOT_KEY), ["val"]
    )
    return decisions.selectExpr(*BALLOT_KEY, "val", "answered_at AS decided_at")


def ballot_outcomes(votes: DataFrame) -> DataFrame:
    """Return ``decree_id, ballot, needed, turnout, outcome`` for every ballot.

    The outcome is ``decided`` if on-time votes form a majority, ``too_late`` if a majority requires late votes,
    ``split`` if enough voters took part but chose different values, and ``too_few`` otherwise.
    """

    def summarize_ballots(df: DataFrame) -> DataFrame:
        turnout = df.groupBy(BALLOT_KEY).agg(
            F.expr("count(DISTINCT if(val IS NULL, NULL, voter)) AS turnout")
        )
        return get_max_vote_counts(get_on_time_responses(df)).join(turnout, BALLOT_KEY)

    outcome = """CASE WHEN n_timely >= needed THEN 'decided'
                      WHEN n_votes >= needed THEN 'too_late'
                      WHEN turnout >= needed THEN 'split'
                      ELSE 'too_few' END AS outcome"""
    return (
        Grouping.measure(votes, *BALLOT_KEY)
        .aggregate(votes, summarize_ballots)
        .selectExpr(*BALLOT_KEY, "needed", "turnout", outcome)
    )


def simulate_timeouts(votes: DataFrame, timeouts_ms: Sequence[int]) -> DataFrame:
    """Count the ballots that would reach a majority under each timeout, as ``n_voters, timer_ms, n_ballots, n_decided``.

    Timeouts are kept as columns until the final step, so adding more of them adds no rows to the shuffles.
    """
    timeout_columns = {f"within_{int(ms)}": int(ms) for ms in timeouts_ms}

    def get_max_counts_per_timeout(df: DataFrame) -> DataFrame:
        responses = get_first_responses(
            df,
            [*BALLOT_KEY, "val"],
            all_not_null("val", "voter") & (F.col("wait") >= 0),
            time="wait",
        )
        counts_by_value = responses.groupBy(*BALLOT_KEY, "val").agg(
            F.max("n_voters").alias("n_voters"),
            *(
                F.count_if(F.col("answered_at") < ms * 1000).alias(name)
                for name, ms in timeout_columns.items()
            ),
        )
        return counts_by_value.groupBy(BALLOT_KEY).agg(
            *(F.max(name).alias(name) for name in ["n_voters", *timeout_columns])
        )

    results = [
        F.struct(
            F.lit(ms).alias("timer_ms"),
            F.count_if(F.col(name) >= majority_threshold("n_voters")).alias(
                "n_decided"
            ),
        )
        for name, ms in timeout_columns.items()
    ]
    return (
        Grouping.measure(votes, *BALLOT_KEY)
        .aggregate(
            votes.withColumn("wait", response_latency_micros()),
            get_max_counts_per_timeout,
        )
        .groupBy("n_voters")
        .agg(F.count("*").alias("n_ballots"), F.array(results).alias("results"))
        .select("n_voters", "n_ballots", F.inline("results"))
        .select("n_voters", "timer_ms", "n_ballots", "n_decided")
    )
