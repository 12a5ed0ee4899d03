"""Streaming vote tallies.

The watermark follows ``received_at``, and rows must arrive in that order. The other timestamps are reported by the
voter, so they never advance the watermark. A ballot is the group of rows sharing ``decree_id, ballot, deadline``. It
closes once the watermark reaches its deadline plus ``lateness``, and rows received from then on are ignored.

To close the last ballots of an idle or finished log, send a heartbeat: a row in which only ``received_at`` is set.

Votes are never silently dropped: one that was received on time but is delivered too late raises ``OutOfOrder``, or
logs a warning if ``strict=False``.
"""

from collections.abc import Callable
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from graphtally.functions.voting import is_on_time_vote
from graphtally.operators.quorums import (
    BALLOT_KEY,
    get_max_vote_counts,
    get_quorum_times,
    get_on_time_responses,
)
from graphtally.runtime.scratch import ScratchTable, save
from graphtally.runtime.skew import Grouping
from graphtally.sources.stored import StoredTable
from graphtally.streaming.batches import commit_batches
from graphtally.streaming.order import LogWatermark

DEFAULT_LATENESS = timedelta(minutes=10)
NO_DISORDER = timedelta()
TIMED_BALLOT_KEY = [*BALLOT_KEY, "deadline"]
TALLY_KEY = [*TIMED_BALLOT_KEY, "n_voters", "val"]
_TIMED_BALLOT_SCHEMA = "decree_id BIGINT, ballot BIGINT, deadline TIMESTAMP"


def _stream_first_timely_votes(
    votes: DataFrame, lateness: timedelta, disorder: timedelta
) -> DataFrame:
    """Stream each voter's first on-time response per ballot and value, emitting a whole ballot when it closes.

    State is keyed by voter, so a large ballot spreads over all state partitions, and is evicted by the watermark.
    Each input row is also emitted immediately, with only ``arrival`` and, if its ballot was still open, ``closing``.
    """
    if (
        votes.sparkSession.conf.get("spark.sql.streaming.multipleWatermarkPolicy")
        != "min"
    ):
        raise ValueError(
            "closing ballots needs spark.sql.streaming.multipleWatermarkPolicy=min"
        )
    watermark_delay = f"{disorder // timedelta(milliseconds=1)} milliseconds"
    received_at = F.col("received_at")
    closes_at = F.col("deadline") + F.lit(lateness)
    # Round up because watermarks have millisecond precision.
    rounded_closes_at = F.date_trunc(
        "millisecond", closes_at + F.lit(timedelta(microseconds=999))
    )
    close_time = F.when(received_at < closes_at, rounded_closes_at)

    # Spark evicts state by the watermarked column, so that must be the close time. On its own, that would let one
    # far-future deadline close every ballot. A second watermark on ``received_at`` caps the global watermark.
    watermarked = votes.withColumn(
        "closes_at", close_time.otherwise(received_at)
    ).withWatermark("closes_at", watermark_delay)
    responses = get_on_time_responses(
        watermarked.filter("received_at < closes_at"), [*TIMED_BALLOT_KEY, "closes_at"]
    )
    arrivals = votes.withWatermark("received_at", watermark_delay).select(
        F.unix_micros(received_at).alias("arrival"),
        F.unix_micros(close_time).alias("closing"),
    )
    return responses.drop("closes_at").unionByName(arrivals, allowMissingColumns=True)


def _append_closed_ballots(
    votes: DataFrame,
    output: str,
    table: StoredTable,
    tally: Callable[[ScratchTable], DataFrame],
    lateness: timedelta,
    disorder: timedelta,
    strict: bool,
) -> DataStreamWriter:
    """Apply ``tally`` to the responses of the ballots closed in each batch and append the result to ``table``."""
    watermark = LogWatermark(votes.sparkSession, output, "received_at", strict)

    def append_batch(batch: DataFrame, step: int) -> None:
        responses = save(
            batch,
            only="deadline IS NOT NULL",
            arrival="max(arrival)",
            closing="min(closing)",
        )
        position = watermark.position()
        min_close_time = responses["closing"]
        if None not in (
            position,
            min_close_time,
        ) and min_close_time <= position - disorder // timedelta(microseconds=1):
            watermark.report("their ballots have closed without them")
        if responses.count or not table.commits.current():
            table.append(tally(responses), step)
        watermark.advance(responses["arrival"], step)

    return commit_batches(
        _stream_first_timely_votes(votes, lateness, disorder),
        output,
        watermark.commits,
        append_batch,
    )


def stream_quorum(
    votes: DataFrame,
    output: str,
    lateness: timedelta = DEFAULT_LATENESS,
    disorder: timedelta = NO_DISORDER,
    strict: bool = True,
) -> DataStreamWriter:
    """Append each on-time majority to ``decisions`` once, when its ballot closes, with the time it was reached.

    ``disorder`` is the watermark delay, for sources that deliver rows slightly out of order.
    """
    schema = f"{_TIMED_BALLOT_SCHEMA}, val BIGINT, decided_at TIMESTAMP"
    decisions = StoredTable(votes.sparkSession, f"{output}/decisions", schema)

    def get_decisions(responses: ScratchTable) -> DataFrame:
        quorums = get_quorum_times(
            responses.rows, Grouping.measure(responses, *TIMED_BALLOT_KEY), ["val"]
        )
        return quorums.withColumnRenamed("answered_at", "decided_at")

    return _append_closed_ballots(
        votes, output, decisions, get_decisions, lateness, disorder, strict
    )


def stream_expired_ballots(
    votes: DataFrame,
    output: str,
    lateness: timedelta = DEFAULT_LATENESS,
    disorder: timedelta = NO_DISORDER,
    strict: bool = True,
) -> DataStreamWriter:
    """Append to ``alerts`` each ballot that closes without an on-time majority, with its highest vote count."""
    schema = f"{_TIMED_BALLOT_SCHEMA}, needed INT, best_votes BIGINT"
    alerts = StoredTable(votes.sparkSession, f"{output}/alerts", schema)

    def get_failed_ballots(responses: ScratchTable) -> DataFrame:
        ballots = get_max_vote_counts(
            responses.rows, TIMED_BALLOT_KEY
        ).withColumnRenamed("n_timely", "best_votes")
        return ballots.filter("best_votes < needed")

    return _append_closed_ballots(
        votes, output, alerts, get_failed_ballots, lateness, disorder, strict
    )


def stream_first_decision(
    votes: DataFrame,
    output: str,
    lateness: timedelta = DEFAULT_LATENESS,
    strict: bool = True,
) -> DataStreamWriter:
    """Append each decree to ``announcements`` once, in the batch where it first reaches a majority.

    Ties between simultaneous majorities are broken by lowest ballot, then smallest value, so rows with equal
    ``received_at`` must be in the same batch. ``open_tallies`` stores the voters of ballots that are still open.
    """
    spark = votes.sparkSession
    announcements = StoredTable(
        spark,
        f"{output}/announcements",
        "decree_id BIGINT, ballot BIGINT, val BIGINT, announced_at TIMESTAMP",
        key=["decree_id"],
    )
    open_tallies = StoredTable(
        spark,
        f"{output}/open_tallies",
        f"{_TIMED_BALLOT_SCHEMA}, n_voters INT, val BIGINT, voter STRING, answered_at TIMESTAMP",
    )
    watermark = LogWatermark(spark, output, "received_at", strict)
    closes_at = F.col("deadline") + F.lit(lateness)
    is_valid = is_on_time_vote() & (F.col("received_at") < closes_at)
    arrival = F.unix_micros("received_at")

    def announce_decisions(batch: DataFrame, step: int) -> None:
        min_valid_arrival, max_arrival = batch.agg(
            F.min(F.when(is_valid, arrival)), F.max(arrival)
        ).first()
        if (
            None not in (min_valid_arrival, position := watermark.position())
            and min_valid_arrival <= position
        ):
            watermark.report("they may change which majority came first")
        new_votes = batch.filter(is_valid)
        pending_votes = open_tallies.read().union(
            new_votes.select(*TALLY_KEY, "voter", "received_at")
        )
        # Rows that disagree on ``n_voters`` are tallied separately.
        responses = pending_votes.withColumn("stated_size", F.col("n_voters"))
        first_majorities = (
            get_quorum_times(
                responses,
                Grouping.measure(responses, *TIMED_BALLOT_KEY, "stated_size"),
                ["val"],
            )
            .groupBy("decree_id")
            .agg(
                F.expr("min(struct(answered_at AS announced_at, ballot, val)) AS first")
            )
            .select("decree_id", "first.*")
        )
        new_decisions = first_majorities.join(
            announcements.rows_for(pending_votes), "decree_id", "anti"
        )
        announcements.upsert(new_decisions, step)

        open_votes = (
            pending_votes
            if max_arrival is None
            else pending_votes.filter(F.unix_micros(closes_at) > max_arrival)
        )
        open_tallies.replace(
            open_votes.groupBy(*TALLY_KEY, "voter").agg(
                F.min("answered_at").alias("answered_at")
            ),
            step,
        )
        watermark.advance(max_arrival, step)

    return commit_batches(votes, output, watermark.commits, announce_decisions)
