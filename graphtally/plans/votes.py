"""Queries on the Paxos promise and vote logs."""

from pyspark.sql import DataFrame, SparkSession

from graphtally.jobs.decrees import plan_retries, settle_decrees, tally_votes
from graphtally.operators import decrees, quorums, sketches, vote_audits
from graphtally.runtime.scratch import create_scratch_folder
from graphtally.sources.tables import load_table, table_path

TRIED_TIMERS_MS = (1000, 1500, 3000, 5000, 10000)


def quorum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the values that reached a majority quorum, ignoring deadlines."""
    return quorums.quorum(load_table(spark, data_dir, "votes"))


def quorum_by_deadline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the values that reached a majority quorum before the deadline, with the decision time."""
    return tally_votes(
        load_table(spark, data_dir, "votes"), create_scratch_folder(spark, "tally").path
    )


def ballot_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each ballot as ``decided``, ``too_late``, ``split`` or ``too_few``."""
    return quorums.ballot_outcomes(load_table(spark, data_dir, "votes"))


def timer_what_if(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the ballots that would be decided with timeouts of 1 to 10 seconds, grouped by number of voters."""
    return quorums.simulate_timeouts(
        load_table(spark, data_dir, "votes"), TRIED_TIMERS_MS
    )


def proposal_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the proposers that received a quorum of promises before the deadline, and the value each must propose."""
    return decrees.proposal_values(load_table(spark, data_dir, "prepare_replies"))


def decree_decisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the table of each decree's earliest decision."""
    replies_path = table_path(data_dir, "prepare_replies")
    votes_path = table_path(data_dir, "votes")
    return settle_decrees(
        spark, replies_path, votes_path, create_scratch_folder(spark, "decrees").path
    )


def decree_retry_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the next ballot number and the accepted value to carry over for each undecided decree."""
    replies_path = table_path(data_dir, "prepare_replies")
    votes_path = table_path(data_dir, "votes")
    return plan_retries(
        spark, replies_path, votes_path, create_scratch_folder(spark, "decrees").path
    )


def conflicting_decisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the decrees for which more than one value was decided."""
    return vote_audits.find_conflicting_decisions(load_table(spark, data_dir, "votes"))


def unpromised_votes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the votes whose ballot does not match the voter's highest promise at the time."""
    return vote_audits.unpromised_votes(
        load_table(spark, data_dir, "prepare_replies"),
        load_table(spark, data_dir, "votes"),
    )


def stale_promises(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the promises made for a ballot no higher than one the voter had already promised."""
    return vote_audits.find_stale_promises(
        load_table(spark, data_dir, "prepare_replies")
    )


def forgotten_votes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the prepare replies that fail to report the voter's highest prior vote."""
    return vote_audits.find_unreported_votes(
        load_table(spark, data_dir, "prepare_replies"),
        load_table(spark, data_dir, "votes"),
    )


def overtaken_ballots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ballots preempted by a higher ballot for the same decree."""
    return vote_audits.find_preempted_ballots(
        load_table(spark, data_dir, "prepare_replies"),
        load_table(spark, data_dir, "votes"),
    )


def proposal_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ballots that received votes for a value other than the one inherited from a prior ballot."""
    return vote_audits.audit_proposals(
        load_table(spark, data_dir, "prepare_replies"),
        load_table(spark, data_dir, "votes"),
    )


def voter_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the ballots in which each voter voted, voted on time, or voted for multiple values."""
    return vote_audits.compute_voter_stats(load_table(spark, data_dir, "votes"))


def approx_vote_wait_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each voter's median and tail response latency."""
    return sketches.approx_latency_quantiles(load_table(spark, data_dir, "votes"))
