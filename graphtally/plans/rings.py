"""Queries on rings and ordered series."""

from pyspark.sql import DataFrame, SparkSession

from graphtally.jobs.elections import write_ring_leaders
from graphtally.operators import peaks, phases, rings
from graphtally.runtime.scratch import create_scratch_folder
from graphtally.sources.tables import load_table


def ring_leader_election(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every member of a valid ring with that ring's leader."""
    return write_ring_leaders(
        load_table(spark, data_dir, "ring_members"),
        create_scratch_folder(spark, "leaders").path,
    )


def ring_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every ring member with its successor and predecessor."""
    return rings.ring_links(load_table(spark, data_dir, "ring_members"))


def window_peaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ring members with the largest uid within four hops in either direction."""
    return peaks.window_peaks(load_table(spark, data_dir, "ring_members"), radius=4)


def ring_phase_survival(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the election phases each ring member wins, with the radius doubling every phase."""
    return phases.count_phases_won(load_table(spark, data_dir, "ring_members"))


def ring_election_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the candidate count, winner count and maximum message count per ring and election phase."""
    return phases.election_message_stats(load_table(spark, data_dir, "ring_members"))


def ring_election_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the time each valid ring takes to elect and announce its leader, given its members' channel delays."""
    return rings.election_durations(load_table(spark, data_dir, "ring_members"))


def series_peaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the events whose value exceeds those of the user's three preceding and three following events."""
    return peaks.find_series_peaks(load_table(spark, data_dir, "events"), radius=3)
