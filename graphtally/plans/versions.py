"""Queries on the version log."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from graphtally.jobs.versions import compact_versions, write_version_history
from graphtally.operators import replicas, versions
from graphtally.runtime.scratch import create_scratch_folder
from graphtally.sources.tables import load_table


def latest_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each record's latest value by compacting the first half of the log, then merging in the second."""
    version_log = load_table(spark, data_dir, "version_log")
    output_dir = create_scratch_folder(spark, "versions").path
    in_first_batch = F.col("seq") <= (version_log.agg(F.avg("seq")).first()[0] or 0)
    compact_versions(version_log.filter(in_first_batch), output_dir)
    return compact_versions(version_log.filter(~in_first_batch), output_dir)


def drop_stale_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep only the rows that increased their record's maximum version on arrival."""
    return versions.drop_stale_versions(load_table(spark, data_dir, "version_log"))


def version_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the history table, which gives each record's value as of any version."""
    return write_version_history(
        load_table(spark, data_dir, "version_log"),
        create_scratch_folder(spark, "versions").path,
    )


def replica_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether a majority of each record's replicas agree and, if so, the agreed version and value."""
    return replicas.reconcile_replicas(load_table(spark, data_dir, "version_log"))


def replica_repairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stale or diverged replicas with the version and value to repair them to."""
    return replicas.plan_replica_repairs(load_table(spark, data_dir, "version_log"))
