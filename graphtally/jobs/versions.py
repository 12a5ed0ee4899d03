"""Jobs that maintain tables derived from a version log."""

from pyspark.sql import DataFrame, SparkSession

from graphtally.operators.versions import get_latest_value_updates, version_history
from graphtally.sources.stored import StoredTable, write_table


def latest_value_table(spark: SparkSession, output: str) -> StoredTable:
    """Return the ``latest`` table, which holds each record's latest value."""
    schema = "record_id BIGINT, version_no BIGINT, val BIGINT, seq BIGINT"
    return StoredTable(spark, f"{output}/latest", schema, key=["record_id"])


def merge_versions(
    table: StoredTable, versions: DataFrame, step: int | None = None
) -> None:
    """Upsert into ``table`` the records whose latest value is changed by ``versions``."""
    table.upsert(get_latest_value_updates(table.rows_for(versions), versions), step)


def compact_versions(versions: DataFrame, output: str) -> DataFrame:
    """Merge version log rows into the ``latest`` table, creating it if needed, and return the table.

    Rows may be duplicated or arrive out of order. Only records whose latest value changes are written.
    """
    table = latest_value_table(versions.sparkSession, output)
    merge_versions(table, versions)
    return table.read()


def write_version_history(versions: DataFrame, output: str) -> DataFrame:
    """Overwrite the ``history`` table with the version history derived from the log, and return it."""
    return write_table(version_history(versions), f"{output}/history")
