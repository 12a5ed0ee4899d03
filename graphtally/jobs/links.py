"""Jobs that initialize and incrementally update a stored link table."""

from pyspark.sql import DataFrame, SparkSession

from graphtally.operators.link_changes import (
    LINK_KEY,
    STATE_SCHEMA,
    build_initial_state,
    get_active_links,
    compute_state_upserts,
    get_invalid_changes,
)
from graphtally.sources.stored import StoredTable
from graphtally.sources.tables import SCHEMAS


def link_state_table(spark: SparkSession, output: str) -> StoredTable:
    """Return the ``links`` table. Deleted links remain as null-weight tombstones, which ``get_active_links`` omits."""
    return StoredTable(spark, f"{output}/links", STATE_SCHEMA, key=LINK_KEY)


def init_link_table(links: DataFrame, output: str) -> None:
    """Write the ``links`` table with one row per ``(src, dst)`` pair, unless it is already initialized."""
    state = link_state_table(links.sparkSession, output)
    if not state.commits.current():
        state.replace(build_initial_state(links))


def merge_link_changes(changes: DataFrame, output: str) -> DataFrame:
    """Merge inserts, updates and deletes into the ``links`` table, and return the active links.

    Changes may be duplicated or arrive out of order. Non-delete changes with an invalid weight are written to
    ``quarantine``; if such a change is the latest for its pair, the link is treated as deleted.
    """
    spark = changes.sparkSession
    StoredTable(
        spark, f"{output}/quarantine", SCHEMAS["link_changes"], key=["seq"]
    ).upsert(get_invalid_changes(changes))
    state = link_state_table(spark, output)
    state.upsert(compute_state_upserts(state.rows_for(changes), changes))
    return get_active_links(state.read())
