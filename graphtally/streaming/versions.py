"""Streaming jobs over the version log."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from graphtally.jobs.versions import latest_value_table, merge_versions
from graphtally.operators.versions import drop_stale_versions
from graphtally.runtime.scratch import save
from graphtally.runtime.skew import Grouping
from graphtally.sources.stored import StoredTable
from graphtally.streaming.batches import commit_batches
from graphtally.streaming.order import LogWatermark

REPLICA_KEY = ["record_id", "replica_no"]


def stream_latest_value(versions: DataFrame, output: str) -> DataStreamWriter:
    """Maintain each record's latest value in the ``latest`` table, regardless of the order in which versions arrive.

    The table itself is the state, so the stream can continue from a backfill done with ``compact_versions``.
    """
    latest = latest_value_table(versions.sparkSession, output)
    return commit_batches(
        versions, output, latest.commits, partial(merge_versions, latest)
    )


def _has_missed_fresh_rows(late_rows: DataFrame, fresh: DataFrame) -> bool:
    """Return whether any of ``late_rows`` is missing from ``fresh`` but would have been emitted in ``seq`` order."""
    emitted = fresh.join(
        late_rows.select(REPLICA_KEY).distinct(), REPLICA_KEY, "semi"
    ).select(late_rows.columns)
    return (
        not drop_stale_versions(emitted.union(late_rows), REPLICA_KEY)
        .subtract(emitted)
        .isEmpty()
    )


def stream_fresh_versions(
    versions: DataFrame, output: str, strict: bool = True
) -> DataStreamWriter:
    """Append to ``fresh`` the rows that increase a replica's highest version of a record.

    Batches must arrive in ``seq`` order, but rows may be redelivered at any time. The ``highest`` table tracks the
    highest version per record and replica. An out-of-order row that would have been fresh raises ``OutOfOrder``, or
    logs a warning if ``strict=False``.
    """
    spark = versions.sparkSession
    replica_schema = "record_id BIGINT, replica_no INT"
    fresh = StoredTable(
        spark,
        f"{output}/fresh",
        f"seq BIGINT, {replica_schema}, version_no BIGINT, val BIGINT",
    )
    highest = StoredTable(
        spark, f"{output}/highest", f"{replica_schema}, highest BIGINT", key=REPLICA_KEY
    )
    watermark = LogWatermark(spark, output, "seq", strict)

    def append_fresh_versions(batch: DataFrame, step: int) -> None:
        incoming = save(batch, fresh.schema.names, first="min(seq)", last="max(seq)")
        position = watermark.position()
        has_late_rows = (
            None not in (incoming["first"], position) and incoming["first"] <= position
        )
        if has_late_rows and _has_missed_fresh_rows(
            incoming.rows.filter(F.col("seq") <= position), fresh.read()
        ):
            watermark.report("they would have been fresh")
        with_highest = Grouping.measure(incoming, *REPLICA_KEY).join(
            incoming.rows, highest.rows_for(incoming.rows), "left"
        )
        newer_versions = with_highest.filter("version_no > coalesce(highest, 0)")
        fresh.append(drop_stale_versions(newer_versions, REPLICA_KEY), step)
        highest.upsert(
            newer_versions.groupBy(REPLICA_KEY).agg(
                F.max("version_no").alias("highest")
            ),
            step,
        )
        watermark.advance(incoming["last"], step)

    return commit_batches(versions, output, watermark.commits, append_fresh_versions)
