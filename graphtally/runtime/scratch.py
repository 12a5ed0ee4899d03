"""Scratch tables in the cluster's shared checkpoint directory.

Iterative jobs write each state as Parquet and read it back. This truncates the lineage, limits the cost of a lost
executor to one iteration, and gives the optimizer actual sizes instead of estimates that multiply with every self-join.
"""

import tempfile
import warnings
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from dataclasses import dataclass
from functools import cache, reduce
from typing import Any

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from graphtally.runtime.folders import ManagedFolder

# Scratch tables hold mostly unique ids and scores, which do not benefit from dictionary encoding.
_WRITE_OPTIONS = {
    "parquet.enable.dictionary": "false",
    "mapreduce.fileoutputcommitter.marksuccessfuljobs": "false",
}

_application_folders: dict[tuple[str, str], ManagedFolder] = {}
_current_scope: ContextVar[ManagedFolder | None] = ContextVar(
    "scratch_scope", default=None
)


@cache
def _create_local_temp_folder() -> str:
    return f"file:{tempfile.mkdtemp(prefix='graphtally-')}"


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a session on one machine may leave it unset."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if sc.master.startswith("local"):
        return checkpoint_dir or _create_local_temp_folder()
    if not checkpoint_dir:
        raise ValueError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    if checkpoint_dir.startswith("file:"):
        warnings.warn(
            f"{checkpoint_dir} must be the same mounted folder on every machine",
            stacklevel=1,
        )
    return checkpoint_dir


def create_scratch_folder(spark: SparkSession, label: str) -> ManagedFolder:
    """Create a shared folder that is deleted when the enclosing ``scratch_scope``, or else the application, ends."""
    checkpoint_dir = get_checkpoint_dir(spark)
    app_key = (spark.sparkContext.applicationId, checkpoint_dir)
    if app_key not in _application_folders:
        folder = ManagedFolder(spark, checkpoint_dir, "graphtally")
        folder.remove_at_exit()
        _application_folders[app_key] = folder
    return ManagedFolder(
        spark, (_current_scope.get() or _application_folders[app_key]).path, label
    )


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete all scratch tables created inside the block on exit. Results must be written or consumed before then."""
    folder = create_scratch_folder(spark, "scope")
    token = _current_scope.set(folder)
    try:
        yield
    finally:
        _current_scope.reset(token)
        folder.remove()


@dataclass(frozen=True)
class ScratchTable:
    """A scratch table, with the row count and metrics observed while it was written."""

    rows: DataFrame
    count: int
    metrics: dict[str, Any]
    folder: ManagedFolder

    def __getitem__(self, metric: str) -> Any:
        return self.metrics[metric]

    def discard(self) -> None:
        """Delete the table's files. ``rows`` cannot be read afterwards."""
        self.folder.remove()


def save(
    rows: DataFrame,
    keep: list[str] | None = None,
    only: str | None = None,
    **metrics: str,
) -> ScratchTable:
    """Write ``rows`` to a scratch table, optionally filtering by ``only`` and selecting the ``keep`` columns.

    ``metrics`` are SQL aggregates over the unfiltered ``rows``. They are observed during the write, so a loop can
    check for convergence without running another job.
    """
    spark = rows.sparkSession
    folder = create_scratch_folder(spark, "table")
    observation = Observation()
    metrics["count"] = f"count_if({only})" if only else "count(*)"
    observed_df = rows.observe(
        observation, *(F.expr(f"{sql} AS {name}") for name, sql in metrics.items())
    )
    if only:
        observed_df = observed_df.filter(only)
    if keep:
        observed_df = observed_df.select(keep)
    observed_df.write.options(**_WRITE_OPTIONS).parquet(folder.path)
    values = dict(observation.get)
    return ScratchTable(
        spark.read.schema(observed_df.schema).parquet(folder.path),
        values.pop("count"),
        values,
        folder,
    )


class IterationResults:
    """Accumulates per-iteration results, periodically compacting them into one table to bound the plan size."""

    def __init__(self, max_parts: int = 16):
        self._parts: list[tuple[DataFrame, ScratchTable]] = []
        self._most_parts = max_parts

    def add(self, rows: DataFrame, source: ScratchTable) -> None:
        """Add ``rows``, which are read from ``source``. Source tables from earlier calls may be deleted."""
        if len(self._parts) >= self._most_parts:
            compacted = save(self.rows())
            for _, table in self._parts:
                table.discard()
            self._parts = [(compacted.rows, compacted)]
        self._parts.append((rows, source))

    def rows(self, *extra_dfs: DataFrame) -> DataFrame:
        """Return the union of all results added so far and ``extra_dfs``."""
        return reduce(DataFrame.union, [*(rows for rows, _ in self._parts), *extra_dfs])
