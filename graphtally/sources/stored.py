"""Output tables in Parquet that can be replaced, appended to and upserted."""

from collections.abc import Sequence
from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from graphtally.runtime.key_filter import KeyBloomFilter
from graphtally.runtime.scratch import ScratchTable, save
from graphtally.runtime.sizing import estimated_bytes, get_rows_per_task
from graphtally.runtime.unions import union_without_partitioning
from graphtally.sources.commits import (
    APPEND,
    DIGEST,
    SNAPSHOT,
    UPSERT,
    Commit,
    CommitFolder,
)

DELETED_COLUMN = "_deleted"
KEY_METADATA_FIELD = "graphtally.key"
# Compaction rewrites the table once its upserts reach this fraction of the snapshot size.
COMPACTION_RATIO = 0.25
# Lookups push down up to this many individual keys to the Parquet reader, and a range predicate beyond that.
MAX_PUSHDOWN_KEYS = 128
# Low estimate of the stored row size, used to approximate the number of upserted keys without a count.
_BYTES_PER_ROW = 8


def _any_of(conditions: list[Column]) -> Column:
    mid = len(conditions) // 2
    return (
        _any_of(conditions[:mid]) | _any_of(conditions[mid:]) if mid else conditions[0]
    )


def _build_pushdown_filter(keys: ScratchTable, column: str) -> Column:
    """Build a predicate on ``column`` that matches all ``keys`` and can be checked against Parquet statistics."""
    if 0 < keys.count <= MAX_PUSHDOWN_KEYS:
        # Avoid IN: Parquet compares only the list's min and max values with its statistics.
        return _any_of(
            [
                F.col(column) == value
                for value in {row[column] for row in keys.rows.collect()}
            ]
        )
    return F.col(column).between(keys["low"], keys["high"])


class StoredTable:
    """A merge-on-read table stored at ``path``. The ``key`` columns, if any, must not be null.

    An upsert writes only the given rows, and reads merge them into the latest snapshot. Every write takes an
    optional ``step`` and is skipped if that step is already committed, which makes streaming sinks exactly-once.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | str,
        key: Sequence[str] = (),
        compact_after: int = 8,
    ):
        self.spark = spark
        self.commits = CommitFolder(spark, path)
        self.schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        self.key = list(key)
        self.compact_after = compact_after

    def read(self) -> DataFrame:
        """Return the rows as of this call, or an empty DataFrame if the table has never been written.

        For large upserts, a Bloom filter on their keys lets unchanged snapshot rows bypass the shuffle.
        """
        commits = self.commits.current()
        base = self._base(commits)
        upserts = self._upserts(commits)
        n_keys = sum(map(estimated_bytes, upserts)) // _BYTES_PER_ROW
        if n_keys <= get_rows_per_task(self.spark):
            return self._overlay(base, self._newest(upserts)) if upserts else base
        candidates, unchanged = KeyBloomFilter(
            reduce(DataFrame.union, upserts).select(self.key), n_keys
        ).split(base)
        return union_without_partitioning(
            unchanged, self._overlay(candidates, self._newest(upserts))
        )

    def rows_for(self, batch: DataFrame, by: Sequence[str] = ()) -> DataFrame:
        """Look up the rows whose key, or whose leading key columns ``by``, occur in ``batch``.

        The snapshot and each upsert are filtered to those keys before merging. Keys that fit in one task are
        broadcast, so the table is not shuffled, and Parquet skips files and pages whose key range does not overlap
        the batch. For larger key sets, only the rows that pass a Bloom filter on those keys are shuffled.
        """
        by, commits = list(by or self.key), self.commits.current()
        if not commits:
            return self._base(commits)
        keys = save(
            batch.select(by).dropna().distinct(),
            low=f"min({by[0]})",
            high=f"max({by[0]})",
        )
        pushdown_filter = _build_pushdown_filter(keys, by[0])
        layers = [
            layer.filter(pushdown_filter)
            for layer in [self._base(commits), *self._upserts(commits)]
        ]
        if keys.count <= get_rows_per_task(self.spark):
            lookup_keys = F.broadcast(keys.rows)
        else:
            typed_keys = keys.rows.select(
                *(
                    F.col(name).try_cast(self.schema[name].dataType).alias(name)
                    for name in by
                )
            )
            lookup_keys, bloom_filter = keys.rows, KeyBloomFilter(
                typed_keys, keys.count
            )
            layers = [bloom_filter.split(layer)[0] for layer in layers]
        base, *upserts = (layer.join(lookup_keys, by, "semi") for layer in layers)
        return (
            self._overlay(base, self._newest(upserts))
            if upserts
            else base.select(self.schema.names)
        )

    def replace(self, rows: DataFrame, step: int | None = None) -> None:
        """Overwrite the table with ``rows``. Keyed tables are range-partitioned and sorted by key."""
        rows = rows.select(self._columns())
        if self.key:
            rows = rows.repartitionByRange(*self.key).sortWithinPartitions(self.key)
        self.commits.commit(SNAPSHOT, rows.write.parquet, step)

    def append(self, rows: DataFrame, step: int | None = None) -> None:
        """Append ``rows`` to a table that has no key."""
        if self.key:
            raise ValueError("a table with a key takes upserts, not appends")
        self.commits.commit(APPEND, rows.select(self._columns()).write.parquet, step)

    def upsert(
        self, rows: DataFrame, step: int | None = None, deleted: Column | bool = False
    ) -> None:
        """Insert or update ``rows``, which must be unique by key. Keys for which ``deleted`` is true are deleted.

        Beyond ``compact_after`` upserts, they are compacted into one or, once they are large, into a new snapshot.
        """
        if not self.key:
            raise ValueError("an upsert needs a table with a key")
        changes = rows.select(
            *self._columns(), F.lit(deleted).eqNullSafe(True).alias(DELETED_COLUMN)
        )
        commits = self.commits.current()
        if not commits:
            self.replace(changes.filter(~F.col(DELETED_COLUMN)), step)
        elif len(commits) <= self.compact_after:
            self._write_upsert(changes.sortWithinPartitions(self.key), step)
        else:
            self._compact(commits, changes, step)

    def _write_upsert(self, changes: DataFrame, step: int | None) -> None:
        def write(path: str) -> bool:
            observation = Observation()
            changes.observe(observation, F.count("*").alias("rows")).write.parquet(path)
            # Commit a step even if it is empty, to record that it has completed.
            return step is not None or observation.get["rows"] > 0

        self.commits.commit(UPSERT, write, step)

    def _compact(
        self, commits: list[Commit], changes: DataFrame, step: int | None
    ) -> None:
        base = self._base(commits)
        upserts = self._upserts(commits)
        latest_changes = self._newest([*upserts, changes])
        if sum(map(estimated_bytes, upserts)) < COMPACTION_RATIO * estimated_bytes(
            base
        ):
            self.commits.commit(
                DIGEST,
                latest_changes.sortWithinPartitions(self.key).write.parquet,
                step,
            )
        else:
            self.replace(self._overlay(base, latest_changes), step)

    def _columns(self) -> list[Column]:
        # Mark key columns in the Parquet schema metadata so that ``read_table`` can infer the key.
        return [
            F.col(field.name)
            .cast(field.dataType)
            .alias(field.name, metadata={KEY_METADATA_FIELD: field.name in self.key})
            for field in self.schema
        ]

    def _base(self, commits: list[Commit]) -> DataFrame:
        paths = [
            commit.files for commit in commits if commit.kind in (SNAPSHOT, APPEND)
        ]
        if not paths:
            return self.spark.createDataFrame([], self.schema).limit(0)
        return self.spark.read.schema(self.schema).parquet(*paths)

    def _upserts(self, commits: list[Commit]) -> list[DataFrame]:
        reader = self.spark.read.schema(
            StructType(list(self.schema)).add(DELETED_COLUMN, "boolean")
        )
        return [
            reader.parquet(commit.files)
            for commit in commits
            if commit.kind in (UPSERT, DIGEST)
        ]

    def _newest(self, upserts: list[DataFrame]) -> DataFrame:
        """Return the latest row for each key across ``upserts``, which are ordered oldest first."""
        if len(upserts) == 1:
            return upserts[0]
        layers = reduce(
            DataFrame.union,
            (df.withColumn("_layer", F.lit(i)) for i, df in enumerate(upserts)),
        )
        value_columns = [name for name in upserts[0].columns if name not in self.key]
        return layers.groupBy(self.key).agg(
            *(F.max_by(name, "_layer").alias(name) for name in value_columns)
        )

    def _overlay(self, base: DataFrame, changes: DataFrame) -> DataFrame:
        unchanged = base.join(changes, self.key, "anti").select(self.schema.names)
        return union_without_partitioning(
            unchanged, changes.filter(~F.col(DELETED_COLUMN)).select(self.schema.names)
        )


def write_table(rows: DataFrame, path: str) -> DataFrame:
    """Overwrite the table at ``path`` with ``rows`` and return the stored result."""
    table = StoredTable(rows.sparkSession, path, rows.schema)
    table.replace(rows)
    return table.read()


def read_table(spark: SparkSession, path: str) -> DataFrame:
    """Read the current rows of any table written by this library, inferring its schema and key."""
    base = CommitFolder(spark, path).base()
    try:
        schema = spark.read.parquet(base.files, pathGlobFilter="*.parquet").schema
    except AnalysisException as error:
        raise ValueError(f"{base.path} holds no Parquet table") from error
    return StoredTable(
        spark,
        path,
        schema,
        [field.name for field in schema if field.metadata.get(KEY_METADATA_FIELD)],
    ).read()
