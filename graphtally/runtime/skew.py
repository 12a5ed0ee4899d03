"""Detect hot keys that are too large for one task, and salt joins on them to avoid skew."""

import math
from collections import defaultdict
from collections.abc import Callable, Iterable, Mapping
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from graphtally.runtime.scratch import ScratchTable
from graphtally.runtime.sizing import get_rows_per_task, get_shuffle_partitions
from graphtally.runtime.unions import union_without_partitioning

SALT_COLUMN = "_salt"
_SAMPLED_ROWS_AT_LIMIT = 100
_SHARDS_PER_PARTITION = 8


def _collect_hot_key_candidates(
    counts_df: DataFrame, threshold: float
) -> dict[int | None, int]:
    """Collect the ``key, count`` rows that may be hot, plus the total under the null key if present.

    A hot key fills more than half an average partition, so there are fewer hot keys than twice the partition count.
    """
    max_hot_keys = 2 * get_shuffle_partitions(counts_df.sparkSession)
    return dict(
        counts_df.filter(f"key IS NULL OR count > {threshold}")
        .orderBy(F.desc("count"))
        .take(max_hot_keys + 1)
    )


@dataclass(frozen=True)
class Grouping:
    """Key columns, and a mapping from each hot key's hash to the number of shards its rows are salted across.

    A key is hot if it exceeds both the rows-per-task limit and half an average shuffle partition.
    The set of hot keys affects only where rows are processed, never the result, so a grouping measured on a
    raw table can be reused for any table filtered or deduplicated from it.
    """

    columns: tuple[str, ...]
    types: tuple[str, ...]
    hot: Mapping[int, int]

    @classmethod
    def measure(cls, source: DataFrame | ScratchTable, *columns: str) -> "Grouping":
        """Detect hot keys from a small sample. A scratch table is not scanned if all its rows fit in one task."""
        keys_df = (source.rows if isinstance(source, ScratchTable) else source).select(
            *columns
        )
        limit = get_rows_per_task(keys_df.sparkSession)
        if isinstance(source, ScratchTable) and source.count <= limit:
            return cls._of_sizes(keys_df, {}, source.count)
        fraction = min(1.0, _SAMPLED_ROWS_AT_LIMIT / limit)
        sample_df = keys_df.sample(fraction, seed=0).select(
            F.xxhash64(*columns).alias("key")
        )
        key_counts = _collect_hot_key_candidates(
            sample_df.rollup("key").count(), limit * fraction
        )
        total_rows = key_counts.pop(None, 0)
        return cls._of_sizes(keys_df, key_counts, total_rows)

    @classmethod
    def from_counts(
        cls, counts_df: DataFrame, total_rows: int, max_count: int, *columns: str
    ) -> "Grouping":
        """Detect hot keys from a per-key ``count`` column, given the total row count and the largest per-key count."""
        limit = get_rows_per_task(counts_df.sparkSession)
        key_counts = (
            _collect_hot_key_candidates(
                counts_df.select(F.xxhash64(*columns).alias("key"), "count"), limit
            )
            if max_count > limit
            else {}
        )
        return cls._of_sizes(counts_df.select(*columns), key_counts, total_rows)

    @classmethod
    def _of_sizes(
        cls, keys_df: DataFrame, key_counts: Mapping[int, int], total_rows: int
    ) -> "Grouping":
        num_partitions = get_shuffle_partitions(keys_df.sparkSession)
        partitions_per_key = {
            key: num_partitions * count / total_rows
            for key, count in key_counts.items()
        }
        # Round up to powers of two, so that any number of hot keys needs only a few IN lists.
        shard_counts = {
            key: 1 << math.ceil(math.log2(_SHARDS_PER_PARTITION * n))
            for key, n in partitions_per_key.items()
            if n > 0.5
        }
        return cls(*zip(*keys_df.dtypes), shard_counts)

    @property
    def salted_columns(self) -> list[str]:
        """The join key between ``scatter`` and ``replicate`` results."""
        return [*self.columns, SALT_COLUMN] if self.hot else list(self.columns)

    def _is_among(self, hashes: Iterable[int]) -> Column:
        # Equal numbers of different widths hash differently, so cast the keys to the types they were measured with.
        key_sql = ", ".join(
            f"try_cast(`{name}` AS {data_type})"
            for name, data_type in zip(self.columns, self.types)
        )
        return F.expr(
            f"xxhash64({key_sql}) IN ({', '.join(f'{key}L' for key in sorted(hashes))})"
        )

    def is_hot(self) -> Column:
        """Return whether a row's key is hot. The result is never null."""
        return self._is_among(self.hot) if self.hot else F.lit(False)

    def shards(self) -> Column:
        """Return the number of shards for a row's key, which is 1 unless the key is hot."""
        keys_by_shard_count = defaultdict(list)
        for key, shard_count in self.hot.items():
            keys_by_shard_count[shard_count].append(key)
        return F.coalesce(
            *(
                F.when(self._is_among(keys), shard_count)
                for shard_count, keys in keys_by_shard_count.items()
            ),
            F.lit(1),
        )

    def split(
        self, df: DataFrame, num_partitions: int | None = None
    ) -> tuple[DataFrame, DataFrame]:
        """Split ``df`` into non-hot rows, repartitioned by key, and hot rows, which are not shuffled.

        ``num_partitions`` overrides the session's shuffle partition count.
        """
        is_hot = self.is_hot()
        repartition_args = (
            (num_partitions, *self.columns) if num_partitions else self.columns
        )
        return df.filter(~is_hot).repartition(*repartition_args), df.filter(is_hot)

    def aggregate(
        self,
        df: DataFrame,
        agg_fn: Callable[[DataFrame], DataFrame],
        num_partitions: int | None = None,
    ) -> DataFrame:
        """Apply ``agg_fn``, a chain of aggregations that all group by at least this key.

        Non-hot keys are shuffled once for the whole chain. Hot keys are shuffled by each stage's finer-grained key.
        """
        non_hot_df, hot_df = self.split(df, num_partitions)
        return (
            union_without_partitioning(agg_fn(non_hot_df), agg_fn(hot_df))
            if self.hot
            else agg_fn(non_hot_df)
        )

    def scatter(self, df: DataFrame) -> DataFrame:
        """Add a salt column that distributes the rows of hot keys across shards.

        The salt includes the input partition id, so that duplicate rows are also spread out. Unlike a random salt,
        it is deterministic across task retries.
        """
        if not self.hot:
            return df
        salt = F.pmod(
            F.hash(*df.columns).cast("long") + F.spark_partition_id(), self.shards()
        ).cast("int")
        return df.withColumn(SALT_COLUMN, F.when(self.is_hot(), salt).otherwise(0))

    def replicate(self, lookup_df: DataFrame) -> DataFrame:
        """Replicate each hot key's row once per salt value."""
        if not self.hot:
            return lookup_df
        return lookup_df.withColumn(
            SALT_COLUMN, F.explode(F.sequence(F.lit(0), self.shards() - 1))
        )

    def join(
        self, df: DataFrame, lookup_df: DataFrame, how: str = "inner"
    ) -> DataFrame:
        """Join ``df`` to a ``lookup_df`` with few rows per key, salting hot keys.

        ``how`` must be inner, left, semi or anti.
        """
        if how not in ("inner", "left", "semi", "anti"):
            raise ValueError(f"a salted join cannot be of type {how!r}")
        return (
            self.scatter(df)
            .join(self.replicate(lookup_df), self.salted_columns, how)
            .drop(SALT_COLUMN)
        )

    def on(self, *columns: str) -> "Grouping":
        """Return a copy of this grouping with different key column names."""
        return replace(self, columns=columns)


def join_scratch_table(
    df: DataFrame, table: ScratchTable, join_key: str, how: str = "inner"
) -> DataFrame:
    """Join ``df`` to a scratch table, using a broadcast join if it fits in one task and a salted join otherwise."""
    if table.count <= get_rows_per_task(df.sparkSession):
        return df.join(F.broadcast(table.rows), join_key, how)
    return Grouping.measure(df, join_key).join(df, table.rows, how)
