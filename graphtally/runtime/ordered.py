"""Skew-tolerant window functions over ordered groups of any size."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from graphtally.runtime.scratch import save
from graphtally.runtime.sizing import get_shuffle_partitions
from graphtally.runtime.skew import Grouping

BLOCK_COLUMN = "_block"


def _before(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, -1)


def _with_unbounded_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)


class OrderedGroups:
    """Window functions over ``rows``, partitioned by ``grouping`` and sorted by ``order_by``. Tie order is undefined.

    Non-hot groups use a plain window, which sorts a whole group in one task. Hot groups are split into consecutive
    blocks by range partitioning, which handles any distribution of the sort key. Their window runs per block, and
    a second window over one summary row per block supplies the values that cross block boundaries.

    ``pre_aggregate`` reduces the rows first by grouping on a superset of the group key, as ``distinct`` does. For
    non-hot groups it shares the window's shuffle. The ``within`` columns divide each group into subgroups that are
    ordered independently. Neither these columns nor the group key may be null.
    """

    def __init__(
        self,
        rows: DataFrame,
        grouping: Grouping,
        order_by: Sequence[str],
        pre_aggregate: Callable[[DataFrame], DataFrame] = lambda rows: rows,
        within: Sequence[str] = (),
    ):
        key = [*grouping.columns, *within]
        self._block_key = [*key, BLOCK_COLUMN]
        self._order_key = (
            F.struct(*order_by) if len(order_by) > 1 else F.col(order_by[0])
        )
        self._all_parts = Window.partitionBy(*grouping.columns)
        self._in_group = Window.partitionBy(key).orderBy(*order_by)
        self._in_block = Window.partitionBy(self._block_key).orderBy(*order_by)
        self._across_blocks = Window.partitionBy(key).orderBy(BLOCK_COLUMN)

        non_hot_df, hot_df = grouping.split(rows)
        self._ordinary = pre_aggregate(non_hot_df)
        self._blocks = None
        if grouping.hot:
            ranged_df = pre_aggregate(hot_df).repartitionByRange(
                4 * get_shuffle_partitions(rows.sparkSession), *key, *order_by
            )
            # Range bounds are sampled, so materialize the block numbers to keep them stable across both reads.
            self._blocks = save(
                ranged_df.withColumn(BLOCK_COLUMN, F.spark_partition_id())
            ).rows

    def with_place(self, **max_columns: str) -> DataFrame:
        """Add ``place``, the 1-based row number within the group or subgroup, and ``size``, its row count.

        ``max_columns`` maps extra output names to columns whose maximum over the whole group is also added.
        """
        row_number = F.row_number().over(self._in_group)
        size = F.count("*").over(_with_unbounded_frame(self._in_group))
        max_exprs = {name: F.max(name).over(self._all_parts) for name in max_columns}
        aliases = {name: F.col(column) for name, column in max_columns.items()}
        non_hot_df = self._ordinary.withColumns(
            {"place": row_number.cast("long"), "size": size, **aliases}
        ).withColumns(max_exprs)
        if self._blocks is None:
            return non_hot_df
        hot_df = self._stitch(
            local={"place": F.row_number().over(self._in_block)},
            summary={
                "_rows": F.count("*"),
                **{name: F.max(column) for name, column in max_columns.items()},
            },
            carried={
                "_earlier": F.sum("_rows").over(_before(self._across_blocks)),
                "size": F.sum("_rows").over(_with_unbounded_frame(self._across_blocks)),
                **max_exprs,
            },
        )
        return non_hot_df.union(
            hot_df.withColumn("place", F.expr("place + coalesce(_earlier, 0)")).select(
                non_hot_df.columns
            )
        )

    def with_earlier_max(self, value_col: str, output_col: str) -> DataFrame:
        """Add ``output_col``, the maximum ``value_col`` over the group's preceding rows, or null if there is none."""
        non_hot_df = self._ordinary.withColumn(
            output_col, F.max(value_col).over(_before(self._in_group))
        )
        if self._blocks is None:
            return non_hot_df
        hot_df = self._stitch(
            local={output_col: F.max(value_col).over(_before(self._in_block))},
            summary={"_top": F.max(value_col)},
            carried={"_earlier": F.max("_top").over(_before(self._across_blocks))},
        )
        return non_hot_df.union(
            hot_df.withColumn(output_col, F.greatest(output_col, "_earlier")).select(
                non_hot_df.columns
            )
        )

    def with_adjacent(self, value_col: str, circular: bool = False) -> DataFrame:
        """Add ``next_<value_col>`` and ``prev_<value_col>`` from the adjacent rows. ``value_col`` must not be null.

        At group boundaries they are null or, if ``circular``, wrap around to the other end.
        """

        def lead_and_lag(
            first_col: str, last_col: str, window: WindowSpec
        ) -> tuple[Column, Column]:
            next_value = F.lead(first_col).over(window)
            prev_value = F.lag(last_col).over(window)
            if circular:
                next_value = F.coalesce(
                    next_value, F.first(first_col).over(_with_unbounded_frame(window))
                )
                prev_value = F.coalesce(
                    prev_value, F.last(last_col).over(_with_unbounded_frame(window))
                )
            return next_value, prev_value

        next_col, prev_col = output_cols = f"next_{value_col}", f"prev_{value_col}"
        non_hot_df = self._ordinary.withColumns(
            dict(zip(output_cols, lead_and_lag(value_col, value_col, self._in_group)))
        )
        if self._blocks is None:
            return non_hot_df
        hot_df = self._stitch(
            local={
                next_col: F.lead(value_col).over(self._in_block),
                prev_col: F.lag(value_col).over(self._in_block),
            },
            summary={
                "_first": F.min_by(value_col, self._order_key),
                "_last": F.max_by(value_col, self._order_key),
            },
            carried=dict(
                zip(
                    ("_after", "_before"),
                    lead_and_lag("_first", "_last", self._across_blocks),
                )
            ),
        )
        boundary_fills = {
            next_col: F.coalesce(next_col, "_after"),
            prev_col: F.coalesce(prev_col, "_before"),
        }
        return non_hot_df.union(
            hot_df.withColumns(boundary_fills).select(non_hot_df.columns)
        )

    def _stitch(
        self,
        local: dict[str, Column],
        summary: dict[str, Column],
        carried: dict[str, Column],
    ) -> DataFrame:
        """Return the hot rows with per-block ``local`` columns and ``carried`` columns derived from block summaries."""
        summary_df = self._blocks.groupBy(self._block_key).agg(
            *(column.alias(name) for name, column in summary.items())
        )
        return self._blocks.withColumns(local).join(
            summary_df.withColumns(carried), self._block_key
        )
