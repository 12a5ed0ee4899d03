"""Helpers for running NumPy code inside Spark tasks on batches of bounded size."""

import pickle
from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import groupby
from operator import itemgetter
from typing import Generic, TypeVar

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from graphtally.llm.arrays import from_binary, from_lists, row_groups, run_start_mask

Value = TypeVar("Value")
Columns = Sequence[np.ndarray | pa.Array | list]

# Small enough for the working arrays of a slice to fit in the CPU cache.
SLICE_BYTES = 1 << 19


class WorkerCachedModel(Generic[Value]):
    """A model of bounded size that is broadcast once, built once per Python worker and cached across tasks."""

    def __init__(self, spark: SparkSession, build: Callable[[], Value]):
        self._box = spark.sparkContext.broadcast({"build": cloudpickle.dumps(build)})

    @property
    def value(self) -> Value:
        cache = self._box.value
        if "value" not in cache:
            cache["value"] = pickle.loads(cache["build"])()
        return cache["value"]


def iter_row_slices(column: pa.Array, max_values: int = SLICE_BYTES) -> Iterator[slice]:
    """Yield row slices of at most ``max_values`` bytes or list elements of ``column``, or a single oversized row.

    A struct column is sized by its first field.
    """
    if pa.types.is_struct(column.type):
        column = column.field(0)
    _, offsets = (
        from_lists(column) if pa.types.is_list(column.type) else from_binary(column)
    )
    return row_groups(offsets, max_values)


def split_batches(
    batches: Iterable[pa.RecordBatch], column: str, max_values: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches to at most ``max_values`` bytes or list elements of ``column`` each, or a single oversized row."""
    for batch in batches:
        for row_slice in iter_row_slices(batch[column], max_values):
            yield batch[row_slice]


def split_batches_by_key(
    batches: Iterable[pa.RecordBatch], *key_cols: str
) -> Iterator[tuple[tuple, pa.RecordBatch]]:
    """Split batches wherever the values of ``key_cols`` change, and yield ``(key, batch)`` pairs."""
    for batch in batches:
        columns = [batch[name].to_numpy(zero_copy_only=False) for name in key_cols]
        starts = np.flatnonzero(
            np.logical_or.reduce([run_start_mask(column) for column in columns])
        ).tolist()
        for start, end in zip(starts, [*starts[1:], len(batch)]):
            yield tuple(column[start] for column in columns), batch[start:end]


def iter_sorted_groups(
    batches: Iterable[pa.RecordBatch], *key_cols: str
) -> Iterator[tuple[tuple, pa.RecordBatch]]:
    """Yield each key with all its rows, from batches sorted by ``key_cols``. The caller must bound the group size."""
    for key, parts in groupby(split_batches_by_key(batches, *key_cols), itemgetter(0)):
        yield key, pa.concat_batches([part for _, part in parts])


def _to_arrow_columns(columns: Columns, schema: pa.Schema) -> list[pa.Array]:
    return [
        (
            column.cast(field.type)
            if isinstance(column, pa.Array)
            else pa.array(column, field.type)
        )
        for column, field in zip(columns, schema, strict=True)
    ]


def _release_unused_memory() -> None:
    """Release unused Arrow memory, so that reused workers do not stay at peak usage while the executor heap grows."""
    for pool in (pa.default_memory_pool(), pa.system_memory_pool()):
        pool.release_unused()


def map_batches(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterator[Columns]],
    schema: str,
) -> DataFrame:
    """Apply ``mapInArrow`` with a function that yields plain columns in ``schema`` order."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for columns in func(batches):
            yield pa.record_batch(
                _to_arrow_columns(columns, arrow_schema), schema=arrow_schema
            )
        _release_unused_memory()

    return df.mapInArrow(run, schema)


def with_computed_columns(
    df: DataFrame, input_col: Column, func: Callable[[pa.Array], Columns], schema: str
) -> DataFrame:
    """Add or replace the columns in ``schema`` by applying ``func`` to slices of ``input_col``.

    Only ``input_col`` is serialized to the Python workers.
    """
    result_type = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(result_type)

    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for row_slice in iter_row_slices(batch):
                yield pa.StructArray.from_arrays(
                    _to_arrow_columns(func(batch[row_slice]), arrow_schema),
                    arrow_schema.names,
                )
        _release_unused_memory()

    # Mark the UDF nondeterministic, or a filter on its result is pushed below the projection and it runs twice.
    compute_udf = F.arrow_udf(run, result_type).asNondeterministic()
    struct_col = result_type.names[0]
    return df.withColumn(struct_col, compute_udf(input_col)).withColumns(
        {name: F.col(struct_col)[name] for name in result_type.names}
    )
