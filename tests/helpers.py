"""Helpers for building small tables and comparing results, ignoring row order and floating-point error."""

import math
import os
from collections import defaultdict
from collections.abc import Callable
from contextlib import contextmanager, suppress
from datetime import UTC, datetime, timedelta
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from graphtally.sources.tables import SCHEMAS

START_TIME = datetime(2025, 3, 1, tzinfo=UTC)
MAX_LONG, MIN_LONG = 2**63 - 1, -(2**63)


def data_dir(scale: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def at(seconds: float | None) -> datetime | None:
    return None if seconds is None else START_TIME + timedelta(seconds=seconds)


def make_arrow_table(schema: str, rows) -> pa.Table:
    """Build an Arrow table from ``rows``. ``schema`` is an input table name or a DDL string."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(SCHEMAS.get(schema, schema)))
    return pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row)) for row in rows], arrow_schema
    )


def table(spark: SparkSession, schema: str, rows) -> DataFrame:
    """Build a DataFrame from ``rows``, filling missing trailing values with null."""
    return spark.createDataFrame(make_arrow_table(schema, rows))


def ids(spark: SparkSession, values) -> DataFrame:
    return table(spark, "id BIGINT", [(value,) for value in values])


@contextmanager
def settings(spark: SparkSession, values: dict[str, object]):
    original_values = {name: spark.conf.get(name, None) for name in values}
    for name, value in values.items():
        spark.conf.set(name, str(value))
    try:
        yield
    finally:
        for name, value in original_values.items():
            spark.conf.unset(name) if value is None else spark.conf.set(name, value)


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def measure_shuffle_bytes(spark: SparkSession, action: Callable[[], object]) -> int:
    """Return the total size of the shuffle files that ``action`` writes in a local session."""
    local_dirs = (
        spark._jvm.org.apache.spark.SparkEnv.get()
        .blockManager()
        .diskBlockManager()
        .localDirsString()
    )

    def get_shuffle_file_sizes() -> dict[Path, int]:
        sizes = {}
        for path in (
            path
            for local_dir in local_dirs
            for path in Path(local_dir).glob("*/shuffle_*.data")
        ):
            with suppress(FileNotFoundError):
                sizes[path] = path.stat().st_size
        return sizes

    existing_files = get_shuffle_file_sizes()
    action()
    return sum(
        size
        for path, size in get_shuffle_file_sizes().items()
        if path not in existing_files
    )


def connect_duckdb(folder: str) -> duckdb.DuckDBPyConnection:
    connection = duckdb.connect()
    connection.execute("SET TimeZone = 'UTC'")
    for path in Path(folder).glob("*.parquet"):
        connection.execute(f"CREATE VIEW {path.stem} AS FROM '{path}'")
    return connection


def _sort_key(row: tuple) -> list:
    return [
        f"{value + 0.0:.6e}" if isinstance(value, float) else str(value)
        for value in row
    ]


def _to_tuples(result: pa.Table) -> list[tuple]:
    return list(zip(*(column.to_pylist() for column in result.columns)))


def collect_sorted_rows(df: DataFrame) -> list[tuple]:
    return sorted(_to_tuples(df.toArrow()), key=_sort_key)


def _values_match(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-15) or (
            math.isnan(a) and math.isnan(b)
        )
    return a == b


def assert_rows(df: DataFrame, expected) -> None:
    actual = collect_sorted_rows(df)
    expected = sorted(expected, key=_sort_key)
    for actual_row, expected_row in zip(actual, expected):
        assert len(actual_row) == len(expected_row) and all(
            map(_values_match, actual_row, expected_row)
        ), f"got {actual_row}, expected {expected_row}"
    assert len(actual) == len(expected)


def assert_matches_sql(
    df: DataFrame, folder: str, sql: str, must_have_rows: bool = False
) -> None:
    expected = pa.table(connect_duckdb(folder).sql(sql).arrow())
    assert expected.num_rows or not must_have_rows
    assert df.columns == expected.column_names
    for actual_field, expected_field in zip(
        to_arrow_schema(df.schema), expected.schema
    ):
        assert (
            pa.types.is_nested(actual_field.type)
            or actual_field.type == expected_field.type
        ), f"{actual_field} is not {expected_field}"
    assert_rows(df, _to_tuples(expected))


def build_adjacency_sets(edges, vertices=()) -> dict[int, set[int]]:
    """Build undirected adjacency sets from raw edge rows, with an entry for every vertex."""
    adjacency = defaultdict(set, {vertex: set() for vertex in vertices})
    for src, dst, *_ in edges:
        for endpoint, neighbour in ((src, dst), (dst, src)):
            if endpoint is not None:
                adjacency[endpoint] |= {neighbour} - {endpoint, None}
    return dict(adjacency)


def assert_maximal_independent(
    adjacency: dict[int, set[int]], in_set: dict[int, bool]
) -> None:
    assert in_set.keys() == adjacency.keys()
    for vertex, neighbours in adjacency.items():
        assert in_set[vertex] is not any(
            in_set[neighbour] for neighbour in neighbours
        ), vertex
        assert in_set[vertex] is not None
