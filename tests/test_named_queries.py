"""Compare named queries with their reference SQL and check their physical plans."""

import importlib
import importlib.util
import re

import pytest
from pyspark.sql import DataFrame, DataFrameWriter

from graphtally.plans.catalog import named_queries
from tests.helpers import (
    assert_matches_sql,
    data_dir,
    get_physical_plan,
    collect_sorted_rows,
    settings,
)

QUERIES = named_queries()


def get_reference_sql(name: str) -> str | None:
    module = f"{QUERIES[name].__module__}_sql"
    return (
        getattr(importlib.import_module(module), name.upper(), None)
        if importlib.util.find_spec(module)
        else None
    )


QUERIES_WITH_SQL = [name for name in QUERIES if get_reference_sql(name)]


def assert_scalable_plan(df: DataFrame) -> None:
    """Assert that the plan has no cross joins, Python UDFs or single-partition shuffles, except of partial aggregates."""
    plan = get_physical_plan(df)
    assert not re.search("CartesianProduct|BroadcastNestedLoopJoin|EvalPython", plan)
    for child_node in re.findall(r"Exchange SinglePartition.*\n(.*)", plan):
        assert "partial_" in child_node


@pytest.fixture(autouse=True)
def check_every_written_plan(monkeypatch):
    original_write = DataFrameWriter.parquet

    def check_and_write(writer, path):
        assert_scalable_plan(writer._df)
        original_write(writer, path)

    monkeypatch.setattr(DataFrameWriter, "parquet", check_and_write)


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_matches_sql_on_sample_tables(spark, name):
    assert_matches_sql(
        QUERIES[name](spark, data_dir("sf0.001")),
        data_dir("sf0.001"),
        get_reference_sql(name),
    )


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_matches_sql_on_dirty_tables_with_hot_keys(spark, as_if_large, dirty_dir, name):
    result = QUERIES[name](spark, dirty_dir)
    assert_scalable_plan(result)
    assert_matches_sql(result, dirty_dir, get_reference_sql(name), must_have_rows=True)


@pytest.mark.parametrize(
    "name",
    ["out_degrees", "symmetrize", "ring_links", "window_peaks", "unpromised_votes"],
)
def test_uses_single_shuffle_without_skew(spark, name):
    assert (
        get_physical_plan(QUERIES[name](spark, data_dir("sf0.001"))).count("Exchange")
        == 1
    )


def test_filters_and_projections_are_pushed_down(spark):
    with settings(spark, {"spark.sql.maxMetadataStringLength": 1000}):
        assert "GreaterThanOrEqual(weight,0.0)" in get_physical_plan(
            QUERIES["out_degrees"](spark, data_dir("sf0.001"))
        )
        assert "received_at" not in get_physical_plan(
            QUERIES["ballot_outcomes"](spark, data_dir("sf0.001"))
        )


@pytest.mark.parametrize("name", QUERIES)
def test_empty_input_returns_no_rows_or_one_row_of_zeros(spark, empty_dir, name):
    result = QUERIES[name](spark, empty_dir)
    is_summary = name in ("l1_distance", "link_graph_profile", "approx_graph_size")
    assert collect_sorted_rows(result) == (
        [(0,) * len(result.columns)] if is_summary else []
    )
