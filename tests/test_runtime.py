"""Tests for scratch tables, salted joins and skew-aware window functions."""

import os
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from graphtally.operators.decrees import prepared_ballots
from graphtally.runtime.ordered import OrderedGroups
from graphtally.runtime.scratch import save, scratch_scope, get_checkpoint_dir
from graphtally.runtime.sizing import ROWS_PER_TASK_KEY
from graphtally.runtime.skew import SALT_COLUMN, Grouping
from graphtally.sources.tables import load_table
from tests.helpers import collect_sorted_rows, settings


def exists(scratch_table) -> bool:
    return os.path.exists(urlparse(scratch_table.folder.path).path)


@pytest.fixture
def skewed(spark):
    """Yield a DataFrame with a third of its rows on key 0 and unique `turn` values whose gaps grow to 64-bit scale."""
    df = spark.range(0, 6000, 1, 8).selectExpr(
        "if(id % 3 = 0, 0, id % 997) AS key",
        "id * id * id * id * id AS turn",
        "bigint(hash(id)) AS value",
    )
    with settings(spark, {ROWS_PER_TASK_KEY: 200}):
        yield df


def test_scratch_tables_are_written_to_checkpoint_dir(spark):
    scratch_table = save(
        spark.range(5).withColumn("extra", F.lit(2)), keep=["id"], total="sum(extra)"
    )
    assert (scratch_table.count, scratch_table.metrics, scratch_table.rows.columns) == (
        5,
        {"total": 10},
        ["id"],
    )
    assert scratch_table.folder.path.startswith(get_checkpoint_dir(spark)) and exists(
        scratch_table
    )
    scratch_table.discard()
    assert not exists(scratch_table)


def test_scratch_scope_deletes_only_its_own_tables(spark):
    unscoped_table = save(spark.range(3))
    with scratch_scope(spark):
        scoped_table = save(spark.range(3))
    assert exists(unscoped_table) and not exists(scoped_table)


def test_cluster_requires_checkpoint_dir():
    cluster = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(cluster)


def test_local_checkpoint_dir_on_cluster_warns():
    cluster = SimpleNamespace(
        conf={"spark.checkpoint.dir": "file:/mnt/x"},
        sparkContext=SimpleNamespace(master="yarn"),
    )
    with pytest.warns(UserWarning, match="every machine"):
        assert get_checkpoint_dir(cluster) == "file:/mnt/x"


def test_detects_only_hot_keys(skewed):
    grouping = Grouping.measure(skewed, "key")
    assert collect_sorted_rows(
        skewed.filter(grouping.is_hot()).select("key").distinct()
    ) == [(0,)]
    assert not Grouping.measure(skewed, "turn").hot


def test_salting_distributes_duplicate_rows(skewed):
    duplicates_df = skewed.select("key")
    grouping = Grouping.measure(duplicates_df, "key")
    max_bucket_size = (
        grouping.scatter(duplicates_df)
        .groupBy(grouping.salted_columns)
        .count()
        .agg(F.max("count"))
        .first()[0]
    )
    assert max_bucket_size < 2000 / 3


@pytest.mark.parametrize("how", ["inner", "left", "semi", "anti"])
def test_salted_join_matches_unsalted_join(spark, skewed, how):
    lookup_df = spark.range(0, 997, 2).selectExpr("int(id) AS key", "-id AS looked_up")
    joined_df = Grouping.measure(skewed, "key").join(skewed, lookup_df, how)
    assert collect_sorted_rows(joined_df) == collect_sorted_rows(
        skewed.join(lookup_df, "key", how)
    )


def test_salt_count_scales_with_key_frequency_for_many_hot_keys(spark):
    df = spark.range(0, 90_000, 1, 4).selectExpr(
        "if(id < 30000, -1, id % 1500) AS key", "id"
    )
    with settings(spark, {ROWS_PER_TASK_KEY: 20, "spark.sql.shuffle.partitions": 4000}):
        grouping = Grouping.measure(df, "key")
    salt_counts = dict(
        grouping.scatter(df).groupBy("key").agg(F.count_distinct(SALT_COLUMN)).collect()
    )
    assert salt_counts.pop(-1) > 5000
    assert (
        len(salt_counts) == 1500
        and 8 <= min(salt_counts.values()) <= max(salt_counts.values()) <= 16
    )
    assert grouping.join(df, df.select("key").distinct()).count() == 90_000


def test_detects_hot_key_in_highly_compressed_file(spark, tmp_path):
    spark.range(0, 2_000_000, 1, 1).selectExpr("7L AS key").write.parquet(
        f"{tmp_path}/keys"
    )
    assert (
        sum(file.stat().st_size for file in tmp_path.glob("keys/*.parquet")) < 100_000
    )
    assert Grouping.measure(spark.read.parquet(f"{tmp_path}/keys"), "key").hot


@pytest.mark.parametrize(
    "limit, partitions, hot_keys",
    [(200, 8, 1), (1, 1000, 997)],
    ids=["one_hot", "all_hot"],
)
def test_skew_aware_windows_match_native_windows(
    spark, skewed, limit, partitions, hot_keys
):
    with settings(
        spark, {ROWS_PER_TASK_KEY: limit, "spark.sql.shuffle.partitions": partitions}
    ):
        grouping = Grouping.measure(skewed, "key")
    assert len(grouping.hot) == hot_keys
    groups = OrderedGroups(skewed.union(skewed), grouping, ["turn"], DataFrame.distinct)
    window = Window.partitionBy("key").orderBy("turn")
    unbounded_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    next_value = F.lead("value").over(window)
    prev_value = F.lag("value").over(window)

    def collect_expected(*columns):
        return collect_sorted_rows(skewed.select("*", *columns))

    assert collect_sorted_rows(groups.with_place()) == collect_expected(
        F.row_number().over(window), F.count("*").over(unbounded_window)
    )
    assert collect_sorted_rows(
        groups.with_earlier_max("value", "top")
    ) == collect_expected(
        F.max("value").over(window.rowsBetween(Window.unboundedPreceding, -1))
    )
    assert collect_sorted_rows(groups.with_adjacent("value")) == collect_expected(
        next_value, prev_value
    )
    assert collect_sorted_rows(
        groups.with_adjacent("value", circular=True)
    ) == collect_expected(
        F.coalesce(next_value, F.first("value").over(unbounded_window)),
        F.coalesce(prev_value, F.last("value").over(unbounded_window)),
    )


def test_row_numbers_are_per_subgroup_and_max_is_per_key(skewed):
    df = skewed.withColumn("part", F.expr("pmod(value, 3)"))
    subgroups = OrderedGroups(
        df, Grouping.measure(df, "key"), ["turn"], within=["part"]
    )
    subgroup_window = Window.partitionBy("key", "part")
    expected_df = df.select(
        "*",
        F.row_number().over(subgroup_window.orderBy("turn")),
        F.count("*").over(subgroup_window),
        F.max("value").over(Window.partitionBy("key")),
    )
    assert collect_sorted_rows(
        subgroups.with_place(top="value")
    ) == collect_sorted_rows(expected_df)


def test_staged_aggregates_of_hot_and_non_hot_keys_can_be_joined_twice(
    spark, as_if_large, dirty_dir
):
    replies_df = load_table(spark, dirty_dir, "prepare_replies")
    votes_df = load_table(spark, dirty_dir, "votes")
    prepared_df = prepared_ballots(replies_df)
    combined_df = votes_df.select(prepared_df.columns).union(
        replies_df.select(prepared_df.columns)
    )
    prepared_rows = set(collect_sorted_rows(prepared_df))
    expected = [row for row in collect_sorted_rows(combined_df) if row in prepared_rows]
    assert (
        collect_sorted_rows(combined_df.join(prepared_df, prepared_df.columns, "semi"))
        == expected
    )
