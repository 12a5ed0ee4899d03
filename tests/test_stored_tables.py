import re

import pytest
from pyspark.sql import functions as F

from graphtally.runtime.sizing import ROWS_PER_TASK_KEY
from graphtally.sources import commits
from graphtally.sources.rank_files import write_ranks
from graphtally.sources.stored import StoredTable, read_table, write_table
from tests.helpers import (
    assert_rows,
    get_physical_plan,
    collect_sorted_rows,
    settings,
    measure_shuffle_bytes,
    table,
)

SCHEMA = "name STRING, id BIGINT"


def list_subfolders(path) -> list[str]:
    return sorted(
        child.name.rsplit("-", 2)[0]
        for child in path.iterdir()
        if child.name != "_commits"
    )


def test_upserts_insert_update_and_delete_across_compactions(spark, tmp_path):
    stored_table, expected = (
        StoredTable(spark, str(tmp_path), SCHEMA, key=["id"], compact_after=2),
        {},
    )
    for step in range(8):
        changes = {
            step: f"new {step}",
            step - 1: None,
            step - 3: "gone",
            -9: f"again {step}",
        }
        changes_df = table(
            spark, SCHEMA, [(name, key) for key, name in changes.items()]
        )
        stored_table.upsert(changes_df, deleted=F.col("name") == "gone")
        expected = {
            key: name for key, name in {**expected, **changes}.items() if name != "gone"
        }
        assert_rows(
            read_table(spark, str(tmp_path)).select("id", "name"), expected.items()
        )
    assert list_subfolders(tmp_path)[0] == "00000003-snapshot"
    assert len(list(tmp_path.glob("_commits/0*"))) == len(list_subfolders(tmp_path))


def test_append_skips_replay_of_last_step_and_rejects_older_steps(spark, tmp_path):
    stored_table = StoredTable(spark, str(tmp_path), SCHEMA)
    for name, step in [("first", 1), ("by hand", None), ("replayed", 1), ("second", 2)]:
        stored_table.append(table(spark, SCHEMA, [(name, step)]), step)
    assert collect_sorted_rows(stored_table.read()) == [
        ("by hand", None),
        ("first", 1),
        ("second", 2),
    ]
    with pytest.raises(ValueError, match="already past step 1"):
        stored_table.append(table(spark, SCHEMA, []), 1)


def test_failed_write_preserves_previous_data(spark, tmp_path):
    write_table(spark.range(2), str(tmp_path))
    with pytest.raises(Exception, match="DIVIDE_BY_ZERO"):
        write_table(
            spark.range(0, 9, 1, 1).selectExpr("9 DIV (8 - id) AS id"), str(tmp_path)
        )
    assert collect_sorted_rows(read_table(spark, str(tmp_path))) == [(0,), (1,)]
    assert collect_sorted_rows(write_table(spark.range(5, 6), str(tmp_path))) == [(5,)]


def test_overwrite_preserves_preexisting_files(spark, tmp_path):
    (tmp_path / "notes.txt").write_text("keep me")
    for n_rows in range(1, 5):
        write_table(spark.range(n_rows), str(tmp_path))
    assert read_table(spark, str(tmp_path)).count() == 4
    assert len(list_subfolders(tmp_path)) == 5


def test_small_upserts_do_not_rewrite_large_snapshot(spark, tmp_path):
    stored_table = StoredTable(
        spark, str(tmp_path), SCHEMA, key=["id"], compact_after=2
    )
    stored_table.upsert(spark.range(100_000).withColumn("name", F.lit("old")))
    for step in range(6):
        stored_table.upsert(
            table(spark, SCHEMA, [(None, step), ("new", step + 1)]),
            deleted=F.isnull("name"),
        )
    assert list_subfolders(tmp_path)[:2] == ["00000000-snapshot", "00000003-digest"]
    assert collect_sorted_rows(stored_table.rows_for(spark.range(8))) == [
        ("new", 6),
        ("old", 7),
    ]


def test_key_lookup_prunes_snapshot_scan_and_avoids_shuffling_layers(spark, tmp_path):
    stored_table = StoredTable(spark, str(tmp_path), SCHEMA, key=["id"])
    unsorted_df = spark.range(2_000_000).selectExpr(
        "'old' AS name", "id * 7919 % 2000000 AS id"
    )
    stored_table.upsert(unsorted_df)
    keys_df = spark.range(5, 2_000_000, 200_001)
    matched_df = stored_table.rows_for(keys_df)
    with settings(spark, {"spark.sql.adaptive.enabled": False}):
        assert len(matched_df.collect()) == 10
    snapshot_scan = (
        matched_df._jdf.queryExecution().executedPlan().collectLeaves().head()
    )
    assert 10 < snapshot_scan.metrics().apply("numOutputRows").value() <= 250_000

    stored_table.upsert(
        unsorted_df.filter("id % 2 = 0").withColumn("name", F.lit("new"))
    )
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": -1}):
        matched_df = stored_table.rows_for(keys_df)
        plan = get_physical_plan(matched_df)
        assert_rows(
            matched_df,
            [("old" if row.id % 2 else "new", row.id) for row in keys_df.collect()],
        )
    semi_joined_scans = re.findall(
        r"BroadcastHashJoin.*LeftSemi.*\n(?:.*(?:Project|Filter) .*\n)*.*FileScan", plan
    )
    assert len(semi_joined_scans) == plan.count("FileScan") / 2 == 3


def test_unmatched_snapshot_rows_are_not_shuffled_when_keys_exceed_broadcast_limit(
    spark, tmp_path
):
    stored_table = StoredTable(spark, str(tmp_path), SCHEMA, key=["id"])
    n_rows = 100_000
    stored_table.upsert(spark.range(n_rows).selectExpr("string(id) AS name", "id"))
    changes_df = spark.range(0, n_rows + 1000, 100).withColumn("name", F.lit("new"))
    stored_table.upsert(changes_df, deleted=F.expr("id % 200 = 0"))
    expected = [(str(key), key) for key in range(n_rows) if key % 100]
    expected += [("new", key) for key in range(100, n_rows + 1000, 200)]
    keys_df = spark.range(0, n_rows + 1000, 50).selectExpr("int(id) AS id")
    expected_matches = [(name, key) for name, key in expected if key % 50 == 0]
    with settings(
        spark, {ROWS_PER_TASK_KEY: 100, "spark.sql.autoBroadcastJoinThreshold": -1}
    ):
        assert (
            0
            < measure_shuffle_bytes(
                spark, lambda: assert_rows(stored_table.read(), expected)
            )
            < 3 * n_rows
        )
        assert (
            0
            < measure_shuffle_bytes(
                spark,
                lambda: assert_rows(stored_table.rows_for(keys_df), expected_matches),
            )
            < 3 * n_rows
        )


def test_commit_listing_is_cached_until_another_writer_commits(
    spark, tmp_path, monkeypatch
):
    list_calls = []
    original_list_names = commits.list_names
    monkeypatch.setattr(
        commits,
        "list_names",
        lambda *args: list_calls.append(args) or original_list_names(*args),
    )
    commit_folder = commits.CommitFolder(spark, str(tmp_path))
    for step in range(1, 30):
        commit_folder.commit(commits.APPEND, lambda _: True, step)
    assert (commit_folder.last_step(), len(list_calls)) == (29, 1)
    commits.CommitFolder(spark, str(tmp_path)).commit(
        commits.APPEND, lambda _: True, 30
    )
    assert (
        commit_folder.last_step(),
        len(commit_folder.current()),
        len(list_calls),
    ) == (30, 30, 3)


def test_reading_missing_table_raises(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        read_table(spark, str(tmp_path))


def test_supports_glob_characters_in_paths(spark, tmp_path):
    path = f"{tmp_path}/my table [1] {{a,b}}"
    assert (
        collect_sorted_rows(write_table(spark.range(1), path))
        == collect_sorted_rows(read_table(spark, path))
        == [(0,)]
    )


def test_read_table_rejects_text_output(spark, tmp_path):
    write_ranks(spark.range(1).withColumn("score", F.lit(1.0)), str(tmp_path))
    with pytest.raises(ValueError, match="no Parquet table"):
        read_table(spark, str(tmp_path))
