"""Tests for version logs and link change feeds."""

import pytest

from graphtally.jobs.links import merge_link_changes, init_link_table
from graphtally.jobs.versions import compact_versions
from graphtally.operators.versions import drop_stale_versions, latest_value
from graphtally.plans.links_sql import MERGE_LINK_CHANGES
from graphtally.plans.versions_sql import LATEST_VALUE
from graphtally.sources.stored import read_table
from graphtally.sources.tables import load_table
from tests.helpers import assert_matches_sql, assert_rows, collect_sorted_rows, table

VERSION_LOG_ROWS = [
    (1, 1, 1, 10),
    (2, 1, 3, 30),
    (3, 1, 2, 20),
    (4, 1, 3, 31),
    (5, 1, 4, None),
    (6, 2, 0, None),
]
OVERLAPPING_BATCH_FILTERS = ["seq % 3 = 2", "seq % 3 = 0", "seq % 3 > 0", "seq % 3 = 0"]


@pytest.mark.parametrize("default", [None, -7])
def test_latest_value_selects_first_row_of_highest_version_with_non_null_value(
    spark, default
):
    assert_rows(
        latest_value(table(spark, "version_log", VERSION_LOG_ROWS), default),
        [(1, 3, 30, 2), (2, None, default, None)],
    )


def test_drop_stale_versions_keeps_only_increasing_positive_versions(spark):
    fresh_df = drop_stale_versions(
        table(spark, "version_log", VERSION_LOG_ROWS + VERSION_LOG_ROWS)
    )
    assert (
        collect_sorted_rows(drop_stale_versions(fresh_df))
        == collect_sorted_rows(fresh_df)
        == [VERSION_LOG_ROWS[0], VERSION_LOG_ROWS[1], VERSION_LOG_ROWS[4]]
    )


def test_compacting_overlapping_batches_matches_full_compaction(
    spark, dirty_dir, tmp_path
):
    for batch_filter in OVERLAPPING_BATCH_FILTERS:
        latest_df = compact_versions(
            load_table(spark, dirty_dir, "version_log").filter(batch_filter),
            str(tmp_path),
        )
    assert_matches_sql(latest_df, dirty_dir, LATEST_VALUE)


def test_merging_overlapping_batches_matches_full_merge(spark, dirty_dir, tmp_path):
    for batch_filter in OVERLAPPING_BATCH_FILTERS:
        init_link_table(load_table(spark, dirty_dir, "links"), str(tmp_path))
        merged_df = merge_link_changes(
            load_table(spark, dirty_dir, "link_changes").filter(batch_filter),
            str(tmp_path),
        )
    assert_matches_sql(merged_df, dirty_dir, MERGE_LINK_CHANGES)


def test_stale_version_does_not_restore_deleted_link(spark, tmp_path):
    init_link_table(
        table(spark, "links", [(1, 2, 1.0), (1, 3, 1.0), (1, 4, 1.0), (1, 4, 2.0)]),
        str(tmp_path),
    )
    invalid_change = (2, 1, 3, 5, False, -1.0)
    merge_link_changes(
        table(spark, "link_changes", [(1, 1, 2, 5, True, None), invalid_change]),
        str(tmp_path),
    )
    late_changes_df = table(
        spark,
        "link_changes",
        [(3, 1, 2, 4, False, 9.0), (4, 1, 3, 5, False, 9.0), invalid_change],
    )
    assert_rows(merge_link_changes(late_changes_df, str(tmp_path)), [(1, 4, 3.0, None)])
    assert_rows(read_table(spark, f"{tmp_path}/quarantine"), [invalid_change])
