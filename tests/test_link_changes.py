import pyarrow.parquet as pq

from graphtally.jobs.links import merge_link_changes
from graphtally.sources.stored import read_table
from graphtally.sources.tables import read_parquet
from tests.helpers import make_arrow_table, assert_rows


def test_nan_weight_is_quarantined_even_though_parquet_statistics_omit_it(
    spark, tmp_path
):
    changes = [(1, 1, 2, 1, False, 2.0), (2, 1, 3, 1, False, float("nan"))]
    pq.write_table(
        make_arrow_table("link_changes", changes), tmp_path / "changes.parquet"
    )
    links = merge_link_changes(
        read_parquet(spark, f"{tmp_path}/changes.parquet", "link_changes"),
        f"{tmp_path}/out",
    )
    assert_rows(links, [(1, 2, 2.0, 1)])
    assert_rows(read_table(spark, f"{tmp_path}/out/quarantine"), changes[1:])
