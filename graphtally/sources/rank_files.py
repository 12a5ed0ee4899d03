"""Read and write score vectors as ``(id, score)`` text lines, in a folder that external tools can read.

The top-level files hold the current ranks. Every export also has a numbered folder under ``_exports``, where its
files are staged before publishing and archived once a later export supersedes them. Nothing is ever deleted.
"""

import re
from posixpath import basename

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from graphtally.runtime.folders import list_names, escape_glob, move_file
from graphtally.sources.commits import SNAPSHOT, CommitFolder

_OWN_NAME = re.compile(rf"\d{{8}}-{SNAPSHOT}-\d+-[0-9a-f]{{32}}\.part-.+")


def _list_visible_names(spark: SparkSession, folder: str) -> list[str]:
    return [
        name for name in list_names(spark, folder) if not name.startswith(("_", "."))
    ]


def _list_published_files(spark: SparkSession, path: str) -> list[str]:
    names = _list_visible_names(spark, path)
    if unexpected_names := [name for name in names if not _OWN_NAME.fullmatch(name)]:
        raise FileExistsError(
            f"{path} holds {unexpected_names[0]}, which is no part of a rank export"
        )
    return names


def write_ranks(ranks_df: DataFrame, path: str) -> str:
    """Replace the text files in ``path`` with these ranks, and return ``path``.

    Scores are written with enough precision to round-trip. The previous files stay in place until the new ones are
    complete. Raises ``FileExistsError`` if the folder contains unrelated files.
    """
    spark = ranks_df.sparkSession
    previous_files = _list_published_files(spark, path)
    lines = ranks_df.select(
        F.concat(F.lit("("), "id", F.lit(", "), "score", F.lit(")"))
    )
    commit_log = CommitFolder(spark, path)
    commit_log.commit(
        SNAPSHOT,
        lambda commit_path: lines.write.text(
            f"{path}/_exports/{basename(commit_path)}"
        ),
    )

    for name in previous_files:
        move_file(
            spark, f"{path}/{name}", f"{path}/_exports/{name.replace('.', '/', 1)}"
        )
    latest_export = basename(commit_log.base().path)
    for part_file in _list_visible_names(spark, f"{path}/_exports/{latest_export}"):
        move_file(
            spark,
            f"{path}/_exports/{latest_export}/{part_file}",
            f"{path}/{latest_export}.{part_file}",
        )
    return path


def parse_ranks(lines: DataFrame) -> DataFrame:
    """Parse ``(id, score)`` text lines (``value``) into ``id, score``."""
    fields = F.split(F.btrim("value", F.lit("()")), ", ")
    return lines.select(
        fields[0].cast("long").alias("id"), fields[1].cast("double").alias("score")
    )


def read_published_ranks(spark: SparkSession, path: str) -> DataFrame:
    """Read the top-level rank files in ``path``, as an external tool would. A missing folder yields no rows."""
    return parse_ranks(
        spark.read.text(
            [
                escape_glob(f"{path}/{name}")
                for name in _list_published_files(spark, path)
            ]
        )
    )


def read_ranks(spark: SparkSession, path: str) -> DataFrame:
    """Read all ``id, score`` rows of the latest export in ``path``, even if it failed while moving its files."""
    latest_export = basename(CommitFolder(spark, path).base().path)
    files = [
        f"{path}/{name}"
        for name in _list_visible_names(spark, path)
        if name.startswith(f"{latest_export}.")
    ]
    return parse_ranks(
        spark.read.text(
            [
                escape_glob(input_path)
                for input_path in (*files, f"{path}/_exports/{latest_export}")
            ]
        )
    )
