"""Parse the blocks of undirected edge files and validate their timers against the edge delays."""

from urllib.parse import unquote, urlparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from graphtally.functions.tokens import to_integer
from graphtally.runtime.folders import absolute_uri
from graphtally.runtime.ordered import OrderedGroups
from graphtally.runtime.scratch import save
from graphtally.runtime.skew import Grouping
from graphtally.sources.edge_files import TIMEOUT_DELAY_MULTIPLIER, parse_numbers


def read_ordered_lines(spark: SparkSession, path: str) -> DataFrame:
    """Return ``file_name, position, value`` for every line. Positions increase within a file, even across splits.

    ``file_name`` is relative to ``path`` for files under that folder, and the full path otherwise.
    """
    prefix = F.lit(unquote(urlparse(absolute_uri(spark, path)).path).rstrip("/") + "/")
    file_path = F.url_decode(F.replace("_metadata.file_path", F.lit("+"), F.lit("%2B")))
    relative_path = F.substr(
        file_path, F.position(prefix, file_path) + F.length(prefix)
    )
    position = F.struct(
        "_metadata.file_block_start", F.monotonically_increasing_id().alias("line")
    )
    return spark.read.text(path, recursiveFileLookup=True).select(
        F.when(file_path.contains(prefix), relative_path)
        .otherwise(file_path)
        .alias("file_name"),
        position.alias("position"),
        "value",
    )


def audit_timers(spark: SparkSession, path: str) -> DataFrame:
    """Return ``file_name, block_no, timer, n_edges, max_delay, verdict`` for each block of consecutive non-blank lines.

    The timer is the block's first line if that is a single number, and its edges are the lines with three numbers.
    The verdict is ``no_timer``, ``too_short`` if the timer is less than three times the maximum delay, or ``ok``.
    """
    lines_table = save(
        parse_numbers(read_ordered_lines(spark, path), "delay", to_integer).selectExpr(
            "file_name",
            "position",
            "if(n_tokens = 0, position, NULL) AS blank",
            "if(n_tokens = 1, src, NULL) AS timer",
            "if(n_tokens = 3 AND src IS NOT NULL AND dst IS NOT NULL, delay, NULL) AS delay",
        )
    )
    file_grouping = Grouping.measure(lines_table, "file_name")
    blocks_df = (
        OrderedGroups(lines_table.rows, file_grouping, ["position"])
        .with_earlier_max("blank", "last_blank")
        .filter("blank IS NULL")
        .groupBy("file_name", "last_blank")
        .agg(
            F.expr("min_by(timer, position) timer"),
            F.expr("count(delay) n_edges"),
            F.expr("max(delay) max_delay"),
        )
    )
    verdict = f"""CASE WHEN timer IS NULL THEN 'no_timer'
                       WHEN timer < {TIMEOUT_DELAY_MULTIPLIER} * CAST(max_delay AS DECIMAL(20)) THEN 'too_short'
                       ELSE 'ok' END AS verdict"""
    numbered_df = OrderedGroups(blocks_df, file_grouping, ["last_blank"]).with_place()
    return numbered_df.selectExpr(
        "file_name", "place AS block_no", "timer", "n_edges", "max_delay", verdict
    )
