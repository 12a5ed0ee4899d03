"""Fast paths for greedy selection in a fixed priority order, where long dependency chains would take many rounds.

Both take the edges between undecided vertices as ``src, dst`` arcs directed from higher to lower priority, and return
the ``id`` of vertices that are guaranteed to be excluded.
"""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from graphtally.operators.components import component_labels
from graphtally.operators.kernels import ruled_out_in_block
from graphtally.operators.undirected import join_endpoint_attribute
from graphtally.runtime.scratch import ScratchTable, save
from graphtally.runtime.sizing import get_rows_per_task
from graphtally.runtime.skew import Grouping


def resolve_chains(arcs: DataFrame) -> ScratchTable:
    """Resolve paths and trees by pointer doubling, in a number of passes logarithmic in their depth.

    A vertex with one predecessor is selected if and only if that predecessor is not. ``up`` points to an ancestor, and
    ``same`` says whether the vertex has the same membership as that ancestor or the opposite. When ``up`` is null,
    ``same`` holds the membership itself: true with no predecessor, and null (unknown) with several.
    """
    endpoints = arcs.selectExpr("stack(2, dst, src, src, NULL) AS (id, up)")
    in_degrees = endpoints.groupBy("id").agg(
        F.count("up").alias("n"), F.max("up").alias("up")
    )
    initial_pointers = in_degrees.selectExpr(
        "id", "if(n = 1, up, NULL) AS up", "if(n > 1, NULL, n = 0) AS same"
    )
    pointers = save(initial_pointers, pointing="count(up)")
    while pointers["pointing"]:
        ancestors = pointers.rows.toDF("up", "further", "same_above")
        joined = Grouping.measure(pointers, "up").join(pointers.rows, ancestors, "left")
        doubled = joined.selectExpr(
            "id", "further AS up", "if(up IS NULL, same, same = same_above) AS same"
        )
        previous = pointers
        pointers = save(doubled, pointing="count(up)")
        previous.discard()
    excluded = save(pointers.rows.filter("NOT same"), ["id"])
    pointers.discard()
    return excluded


def sweep_blocks(
    arcs: ScratchTable, hubs: Grouping, priorities: DataFrame
) -> ScratchTable:
    """Resolve chains of any shape within blocks, range-partitioned by connected component and priority.

    A component's first block has no predecessors, so one sweep fully resolves it, for all components in parallel.
    """
    rows_per_task = get_rows_per_task(arcs.rows.sparkSession)
    if arcs.count <= rows_per_task:
        return _sweep(arcs.rows.withColumn("block", F.lit(0)))
    labels = component_labels(arcs.rows)
    labelled = priorities.join(labels.rows, "id")
    partitioned = labelled.repartitionByRange(
        math.ceil(labels.count / rows_per_task), "label", F.desc("strength")
    )
    blocks = save(partitioned.select("id", F.spark_partition_id().alias("block")))
    with_blocks = join_endpoint_attribute(arcs.rows, blocks.rows, "block", hubs)
    block_arcs = with_blocks.selectExpr(
        "if(src_block = dst_block, src, NULL) AS src", "dst", "dst_block AS block"
    )
    excluded = _sweep(block_arcs.distinct())
    labels.discard()
    blocks.discard()
    return excluded


def _sweep(arcs: DataFrame) -> ScratchTable:
    by_block = arcs.selectExpr("bigint(src)", "bigint(dst)", "block").groupBy("block")
    return save(by_block.applyInArrow(ruled_out_in_block, "id BIGINT"))
