"""One-hop operations on undirected graphs.

Inputs are raw ``src, dst`` rows. A row with two distinct, non-null endpoints is an edge; direction and duplicates
are ignored.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from graphtally.functions.nulls import all_not_null
from graphtally.operators.links import drop_self_loops
from graphtally.runtime.skew import Grouping


def _endpoints(edges: DataFrame) -> DataFrame:
    return edges.selectExpr("explode(array(src, dst)) AS id").filter("id IS NOT NULL")


def all_vertices(
    edges: DataFrame, extra_vertices: DataFrame | None = None
) -> DataFrame:
    """Return the distinct, non-null ``id`` of every endpoint in ``edges`` and every row of ``extra_vertices``.

    Endpoints of self-loops and of rows whose other endpoint is null are included.
    """
    ids = (
        _endpoints(edges)
        if extra_vertices is None
        else _endpoints(edges).union(
            extra_vertices.select("id").filter(all_not_null("id"))
        )
    )
    return ids.distinct()


def find_hubs(edges: DataFrame) -> Grouping:
    """Return a grouping on ``id`` that identifies the skewed vertices, which have too many edges for one task."""
    return Grouping.measure(_endpoints(edges), "id")


def deduplicate_edges(edges: DataFrame, *aggregates: Column) -> DataFrame:
    """Return one row per edge, with ``src < dst`` and ``aggregates`` computed over its duplicates."""
    canonical_edges = drop_self_loops(edges).withColumns(
        {"src": F.least("src", "dst"), "dst": F.greatest("src", "dst")}
    )
    return (
        canonical_edges.groupBy("src", "dst").agg(*aggregates)
        if aggregates
        else canonical_edges.select("src", "dst").distinct()
    )


def symmetrize_edges(edges: DataFrame) -> DataFrame:
    """Return every row in both its original and its reverse direction."""
    attribute_columns = [name for name in edges.columns if name not in ("src", "dst")]
    return edges.selectExpr(
        "stack(2, src, dst, dst, src) AS (src, dst)", *attribute_columns
    )


def join_endpoint_attribute(
    edges: DataFrame, attributes: DataFrame, column: str, hubs: Grouping
) -> DataFrame:
    """Add ``src_<column>`` and ``dst_<column>`` from ``attributes``, which is keyed by ``id``.

    Edges with an unmatched endpoint are dropped.
    """
    for endpoint in ("src", "dst"):
        edges = hubs.on(endpoint).join(
            edges,
            attributes.selectExpr(
                f"id AS {endpoint}", f"{column} AS {endpoint}_{column}"
            ),
        )
    return edges


def symmetrize(edges: DataFrame, value_column: str = "delay") -> DataFrame:
    """Return every edge exactly once in each direction, with the minimum ``value_column`` across its duplicates."""
    return symmetrize_edges(
        deduplicate_edges(edges, F.min(value_column).alias(value_column))
    )


def _outgoing_edges(edges: DataFrame, sources: DataFrame, how: str) -> DataFrame:
    """Return the rows of ``edges`` whose ``src`` is in ``sources``, which has one row per ``id``."""
    return Grouping.measure(edges, "src").join(
        edges, sources.withColumnRenamed("id", "src"), how
    )


def neighbours_of(edges: DataFrame, vertices: DataFrame) -> DataFrame:
    """Return the distinct ``id`` of every vertex adjacent to one of ``vertices``."""
    directed_edges = symmetrize_edges(drop_self_loops(edges).select("src", "dst"))
    return (
        _outgoing_edges(directed_edges, vertices.select("id"), "semi")
        .selectExpr("dst AS id")
        .distinct()
    )


def remove_vertices(
    edges: DataFrame, vertices: DataFrame, hubs: Grouping | None = None
) -> DataFrame:
    """Return, unchanged, the rows whose endpoints are both non-null and not in ``vertices``.

    Iterative callers can pass the ``hubs`` of their initial graph to avoid recomputing them.
    """
    hubs = hubs or find_hubs(edges)
    remaining_edges = edges.filter(all_not_null("src", "dst"))
    for endpoint in ("src", "dst"):
        remaining_edges = hubs.on(endpoint).join(
            remaining_edges, vertices.select(F.col("id").alias(endpoint)), "anti"
        )
    return remaining_edges.select(edges.columns)


def local_maxima(edges: DataFrame, priorities: DataFrame) -> DataFrame:
    """Return the ``id, priority`` rows whose priority is strictly greater than that of every neighbour that has one."""
    valid_priorities = priorities.select("id", "priority").filter(
        all_not_null("id", "priority")
    )
    directed_edges = symmetrize_edges(drop_self_loops(edges).select("src", "dst"))
    neighbour_maxima = (
        _outgoing_edges(directed_edges, valid_priorities, "inner")
        .groupBy(F.col("dst").alias("id"))
        .agg(F.max("priority").alias("rival"))
    )
    return (
        valid_priorities.join(neighbour_maxima, "id", "left")
        .filter("rival IS NULL OR priority > rival")
        .drop("rival")
    )


def audit_independent_set(
    edges: DataFrame, members: DataFrame, vertices: DataFrame | None = None
) -> DataFrame:
    """Check that ``members`` is a maximal independent set and return violations as ``id, fault, member_neighbours``.

    The fault is ``clash`` for a member adjacent to another member, and ``uncovered`` for a non-member adjacent to none.
    """
    members = members.select("id")
    directed_edges = symmetrize_edges(drop_self_loops(edges).select("src", "dst"))
    membership_flags = (
        all_vertices(edges, vertices)
        .selectExpr("id", "false AS is_member", "0L AS adjacent")
        .union(members.selectExpr("id", "true", "0L"))
        .union(
            _outgoing_edges(directed_edges, members, "semi")
            .distinct()
            .selectExpr("dst", "false", "1L")
        )
    )
    return (
        membership_flags.groupBy("id")
        .agg(
            F.bool_or("is_member").alias("is_member"),
            F.sum("adjacent").alias("member_neighbours"),
        )
        .filter("is_member = (member_neighbours > 0)")
        .selectExpr(
            "id", "if(is_member, 'clash', 'uncovered') AS fault", "member_neighbours"
        )
    )
