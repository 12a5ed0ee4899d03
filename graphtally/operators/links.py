"""Weighted directed multigraphs, represented as ``src, dst, weight`` rows.

A link is *valid* if its endpoints are non-null and distinct and its weight is finite and non-negative. A valid link
is *rankable* if its source has a positive total outgoing weight.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from graphtally.functions.numbers import OVERFLOW_SCALE, is_valid_weight
from graphtally.runtime.ordered import OrderedGroups
from graphtally.runtime.scratch import save
from graphtally.runtime.skew import Grouping


def link_rejection_reason() -> Column:
    """Return the reason a link is invalid (``null_end``, ``self_loop`` or ``bad_weight``), or null if it is valid."""
    return (
        F.when(F.isnull("src") | F.isnull("dst"), "null_end")
        .when(F.col("src") == F.col("dst"), "self_loop")
        .when(~is_valid_weight("weight"), "bad_weight")
    )


def drop_self_loops(links: DataFrame) -> DataFrame:
    """Drop self-loops and rows with a null endpoint."""
    return links.filter("src <> dst")


def get_valid_links(links: DataFrame) -> DataFrame:
    """Return ``src, dst, weight`` for rows with distinct endpoints and a finite, non-negative weight."""
    return (
        drop_self_loops(links)
        .filter(is_valid_weight("weight"))
        .select("src", "dst", "weight")
    )


def get_rejected_links(links: DataFrame) -> DataFrame:
    """Return rows with a null endpoint or invalid weight, with the reason in ``problem``. Self-loops are not errors."""
    reason = F.when(F.isnull("src") | F.isnull("dst"), "null_end").when(
        ~is_valid_weight("weight"), "bad_weight"
    )
    return links.withColumn("problem", reason).filter("problem IS NOT NULL")


class SourceWeights:
    """Total outgoing weight of each source with a positive total, materialised in one pass over ``links``.

    ``totals`` has the ``src, scale, total`` columns used by ``normalized_link_weight()``. ``scale`` is 1 unless the
    unscaled sum of the source's weights overflows. The same pass counts the links, which identifies the hubs exactly.
    """

    def __init__(self, links: DataFrame):
        self.links = get_valid_links(links)
        weight_sums = self.links.groupBy("src").agg(
            F.sum("weight").alias("plain"),
            F.sum(F.col("weight") * OVERFLOW_SCALE).alias("scaled"),
            F.count("*").alias("count"),
        )
        sum_is_finite = F.col("plain") < float("inf")
        scaling_columns = {
            "scale": F.when(sum_is_finite, 1.0).otherwise(OVERFLOW_SCALE),
            "total": F.when(sum_is_finite, F.col("plain")).otherwise(F.col("scaled")),
        }
        positive_totals = weight_sums.filter("plain > 0").withColumns(scaling_columns)
        saved = save(
            positive_totals,
            ["src", *scaling_columns, "count"],
            n_links="sum(count)",
            largest="max(count)",
        )
        self.totals = saved.rows.drop("count")
        self.n_links = saved["n_links"] or 0
        self.hubs = Grouping.from_counts(
            saved.rows, self.n_links, saved["largest"] or 0, "src"
        )

    def transitions(self, vector: DataFrame | None = None) -> DataFrame:
        """Return rankable links with transition probability ``p``, left-joining source scores from any ``vector``."""
        sources = self.totals
        if vector is not None:
            sources = sources.join(
                vector.selectExpr("id AS src", "score"), "src", "left"
            )
        return (
            self.hubs.join(self.links, sources)
            .withColumn("p", normalized_link_weight())
            .drop("scale", "total")
        )

    def roles(self) -> DataFrame:
        """Return ``id, dangling`` for the endpoints of rankable links. Only zero-weight links need a source lookup."""
        targets = self.links.selectExpr(
            "dst", "weight > 0 AS is_rankable", "if(weight > 0, dst, src) AS src"
        )
        rankable_targets = self.hubs.join(
            targets.distinct(), self.totals, "left"
        ).filter("is_rankable OR total IS NOT NULL")
        endpoints = self.totals.selectExpr("src AS id", "false AS dangling").union(
            rankable_targets.selectExpr("dst", "true")
        )
        return endpoints.groupBy("id").agg(F.bool_and("dangling").alias("dangling"))

    def with_roles(self, targets: DataFrame) -> DataFrame:
        """Full outer join ``targets``, which has one row per ``id``, with the sources and add the ``dangling`` flag."""
        sources = self.totals.selectExpr("src AS id", "false AS dangling")
        return sources.join(targets, "id", "full").fillna({"dangling": True})


def vertices(edges: DataFrame) -> DataFrame:
    """Return the distinct non-null endpoints as ``id``."""
    return (
        edges.selectExpr("explode(array(src, dst)) AS id")
        .filter("id IS NOT NULL")
        .distinct()
    )


def dangling_vertices(links: DataFrame) -> DataFrame:
    """Return the ``id`` of each vertex that has incoming but no outgoing rankable links."""
    return SourceWeights(links).roles().filter("dangling").select("id")


def out_degrees(links: DataFrame) -> DataFrame:
    """Return ``id, out_degree, out_weight`` over each source's valid links. Parallel links are counted separately."""
    return (
        get_valid_links(links)
        .groupBy(F.col("src").alias("id"))
        .agg(F.count("*").alias("out_degree"), F.sum("weight").alias("out_weight"))
    )


def adjacency(links: DataFrame) -> DataFrame:
    """Return ``id, neighbours``, with each source's valid links as a sorted adjacency list of ``(dst, weight)``.

    Each list is stored in a single row, so use ``paginate_adjacency`` for sources with many millions of links. No
    algorithm in this library builds these lists.
    """
    neighbours = F.sort_array(F.collect_list(F.struct("dst", "weight")))
    return (
        get_valid_links(links)
        .groupBy(F.col("src").alias("id"))
        .agg(neighbours.alias("neighbours"))
    )


def paginate_adjacency(links: DataFrame, page_size: int = 1000) -> DataFrame:
    """Return ``id, page, neighbours``: ``adjacency`` lists in pages numbered from 1, for sources of any degree."""
    # Use the input partition id as a tiebreaker, so that duplicates of one link can also be split across blocks.
    valid_links = get_valid_links(links).withColumn("split", F.spark_partition_id())
    numbered = OrderedGroups(
        valid_links, Grouping.measure(links, "src"), ["dst", "weight", "split"]
    ).with_place()
    return numbered.groupBy(
        F.col("src").alias("id"), F.expr(f"(place - 1) DIV {page_size} + 1 AS page")
    ).agg(F.sort_array(F.collect_list(F.struct("dst", "weight"))).alias("neighbours"))


def normalized_link_weight() -> Column:
    """Return a link's weight as a fraction of its source's total. Requires a join with ``SourceWeights.totals``."""
    return F.expr("weight * scale / total")


def normalize_weights(links: DataFrame) -> DataFrame:
    """Return the transition matrix: every rankable link with ``p``, its fraction of its source's total weight."""
    return SourceWeights(links).transitions()


def profile_links(links: DataFrame) -> DataFrame:
    """Return a one-row profile with counts of dropped links by reason, and the size and skew of the rankable graph.

    The links are scanned once and aggregated per vertex. Zero-weight pairs are aggregated separately, keyed by their
    source in ``via``, because they count only if that source has another link with positive weight.
    """
    sum_exprs = [
        F.sum(name).alias(name) for name in ("pairs", "out_degree", "in_degree")
    ]
    endpoint_stats = save(
        links.groupBy(link_rejection_reason().alias("defect"), "src", "dst")
        .agg(F.count("*").alias("n"), F.expr("if(max(weight) = 0, src, NULL) AS via"))
        .selectExpr(
            "defect",
            "via",
            "stack(2, src, 1, n, 0L, dst, 0, 0L, n) AS (id, pairs, out_degree, in_degree)",
        )
        .groupBy("defect", "via", "id")
        .agg(*sum_exprs)
    ).rows
    rejection_counts = endpoint_stats.selectExpr(
        "sum(out_degree) AS n_rows",
        *(
            f"sum(if(defect = '{name}', out_degree, 0)) AS {name}"
            for name in ("null_end", "self_loop", "bad_weight")
        ),
    )

    positive_weight = endpoint_stats.filter("defect IS NULL AND via IS NULL")
    zero_weight = endpoint_stats.filter("defect IS NULL AND via IS NOT NULL")
    sources = positive_weight.filter("out_degree > 0").selectExpr("id AS via")
    rankable = positive_weight.unionByName(
        Grouping.measure(zero_weight, "via").join(zero_weight, sources, "semi")
    )
    degrees = rankable.groupBy("id").agg(*sum_exprs)
    graph_stats = degrees.selectExpr(
        "sum(out_degree) AS kept",
        "sum(pairs) AS n_pairs",
        "count(*) AS n_vertices",
        "count_if(out_degree = 0) AS n_dangling",
        "max(out_degree) AS max_out_degree",
        "max(in_degree) AS max_in_degree",
    )
    combined_stats = rejection_counts.unionByName(graph_stats, allowMissingColumns=True)
    profile = combined_stats.selectExpr(
        *(f"coalesce(max({name}), 0) AS {name}" for name in combined_stats.columns)
    )
    return profile.selectExpr(
        *rejection_counts.columns,
        "n_rows - null_end - self_loop - bad_weight - kept AS zero_total",
        *graph_stats.columns,
    )
