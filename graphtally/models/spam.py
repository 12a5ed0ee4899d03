"""Link farm detection.

Link farms link to each other, reciprocate links, and use uniform, low weights. A vertex's features describe its own
links and its neighbours' training labels. To avoid label leakage, they never use its own label or any holdout label.
"""

import math
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from graphtally.models.classifier import ScoringResult, is_held_out, train_and_score
from graphtally.operators.links import get_valid_links
from graphtally.operators.undirected import find_hubs
from graphtally.runtime.sizing import get_rows_per_task, estimate_task_count
from graphtally.runtime.skew import Grouping


def _spam_ratio_sql(direction: str) -> str:
    """Return SQL for the spam ratio among labelled neighbours, smoothed with one pseudo-observation of 0.1."""
    has_link = f"{direction} IS NOT NULL"
    return f"(count_if({has_link} AND is_spam) + 0.1D) / (count_if({has_link} AND is_spam IS NOT NULL) + 1)"


FEATURES = {
    "log_out_degree": "log1p(count(outward))",
    "log_in_degree": "log1p(count(inward))",
    "mean_out_weight": "coalesce(avg(outward), 0)",
    "mean_in_weight": "coalesce(avg(inward), 0)",
    "out_weight_range": "coalesce(max(outward) - min(outward), 0)",
    "reciprocity": "count(outward + inward) / count(*)",
    "spam_among_targets": _spam_ratio_sql("outward"),
    "spam_among_sources": _spam_ratio_sql("inward"),
}


def _mean_log_weights(links: DataFrame) -> DataFrame:
    return links.groupBy("low", "high").agg(
        F.expr("avg(if(rising, log1p(weight), NULL)) AS up"),
        F.expr("avg(if(rising, NULL, log1p(weight))) AS down"),
    )


def build_vertex_features(links: DataFrame, training_labels: DataFrame) -> DataFrame:
    """Return ``id`` and ``FEATURES`` for the endpoints of valid links. ``training_labels`` has ``id, is_spam``.

    A task holds an aggregation buffer for nearly every link it reads, many times the link's size in a file or a
    shuffle. The links are therefore repartitioned based on their row count before aggregating.
    """
    spark = links.sparkSession
    n_links = links.count()
    n_partitions = max(
        2,
        estimate_task_count(spark, n_links),
        math.ceil(n_links / get_rows_per_task(spark)),
    )
    directed = get_valid_links(links).selectExpr(
        "least(src, dst) AS low",
        "greatest(src, dst) AS high",
        "src < dst AS rising",
        "weight",
    )
    pairs = Grouping.measure(directed, "low", "high").aggregate(
        directed, _mean_log_weights, n_partitions
    )
    neighbours = pairs.selectExpr(
        "stack(2, low, high, up, down, high, low, down, up) AS (id, other, outward, inward)"
    )
    hubs = find_hubs(links).on("other")
    neighbours, neighbour_labels = (
        df.repartition(n_partitions, *hubs.salted_columns)
        for df in (
            hubs.scatter(neighbours),
            hubs.replicate(training_labels.selectExpr("id AS other", "is_spam")),
        )
    )
    labelled = neighbours.join(
        neighbour_labels.hint("merge"), hubs.salted_columns, "left"
    )
    return labelled.groupBy("id").agg(
        *(F.expr(feature).alias(name) for name, feature in FEATURES.items())
    )


def score_spam(links: DataFrame, labels: DataFrame, model_path: str) -> ScoringResult:
    """Train on ``id, is_spam`` labels and return ``id, held_out, spam_score`` per vertex, with scores in [0, 1]."""
    examples = (
        build_vertex_features(links, labels.filter(~is_held_out("id")))
        .join(labels.selectExpr("id", "is_spam AS label"), "id", "left")
        .withColumn("held_out", is_held_out("id"))
    )
    scored = train_and_score(examples, list(FEATURES), model_path)
    return replace(
        scored,
        rows=scored.rows.selectExpr("id", "held_out", "probability AS spam_score"),
    )
