"""Sparse score vectors, stored as ``id, score`` rows. A missing id has a score of 0."""

from dataclasses import replace
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from graphtally.functions.numbers import is_finite, is_valid_weight
from graphtally.operators.links import SourceWeights
from graphtally.runtime.ordered import OrderedGroups
from graphtally.runtime.scratch import ScratchTable
from graphtally.runtime.skew import Grouping


def _entries(vector: DataFrame) -> DataFrame:
    return vector.filter(F.isnotnull("id") & is_finite("score")).select("id", "score")


def uniform_vector(vertices: DataFrame) -> DataFrame:
    """Assign the score 1/n to each of the n distinct ``vertices``."""
    n = vertices.agg(F.count("*")).scalar()
    return vertices.select("id", F.try_divide(F.lit(1.0), n).alias("score"))


def add_vectors(*vectors: DataFrame) -> DataFrame:
    """Sum scores by id, within and across vectors. Rows without an id or a finite score are ignored."""
    return (
        reduce(DataFrame.union, map(_entries, vectors))
        .groupBy("id")
        .agg(F.sum("score").alias("score"))
    )


def to_probability_mass(vector: DataFrame) -> DataFrame:
    """Sum by id the scores that are valid as probability mass, ignoring negative ones."""
    return add_vectors(vector.filter(is_valid_weight("score")))


def l1_distance(a: DataFrame, b: DataFrame) -> DataFrame:
    """Return one row with ``l1``, the sum of absolute differences, and ``n_ids``, the number of ids in either vector."""
    difference = add_vectors(a, b.withColumn("score", -F.col("score")))
    return difference.selectExpr(
        "coalesce(sum(abs(score)), 0D) AS l1", "count(*) AS n_ids"
    )


def propagate(links: DataFrame, vector: DataFrame, scale: float = 1.0) -> DataFrame:
    """Multiply the vector by the transition matrix and by ``scale``. Only targets of scored sources are returned.

    ``links`` may be raw or normalised. Scores are joined to the per-source totals first, so the links are joined
    only once.
    """
    scored_transitions = (
        SourceWeights(links).transitions(vector).filter("score IS NOT NULL")
    )
    return scored_transitions.groupBy(F.col("dst").alias("id")).agg(
        (F.expr("sum(score * p)") * scale).alias("score")
    )


def with_score_rank(vector: ScratchTable) -> DataFrame:
    """Rank by descending score and return ``id, score, place``, where ``place`` is 1 plus the number of higher scores.

    A large vector is never sorted in a single task.
    """
    with_sort_keys = vector.rows.selectExpr(
        "0 AS whole", "-score AS lowness", "id", "score"
    )
    global_grouping = Grouping.measure(replace(vector, rows=with_sort_keys), "whole")
    numbered = OrderedGroups(
        with_sort_keys, global_grouping, ["lowness", "id"]
    ).with_place()
    ranks_by_score = numbered.groupBy("score").agg(F.min("place").alias("place"))
    return (
        Grouping.measure(vector, "score")
        .join(vector.rows, ranks_by_score)
        .select("id", "score", "place")
    )


def compare_rankings(old: ScratchTable, new: ScratchTable) -> DataFrame:
    """Full outer join the rankings of two vectors into ``id, old_score, old_place, new_score, new_place``.

    The score and place are null for a vector that does not contain the id.
    """
    old_ranks = with_score_rank(old).toDF("id", "old_score", "old_place")
    return old_ranks.join(
        with_score_rank(new).toDF("id", "new_score", "new_place"), "id", "full"
    )
