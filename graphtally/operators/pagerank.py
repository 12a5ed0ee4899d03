"""Weighted PageRank and its variants.

``teleport`` is the probability of jumping instead of following a link, that is, one minus the damping factor.
All functions take raw ``src, dst, weight`` rows and use only the rankable links.
"""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace
from itertools import islice

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from graphtally.operators.link_changes import apply_changes
from graphtally.operators.links import SourceWeights
from graphtally.operators.vectors import to_probability_mass
from graphtally.operators.walk import Scores, Walk, join_vertex_scores
from graphtally.runtime.overlap import run_concurrently
from graphtally.runtime.scratch import ScratchTable, save

TELEPORT_PROBABILITY = 0.15
MAX_ITERATIONS = 10
TOLERANCE = 0.01

_TRACE_SCHEMA = pa.schema(
    {
        "teleport": "double",
        "round_no": "int32",
        "l1_change": "double",
        "top_score": "double",
    }
)


@dataclass(frozen=True)
class PageRankResult:
    """Result of a PageRank run. ``ranks`` has ``id, score``; ``l1`` is the last iteration's L1 change, if any ran."""

    ranks: DataFrame
    iterations: int
    l1: float | None
    converged: bool


def validate_teleport(teleport: float) -> None:
    if not 0 <= teleport <= 1:
        raise ValueError(
            f"the teleport probability must lie between 0 and 1, not {teleport}"
        )


def dangling_shares(
    links: DataFrame, vector: DataFrame, scale: float = 1.0
) -> DataFrame:
    """Return each vertex's share when dangling vertices redistribute ``scale`` times their score to all others."""
    scores = Scores.of(join_vertex_scores(SourceWeights(links).roles(), vector))
    return scores.rows.select("id", (scores.dangling_share() * scale).alias("score"))


def pagerank_step(
    links: DataFrame, vector: DataFrame, teleport: float = TELEPORT_PROBABILITY
) -> DataFrame:
    """Apply one iteration to ``vector``. It need not be normalised; its total over the vertices is preserved."""
    validate_teleport(teleport)
    sources = SourceWeights(links)
    by_target = sources.transitions(to_probability_mass(vector)).groupBy(
        F.col("dst").alias("id")
    )
    scores = Scores.of(
        join_vertex_scores(
            sources.with_roles(by_target.agg(F.expr("sum(score * p) inflow"))), vector
        )
    )
    teleport_share = teleport * scores.total / max(1, scores.n)
    return scores.rows.select(
        "id", (scores.received() * (1 - teleport) + teleport_share).alias("score")
    )


def power_iterations(
    walk: Walk, scores: Scores, teleport: float, personalization: Column | None = None
) -> Iterator[ScratchTable]:
    """Yield the packed scores and the ``l1`` metric after each iteration, discarding the previous iteration's table.

    ``personalization`` is each vertex's probability of being the teleport target; the default is uniform.
    """
    personalization = (
        F.lit(1 / max(1, scores.n)) if personalization is None else personalization
    )
    blocks = walk.pack(scores, personalization)
    dangling_total = scores.dangling_total
    previous = scores.saved
    while scores.n:
        next_blocks = walk.advance(blocks, scores.n, dangling_total, teleport)
        saved = save(
            next_blocks,
            blocks.columns,
            l1="sum(l1)",
            dangling_total="sum(dangling_total)",
        )
        previous.discard()
        blocks = saved.rows
        dangling_total = saved["dangling_total"]
        previous = saved
        yield saved


def pagerank(
    links: DataFrame,
    teleport: float = TELEPORT_PROBABILITY,
    max_iterations: int = MAX_ITERATIONS,
    tolerance: float = TOLERANCE,
    start: DataFrame | None = None,
    trusted: DataFrame | None = None,
) -> PageRankResult:
    """Run PageRank until the L1 change is below ``tolerance`` or ``max_iterations`` is reached.

    ``start`` is an initial vector to use instead of uniform scores. Given ``trusted``, a table of ids, teleports
    target only those vertices (or all, if none is in the graph) and the ranks include a ``trusted`` column.
    """
    validate_teleport(teleport)
    with Walk(links) as walk:
        if trusted is None:
            scores = Scores.starting(walk.roles, start)
            personalization, extra_columns = F.lit(1 / max(1, scores.n)), []
        else:
            flags = trusted.select("id").distinct().withColumn("trusted", F.lit(True))
            flagged = walk.roles.join(flags, "id", "left").fillna({"trusted": False})
            scores = Scores.starting(flagged, start, n_trusted="count_if(trusted)")
            is_trusted = F.col("trusted") if scores.saved["n_trusted"] else F.lit(True)
            personalization = is_trusted.cast("double") / max(
                1, scores.saved["n_trusted"] or scores.n
            )
            extra_columns = [F.expr("landing > 0 AS trusted")]

        iterations, l1, ranks = (
            0,
            None,
            scores.rows.withColumn("landing", personalization),
        )
        for packed in islice(
            power_iterations(walk, scores, teleport, personalization), max_iterations
        ):
            iterations, l1 = iterations + 1, packed["l1"]
            if l1 < tolerance:
                break
        if iterations:
            ranks = save(walk.unpack(packed.rows)).rows
            packed.discard()
    return PageRankResult(
        ranks.select("id", *extra_columns, "score"),
        iterations,
        l1,
        l1 is not None and l1 < tolerance,
    )


def pagerank_to_error_bound(
    links: DataFrame,
    error: float = 1e-4,
    teleport: float = TELEPORT_PROBABILITY,
    start: DataFrame | None = None,
) -> PageRankResult:
    """Run PageRank until the L1 distance from the exact scores is at most ``error``.

    Each iteration multiplies that distance by at most ``1 - teleport``. The run can therefore stop once the change
    is below ``error * teleport / (1 - teleport)``, or at the latest when the worst-case initial distance of 2 has
    shrunk to ``error``.
    """
    if not (0 < teleport < 1 and 0 < error < 2):
        raise ValueError("an error bound needs 0 < teleport < 1 and 0 < error < 2")
    max_iterations = math.ceil(math.log(error / 2) / math.log1p(-teleport))
    result = pagerank(
        links, teleport, max_iterations, error * teleport / (1 - teleport), start
    )
    return replace(result, converged=True)


def teleport_sweep(
    links: DataFrame,
    teleports: Sequence[float],
    max_iterations: int = MAX_ITERATIONS,
    tolerance: float = TOLERANCE,
) -> DataFrame:
    """Return a ``teleport, round_no, l1_change, top_score`` convergence trace for several teleport probabilities.

    The change in iteration k with probability t is ``(1 - t) ** k`` times the change without teleportation (Boldi,
    Santini and Vigna, 2005), so a single random walk over the links is enough for all probabilities.
    """
    for teleport in teleports:
        validate_teleport(teleport)
    # Each active run has its own rank column, and ``score`` holds the walk without teleportation.
    active_runs = {f"rank_{i}": teleport for i, teleport in enumerate(teleports)}
    trace = []
    with Walk(links) as walk:
        scores = Scores.starting(walk.roles)
        scores = replace(
            scores,
            rows=scores.rows.withColumns(dict.fromkeys(active_runs, F.col("score"))),
        )
        for iteration in range(1, max_iterations + 1):
            if not (active_runs and scores.n):
                break
            damping = {
                run: (1 - teleport) ** iteration
                for run, teleport in active_runs.items()
            }
            scores = _step_all_runs(walk, scores, damping)
            for run, teleport in list(active_runs.items()):
                l1_change = scores.saved["l1"] * damping[run]
                trace.append(
                    dict(
                        teleport=teleport,
                        round_no=iteration,
                        l1_change=l1_change,
                        top_score=scores.saved[run],
                    )
                )
                if l1_change < tolerance:
                    del active_runs[run]
    return links.sparkSession.createDataFrame(
        pa.Table.from_pylist(trace, _TRACE_SCHEMA)
    )


def _step_all_runs(walk: Walk, scores: Scores, damping: dict[str, float]) -> Scores:
    """Update each run by the walk's change times its damping. Record ``l1`` and each run's top score as metrics."""
    rank_updates = {
        run: F.col(run) + F.col("change") * factor for run, factor in damping.items()
    }
    propagated = walk.step(scores).withColumns(
        {"change": F.expr("received - score"), "score": F.col("received")}
    )
    next_scores = Scores.of(
        propagated.withColumns(rank_updates),
        ["id", "dangling", "score", *damping],
        l1="sum(abs(change))",
        **{run: f"max({run})" for run in damping},
    )
    scores.saved.discard()
    return next_scores


def top_ranked(ranks: DataFrame, k: int = 20, tie_tolerance: float = 1e-9) -> DataFrame:
    """Return ``id, score, place`` for the top ``k`` scores.

    Floating-point summation order makes equal scores differ in their last digits. Scores within a relative
    ``tie_tolerance`` of the highest score in their tier are therefore treated as tied and ordered by ascending id.
    """
    tier_thresholds: list[float] = []
    for row in ranks.select("score").orderBy(F.desc("score")).take(k):
        if not tier_thresholds or row.score < tier_thresholds[-1]:
            tier_thresholds.append(row.score * (1 - tie_tolerance))
    if not tier_thresholds:
        return ranks.select("id", "score", F.lit(0).alias("place")).limit(0)
    tier = F.size(
        F.filter(F.lit(tier_thresholds), lambda threshold: F.col("score") < threshold)
    )
    candidates = (
        ranks.filter(F.col("score") >= tier_thresholds[-1])
        .select(tier.alias("tier"), "id", "score")
        .orderBy("tier", "id")
    )
    top_k = candidates.limit(k).agg(
        F.sort_array(F.collect_list(F.struct("tier", "id", "score"))).alias("best")
    )
    return top_k.select(F.posexplode("best")).selectExpr(
        "col.id", "col.score", "pos + 1 AS place"
    )


def explain_ranks(
    links: DataFrame, ranks: DataFrame, teleport: float = TELEPORT_PROBABILITY
) -> DataFrame:
    """Break down each vertex's score by origin after one more iteration from ``ranks``.

    ``from_links, from_dead_ends, from_teleport`` sum to that next score. ``n_backers`` is the number of in-neighbours
    with a positive contribution, and ``top_backing`` is the largest of those contributions.
    """
    validate_teleport(teleport)
    sources = SourceWeights(links)
    contributions = (
        sources.transitions(to_probability_mass(ranks))
        .groupBy("src", "dst")
        .agg((F.expr("sum(score * p)") * (1 - teleport)).alias("flow"))
        .groupBy(F.col("dst").alias("id"))
        .agg(
            F.expr("sum(flow) from_links"),
            F.expr("count_if(flow > 0) n_backers"),
            F.expr("max(flow) top_backing"),
        )
    )
    scores = Scores.of(
        join_vertex_scores(sources.with_roles(contributions).fillna(0), ranks)
    )
    return scores.rows.select(
        "id",
        "from_links",
        (scores.dangling_share() * (1 - teleport)).alias("from_dead_ends"),
        F.lit(teleport * scores.total / max(1, scores.n)).alias("from_teleport"),
        "n_backers",
        "top_backing",
    )


def compare_ranks_after_changes(
    links: DataFrame, changes: DataFrame, **options
) -> DataFrame:
    """Return ``id, score_before, score_after`` for a batch of link changes, with null where a graph lacks the vertex.

    ``options`` are passed to both ``pagerank`` runs.
    """
    before, after = run_concurrently(
        links.sparkSession,
        lambda: pagerank(links, **options).ranks,
        lambda: pagerank(save(apply_changes(links, changes)).rows, **options).ranks,
    )
    return before.selectExpr("id", "score AS score_before").join(
        after.selectExpr("id", "score AS score_after"), "id", "full"
    )
