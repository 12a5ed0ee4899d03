"""Jobs that compute and write PageRank scores."""

import logging
import time
from dataclasses import dataclass, replace
from itertools import islice

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from graphtally.operators.links import get_rejected_links, get_valid_links
from graphtally.operators.pagerank import (
    MAX_ITERATIONS,
    TELEPORT_PROBABILITY,
    TOLERANCE,
    PageRankResult,
    validate_teleport,
    pagerank,
    power_iterations,
)
from graphtally.operators.vectors import compare_rankings
from graphtally.operators.walk import Scores, Walk, join_vertex_scores
from graphtally.runtime.scratch import save
from graphtally.sources.edge_files import (
    read_edges,
    sound_lines,
    get_invalid_link_lines,
)
from graphtally.sources.rank_files import read_published_ranks, read_ranks, write_ranks
from graphtally.sources.stored import StoredTable, write_table

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class RankingJobResult:
    """Result of a ranking job: the ranks read back from the text files, their folder and the elapsed time."""

    ranking: PageRankResult
    folder: str
    seconds: float


def rank_edge_files(
    spark: SparkSession,
    input_path: str,
    output: str,
    teleport: float = TELEPORT_PROBABILITY,
    max_iterations: int = MAX_ITERATIONS,
    tolerance: float = TOLERANCE,
) -> RankingJobResult:
    """Rank ``src dst weight`` text files and replace ``ranks`` with ``(id, score)`` text lines.

    Malformed lines and links with a negative weight go to ``quarantine``.
    """
    start_time = time.monotonic()
    parsed = save(read_edges(spark, input_path))
    write_table(get_invalid_link_lines(parsed.rows), f"{output}/quarantine")
    ranking = pagerank(sound_lines(parsed.rows), teleport, max_iterations, tolerance)
    parsed.discard()
    folder = write_ranks(ranking.ranks, f"{output}/ranks")
    elapsed = time.monotonic() - start_time
    log.info(
        "ranking took %d iterations and %.1f s; the ranks are in %s",
        ranking.iterations,
        elapsed,
        folder,
    )
    return RankingJobResult(
        replace(ranking, ranks=read_ranks(spark, f"{output}/ranks")), folder, elapsed
    )


def republish_ranks(ranks: DataFrame, path: str) -> DataFrame:
    """Overwrite the rank files in ``path`` with ``ranks``, and return each vertex's old and new rank.

    The result has columns ``id, old_score, old_place, new_score, new_place``. Both the old and the new values are
    read from the published text files.
    """
    old_ranks = save(read_published_ranks(ranks.sparkSession, path))
    write_ranks(ranks, path)
    return compare_rankings(
        old_ranks, save(read_published_ranks(ranks.sparkSession, path))
    )


def rank_link_table(
    links: DataFrame,
    output: str,
    teleport: float = TELEPORT_PROBABILITY,
    max_iterations: int = MAX_ITERATIONS,
    tolerance: float = TOLERANCE,
) -> DataFrame:
    """Run PageRank, overwrite the ``ranks`` table with ``id, score, rounds, last_change, converged``, and return it.

    Rows with a null endpoint or an invalid weight are written to ``quarantine``.
    """
    write_table(get_rejected_links(links), f"{output}/quarantine")
    ranking = pagerank(links, teleport, max_iterations, tolerance)
    log.info(
        "ran %d iterations; last change %s; converged: %s",
        ranking.iterations,
        ranking.l1,
        ranking.converged,
    )
    run_metadata = {
        "rounds": F.lit(ranking.iterations),
        "last_change": F.lit(ranking.l1).cast("double"),
        "converged": F.lit(ranking.converged),
    }
    return write_table(ranking.ranks.withColumns(run_metadata), f"{output}/ranks")


def _run_fingerprint(links: DataFrame, teleport: float) -> int:
    """Return a hash of the valid links and the teleport probability that is independent of row order."""
    links_checksum = F.sum(F.xxhash64("src", "dst", "weight").cast("decimal(38, 0)"))
    return (
        get_valid_links(links)
        .agg(F.xxhash64(links_checksum, F.lit(float(teleport))))
        .first()[0]
    )


def rank_resumably(
    links: DataFrame,
    output: str,
    iterations: int,
    teleport: float = TELEPORT_PROBABILITY,
    save_every: int = 6,
    stop_after: int | None = None,
) -> DataFrame | None:
    """Run exactly ``iterations`` PageRank iterations, resuming from the latest checkpoint in ``output`` if any.

    Scores are committed to ``progress`` with their iteration number, so a partially written checkpoint is never read.
    A checkpoint from different links or a different teleport probability raises ``ValueError``. The final
    ``id, score`` table is written to ``ranks`` and returned. Returns ``None`` if ``stop_after`` ends the run early.
    """
    validate_teleport(teleport)
    checkpoint = StoredTable(
        links.sparkSession,
        f"{output}/progress",
        "id BIGINT, score DOUBLE, signature BIGINT",
    )
    fingerprint = _run_fingerprint(links, teleport)
    completed = checkpoint.commits.last_step()
    if completed and (
        completed > iterations or checkpoint.read().first().signature != fingerprint
    ):
        raise ValueError(f"{output} holds the progress of a different run")
    target = iterations if stop_after is None else min(stop_after, iterations)

    with Walk(links) as walk:
        scores = (
            Scores.of(join_vertex_scores(walk.roles, checkpoint.read()))
            if completed
            else Scores.starting(walk.roles)
        )
        log.info("starting after iteration %d of %d", completed, iterations)
        packed_scores = None
        for packed_scores in islice(
            power_iterations(walk, scores, teleport), max(0, target - completed)
        ):
            completed += 1
            if completed % save_every == 0:
                checkpoint.replace(
                    walk.unpack(packed_scores.rows).withColumn(
                        "signature", F.lit(fingerprint)
                    ),
                    step=completed,
                )
        if target < iterations:
            return None
        ranks = walk.unpack(packed_scores.rows) if packed_scores else scores.rows
        return write_table(ranks.select("id", "score"), f"{output}/ranks")
