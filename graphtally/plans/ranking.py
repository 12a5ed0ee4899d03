"""PageRank queries. Unless stated otherwise: teleport probability 0.15, at most 10 iterations, tolerance 0.01."""

from pyspark.sql import DataFrame, SparkSession

from graphtally.jobs.ranking import rank_link_table, rank_resumably, republish_ranks
from graphtally.operators import pagerank as operators
from graphtally.operators.undirected import remove_vertices
from graphtally.operators.vectors import to_probability_mass
from graphtally.runtime.scratch import save, create_scratch_folder
from graphtally.sources import rank_files
from graphtally.sources.tables import load_table, load_vector

SWEPT_TELEPORT_PERCENTS = (5, 15, 30, 50)


def dangling_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the score each vertex receives when dangling vertices distribute their ``visits`` to all others."""
    links = load_table(spark, data_dir, "links")
    visits = load_vector(spark, data_dir, "visits")
    return operators.dangling_shares(links, visits, 1 - operators.TELEPORT_PROBABILITY)


def pagerank_step(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply one PageRank iteration to the ``visits`` vector."""
    return operators.pagerank_step(
        load_table(spark, data_dir, "links"), load_vector(spark, data_dir, "visits")
    )


def pagerank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the PageRank score of every vertex."""
    return operators.pagerank(load_table(spark, data_dir, "links")).ranks


def pagerank_weighted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the rank table, including the run's convergence status."""
    return rank_link_table(
        load_table(spark, data_dir, "links"),
        create_scratch_folder(spark, "ranking").path,
    )


def top_ranked_vertices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 vertices by PageRank score."""
    return operators.top_ranked(pagerank(spark, data_dir), 20)


def pagerank_explained(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down each score into link, dangling and teleport contributions, and report the top in-neighbour's share."""
    return operators.explain_ranks(
        load_table(spark, data_dir, "links"), pagerank(spark, data_dir)
    )


def pagerank_without_spam(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute PageRank after removing the vertices labelled as spam."""
    spam_vertices = load_table(spark, data_dir, "link_labels").filter("is_spam")
    return operators.pagerank(
        save(remove_vertices(load_table(spark, data_dir, "links"), spam_vertices)).rows
    ).ranks


def pagerank_personalized(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute personalized PageRank, teleporting only to the vertices labelled as not spam."""
    trusted_vertices = load_table(spark, data_dir, "link_labels").filter("NOT is_spam")
    return operators.pagerank(
        load_table(spark, data_dir, "links"), trusted=trusted_vertices
    ).ranks


def pagerank_warm_start(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the scores and iteration count of a run initialized from the ``visits`` vector."""
    result = operators.pagerank(
        load_table(spark, data_dir, "links"),
        start=load_vector(spark, data_dir, "visits"),
    )
    return result.ranks.selectExpr("id", "score", f"{result.iterations} AS rounds")


def pagerank_to_error_bound(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute PageRank with an L1 error of at most 0.0001."""
    return operators.pagerank_to_error_bound(
        load_table(spark, data_dir, "links"), error=1e-4
    ).ranks


def pagerank_resume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run 30 PageRank iterations, stopping after 12 and resuming from the checkpoint."""
    links = load_table(spark, data_dir, "links")
    output_dir = create_scratch_folder(spark, "ranking").path
    rank_resumably(links, output_dir, iterations=30, stop_after=12)
    return rank_resumably(links, output_dir, iterations=30)


def pagerank_teleport_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-iteration convergence metrics for teleport probabilities of 5, 15, 30 and 50 percent."""
    metrics = operators.teleport_sweep(
        load_table(spark, data_dir, "links"),
        [pct / 100 for pct in SWEPT_TELEPORT_PERCENTS],
    )
    return metrics.selectExpr(
        "int(round(teleport * 100)) AS teleport_pct",
        "round_no",
        "l1_change",
        "top_score",
    )


def rank_shift_after_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vertex's score before and after the change feed is applied."""
    return operators.compare_ranks_after_changes(
        load_table(spark, data_dir, "links"),
        load_table(spark, data_dir, "link_changes"),
    )


def write_ranks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the ``visits`` vector to ``(id, score)`` text files and read it back."""
    output_dir = create_scratch_folder(spark, "ranks").path
    rank_files.write_ranks(
        to_probability_mass(load_vector(spark, data_dir, "visits")), output_dir
    )
    return rank_files.read_ranks(spark, output_dir)


def republish_rank_folder(spark: SparkSession, data_dir: str) -> DataFrame:
    """Republish a ``visits_prev`` export with ``visits`` and return each vertex's old and new rank."""
    output_dir = create_scratch_folder(spark, "ranks").path
    rank_files.write_ranks(
        to_probability_mass(load_vector(spark, data_dir, "visits_prev")), output_dir
    )
    return republish_ranks(
        to_probability_mass(load_vector(spark, data_dir, "visits")), output_dir
    )
