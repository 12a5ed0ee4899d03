"""Independent set, graph colouring and matching queries, plus random graphs to run them on."""

from pyspark.sql import DataFrame, SparkSession

from graphtally.jobs.edge_files import generate_edge_files, run_mis_experiment
from graphtally.operators import independent_sets, matching, slots
from graphtally.operators.undirected import audit_independent_set
from graphtally.runtime.scratch import create_scratch_folder
from graphtally.sources import random_graph as generator
from graphtally.sources.tables import load_table, load_network

SEED = 42


def independent_set_seeded(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a reproducible maximal independent set of the peer network, with the round that decided each vertex."""
    return independent_sets.maximal_independent_set(
        *load_network(spark, data_dir), seed=SEED
    )


def independent_set_progress(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the active vertices, active edges and decided vertices in each round of ``independent_set_seeded``."""
    return independent_sets.mis_round_stats(*load_network(spark, data_dir), seed=SEED)


def maximal_independent_set(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a maximal independent set of the link graph."""
    return independent_sets.maximal_independent_set(
        load_table(spark, data_dir, "links"), seed=SEED
    )


def independent_set_by_priority(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select an independent set of peers by priority and map each excluded peer to a selected neighbour."""
    return independent_sets.independent_set_by_priority(*load_network(spark, data_dir))


def independent_set_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the independence and maximality violations of the set of on-duty peers."""
    edges, peers = load_network(spark, data_dir)
    violations = audit_independent_set(edges, peers.filter("on_duty"), peers)
    return violations.withColumnRenamed("member_neighbours", "roster_neighbours")


def independent_set_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repair the set of on-duty peers so that it is a maximal independent set."""
    edges, peers = load_network(spark, data_dir)
    repaired = independent_sets.repair_independent_set(
        edges, peers.filter("on_duty"), peers, SEED
    )
    return repaired.withColumnRenamed("was_member", "was_on_duty")


def conflict_free_slots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each peer a slot number that none of its neighbours has (a vertex colouring)."""
    return slots.conflict_free_slots(*load_network(spark, data_dir), seed=SEED)


def maximal_matching(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a maximal matching of the peer network."""
    return matching.maximal_matching(load_table(spark, data_dir, "peer_links"), SEED)


def _get_random_graph_params(spark: SparkSession, data_dir: str) -> tuple[int, float]:
    num_vertices = load_table(spark, data_dir, "peers").count()
    return num_vertices, generator.probability_for_default_degree(num_vertices)


def random_graph(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate a sparse random graph with as many vertices as there are peers."""
    return generator.random_graph(
        spark, *_get_random_graph_params(spark, data_dir), SEED
    )


def random_graph_to_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the random graph to undirected edge files and read it back."""
    return generate_edge_files(
        spark,
        *_get_random_graph_params(spark, data_dir),
        SEED,
        create_scratch_folder(spark, "edges").path
    )


def random_graph_independent_set(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a maximal independent set from the random graph's edge files, with each vertex's neighbours."""
    output_dir = create_scratch_folder(spark, "edges").path
    return run_mis_experiment(
        spark, *_get_random_graph_params(spark, data_dir), SEED, output_dir
    )
