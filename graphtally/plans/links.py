"""Queries on the directed link table and on score vectors."""

from pyspark.sql import DataFrame, SparkSession

from graphtally.jobs import links as link_jobs
from graphtally.operators import links, sketches, vectors
from graphtally.operators.pagerank import TELEPORT_PROBABILITY
from graphtally.runtime.scratch import create_scratch_folder
from graphtally.sources.tables import load_table, load_vector


def drop_self_loops(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the links whose source and target differ."""
    return links.drop_self_loops(load_table(spark, data_dir, "links"))


def vertices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct endpoint ids of all links, excluding self-loops."""
    return links.vertices(drop_self_loops(spark, data_dir))


def uniform_vector(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every vertex with a uniform initial score."""
    return vectors.uniform_vector(vertices(spark, data_dir))


def dangling_vertices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the vertices that have in-links but no out-links."""
    return links.dangling_vertices(load_table(spark, data_dir, "links"))


def out_degrees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the out-degree and total outgoing weight of each source vertex."""
    return links.out_degrees(load_table(spark, data_dir, "links"))


def adjacency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a sorted, weighted adjacency list for each source."""
    return links.adjacency(load_table(spark, data_dir, "links"))


def adjacency_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each source's sorted adjacency list in pages of 1,000, which bounds the row size for hubs."""
    return links.paginate_adjacency(
        load_table(spark, data_dir, "links"), page_size=1000
    )


def normalize_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sparse transition matrix: each link's weight divided by its source's total weight."""
    return links.normalize_weights(load_table(spark, data_dir, "links"))


def link_graph_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the link table: counts of rows dropped by cleaning, and the size and skew of the remaining graph."""
    return links.profile_links(load_table(spark, data_dir, "links"))


def approx_graph_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of vertices, sources and distinct links in a single scan."""
    return sketches.approx_graph_size(load_table(spark, data_dir, "links"))


def merge_link_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the change feed into the stored link table and return the result."""
    output_path = create_scratch_folder(spark, "links").path
    link_jobs.init_link_table(load_table(spark, data_dir, "links"), output_path)
    return link_jobs.merge_link_changes(
        load_table(spark, data_dir, "link_changes"), output_path
    )


def propagate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Propagate the ``visits`` vector one hop along the links, scaled by the damping factor."""
    visits = vectors.to_probability_mass(load_vector(spark, data_dir, "visits"))
    return vectors.propagate(
        load_table(spark, data_dir, "links"), visits, 1 - TELEPORT_PROBABILITY
    )


def l1_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the L1 distance between ``visits`` and ``visits_prev``."""
    return vectors.l1_distance(
        load_vector(spark, data_dir, "visits"),
        load_vector(spark, data_dir, "visits_prev"),
    )


def add_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the element-wise sum of all score vectors."""
    return vectors.add_vectors(load_table(spark, data_dir, "score_vectors"))
