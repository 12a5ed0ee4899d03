"""Queries on the undirected peer network. Its vertices are the registered peers and all channel endpoints."""

from pyspark.sql import DataFrame, SparkSession

from graphtally.jobs.elections import write_component_leaders
from graphtally.operators import components, sketches, undirected
from graphtally.runtime.scratch import create_scratch_folder
from graphtally.sources import edge_files
from graphtally.sources.tables import load_table, load_network


def symmetrize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every channel once in each direction, with its minimum reported delay."""
    return undirected.symmetrize(load_table(spark, data_dir, "peer_links"))


def local_maxima(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the peers whose priority is higher than that of every neighbour."""
    return undirected.local_maxima(*load_network(spark, data_dir))


def neighbours_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the vertices adjacent to an ``on_duty`` peer."""
    channels, peers = load_network(spark, data_dir)
    return undirected.neighbours_of(channels, peers.filter("on_duty"))


def remove_vertices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the channels where neither endpoint is a failed peer."""
    channels, peers = load_network(spark, data_dir)
    return undirected.remove_vertices(channels, peers.filter("is_down"))


def approx_two_hop_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of vertices reachable from each vertex within two hops."""
    return sketches.approx_two_hop_reach(load_table(spark, data_dir, "peer_links"))


def write_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the channels to undirected edge files and return the non-blank lines."""
    output_path = create_scratch_folder(spark, "edges").path
    edge_files.write_edges(load_table(spark, data_dir, "peer_links"), output_path)
    lines = spark.read.text(output_path).filter("value <> ''")
    return lines.selectExpr(
        "value AS line_text", "NOT contains(value, ' ') AS is_header"
    )


def component_leaders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label every vertex with its leader, the largest id in its connected component."""
    channels, peers = load_network(spark, data_dir)
    return write_component_leaders(
        channels, create_scratch_folder(spark, "leaders").path, peers
    )


def component_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the leader, size, channel count and round timer of every connected component."""
    return components.component_summary(*load_network(spark, data_dir))


def leaders_after_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each surviving vertex's leader before and after removing the failed peers."""
    channels, peers = load_network(spark, data_dir)
    return components.leaders_after_failures(channels, peers.filter("is_down"), peers)


def pagerank_per_component(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vertex's PageRank within its connected component after 10 iterations."""
    return components.pagerank_per_component(*load_network(spark, data_dir))
