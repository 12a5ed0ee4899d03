"""Jobs that load and generate edge text files and compute maximal independent sets (MIS) from them."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from graphtally.operators.independent_sets import maximal_independent_set
from graphtally.operators.undirected import symmetrize_edges
from graphtally.runtime.folders import escape_glob
from graphtally.runtime.scratch import save
from graphtally.sources.edge_files import (
    get_malformed_lines,
    read_edges,
    read_undirected_edges,
    sound_lines,
    write_edges,
)
from graphtally.sources.random_graph import random_graph
from graphtally.sources.stored import write_table


def _write_parsed_edges(parsed: DataFrame, output: str) -> tuple[DataFrame, DataFrame]:
    """Write the ``edges`` and ``quarantine`` tables, materializing the input so it is read and parsed only once."""
    materialized = save(parsed)
    quarantine = write_table(
        get_malformed_lines(materialized.rows), f"{output}/quarantine"
    )
    edges = write_table(sound_lines(materialized.rows), f"{output}/edges")
    materialized.discard()
    return edges, quarantine


def load_edge_files(
    spark: SparkSession, input_path: str, output: str
) -> tuple[DataFrame, DataFrame]:
    """Load directed edge files into the ``edges`` and ``quarantine`` tables, and return both."""
    return _write_parsed_edges(read_edges(spark, input_path), output)


def load_undirected_edge_files(
    spark: SparkSession, input_path: str, output: str
) -> tuple[DataFrame, DataFrame]:
    """Load undirected edge files into the ``edges`` and ``quarantine`` tables, and return both."""
    return _write_parsed_edges(read_undirected_edges(spark, input_path), output)


def compute_mis_from_edge_files(
    spark: SparkSession, input_path: str, output: str, seed: int = 42
) -> DataFrame:
    """Load undirected edge files and write a maximal independent set to the ``status`` table as ``id, in_set``."""
    edges, _ = load_undirected_edge_files(spark, input_path, output)
    return write_table(
        maximal_independent_set(edges, seed=seed).select("id", "in_set"),
        f"{output}/status",
    )


def generate_edge_files(
    spark: SparkSession, n: int, p: float, seed: int, path: str
) -> DataFrame:
    """Write a random graph to ``path`` as undirected edge files, and return the edges read back from those files."""
    write_edges(random_graph(spark, n, p, seed), path)
    return sound_lines(read_undirected_edges(spark, escape_glob(path)))


def run_mis_experiment(
    spark: SparkSession, n: int, p: float, seed: int, path: str
) -> DataFrame:
    """Generate edge files at ``path``, compute their MIS and return ``id, neighbours, in_set`` for all n vertices."""
    edges = save(generate_edge_files(spark, n, p, seed, path).select("src", "dst")).rows
    status = maximal_independent_set(edges, spark.range(n), seed)
    # Degrees are binomially distributed with mean (n - 1) * p, so no adjacency list is much longer than that.
    adjacency_lists = (
        symmetrize_edges(edges)
        .groupBy(F.col("src").alias("id"))
        .agg(F.collect_list("dst").alias("neighbours"))
    )
    return status.join(adjacency_lists, "id", "left").selectExpr(
        "id", "sort_array(coalesce(neighbours, array())) AS neighbours", "in_set"
    )
