"""Command-line interface: ``python -m graphtally <command> ...``."""

import argparse
import inspect
import logging
import sys
from collections.abc import Callable, Sequence
from datetime import timedelta

from pyspark.errors import AnalysisException, StreamingQueryException
from pyspark.sql import DataFrame, SparkSession

from graphtally.errors import NotConverged
from graphtally.jobs import decrees, edge_files, elections, links, ranking, versions
from graphtally.models.spam import score_spam
from graphtally.models.timeouts import score_timeouts
from graphtally.operators.pagerank import (
    MAX_ITERATIONS,
    TELEPORT_PROBABILITY,
    TOLERANCE,
)
from graphtally.plans.catalog import named_queries
from graphtally.session import get_session
from graphtally.sources import edge_blocks
from graphtally.sources.edge_files import read_lines_stream, write_edges
from graphtally.sources.random_graph import DEFAULT_PROBABILITY, DEFAULT_VERTICES
from graphtally.sources.stored import read_table, write_table
from graphtally.sources.tables import read_parquet, read_parquet_stream
from graphtally.streaming import ballots as ballot_streams
from graphtally.streaming import graphs as graph_streams
from graphtally.streaming import versions as version_streams

# Maps each streaming job to its builder and the name of its Parquet input schema (None for text edge files).
STREAMS = {
    "quorum": (ballot_streams.stream_quorum, "votes"),
    "first-decision": (ballot_streams.stream_first_decision, "votes"),
    "expired-ballots": (ballot_streams.stream_expired_ballots, "votes"),
    "latest-value": (version_streams.stream_latest_value, "version_log"),
    "fresh-versions": (version_streams.stream_fresh_versions, "version_log"),
    "edge-files": (graph_streams.stream_edge_file_ingest, None),
    "out-degrees": (graph_streams.stream_out_degrees, "link_changes"),
    "component-leaders": (graph_streams.stream_component_leaders, "peer_links"),
    "independent-set": (graph_streams.stream_independent_set, "peer_links"),
    "rank-refresh": (graph_streams.stream_rank_refresh, "link_changes"),
}


def rank_files(
    spark: SparkSession,
    files: str,
    output: str,
    teleport: float = TELEPORT_PROBABILITY,
    max_iterations: int = MAX_ITERATIONS,
    tolerance: float = TOLERANCE,
) -> None:
    """Rank 'src dst weight' text files and write '(id, score)' text files."""
    ranking.rank_edge_files(spark, files, output, teleport, max_iterations, tolerance)


def rank_links(
    spark: SparkSession,
    link_table: str,
    output: str,
    teleport: float = TELEPORT_PROBABILITY,
    max_iterations: int = MAX_ITERATIONS,
    tolerance: float = TOLERANCE,
) -> None:
    """Run PageRank on a link table and write the ranks."""
    ranking.rank_link_table(
        read_parquet(spark, link_table, "links"),
        output,
        teleport,
        max_iterations,
        tolerance,
    )


def rank_resumably(
    spark: SparkSession,
    link_table: str,
    output: str,
    iterations: int = 30,
    teleport: float = TELEPORT_PROBABILITY,
) -> None:
    """Run PageRank for a fixed number of iterations, resuming from the last checkpoint of an interrupted run."""
    ranking.rank_resumably(
        read_parquet(spark, link_table, "links"), output, iterations, teleport
    )


def load_edges(
    spark: SparkSession, files: str, output: str, undirected: bool = False
) -> None:
    """Load edge text files into a typed table and quarantine malformed lines."""
    (
        edge_files.load_undirected_edge_files
        if undirected
        else edge_files.load_edge_files
    )(spark, files, output)


def audit_timers(spark: SparkSession, files: str, output: str) -> None:
    """Check whether the timer of each block in undirected edge files covers its slowest edge, and write the results."""
    write_table(edge_blocks.audit_timers(spark, files), f"{output}/blocks")


def publish_ranks(spark: SparkSession, rank_table: str, output: str) -> None:
    """Overwrite a folder of '(id, score)' text files from a stored rank table, and write the rank changes."""
    write_table(
        ranking.republish_ranks(read_table(spark, rank_table), f"{output}/ranks"),
        f"{output}/moves",
    )


def export_edges(spark: SparkSession, peer_links: str, folder: str) -> None:
    """Export a table of peer links as undirected edge files."""
    write_edges(read_parquet(spark, peer_links, "peer_links"), folder)


def random_graph(
    spark: SparkSession,
    folder: str,
    vertices: int = DEFAULT_VERTICES,
    probability: float = DEFAULT_PROBABILITY,
    seed: int = 42,
) -> None:
    """Generate a random graph as undirected edge files."""
    edge_files.generate_edge_files(spark, vertices, probability, seed, folder)


def independent_set(
    spark: SparkSession, files: str, output: str, seed: int = 42
) -> None:
    """Compute a maximal independent set from undirected edge files."""
    edge_files.compute_mis_from_edge_files(spark, files, output, seed)


def ring_leaders(spark: SparkSession, ring_members: str, output: str) -> None:
    """Validate rings and elect the leader of each."""
    elections.write_ring_leaders(
        read_parquet(spark, ring_members, "ring_members"), output
    )


def component_leaders(
    spark: SparkSession, peer_links: str, output: str, peers: str = ""
) -> None:
    """Elect a leader in every connected component. Pass a peers table to include isolated vertices."""
    peers_df = read_parquet(spark, peers, "peers") if peers else None
    elections.write_component_leaders(
        read_parquet(spark, peer_links, "peer_links"), output, peers_df
    )


def tally_votes(spark: SparkSession, votes: str, output: str) -> None:
    """Write the ballots that reached a majority before their deadline."""
    decrees.tally_votes(read_parquet(spark, votes, "votes"), output)


def settle_decrees(
    spark: SparkSession, prepare_replies: str, votes: str, output: str
) -> None:
    """Upsert the first decision of each decree."""
    decrees.settle_decrees(spark, prepare_replies, votes, output)


def plan_retries(
    spark: SparkSession, prepare_replies: str, votes: str, output: str
) -> None:
    """Write the next ballot and value to propose for each undecided decree."""
    decrees.plan_retries(spark, prepare_replies, votes, output)


def compact_versions(spark: SparkSession, version_log: str, output: str) -> None:
    """Merge a version log into the table that holds each record's latest value."""
    versions.compact_versions(read_parquet(spark, version_log, "version_log"), output)


def version_history(spark: SparkSession, version_log: str, output: str) -> None:
    """Write each record's value as of every version."""
    versions.write_version_history(
        read_parquet(spark, version_log, "version_log"), output
    )


def start_links(spark: SparkSession, link_table: str, output: str) -> None:
    """Initialize the stored link table that merge-links and the rank-refresh stream update."""
    links.init_link_table(read_parquet(spark, link_table, "links"), output)


def merge_links(spark: SparkSession, link_changes: str, output: str) -> None:
    """Merge a change feed into the stored link table."""
    links.merge_link_changes(read_parquet(spark, link_changes, "link_changes"), output)


def spam_model(
    spark: SparkSession, link_table: str, link_labels: str, output: str
) -> None:
    """Train and save the spam model, and write a score for every vertex."""
    links_df = read_parquet(spark, link_table, "links")
    labels_df = read_parquet(spark, link_labels, "link_labels")
    write_table(
        score_spam(links_df, labels_df, f"{output}/model").rows, f"{output}/scores"
    )


def timeout_model(
    spark: SparkSession, prepare_replies: str, votes: str, output: str
) -> None:
    """Train and save the timeout model, and write a risk score for every ballot."""
    votes_df = read_parquet(spark, votes, "votes")
    replies_df = read_parquet(spark, prepare_replies, "prepare_replies")
    write_table(
        score_timeouts(votes_df, replies_df, f"{output}/model").rows, f"{output}/scores"
    )


def stream(
    spark: SparkSession,
    job: str,
    inbox: str,
    output: str,
    every: str = "",
    files_per_batch: int = 0,
    lateness_seconds: float = ballot_streams.DEFAULT_LATENESS.total_seconds(),
    disorder_seconds: float = 0.0,
    allow_out_of_order: bool = False,
) -> None:
    """Run a streaming job on a folder until all available data is processed or, with --every '1 minute', until stopped."""
    build_stream, schema_name = STREAMS[job]
    job_params = inspect.signature(build_stream).parameters
    if files_per_batch and "strict" in job_params:
        raise ValueError(
            f"{job} needs its rows in order, which --files-per-batch would break by splitting deliveries"
        )
    options = {
        "lateness": timedelta(seconds=lateness_seconds),
        "disorder": timedelta(seconds=disorder_seconds),
        "strict": not allow_out_of_order,
    }
    defaults = {
        "lateness": ballot_streams.DEFAULT_LATENESS,
        "disorder": ballot_streams.NO_DISORDER,
        "strict": True,
    }
    options = {
        name: value for name, value in options.items() if value != defaults[name]
    }
    if unsupported := options.keys() - job_params.keys():
        raise ValueError(f"{job} has no setting for {' or '.join(sorted(unsupported))}")
    if schema_name:
        source = read_parquet_stream(spark, inbox, schema_name, files_per_batch)
    else:
        source = read_lines_stream(spark, inbox, files_per_batch)
    trigger = {"processingTime": every} if every else {"availableNow": True}
    build_stream(source, output, **options).trigger(
        **trigger
    ).start().awaitTermination()


def _write_or_show(df: DataFrame, rows: int, to: str) -> None:
    if to:
        df.write.parquet(to)
    else:
        df.show(rows, truncate=False)


def query(
    spark: SparkSession, name: str, data_dir: str, rows: int = 20, to: str = ""
) -> None:
    """Run a named query on a folder of input tables. Show the first rows, or use --to to write all to a new folder."""
    _write_or_show(named_queries()[name](spark, data_dir), rows, to)


def table(spark: SparkSession, path: str, rows: int = 20, to: str = "") -> None:
    """Read a job's output table. Show the first rows, or use --to to export all to a new folder as plain Parquet."""
    _write_or_show(read_table(spark, path), rows, to)


COMMANDS: Sequence[Callable[..., None]] = (
    rank_files,
    rank_links,
    rank_resumably,
    publish_ranks,
    load_edges,
    audit_timers,
    export_edges,
    random_graph,
    independent_set,
    ring_leaders,
    component_leaders,
    tally_votes,
    settle_decrees,
    plan_retries,
    compact_versions,
    version_history,
    start_links,
    merge_links,
    spam_model,
    timeout_model,
    stream,
    query,
    table,
)


def build_parser() -> argparse.ArgumentParser:
    """Build a parser with one subcommand per function in ``COMMANDS``. Parameters with defaults become options."""
    choices = {"job": list(STREAMS), "name": sorted(named_queries())}
    parser = argparse.ArgumentParser(
        prog="graphtally", description="Graph and vote analytics on Apache Spark."
    )
    subcommands = parser.add_subparsers(required=True, metavar="command")
    for command in COMMANDS:
        summary = command.__doc__
        subparser = subcommands.add_parser(
            command.__name__.replace("_", "-"), help=summary, description=summary
        )
        subparser.set_defaults(command=command)
        for name, parameter in list(inspect.signature(command).parameters.items())[1:]:
            option = f"--{name.replace('_', '-')}"
            if name in choices:
                subparser.add_argument(
                    name,
                    choices=choices[name],
                    metavar=name,
                    help="one of: %(choices)s",
                )
            elif parameter.default is parameter.empty:
                subparser.add_argument(name)
            elif parameter.annotation is bool:
                subparser.add_argument(option, action="store_true")
            else:
                help_text = (
                    f"default: {parameter.default}" if parameter.default else None
                )
                subparser.add_argument(
                    option,
                    type=parameter.annotation,
                    default=parameter.default,
                    help=help_text,
                )
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit status."""
    arguments = vars(build_parser().parse_args(argv))
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("graphtally").setLevel(logging.INFO)
    try:
        arguments.pop("command")(get_session(), **arguments)
    except (
        AnalysisException,
        NotConverged,
        OSError,
        StreamingQueryException,
        ValueError,
    ) as error:
        print(f"graphtally: {error}", file=sys.stderr)
        return 1
    return 0
