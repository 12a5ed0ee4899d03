"""Incremental maintenance of graph tables from streams of edges and link changes."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from graphtally.jobs.links import link_state_table
from graphtally.operators.components import compute_leader_updates
from graphtally.operators.independent_sets import compute_membership_updates
from graphtally.operators.link_changes import (
    LINK_KEY,
    split_overflowing_links,
    get_active_links,
    compute_state_upserts,
)
from graphtally.operators.links import out_degrees, get_valid_links
from graphtally.operators.pagerank import TELEPORT_PROBABILITY, pagerank_to_error_bound
from graphtally.operators.undirected import (
    all_vertices,
    symmetrize_edges,
    deduplicate_edges,
)
from graphtally.runtime.scratch import save
from graphtally.sources.edge_files import parse_link_lines, get_invalid_link_lines
from graphtally.sources.stored import StoredTable
from graphtally.streaming.batches import commit_batches


def stream_edge_file_ingest(lines: DataFrame, output: str) -> DataStreamWriter:
    """Add ``src dst weight`` text lines to the table ``links``: ``src, dst, n_lines, weight``, summed per pair.

    Self-loops are dropped. Malformed lines and negative weights go to ``quarantine``.
    """
    spark = lines.sparkSession
    parsed = parse_link_lines(lines)
    quarantine = StoredTable(spark, f"{output}/quarantine", parsed.schema)
    links = StoredTable(
        spark,
        f"{output}/links",
        "src BIGINT, dst BIGINT, n_lines BIGINT, weight DOUBLE",
        key=LINK_KEY,
    )

    def ingest_batch(batch: DataFrame, step: int) -> None:
        batch = save(batch).rows
        quarantine.append(get_invalid_link_lines(batch), step)
        deltas = (
            get_valid_links(batch)
            .groupBy(LINK_KEY)
            .agg(F.expr("count(*) AS n_new"), F.expr("sum(weight) AS new_weight"))
        )
        totals = deltas.join(links.rows_for(deltas), LINK_KEY, "left").selectExpr(
            *LINK_KEY,
            "coalesce(n_lines, 0) + n_new AS n_lines",
            "coalesce(weight, 0) + new_weight AS weight",
        )
        links.upsert(totals, step)

    return commit_batches(parsed, output, links.commits, ingest_batch)


def stream_out_degrees(changes: DataFrame, output: str) -> DataStreamWriter:
    """Maintain the ``degrees`` table with ``id, out_degree, out_weight`` for every source with an active link.

    Sources affected by a batch are recomputed from the stored links. Applying deltas would be cheaper, but adding
    and then removing a very large weight would lose the small weights to floating-point rounding.
    """
    spark = changes.sparkSession
    state = link_state_table(spark, output)
    degrees = StoredTable(
        spark,
        f"{output}/degrees",
        "id BIGINT, out_degree BIGINT, out_weight DOUBLE",
        key=["id"],
    )

    def refresh_degrees(batch: DataFrame, step: int) -> None:
        state.upsert(compute_state_upserts(state.rows_for(batch), batch), step)
        affected_sources = batch.select("src").distinct()
        new_degrees = out_degrees(
            get_active_links(state.rows_for(affected_sources, by=["src"]))
        )
        degrees.upsert(
            affected_sources.selectExpr("src AS id").join(new_degrees, "id", "left"),
            step,
            F.isnull("out_degree"),
        )

    return commit_batches(changes, output, degrees.commits, refresh_degrees)


def stream_component_leaders(edges: DataFrame, output: str) -> DataStreamWriter:
    """Maintain the ``leaders`` table with ``id, leader`` for every vertex as undirected edges arrive in any order."""
    leaders = StoredTable(
        edges.sparkSession, f"{output}/leaders", "id BIGINT, leader BIGINT", key=["id"]
    )

    def merge_components(batch: DataFrame, step: int) -> None:
        leaders.upsert(
            compute_leader_updates(
                leaders.read(), leaders.rows_for(all_vertices(batch)), batch
            ),
            step,
        )

    return commit_batches(edges, output, leaders.commits, merge_components)


def stream_independent_set(
    edges: DataFrame, output: str, seed: int = 42
) -> DataStreamWriter:
    """Maintain a maximal independent set as ``id, in_set`` in the ``status`` table as undirected edges arrive.

    A member is removed only when a new edge connects it to an existing member that stays in the set, so the result
    depends on batch order. The ``edges`` table stores all edges seen so far, in both directions.
    """
    spark = edges.sparkSession
    graph = StoredTable(
        spark, f"{output}/edges", "src BIGINT, dst BIGINT", key=LINK_KEY
    )
    status = StoredTable(
        spark, f"{output}/status", "id BIGINT, in_set BOOLEAN", key=["id"]
    )

    def get_outgoing_edges(vertices: DataFrame) -> DataFrame:
        return graph.rows_for(vertices.selectExpr("id AS src"), by=["src"])

    def update_membership(batch: DataFrame, step: int) -> None:
        graph.upsert(symmetrize_edges(deduplicate_edges(batch)), step)
        status.upsert(
            compute_membership_updates(
                batch, status.rows_for, get_outgoing_edges, seed
            ),
            step,
        )

    return commit_batches(edges, output, status.commits, update_membership)


def stream_rank_refresh(
    changes: DataFrame,
    output: str,
    error: float = 1e-3,
    teleport: float = TELEPORT_PROBABILITY,
) -> DataStreamWriter:
    """Merge link changes into the stored ``links`` and overwrite ``ranks`` after every batch.

    The graph starts empty unless ``init_link_table`` has been run on ``output``. Each refresh warm-starts from the
    last published ranks and converges to within ``error`` of the exact scores in L1 distance.
    """
    spark = changes.sparkSession
    state = link_state_table(spark, output)
    ranks = StoredTable(spark, f"{output}/ranks", "id BIGINT, score DOUBLE")

    def refresh_ranks(batch: DataFrame, step: int) -> None:
        state.upsert(compute_state_upserts(state.rows_for(batch), batch), step)
        graph = split_overflowing_links(state.read())
        ranks.replace(
            pagerank_to_error_bound(graph, error, teleport, start=ranks.read()).ranks,
            step,
        )

    return commit_batches(changes, output, ranks.commits, refresh_ranks)
