"""Graph ranking, leader election and vote reconciliation on Apache Spark.

The most common operators, readers and writers are re-exported here. See ``graphtally.operators`` for the remaining
operators, ``graphtally.jobs`` for batch jobs and ``graphtally.streaming`` for streaming jobs.
"""

from graphtally.errors import NotConverged, OutOfOrder
from graphtally.operators.components import component_leaders
from graphtally.operators.decrees import decree_decisions, proposal_values
from graphtally.operators.independent_sets import maximal_independent_set
from graphtally.operators.links import (
    adjacency,
    dangling_vertices,
    drop_self_loops,
    normalize_weights,
    out_degrees,
    vertices,
)
from graphtally.operators.pagerank import (
    dangling_shares,
    pagerank,
    pagerank_step,
    top_ranked,
)
from graphtally.operators.peaks import window_peaks
from graphtally.operators.quorums import quorum, quorum_by_deadline
from graphtally.operators.rings import elect_ring_leaders, ring_links
from graphtally.operators.undirected import (
    local_maxima,
    neighbours_of,
    remove_vertices,
    symmetrize,
)
from graphtally.operators.vectors import (
    add_vectors,
    l1_distance,
    propagate,
    uniform_vector,
)
from graphtally.operators.versions import drop_stale_versions, latest_value
from graphtally.runtime.scratch import scratch_scope
from graphtally.session import get_session
from graphtally.sources.edge_files import (
    read_edges,
    read_undirected_edges,
    sound_lines,
    write_edges,
)
from graphtally.sources.random_graph import random_graph
from graphtally.sources.rank_files import read_ranks, write_ranks
from graphtally.sources.stored import read_table

__all__ = [
    "NotConverged",
    "OutOfOrder",
    "add_vectors",
    "adjacency",
    "component_leaders",
    "dangling_shares",
    "dangling_vertices",
    "decree_decisions",
    "drop_self_loops",
    "drop_stale_versions",
    "elect_ring_leaders",
    "get_session",
    "l1_distance",
    "latest_value",
    "local_maxima",
    "maximal_independent_set",
    "neighbours_of",
    "normalize_weights",
    "out_degrees",
    "pagerank",
    "pagerank_step",
    "propagate",
    "proposal_values",
    "quorum",
    "quorum_by_deadline",
    "random_graph",
    "read_edges",
    "read_ranks",
    "read_table",
    "read_undirected_edges",
    "remove_vertices",
    "ring_links",
    "scratch_scope",
    "sound_lines",
    "symmetrize",
    "top_ranked",
    "uniform_vector",
    "vertices",
    "window_peaks",
    "write_edges",
    "write_ranks",
]
