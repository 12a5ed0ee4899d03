"""Jobs that write leader election results."""

from pyspark.sql import DataFrame

from graphtally.operators.components import component_leaders
from graphtally.operators.rings import elect_ring_leaders
from graphtally.sources.stored import write_table


def write_ring_leaders(members: DataFrame, output: str) -> DataFrame:
    """Write the members of valid rings to ``leaders``, and invalid rings to ``quarantine`` with the failure reason."""
    election = elect_ring_leaders(members)
    write_table(election.invalid_rings, f"{output}/quarantine")
    return write_table(election.members, f"{output}/leaders")


def write_component_leaders(
    edges: DataFrame, output: str, vertices: DataFrame | None = None
) -> DataFrame:
    """Write each vertex and its component's leader to ``leaders``. Nothing is written unless the labels converge."""
    return write_table(component_leaders(edges, vertices), f"{output}/leaders")
