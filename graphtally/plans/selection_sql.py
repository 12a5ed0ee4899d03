"""DuckDB SQL equivalents of the ``selection`` queries that have a unique expected result."""

from graphtally.plans.peers_sql import NETWORK_CTES

_LINK_NETWORK_CTES = """
arcs AS MATERIALIZED (SELECT src, dst FROM links WHERE src <> dst UNION SELECT dst, src FROM links WHERE src <> dst),
nodes AS (SELECT id FROM (SELECT src AS id FROM links UNION SELECT dst FROM links) WHERE id IS NOT NULL)
"""


def _independent_set_cte(sort_key: str) -> str:
    """Build a recursive CTE of each round's active vertices, with ``in_set`` non-null for those decided that round."""
    return f"""
played(id, in_set, round_no) AS (
    SELECT id, NULL::BOOLEAN, 0 FROM nodes
    UNION ALL (
        WITH undecided AS (
            SELECT id, round_no + 1 AS this_round, {sort_key} AS strength
            FROM played LEFT JOIN peers USING (id)
            WHERE in_set IS NULL
        ),
        joiners AS (
            SELECT id FROM undecided
            EXCEPT
            SELECT own.id FROM arcs JOIN undecided own ON own.id = src JOIN undecided rival ON rival.id = dst
            WHERE rival.strength > own.strength
        )
        SELECT id,
               CASE WHEN id IN (FROM joiners) THEN true
                    WHEN id IN (SELECT dst FROM arcs JOIN joiners ON joiners.id = src) THEN false END,
               this_round
        FROM undecided
    )
)
"""


_SEEDED_SELECTION_CTE = _independent_set_cte(
    "(md5(concat_ws(':', 42, round_no + 1, id)), id)"
)
_PRIORITY_SORT_KEY = "(priority IS NOT NULL, coalesce(priority, 0), id)"

INDEPENDENT_SET_SEEDED = f"WITH RECURSIVE {NETWORK_CTES}, {_SEEDED_SELECTION_CTE} FROM played WHERE in_set IS NOT NULL"

INDEPENDENT_SET_PROGRESS = f"""
WITH RECURSIVE {NETWORK_CTES}, {_SEEDED_SELECTION_CTE},
contested AS (
    SELECT own.round_no, count(*) AS n_edges
    FROM arcs JOIN played own ON own.id = src JOIN played rival ON rival.id = dst AND rival.round_no = own.round_no
    WHERE src < dst
    GROUP BY ALL
)
SELECT round_no, count(*) AS n_vertices, coalesce(max(n_edges), 0) AS n_edges,
       count(*) FILTER (in_set) AS n_joined, count(*) FILTER (NOT in_set) AS n_ruled_out
FROM played LEFT JOIN contested USING (round_no)
WHERE round_no > 0
GROUP BY round_no
"""

MAXIMAL_INDEPENDENT_SET = f"WITH RECURSIVE {_LINK_NETWORK_CTES}, {_SEEDED_SELECTION_CTE} FROM played WHERE in_set IS NOT NULL"

INDEPENDENT_SET_BY_PRIORITY = f"""
WITH RECURSIVE {NETWORK_CTES}, {_independent_set_cte(_PRIORITY_SORT_KEY)},
members AS (SELECT id, {_PRIORITY_SORT_KEY} AS strength FROM played LEFT JOIN peers USING (id) WHERE in_set)
SELECT id, true AS in_set, id AS kept_id FROM members
UNION ALL
SELECT dst, false, first(id ORDER BY strength DESC) FROM arcs JOIN members ON id = src GROUP BY dst
"""

INDEPENDENT_SET_AUDIT = f"""
WITH {NETWORK_CTES},
roster AS (SELECT id FROM peers WHERE on_duty),
counted AS (
    SELECT id, id IN (FROM roster) AS on_duty, count(src) AS roster_neighbours
    FROM nodes LEFT JOIN (FROM arcs WHERE src IN (FROM roster)) ON dst = id
    GROUP BY id
)
SELECT id, 'clash' AS fault, roster_neighbours FROM counted WHERE on_duty AND roster_neighbours > 0
UNION ALL
SELECT id, 'uncovered', roster_neighbours FROM counted WHERE NOT on_duty AND roster_neighbours = 0
"""
