"""DuckDB SQL reference implementations of the ``peers`` queries."""

SYMMETRIZE = """
SELECT src, dst, min(delay) AS delay
FROM (SELECT src, dst, delay FROM peer_links UNION ALL SELECT dst, src, delay FROM peer_links)
WHERE src <> dst
GROUP BY src, dst
"""

NETWORK_CTES = f"""
arcs AS MATERIALIZED ({SYMMETRIZE}),
nodes AS MATERIALIZED (
    SELECT id FROM (SELECT id FROM peers UNION SELECT src FROM peer_links UNION SELECT dst FROM peer_links)
    WHERE id IS NOT NULL
)
"""


def _label_propagation_cte(name: str, nodes: str = "nodes") -> str:
    """Build a recursive ``id, leader`` CTE that propagates the largest id within ``nodes``, one hop per iteration."""
    return f"""
{name}(id, leader) USING KEY (id) AS (
    SELECT id, id FROM {nodes}
    UNION ALL
    SELECT arcs.dst, max(sender.leader)
    FROM {name} sender JOIN arcs ON arcs.src = sender.id JOIN recurring.{name} receiver ON receiver.id = arcs.dst
    WHERE sender.leader > receiver.leader
    GROUP BY arcs.dst
)
"""


LOCAL_MAXIMA = f"""
SELECT id, priority FROM peers own
WHERE priority IS NOT NULL AND NOT EXISTS (
    FROM ({SYMMETRIZE}) JOIN peers rival ON rival.id = dst WHERE src = own.id AND rival.priority >= own.priority
)
"""

NEIGHBOURS_OF = f"SELECT DISTINCT dst AS id FROM ({SYMMETRIZE}) WHERE src IN (SELECT id FROM peers WHERE on_duty)"

REMOVE_VERTICES = """
WITH failed AS (SELECT id FROM peers WHERE is_down)
SELECT src, dst, delay FROM peer_links
WHERE src IS NOT NULL AND dst IS NOT NULL AND src NOT IN (FROM failed) AND dst NOT IN (FROM failed)
"""

WRITE_EDGES = """
WITH complete AS (FROM peer_links WHERE src IS NOT NULL AND dst IS NOT NULL AND delay IS NOT NULL)
SELECT concat_ws(' ', src, dst, delay) AS line_text, false AS is_header FROM complete
UNION ALL
SELECT (3 * max(delay)::BIGINT)::VARCHAR, true FROM complete HAVING count(*) > 0
"""

COMPONENT_LEADERS = f"WITH RECURSIVE {NETWORK_CTES}, {_label_propagation_cte('led')} SELECT id, leader, id = leader AS is_leader FROM led"

COMPONENT_SUMMARY = f"""
WITH RECURSIVE {NETWORK_CTES}, {_label_propagation_cte("led")}
SELECT leader, count(DISTINCT id) AS n_vertices, count(src) AS n_edges, 3 * max(delay)::BIGINT AS round_timer
FROM led LEFT JOIN (FROM arcs WHERE src < dst) ON src = id
GROUP BY leader
"""

LEADERS_AFTER_FAILURES = f"""
WITH RECURSIVE {NETWORK_CTES},
survivors AS (SELECT id FROM nodes EXCEPT SELECT id FROM peers WHERE is_down),
{_label_propagation_cte("whole")}, {_label_propagation_cte("broken", "survivors")}
SELECT id, whole.leader AS old_leader, broken.leader AS new_leader, old_leader <> new_leader AS leader_changed
FROM whole JOIN broken USING (id)
"""

PAGERANK_PER_COMPONENT = f"""
WITH RECURSIVE {NETWORK_CTES}, {_label_propagation_cte("led")},
moves AS MATERIALIZED (SELECT src, dst, 1 / count(*) OVER (PARTITION BY src) AS p FROM arcs),
run(round_no, id, leader, n, score) AS (
    SELECT 0, id, leader, count(*) OVER (PARTITION BY leader) AS n, 1 / n FROM led
    UNION ALL
    SELECT round_no + 1, dst, leader, n, 0.15::DOUBLE / n + 0.85 * sum(score * p)
    FROM run JOIN moves ON src = id
    WHERE round_no < 10
    GROUP BY round_no, dst, leader, n
)
SELECT id, leader, score FROM run WHERE round_no = 10 OR n = 1
"""
