"""DuckDB SQL equivalents of the ``ranking`` queries."""

from graphtally.plans.links_sql import (
    DANGLING_VERTICES,
    NORMALIZE_WEIGHTS,
    PROPAGATE,
    VISITS,
    LATEST_LINK_CHANGES,
)


def iterations_sql(
    links: str = "SELECT * FROM links",
    teleport: float = 0.15,
    max_iterations: int = 10,
    tolerance: float = 0.01,
    start: str = "SELECT 0 AS id, 0 AS score WHERE false",
    trusted: str = "SELECT 0 WHERE false",
) -> str:
    """Build a PageRank query returning ``round_no, id, trusted, score, change`` for every vertex and iteration."""
    return f"""
WITH RECURSIVE
usable AS (SELECT * FROM ({links}) WHERE src <> dst AND isfinite(weight) AND weight >= 0),
moves AS MATERIALIZED (
    SELECT src, dst, weight / total AS p
    FROM (SELECT *, sum(weight) OVER (PARTITION BY src) AS total FROM usable)
    WHERE total > 0
),
ends AS (
    SELECT id, id NOT IN (SELECT src FROM moves) AS dangling, id IN ({trusted}) AS listed, coalesce(score, 0) AS given
    FROM (SELECT src AS id FROM moves UNION SELECT dst FROM moves) LEFT JOIN ({start}) USING (id)
),
run(round_no, id, dangling, trusted, score, change) AS (
    SELECT 0, id, dangling, listed OR NOT bool_or(listed) OVER (),
           if(sum(given) OVER () > 0, given / sum(given) OVER (), 1 / count(*) OVER ())::DOUBLE, 'inf'::DOUBLE
    FROM ends
    UNION ALL
    SELECT round_no + 1, id, dangling, trusted, updated, sum(abs(updated - score)) OVER ()
    FROM (
        SELECT run.*,
               {teleport}::DOUBLE * trusted::INT / sum(trusted::INT) OVER () + (1 - {teleport}::DOUBLE) * (
                   coalesce(inflow, 0)
                   + (sum(if(dangling, score, 0)) OVER () - if(dangling, score, 0)) / (count(*) OVER () - 1)
               ) AS updated
        FROM run
        LEFT JOIN (SELECT dst AS id, sum(score * p) AS inflow FROM moves JOIN run ON src = id GROUP BY dst) USING (id)
        WHERE round_no < {max_iterations} AND change >= {tolerance}
    )
)
SELECT round_no, id, trusted, score, change FROM run
"""


def last_iteration_sql(columns: str = "id, score", **kwargs) -> str:
    """Build a query selecting ``columns`` from the final iteration of ``iterations_sql(**kwargs)``."""
    return f"SELECT {columns} FROM ({iterations_sql(**kwargs)}) QUALIFY round_no = max(round_no) OVER ()"


UPDATED_LINKS = f"""
SELECT src, dst, weight FROM links ANTI JOIN link_changes USING (src, dst)
UNION ALL
SELECT src, dst, weight FROM ({LATEST_LINK_CHANGES}) WHERE NOT is_deleted
"""

_VERTEX_VISIT_SCORES = f"""
SELECT id, coalesce(score, 0) AS score, id IN ({DANGLING_VERTICES}) AS dangling
FROM (SELECT DISTINCT unnest([src, dst]) AS id FROM ({NORMALIZE_WEIGHTS})) LEFT JOIN ({VISITS}) USING (id)
"""

DANGLING_SHARES = f"""
SELECT id, 0.85 * (sum(if(dangling, score, 0)) OVER () - if(dangling, score, 0)) / (count(*) OVER () - 1) AS score
FROM ({_VERTEX_VISIT_SCORES})
"""

PAGERANK_STEP = f"""
SELECT id, 0.15 * avg(old.score) OVER () + spread.score + coalesce(linked.score, 0) AS score
FROM ({_VERTEX_VISIT_SCORES}) old JOIN ({DANGLING_SHARES}) spread USING (id) LEFT JOIN ({PROPAGATE}) linked USING (id)
"""

PAGERANK = last_iteration_sql()

PAGERANK_WEIGHTED = last_iteration_sql(
    "id, score, round_no AS rounds, change AS last_change, change < 0.01 AS converged"
)

TOP_RANKED_VERTICES = f"""
SELECT id, score, (row_number() OVER (ORDER BY round(ln(score), 9) DESC, id))::INT AS place
FROM ({PAGERANK})
QUALIFY place <= 20
"""

PAGERANK_EXPLAINED = f"""
WITH ranks AS MATERIALIZED (SELECT *, if(id IN ({DANGLING_VERTICES}), score, 0) AS stranded FROM ({PAGERANK})),
backing AS (
    SELECT dst AS id, 0.85 * sum(score * p) AS flow FROM ({NORMALIZE_WEIGHTS}) JOIN ranks ON id = src
    WHERE p > 0
    GROUP BY src, dst
)
SELECT id, coalesce(sum(flow), 0) AS from_links,
       0.85 * (sum(stranded) OVER () - stranded) / (count(*) OVER () - 1) AS from_dead_ends,
       0.15::DOUBLE / count(*) OVER () AS from_teleport, count(flow) AS n_backers, coalesce(max(flow), 0) AS top_backing
FROM ranks LEFT JOIN backing USING (id)
GROUP BY id, stranded
"""

PAGERANK_WITHOUT_SPAM = last_iteration_sql(links="""
    WITH spam AS (SELECT id FROM link_labels WHERE is_spam)
    SELECT * FROM links WHERE src NOT IN (FROM spam) AND dst NOT IN (FROM spam)
    """)

PAGERANK_PERSONALIZED = last_iteration_sql(
    "id, trusted, score", trusted="SELECT id FROM link_labels WHERE NOT is_spam"
)

PAGERANK_WARM_START = last_iteration_sql("id, score, round_no AS rounds", start=VISITS)

PAGERANK_RESUME = last_iteration_sql(max_iterations=30, tolerance=0)

PAGERANK_TELEPORT_SWEEP = " UNION ALL ".join(f"""
    SELECT {percent} AS teleport_pct, round_no, max(change) AS l1_change, max(score) AS top_score
    FROM ({iterations_sql(teleport=percent / 100)})
    WHERE round_no > 0
    GROUP BY round_no
    """ for percent in (5, 15, 30, 50))

RANK_SHIFT_AFTER_CHANGES = f"""
SELECT id, old.score AS score_before, new.score AS score_after
FROM ({PAGERANK}) old FULL JOIN ({last_iteration_sql(links=UPDATED_LINKS)}) new USING (id)
"""

WRITE_RANKS = VISITS

REPUBLISH_RANK_FOLDER = """
WITH editions AS (
    SELECT vector_name, id, sum(score) AS total, rank() OVER (PARTITION BY vector_name ORDER BY total DESC) AS place
    FROM score_vectors WHERE id IS NOT NULL AND isfinite(score) AND score >= 0 GROUP BY vector_name, id
)
SELECT id, old.total AS old_score, old.place AS old_place, new.total AS new_score, new.place AS new_place
FROM (FROM editions WHERE vector_name = 'visits_prev') old
FULL JOIN (FROM editions WHERE vector_name = 'visits') new USING (id)
"""
