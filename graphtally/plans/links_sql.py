"""DuckDB SQL reference implementations of the ``links`` queries."""

VALID_LINKS = "SELECT src, dst, weight FROM links WHERE src <> dst AND isfinite(weight) AND weight >= 0"

VISITS = """
SELECT id, sum(score) AS score FROM score_vectors
WHERE vector_name = 'visits' AND id IS NOT NULL AND isfinite(score) AND score >= 0
GROUP BY id
"""

LATEST_LINK_CHANGES = """
SELECT * FROM link_changes QUALIFY row_number() OVER (PARTITION BY src, dst ORDER BY version_no DESC, seq) = 1
"""

DROP_SELF_LOOPS = "SELECT src, dst, weight FROM links WHERE src <> dst"

VERTICES = "SELECT src AS id FROM links WHERE src <> dst UNION SELECT dst FROM links WHERE src <> dst"

UNIFORM_VECTOR = f"SELECT id, 1 / count(*) OVER () AS score FROM ({VERTICES})"

OUT_DEGREES = f"SELECT src AS id, count(*) AS out_degree, sum(weight) AS out_weight FROM ({VALID_LINKS}) GROUP BY src"

ADJACENCY = f"""
SELECT src AS id, list({{dst: dst, weight: weight}} ORDER BY dst, weight) AS neighbours FROM ({VALID_LINKS}) GROUP BY src
"""

ADJACENCY_PAGES = f"""
SELECT id, page, neighbours[page * 1000 - 999 : page * 1000] AS neighbours
FROM (SELECT *, unnest(generate_series(1, (len(neighbours) + 999) // 1000)) AS page FROM ({ADJACENCY}))
"""

NORMALIZE_WEIGHTS = f"""
SELECT src, dst, weight, weight / total AS p
FROM (SELECT *, sum(weight) OVER (PARTITION BY src) AS total FROM ({VALID_LINKS}))
WHERE total > 0
"""

DANGLING_VERTICES = f"WITH kept AS ({NORMALIZE_WEIGHTS}) SELECT dst AS id FROM kept EXCEPT SELECT src FROM kept"

LINK_GRAPH_PROFILE = f"""
WITH kept AS ({NORMALIZE_WEIGHTS})
SELECT count(*) AS n_rows,
       count(*) FILTER (src IS NULL OR dst IS NULL) AS null_end,
       count(*) FILTER (src = dst) AS self_loop,
       count(*) FILTER (src <> dst AND (weight IS NULL OR NOT isfinite(weight) OR weight < 0)) AS bad_weight,
       (SELECT coalesce(sum(out_degree), 0)::BIGINT FROM ({OUT_DEGREES}) WHERE out_weight = 0) AS zero_total,
       (SELECT count(*) FROM kept) AS kept,
       (SELECT count(DISTINCT (src, dst)) FROM kept) AS n_pairs,
       (SELECT count(*) FROM (SELECT src FROM kept UNION SELECT dst FROM kept)) AS n_vertices,
       (SELECT count(*) FROM (SELECT dst FROM kept EXCEPT SELECT src FROM kept)) AS n_dangling,
       (SELECT coalesce(max(n), 0) FROM (SELECT count(*) AS n FROM kept GROUP BY src)) AS max_out_degree,
       (SELECT coalesce(max(n), 0) FROM (SELECT count(*) AS n FROM kept GROUP BY dst)) AS max_in_degree
FROM links
"""

MERGE_LINK_CHANGES = f"""
SELECT src, dst, sum(weight) AS weight, NULL::BIGINT AS version_no
FROM links ANTI JOIN link_changes USING (src, dst)
WHERE src IS NOT NULL AND dst IS NOT NULL AND isfinite(weight) AND weight >= 0
GROUP BY src, dst
UNION ALL
SELECT src, dst, weight, version_no FROM ({LATEST_LINK_CHANGES}) WHERE NOT is_deleted AND isfinite(weight) AND weight >= 0
"""

PROPAGATE = f"""
SELECT dst AS id, sum(0.85 * score * p) AS score FROM ({NORMALIZE_WEIGHTS}) JOIN ({VISITS}) ON src = id GROUP BY dst
"""

L1_DISTANCE = """
SELECT coalesce(sum(abs(now - before)), 0) AS l1, count(*) AS n_ids
FROM (
    SELECT sum(if(vector_name = 'visits', score, 0)) AS now, sum(if(vector_name = 'visits_prev', score, 0)) AS before
    FROM score_vectors
    WHERE vector_name IN ('visits', 'visits_prev') AND id IS NOT NULL AND isfinite(score)
    GROUP BY id
)
"""

ADD_VECTORS = "SELECT id, sum(score) AS score FROM score_vectors WHERE id IS NOT NULL AND isfinite(score) GROUP BY id"
