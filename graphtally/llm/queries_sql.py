"""DuckDB reference SQL for two of the corpus queries, using brute-force all-pairs comparison."""

NEAR_DUPLICATE_COMPONENTS = r"""
WITH RECURSIVE split AS (
    SELECT doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[^\x20\x09-\x0D]+'
    ) AS list FROM documents
), words AS (
    SELECT doc_id, len(list) AS n, unnest(list) AS word, unnest(range(len(list))) AS place FROM split
), shingles AS MATERIALIZED (
    SELECT DISTINCT doc_id, shingle FROM (
        SELECT *, concat_ws(' ', word, lead(word) OVER along, lead(word, 2) OVER along) AS shingle
        FROM words WINDOW along AS (PARTITION BY doc_id ORDER BY place)
    ) WHERE place = 0 OR place + 3 <= n
), sizes AS MATERIALIZED (
    SELECT doc_id, count(shingle) AS size FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY doc_id
), common AS (
    SELECT a.doc_id AS src, b.doc_id AS dst, count(*) AS shared
    FROM shingles a JOIN shingles b ON a.shingle = b.shingle AND a.doc_id <> b.doc_id GROUP BY ALL
), edges AS MATERIALIZED (
    SELECT src, dst FROM common JOIN sizes a ON a.doc_id = src JOIN sizes b ON b.doc_id = dst
    WHERE 100 * shared >= 90 * (a.size + b.size - shared)
), reach(doc_id, reached) AS (
    SELECT doc_id, doc_id FROM sizes UNION SELECT doc_id, dst FROM reach JOIN edges ON reached = src
)
SELECT doc_id, size AS n_shingles, min(reached) AS component_id,
       (SELECT count(*) FROM edges WHERE src = doc_id) AS n_links
FROM sizes JOIN reach USING (doc_id) GROUP BY doc_id, size
"""

NEAREST_EMBEDDINGS = """
WITH vectors AS (
    SELECT vec_id, [floor(256 * x::DOUBLE) FOR x IN embedding] AS vector FROM embeddings
    WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)
), scores AS (
    SELECT asked.vec_id AS query_id, held.vec_id, list_dot_product(asked.vector, held.vector)::BIGINT AS score
    FROM vectors asked JOIN vectors held ON asked.vec_id <> held.vec_id WHERE asked.vec_id % 50 = 0
)
SELECT query_id, (row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id))::INT AS rank, vec_id, score
FROM scores QUALIFY rank <= 5
"""
