"""Reference DuckDB SQL for the corpus queries with fully specified results. Not designed to scale."""

EMBEDDING_CLUSTERS_SQL = """
WITH RECURSIVE vectors AS (
    SELECT vec_id, embedding::DOUBLE[] AS vector FROM embeddings
    WHERE list_bool_and([coalesce(isfinite(x), false) FOR x IN embedding]) AND list_bool_or([x <> 0 FOR x IN embedding])
),
links AS MATERIALIZED (
    SELECT a.vec_id, b.vec_id AS partner FROM vectors a JOIN vectors b ON len(a.vector) = len(b.vector)
    WHERE a.vec_id <> b.vec_id AND list_cosine_similarity(a.vector, b.vector) >= 0.95
),
reachable AS (
    SELECT vec_id, vec_id AS reached FROM embeddings
    UNION SELECT r.vec_id, partner FROM reachable r JOIN links l ON reached = l.vec_id
)
SELECT vec_id, (SELECT count(*) FROM links WHERE vec_id = r.vec_id) AS n_links,
    min(reached) AS component_id, vec_id = min(reached) AS kept
FROM reachable r GROUP BY vec_id
"""

SHINGLE_CLUSTERS_SQL = r"""
WITH RECURSIVE lowered AS (
    SELECT doc_id, translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS text FROM documents
),
sets AS (
    SELECT doc_id,
        list_distinct([array_to_string(words[i + 1:i + 3], ' ') FOR i IN range(greatest(len(words) - 2, 1))])
            AS shingles
    FROM (SELECT doc_id, regexp_extract_all(text, '[^\x20\x09-\x0D]+') AS words FROM lowered) WHERE len(words) > 0
),
postings AS (
    SELECT doc_id, len(shingles) AS size, unnest(shingles) AS shingle FROM sets
),
links AS MATERIALIZED (
    SELECT a.doc_id, b.doc_id AS partner FROM postings a JOIN postings b USING (shingle)
    GROUP BY a.doc_id, b.doc_id, a.size, b.size HAVING 100 * count(*) >= 90 * (a.size + b.size - count(*))
),
reachable AS (
    SELECT doc_id, doc_id AS reached FROM documents
    UNION SELECT r.doc_id, partner FROM reachable r JOIN links l ON reached = l.doc_id
)
SELECT doc_id, coalesce(max(len(shingles)), 0) AS n_shingles, min(reached) AS component_id,
    (SELECT count(*) FROM links l WHERE l.doc_id = r.doc_id AND l.partner <> l.doc_id) AS n_links
FROM reachable r LEFT JOIN sets USING (doc_id) GROUP BY doc_id
"""
