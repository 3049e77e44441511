"""Exact brute-force reference implementations of `tabml.llm.queries` in DuckDB SQL. Ids must be unique."""

NEAR_DUPLICATE_GROUPS = r"""
WITH RECURSIVE words AS (
    SELECT doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[^\x20\x09-\x0D]+'
    ) AS w
    FROM documents
), shingles AS (
    SELECT DISTINCT doc_id,
        unnest(list_transform(range(greatest(len(w) - 3, 1)), lambda i: w[i + 1:i + 4])) AS shingle
    FROM words WHERE len(w) > 0
), sizes AS (
    SELECT doc_id, count(shingle) AS n FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY doc_id
), common AS (
    SELECT a.doc_id AS here, b.doc_id AS there, count(*) AS n
    FROM shingles a JOIN shingles b ON a.shingle = b.shingle AND a.doc_id <> b.doc_id GROUP BY ALL
), links AS (
    SELECT here, there FROM common JOIN sizes a ON a.doc_id = here JOIN sizes b ON b.doc_id = there
    WHERE 100 * common.n >= 85 * (a.n + b.n - common.n)
), reach(doc_id, other) AS (
    SELECT doc_id, doc_id FROM documents
    UNION SELECT doc_id, there FROM reach JOIN links ON here = other
)
SELECT doc_id, n AS n_shingles, min(other) AS component_id, (SELECT count(*) FROM links WHERE here = doc_id) AS n_links
FROM sizes JOIN reach USING (doc_id) GROUP BY doc_id, n
"""

EMBEDDING_GROUPS = """
WITH RECURSIVE usable AS (
    SELECT vec_id, label, embedding::DOUBLE[] AS v FROM embeddings
    WHERE len(list_filter(embedding, lambda x: isfinite(x))) = len(embedding)
        AND len(list_filter(embedding, lambda x: x <> 0)) > 0
), links AS (
    SELECT a.vec_id AS here, b.vec_id AS there
    FROM usable a JOIN usable b ON a.label = b.label AND len(a.v) = len(b.v) AND a.vec_id <> b.vec_id
    WHERE list_cosine_similarity(a.v, b.v) >= 0.98
), reach(vec_id, other) AS (
    SELECT vec_id, vec_id FROM embeddings
    UNION SELECT vec_id, there FROM reach JOIN links ON here = other
)
SELECT vec_id, (SELECT count(*) FROM links WHERE here = vec_id) AS n_links, min(other) AS component_id,
    vec_id = min(other) AS kept
FROM reach GROUP BY vec_id
"""

CONTAMINATION_REPORT = r"""
WITH texts AS (
    SELECT 'document' AS kind, doc_id AS id, text FROM documents UNION ALL SELECT 'item', item_id, text FROM benchmark
), words AS (
    SELECT kind, id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+'
    ) AS w
    FROM texts
), widths AS (
    SELECT DISTINCT least(len(w), 10) AS width FROM words WHERE kind = 'item' AND len(w) > 0
), windows AS (
    SELECT kind, id, width, unnest(range(len(w) - width + 1)) AS start,
        unnest(list_transform(range(len(w) - width + 1), lambda i: array_to_string(w[i + 1:i + width], ' '))) AS run
    FROM words JOIN widths ON kind = 'document' OR width = least(len(w), 10)
), hit_words AS (
    SELECT d.id, i.id::VARCHAR AS item, unnest(range(d.start, d.start + d.width)) AS place
    FROM windows d JOIN windows i ON d.run = i.run AND d.kind = 'document' AND i.kind = 'item'
), hits AS (
    SELECT id, count(DISTINCT place) AS n_hit, list_sort(list(DISTINCT item)) AS items FROM hit_words GROUP BY id
)
SELECT id AS doc_id, len(w) AS n_words, coalesce(n_hit, 0) AS n_hit, coalesce(len(items), 0) AS n_items,
    sha256(coalesce(array_to_string(items, ','), '')) AS items_sha256, hits.n_hit IS NOT NULL AS contaminated
FROM words LEFT JOIN hits USING (id) WHERE kind = 'document'
"""
