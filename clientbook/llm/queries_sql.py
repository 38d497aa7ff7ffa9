"""DuckDB reference implementations of the corpus queries that can be expressed in SQL."""

LINE_DEDUP = r"""
    WITH lines AS (
        SELECT row_id, doc_id, unnest(parts) AS line, generate_subscripts(parts, 1) AS position
        FROM (SELECT row_number() OVER () AS row_id, doc_id, string_split(coalesce(text, ''), chr(10)) AS parts
            FROM documents)),
    keyed AS MATERIALIZED (
        SELECT *, translate(regexp_replace(line, '^[ \t-\r]+|[ \t-\r]+$', '', 'g'),
            'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS key
        FROM lines),
    recurring AS (
        SELECT key, max(doc_id) AS keeper FROM keyed WHERE length(key) >= 20
        GROUP BY key HAVING count(DISTINCT doc_id) >= 3)
    SELECT doc_id, count(*) AS n_lines, count(*) FILTER (doc_id <> keeper) AS n_dropped,
        sha256(coalesce(string_agg(line, chr(10) ORDER BY position) FILTER (keeper IS NULL OR doc_id = keeper), ''))
            AS kept_sha256
    FROM keyed LEFT JOIN recurring USING (key) GROUP BY row_id, doc_id"""

TOP_K_SEARCH = """
    WITH vectors AS (
        SELECT vec_id, [floor(64 * CAST(x AS DOUBLE)) FOR x IN embedding] AS vector FROM embeddings
        WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding))
    SELECT query_id, CAST(row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id) AS INTEGER) AS rank,
        vec_id, score
    FROM (
        SELECT q.vec_id AS query_id, c.vec_id, CAST(list_inner_product(q.vector, c.vector) AS BIGINT) AS score
        FROM vectors q JOIN vectors c ON c.vec_id <> q.vec_id WHERE q.vec_id % 20 = 0)
    QUALIFY rank <= 20"""

EMBEDDING_DEDUP = """
    WITH RECURSIVE vectors AS MATERIALIZED (
        SELECT vec_id, CAST(embedding AS DOUBLE[]) AS vector FROM embeddings
        WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)
            AND len([x FOR x IN embedding IF x <> 0]) > 0),
    links AS MATERIALIZED (
        SELECT a.vec_id, b.vec_id AS other FROM vectors a JOIN vectors b ON a.vec_id <> b.vec_id
        WHERE list_cosine_similarity(a.vector, b.vector) >= 0.95),
    reached AS (
        SELECT vec_id, vec_id AS other FROM embeddings
        UNION SELECT reached.vec_id, links.other FROM reached JOIN links ON links.vec_id = reached.other)
    SELECT vec_id, (SELECT count(*) FROM links WHERE links.vec_id = reached.vec_id) AS n_links,
        min(other) AS component_id, vec_id = min(other) AS kept
    FROM reached GROUP BY vec_id"""

LEXICAL_SEARCH = r"""
    WITH terms AS MATERIALIZED (
        SELECT is_item, id, term, count(*) AS tf
        FROM (
            SELECT is_item, id, unnest(regexp_extract_all(
                translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
                '[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+')) AS term
            FROM (SELECT false AS is_item, doc_id AS id, text FROM documents
                UNION ALL SELECT true, item_id, text FROM benchmark))
        GROUP BY ALL),
    postings AS (SELECT id AS doc_id, term, tf, sum(tf) OVER (PARTITION BY id) AS n FROM terms WHERE NOT is_item),
    corpus AS (SELECT count(DISTINCT doc_id) AS docs, sum(tf) AS length FROM postings),
    weights AS (
        SELECT term, CAST(floor(1000 * ln((2 * any_value(docs) + 2) / (2 * count(*) + 1))) AS BIGINT) AS w
        FROM postings, corpus GROUP BY term)
    SELECT item_id, CAST(row_number() OVER (PARTITION BY item_id ORDER BY score DESC, doc_id) AS INTEGER) AS rank,
        doc_id, score
    FROM (
        SELECT id AS item_id, doc_id,
            CAST(sum(w * (1000000000 * p.tf // (1000 * p.tf + 20 * (50 + 50 * n * docs // length)))) AS BIGINT) AS score
        FROM terms JOIN postings p USING (term) JOIN weights USING (term), corpus WHERE is_item GROUP BY ALL)
    WHERE score > 0 QUALIFY rank <= 50"""
