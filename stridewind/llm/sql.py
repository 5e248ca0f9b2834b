"""DuckDB SQL queries that compute exact results over a view named ``documents``."""

NEAR_DUPLICATES = r"""
    WITH RECURSIVE numbered AS MATERIALIZED (
        SELECT row_number() OVER () AS row_no, doc_id,
               regexp_extract_all(
                   translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
                   '[^\x20\x09-\x0D]+') AS words
        FROM documents),
    shingles AS MATERIALIZED (
        SELECT DISTINCT row_no,
               string_agg(word, ' ') OVER (PARTITION BY row_no ORDER BY place ROWS BETWEEN 0 PRECEDING AND 4 FOLLOWING)
                   AS shingle
        FROM (SELECT row_no, len(words) AS size, unnest(words) AS word, generate_subscripts(words, 1) AS place
              FROM numbered)
        QUALIFY place <= greatest(size - 4, 1)),
    sets AS (
        SELECT row_no, doc_id, count(shingle) AS n_shingles
        FROM numbered LEFT JOIN shingles USING (row_no) GROUP BY ALL),
    links AS MATERIALIZED (
        SELECT DISTINCT a.doc_id AS one, b.doc_id AS other
        FROM (SELECT a.row_no AS one, b.row_no AS other, count(*) AS shared
              FROM shingles a JOIN shingles b USING (shingle) GROUP BY ALL) pairs
        JOIN sets a ON a.row_no = pairs.one JOIN sets b ON b.row_no = pairs.other
        WHERE 100 * shared >= 75 * (a.n_shingles + b.n_shingles - shared)),
    reached(doc_id, node) AS (
        SELECT doc_id, doc_id FROM sets UNION SELECT doc_id, other FROM reached JOIN links ON node = one)
    SELECT doc_id, n_shingles, component_id, doc_id IS NOT DISTINCT FROM component_id AS kept
    FROM sets LEFT JOIN (SELECT doc_id, min(node) AS component_id FROM reached GROUP BY ALL) USING (doc_id)
"""
