-- Documents linked by 80 percent of their four-word shingles, from all pairs that share one.
WITH RECURSIVE split AS (
    SELECT doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x20\x09-\x0D]+') AS words
    FROM documents
), shingled AS (
    SELECT DISTINCT doc_id, string_agg(word, ' ') OVER next_four AS shingle
    FROM (SELECT doc_id, generate_subscripts(words, 1) AS i, unnest(words) AS word FROM split)
    WINDOW next_four AS (PARTITION BY doc_id ORDER BY i ROWS BETWEEN CURRENT ROW AND 3 FOLLOWING)
    QUALIFY count(*) OVER next_four = 4 OR i = 1
), sized AS (
    SELECT doc_id, count(shingle) AS n FROM split LEFT JOIN shingled USING (doc_id) GROUP BY doc_id
), overlap AS (
    SELECT a.doc_id AS src, b.doc_id AS dst, count(*) AS common
    FROM shingled a JOIN shingled b USING (shingle) GROUP BY ALL
), links AS (
    SELECT src, dst FROM overlap JOIN sized a ON a.doc_id = src JOIN sized b ON b.doc_id = dst
    WHERE 100 * common >= 80 * (a.n + b.n - common)
), reached(doc_id, other) AS (
    SELECT doc_id, doc_id FROM sized
    UNION
    SELECT doc_id, dst FROM reached JOIN links ON src = other
)
SELECT doc_id, n AS n_shingles, min(other) AS component_id, doc_id = min(other) AS kept
FROM sized JOIN reached USING (doc_id) GROUP BY doc_id, n
