-- All pairs that share a shingle, and all that their links reach.
WITH RECURSIVE worded AS (
    SELECT doc_id,
           regexp_extract_all(
               translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
               '[^\x20\x09-\x0D]+') AS words
    FROM documents
),
shingled AS (
    SELECT DISTINCT doc_id,
           unnest([array_to_string(words[i : i + 4], ' ')
                   FOR i IN generate_series(1, greatest(len(words) - 4, 1))]) AS shingle
    FROM worded WHERE len(words) > 0
),
sized AS (SELECT *, count(*) OVER (PARTITION BY doc_id) AS n FROM shingled),
linked AS (
    SELECT a.doc_id AS a, b.doc_id AS b
    FROM sized AS a JOIN sized AS b USING (shingle)
    GROUP BY a.doc_id, b.doc_id, a.n, b.n
    HAVING 100 * count(*) >= 80 * (a.n + b.n - count(*))
),
reached AS (
    SELECT doc_id, doc_id AS other FROM documents
    UNION
    SELECT doc_id, b FROM reached JOIN linked ON a = other
)
SELECT doc_id, (SELECT count(*) FROM shingled AS s WHERE s.doc_id = r.doc_id) AS n_shingles,
       min(other) AS component_id
FROM reached AS r
GROUP BY doc_id
