"""Brute-force DuckDB reference queries for the exact reports."""

SIMILAR_DOCUMENTS = r"""
WITH RECURSIVE
worded AS (
    SELECT doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x20\x09-\x0D]+') AS words
    FROM documents),
placed AS (
    SELECT doc_id, len(words) AS n, unnest(words) AS word, generate_subscripts(words, 1) AS place
    FROM worded),
shingles AS MATERIALIZED (
    SELECT DISTINCT doc_id,
        concat_ws(' ', word, lead(word) OVER onward, lead(word, 2) OVER onward) AS shingle
    FROM placed WINDOW onward AS (PARTITION BY doc_id ORDER BY place)
    QUALIFY place <= greatest(n - 2, 1)),
sizes AS (SELECT doc_id, count(*) AS size FROM shingles GROUP BY doc_id),
shared AS (
    SELECT a.doc_id AS one, b.doc_id AS other, count(*) AS common
    FROM shingles a JOIN shingles b USING (shingle) GROUP BY ALL),
links AS MATERIALIZED (
    SELECT one, other FROM shared JOIN sizes a ON a.doc_id = one JOIN sizes b ON b.doc_id = other
    WHERE 100 * common >= 90 * (a.size + b.size - common)),
reach(doc_id, reached) AS (
    SELECT doc_id, doc_id FROM documents
    UNION SELECT doc_id, other FROM reach JOIN links ON one = reached)
SELECT doc_id, coalesce(size, 0) AS n_shingles, min(reached) AS component_id
FROM reach LEFT JOIN sizes USING (doc_id) GROUP BY ALL
"""

SOURCE_DIVERGENCES = r"""
WITH
texts AS MATERIALIZED (
    SELECT row_number() OVER () AS id, coalesce(lang, '') AS lang, coalesce(source, '') AS source,
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS text
    FROM documents),
words AS MATERIALIZED (
    SELECT id, lang, source,
        unnest(regexp_extract_all(text, '[^\x00-\x40\x5B-\x60\x7B-\x7F]+')) AS term
    FROM texts),
kept AS (
    SELECT lang, term, count(*) AS n FROM words GROUP BY ALL HAVING count(DISTINCT id) >= 3),
overall AS (
    SELECT lang, term, 1 + 1000000000 * (n + 1)::hugeint // sum(n + 1) OVER (PARTITION BY lang) AS q
    FROM kept),
sources AS (SELECT DISTINCT lang, source FROM texts),
counts AS (
    SELECT lang, source, term, q, count(id) AS n
    FROM sources JOIN overall USING (lang) LEFT JOIN words USING (lang, source, term) GROUP BY ALL),
shares AS MATERIALIZED (
    SELECT *, 1 + 1000000000 * (n + 1)::hugeint // sum(n + 1) OVER (PARTITION BY lang, source) AS p
    FROM counts),
scored AS (
    SELECT a.lang, a.source, 'pair' AS part, b.source AS item,
        coalesce(sum((x.p - y.p) * (x.p - y.p) // y.p), 0) AS value
    FROM sources a JOIN sources b ON a.lang = b.lang AND a.source <> b.source
    LEFT JOIN shares x ON x.lang = a.lang AND x.source = a.source
    LEFT JOIN shares y ON y.lang = b.lang AND y.source = b.source AND y.term = x.term
    GROUP BY a.lang, a.source, b.source
    UNION ALL
    SELECT lang, source, 'term', term, (p - q) * (p - q) // q FROM shares WHERE n > 0 AND p > q)
SELECT lang, source, part, item, value::bigint AS value,
    (row_number() OVER (PARTITION BY lang, source, part ORDER BY value DESC, item))::int AS rank
FROM scored QUALIFY part = 'pair' OR rank <= 200
"""
