"""Reference queries for snippets, keywords, language profiles and the metadata export."""

from trawline.functions.keywords import STOP_WORDS
from trawline.plans.sql.terms import SPACE, trim

MAKE_SNIPPETS = rf"""
WITH cuts AS (
    SELECT url, line, left(line, 160) AS start, CASE
        WHEN line IS NULL OR length(line) <= 160 THEN 'none'
        WHEN contains(start, '. ') THEN 'sentence'
        WHEN contains(start, ' ') THEN 'word' ELSE 'hard' END AS cut
    FROM (SELECT url, trim(regexp_replace(text, '{SPACE}+', ' ', 'g')) AS line FROM search_index))
SELECT url, CASE cut
    WHEN 'none' THEN line
    WHEN 'sentence' THEN rtrim(regexp_extract(start, '^(.*)\. ', 1)) || '…'
    WHEN 'word' THEN regexp_extract(start, '^(.*) ', 1) || '…'
    ELSE start || '…' END AS snippet, cut
FROM cuts
"""

_PHRASE = trim(
    rf"regexp_replace(piece, '[-_]+|[^\p{{L}}\p{{N}}{SPACE[1:-1]}]', ' ', 'g')"
)

CLEAN_KEYWORDS = rf"""
WITH split AS (
    SELECT url, list_transform(
        string_split_regex(coalesce(array_to_string(keywords, ','), ''), '[,;|\n\t•]'),
        lambda piece: lower({_PHRASE})) AS phrases
    FROM search_index)
SELECT url, list_filter(phrases, lambda phrase, i: list_position(phrases, phrase) = i
    AND length(phrase) BETWEEN 2 AND 100 AND NOT list_contains({STOP_WORDS}, phrase)) AS keywords
FROM split
"""

TFIDF_KEYWORDS = rf"""
WITH counts AS (
    SELECT doc_id, keyword, count(*) AS tf
    FROM (SELECT doc_id,
                 lower(unnest(regexp_extract_all(left(text, 6000), '[\p{{L}}\p{{N}}]+'))) AS keyword
          FROM documents)
    WHERE length(keyword) BETWEEN 2 AND 100 AND NOT list_contains({STOP_WORDS}, keyword)
    GROUP BY doc_id, keyword),
scored AS (
    SELECT doc_id, keyword,
           tf * ln(((SELECT count(text) FROM documents) + 1)
                   / count(*) OVER (PARTITION BY keyword)) AS score
    FROM counts)
SELECT doc_id,
       (row_number() OVER (PARTITION BY doc_id ORDER BY score DESC, keyword))::int AS keyword_rank,
       keyword, score
FROM scored QUALIFY keyword_rank <= 12
"""

FIT_LANGUAGE_PROFILES = r"""
WITH texts AS (
    SELECT lang, trim(regexp_replace(lower(text), '\P{L}+', ' ', 'g')) AS letters
    FROM documents WHERE lang IS NOT NULL),
counts AS (
    SELECT lang, ngram, count(*) AS occurrences
    FROM (SELECT lang, unnest(flatten(
              [regexp_extract_all(letters[shift:], '...') FOR shift IN [1, 2, 3]])) AS ngram
          FROM texts)
    GROUP BY lang, ngram)
SELECT *, ln((occurrences + 1) / (sum(occurrences) OVER (PARTITION BY lang)
                                  + (SELECT count(DISTINCT ngram) FROM counts))) AS log_prob
FROM counts
"""

EXPORT_ALLOWED_METADATA = """
SELECT fetch_id, entry.key AS field_name, url,
       list_filter(entry.value, lambda v: v IS NOT NULL) AS field_values
FROM (SELECT fetch_id, url, unnest(map_entries(metadata)) AS entry
      FROM responses WHERE status_code BETWEEN 200 AND 299)
WHERE field_name IN ('fetch.statusCode', 'parse.title', 'parse.keywords', 'parse.description')
  AND len(field_values) > 0
"""
