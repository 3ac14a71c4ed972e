"""Reference queries for crawl reports."""

from trawline.plans.sql.fetching import ROBOTS_CHECK, ROBOTS_DIRECTIVES
from trawline.plans.sql.frontier import DUE_URLS, SETTLED_CLAIMS
from trawline.plans.sql.terms import (
    AS_OF,
    host,
    is_web,
    normalize_url,
    period_start,
    rewrite_url,
)

FRONTIER_STATUS_COUNTS = """
SELECT false AS is_total, status, count(*) AS url_count FROM frontier GROUP BY status
UNION ALL
SELECT true, NULL, count(*) FROM frontier
"""

_SPELLINGS = f"""
SELECT url, {normalize_url("sorted_url")} AS canonical_url,
       url IN (SELECT url FROM ({DUE_URLS})) AS is_due
FROM (SELECT url, {rewrite_url("url", sort_query=True)} AS sorted_url
      FROM frontier WHERE {is_web("url")})
"""

FRONTIER_URL_ALIASES = f"""
SELECT canonical_url, count(*) AS url_count, count(*) FILTER (is_due) AS due_count,
       list(url ORDER BY url) AS urls
FROM ({_SPELLINGS}) GROUP BY canonical_url HAVING count(*) > 1
"""

REDUNDANT_FRONTIER_URLS = f"""
SELECT url, first(url) OVER (PARTITION BY canonical_url ORDER BY length(url), url) AS kept_url,
       count(*) OVER (PARTITION BY canonical_url) AS url_count, is_due
FROM ({_SPELLINGS}) QUALIFY url <> kept_url
"""

RECRAWL_BACKLOG = f"""
WITH waiting AS (
    SELECT lower({host("url")}) AS host, status, nextfetchdate
    FROM frontier JOIN ({ROBOTS_CHECK}) USING (url)
    WHERE allowed AND {is_web("url")} AND status IN ('NEW', 'DISCOVERED', 'FETCHED', 'ERROR')
      AND (nextfetchdate IS NULL OR nextfetchdate <= {AS_OF}))
SELECT host,
       count(*) FILTER (status IN ('NEW', 'DISCOVERED')) AS first_fetches,
       count(*) FILTER (status = 'FETCHED') AS refetches,
       count(*) FILTER (status = 'ERROR') AS retries,
       min(nextfetchdate) AS oldest_due,
       count(*) * CASE WHEN crawl_delay > 0 THEN least(crawl_delay, 30) ELSE 1 END AS clear_seconds
FROM waiting LEFT JOIN ({ROBOTS_DIRECTIVES}) USING (host) GROUP BY host, crawl_delay
"""

INDEX_FRONTIER_GAPS = """
SELECT * FROM (
    SELECT coalesce(f.url, i.url) AS url, CASE
        WHEN i.url IS NULL AND status = 'FETCHED' THEN 'not_indexed'
        WHEN i.url IS NULL THEN NULL
        WHEN f.url IS NULL THEN 'not_in_frontier'
        WHEN status IN ('ERROR', 'FETCH_ERROR', 'REDIRECT') THEN 'stale'
        WHEN coalesce(text, '') = '' THEN 'empty_text' END AS gap, status, indexed_at
    FROM frontier f FULL JOIN search_index i ON f.url = i.url)
WHERE gap IS NOT NULL
"""

CRAWL_PROGRESS = f"""
WITH claims AS ({SETTLED_CLAIMS}),
periods AS (
    SELECT {period_start("moment")} AS window_start,
           count(*) FILTER (starts) AS claimed, count(*) FILTER (NOT starts) AS ended
    FROM (SELECT claimed_at AS moment, true AS starts FROM claims
          UNION ALL
          SELECT ended_at, false FROM claims)
    GROUP BY window_start)
SELECT *, (sum(claimed) OVER so_far)::bigint AS total_claimed,
       (sum(claimed - ended) OVER so_far)::bigint AS pending
FROM periods WINDOW so_far AS (ORDER BY window_start)
"""

HOST_FETCH_HEALTH = rf"""
SELECT host, count(*) AS fetches, count(DISTINCT url) AS urls,
       count(*) FILTER (status_code BETWEEN 200 AND 299) AS fetched,
       count(*) FILTER (status_code BETWEEN 300 AND 399) AS redirected,
       count(*) FILTER (status_code NOT BETWEEN 200 AND 399) AS errors,
       count(*) FILTER (status_code IS NULL) AS unanswered,
       sum(coalesce(octet_length(content), 0))::bigint AS content_bytes,
       avg(CASE WHEN regexp_full_match(loading, '\d{{1,9}}') THEN loading::bigint END)
           AS mean_loading_ms
FROM (SELECT *, lower({host("url")}) AS host, metadata['fetch.loadingTime'][1] AS loading
      FROM responses)
GROUP BY host
"""
