"""Reference queries for URL key generation, normalization and filtering."""

from trawline.plans.sql.terms import (
    domain,
    host,
    is_web,
    normalize_url,
    parsed_host,
    path,
    rewrite_url,
)

_REPORTED_URLS = "(SELECT DISTINCT url FROM status_events WHERE url IS NOT NULL)"
# Rules are Perl-style regexes, where `$` also matches before a trailing newline.
_RULE_MATCHES = r"(regexp_matches(url, regex) OR regexp_matches(regexp_replace(url, '\n$', ''), regex))"

HOST_KEYS = f"""
SELECT url, {is_web("url")} AS is_web, {host("url")} AS host, {domain("host_name")} AS domain
FROM (SELECT url, lower({parsed_host("url")}) AS host_name FROM {_REPORTED_URLS})
"""

NORMALIZE_URLS = (
    f"SELECT url, {normalize_url('url')} AS normalized_url FROM {_REPORTED_URLS}"
)

REWRITE_URLS = f"""
SELECT url,
       {rewrite_url("url", sort_query=False)} AS rewritten_url,
       {rewrite_url("url", sort_query=True)} AS sorted_url
FROM {_REPORTED_URLS}
"""

DOCUMENT_IDS = f"""
SELECT request_id,
       sha1(coalesce(company_id, '') || '|' || {normalize_url("url")}) AS document_id,
       coalesce(nullif(company_id, ''), url) AS company_id
FROM extract_requests WHERE url IS NOT NULL
"""

FILTER_URL_RULES = f"""
SELECT url, rule_set,
       min(rule_no) FILTER {_RULE_MATCHES} AS rule_no,
       coalesce(arg_min(allows, rule_no) FILTER {_RULE_MATCHES}, false) AS allowed
FROM (SELECT url, unnest((SELECT list(r) FROM url_rules r), recursive := true) FROM frontier)
GROUP BY url, rule_set
"""

ADMIT_DISCOVERIES = f"""
WITH discoveries AS (
    SELECT DISTINCT seq, url, depth, string_split({path("url")}, '/') AS segments
    FROM status_events WHERE status = 'DISCOVERED')
SELECT seq, url, depth, CASE
    WHEN url IS NULL OR NOT {is_web("url")} THEN 'malformed'
    WHEN length(url) > 2048 THEN 'too_long'
    WHEN len(list_filter(segments,
        lambda s: s <> '' AND len(list_filter(segments, lambda t: t = s)) >= 3)) > 0
        THEN 'path_repetition'
    WHEN depth > 2 THEN 'too_deep'
    WHEN NOT coalesce((SELECT arg_min(allows, rule_no) FROM url_rules
                       WHERE rule_set = 'standard' AND {_RULE_MATCHES}), false)
        THEN 'rule' END AS reject_reason
FROM discoveries
"""

FILTER_LINK_SCOPE = f"""
SELECT source_url, url,
       coalesce(source_host = target_host, false) AS same_host,
       coalesce({domain("source_host")} = {domain("target_host")}, false) AS same_domain
FROM (SELECT DISTINCT source_url, url,
             lower({parsed_host("source_url")}) AS source_host,
             lower({parsed_host("url")}) AS target_host
      FROM status_events
      WHERE status = 'DISCOVERED' AND source_url IS NOT NULL AND url IS NOT NULL)
"""
