"""Reference queries for robots.txt rules, fetch lists and frontier expansion from seeds."""

from trawline.plans.sql.frontier import DUE_URLS
from trawline.plans.sql.terms import host, is_not_blank, is_web, path, trim

_ROBOTS_LINES = rf"""
SELECT host, line_no,
       lower({trim("split_part(line, ':', 1)")}) AS name,
       {trim("line[strpos(line, ':') + 1:]")} AS value
FROM (SELECT host, generate_subscripts(lines, 1) AS line_no,
             split_part(unnest(lines), '#', 1) AS line
      FROM (SELECT host,
                   string_split_regex(regexp_replace(body, '^\x{{feff}}', ''), '[\r\n]') AS lines
            FROM robots_files))
WHERE contains(line, ':')
"""

ROBOTS_SITEMAPS = f"""
SELECT DISTINCT host, value AS sitemap_url FROM ({_ROBOTS_LINES})
WHERE name = 'sitemap' AND {is_web("value")}
"""

ROBOTS_DIRECTIVES = rf"""
WITH marked AS (
    SELECT *, name = 'user-agent' AND lag(name, 1, '') OVER by_line <> 'user-agent' AS opens
    FROM ({_ROBOTS_LINES}) WHERE name IN ('user-agent', 'allow', 'disallow', 'crawl-delay')
    WINDOW by_line AS (PARTITION BY host ORDER BY line_no)),
grouped AS (
    SELECT *, sum(opens::int) OVER (PARTITION BY host ORDER BY line_no) AS group_no FROM marked),
applying AS (
    SELECT DISTINCT host, group_no, lower(value) AS agent FROM grouped
    WHERE name = 'user-agent' AND lower(value) IN ('examplebot', '*')
    QUALIFY agent = max(agent) OVER (PARTITION BY host))
SELECT host, max(agent) AS agent,
       coalesce(list(DISTINCT value ORDER BY value) FILTER (name = 'allow' AND value <> ''), [])
           AS allow_paths,
       coalesce(list(DISTINCT value ORDER BY value) FILTER (name = 'disallow' AND value <> ''), [])
           AS disallow_paths,
       (arg_min(value, line_no)
           FILTER (name = 'crawl-delay' AND regexp_full_match(value, '\d+(\.\d+)?')))::double
           AS crawl_delay
FROM robots_files LEFT JOIN applying USING (host) LEFT JOIN grouped USING (host, group_no)
GROUP BY host
"""

ROBOTS_CHECK = rf"""
WITH directives AS ({ROBOTS_DIRECTIVES}),
rules AS (
    SELECT *, '(?s)^' || regexp_replace(replace(regexp_escape(rule_path), '\*', '.*'),
                                        '\\\$$', '$') AS pattern
    FROM (SELECT host, true AS allows, unnest(allow_paths) AS rule_path FROM directives
          UNION ALL
          SELECT host, false, unnest(disallow_paths) FROM directives)),
targets AS (
    SELECT url, CASE WHEN {is_web("url")} THEN lower({host("url")}) END AS host,
           coalesce(nullif({path("url")}, ''), '/') || regexp_extract(url, '^[^?#]*([^#]*)', 1)
               AS target
    FROM frontier)
SELECT url, coalesce(allows, true) AS allowed, rule_path
FROM targets t LEFT JOIN rules r ON r.host = t.host AND regexp_matches(target, pattern)
QUALIFY row_number()
    OVER (PARTITION BY url ORDER BY length(rule_path) DESC, allows DESC, rule_path) = 1
"""

TOP_URLS_PER_HOST = f"""
WITH urls AS (
    SELECT *, row_number() OVER (PARTITION BY host ORDER BY nextfetchdate NULLS FIRST, url)
        AS url_rank
    FROM (SELECT url, lower({host("url")}) AS host, nextfetchdate FROM ({DUE_URLS}))),
hosts AS (
    SELECT host, row_number() OVER (ORDER BY nextfetchdate NULLS FIRST, host) AS host_rank
    FROM urls WHERE url_rank = 1)
SELECT url, host, host_rank::int AS host_rank, url_rank::int AS url_rank, nextfetchdate
FROM urls JOIN hosts USING (host) WHERE url_rank <= 100 AND host_rank <= 50
"""

EXPAND_FRONTIER = f"""
WITH RECURSIVE walks(url, depth, parent_url) AS (
    SELECT url, 0, NULL::varchar FROM frontier WHERE depth = 0 AND {is_not_blank("url")}
    UNION
    SELECT e.url, w.depth + 1, w.url FROM walks w JOIN status_events e ON e.source_url = w.url
    WHERE w.depth < 2 AND e.status = 'DISCOVERED' AND {is_not_blank("e.url")})
SELECT * FROM walks QUALIFY row_number() OVER (PARTITION BY url ORDER BY depth, parent_url) = 1
"""
