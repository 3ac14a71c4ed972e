"""Reference queries for reading and updating the frontier."""

from trawline.plans.sql.terms import AS_OF, host, is_not_blank, is_web, trim


def frontier_after_events(order: str, condition: str = "true") -> str:
    """Build a query that merges status events matching `condition` into the frontier in `order`."""
    return f"""
    WITH summary AS (
        SELECT url,
               last(status ORDER BY {order}) AS status,
               last(event_ts + to_minutes(CASE status WHEN 'FETCHED' THEN 1440 ELSE 30 END)
                    ORDER BY {order}) FILTER (status IN ('FETCHED', 'ERROR')) AS due,
               first(event_ts ORDER BY {order}) AS first_seen,
               first(coalesce(depth, 0) ORDER BY {order}) AS depth
        FROM status_events WHERE {is_not_blank("url")} AND {condition} GROUP BY url),
    known AS (
        SELECT * FROM frontier
        UNION ALL
        SELECT url, NULL, first_seen, NULL, 0, {host("url")}, depth
        FROM summary ANTI JOIN frontier USING (url))
    SELECT url,
           CASE s.status WHEN 'DISCOVERED' THEN 'NEW' WHEN 'REDIRECTION' THEN 'REDIRECT'
                ELSE coalesce(s.status, k.status) END AS status,
           coalesce(s.due, k.nextfetchdate) AS nextfetchdate, metadata, bucket, host, k.depth
    FROM known k LEFT JOIN summary s USING (url)
    """


SETTLED_CLAIMS = """
SELECT c.claim_id, c.url, c.logged_at AS claimed_at,
       CASE o.kind WHEN 'ACK' THEN 'acked' WHEN 'FAIL' THEN 'failed' ELSE 'expired' END AS result,
       coalesce(o.logged_at, c.logged_at + to_seconds(300)) AS ended_at
FROM claim_log c LEFT JOIN claim_log o
  ON o.claim_id = c.claim_id AND o.kind IN ('ACK', 'FAIL')
 AND o.logged_at BETWEEN c.logged_at AND c.logged_at + to_seconds(300)
WHERE c.kind = 'CLAIM'
QUALIFY row_number() OVER (PARTITION BY c.claim_id ORDER BY o.logged_at, o.kind DESC) = 1
"""

DUE_URLS = f"""
SELECT url, status, nextfetchdate, host, depth FROM frontier
WHERE {is_not_blank("url")} AND status IN ('NEW', 'DISCOVERED')
  AND (nextfetchdate IS NULL OR nextfetchdate <= {AS_OF})
"""

SNAPSHOT_FRONTIER = "SELECT * FROM frontier"

INJECT_SEEDS = f"""
WITH seeds AS (
    SELECT DISTINCT CASE
        WHEN NOT starts_with(text, '{{') THEN text
        WHEN NOT json_valid(text) THEN NULL
        WHEN json_type(text, '$.url') = 'VARCHAR' THEN text ->> 'url' END AS url
    FROM (SELECT {trim("line")} AS text FROM start_urls))
SELECT * FROM frontier
UNION ALL
SELECT url, 'NEW', {AS_OF}, NULL, 0, {host("url")}, 0
FROM seeds ANTI JOIN frontier USING (url) WHERE length(url) <= 2048 AND {is_web("url")}
"""

CLAIM_DUE_BATCH = f"""
WITH batch AS (
    SELECT url, {AS_OF} AS claimed_at FROM ({DUE_URLS})
    ORDER BY nextfetchdate NULLS FIRST, url LIMIT 80)
SELECT url, CASE WHEN claimed_at IS NULL THEN status ELSE 'FETCHING' END AS status,
       nextfetchdate, claimed_at
FROM frontier LEFT JOIN batch USING (url)
"""

MERGE_STATUS_EVENTS = frontier_after_events("event_ts, seq")

EXPIRE_OLD_VERSIONS = f"""
SELECT 5 AS version, *
FROM ({frontier_after_events("event_ts, seq", f"event_ts < {AS_OF} + to_hours(60)")})
UNION ALL SELECT 6, * FROM ({MERGE_STATUS_EVENTS})
"""

STAGE_FRONTIER_CHANGES = f"""
SELECT m.url, CASE WHEN f.url IS NULL THEN 'insert' ELSE 'update' END AS change,
       m.status, m.nextfetchdate, m.host, m.depth,
       f.status AS old_status, f.nextfetchdate AS old_nextfetchdate
FROM ({MERGE_STATUS_EVENTS}) m LEFT JOIN frontier f ON f.url = m.url
WHERE f.url IS NULL OR m.status IS DISTINCT FROM f.status
   OR m.nextfetchdate IS DISTINCT FROM f.nextfetchdate
"""

APPLY_CLAIM_OUTCOMES = """
WITH outcomes AS (
    SELECT claim_id, c.url, o.kind, o.logged_at
    FROM claim_log c JOIN claim_log o USING (claim_id)
    WHERE c.kind = 'CLAIM' AND o.kind IN ('ACK', 'FAIL')
    QUALIFY row_number() OVER (PARTITION BY claim_id ORDER BY o.logged_at, o.kind DESC) = 1),
per_url AS (
    SELECT url, last(kind ORDER BY logged_at, claim_id) AS kind,
           max(logged_at) FILTER (kind = 'ACK') + to_minutes(5) AS due
    FROM outcomes GROUP BY url)
SELECT url, CASE kind WHEN 'ACK' THEN 'FETCHED' WHEN 'FAIL' THEN 'ERROR' ELSE status END AS status,
       coalesce(due, nextfetchdate) AS nextfetchdate, metadata, bucket, host, depth
FROM frontier LEFT JOIN per_url USING (url)
"""


def _queue_writes(phase: int, kind: str, before: str, after: str) -> str:
    return f"""
    SELECT {phase} AS phase, n.url, '{kind}' AS kind,
           CASE WHEN o.url IS NULL THEN 'insert' ELSE 'update' END AS change,
           n.status, n.nextfetchdate, n.bucket, n.host, n.depth,
           o.status AS old_status, o.nextfetchdate AS old_nextfetchdate
    FROM {after} n LEFT JOIN {before} o ON o.url = n.url
    WHERE o.url IS NULL OR n.status IS DISTINCT FROM o.status
       OR n.nextfetchdate IS DISTINCT FROM o.nextfetchdate
    """


STAGE_QUEUE_WRITES = f"""
WITH seeded AS ({INJECT_SEEDS}),
claimed AS (
    SELECT s.* REPLACE (c.status AS status) FROM seeded s
    JOIN ({CLAIM_DUE_BATCH.replace("FROM frontier", "FROM seeded")}) c USING (url)),
ended AS ({APPLY_CLAIM_OUTCOMES.replace("FROM frontier", "FROM claimed")})
{_queue_writes(1, "seed", "frontier", "seeded")}
UNION ALL {_queue_writes(2, "claim", "seeded", "claimed")}
UNION ALL {_queue_writes(3, "outcome", "claimed", "ended")}
"""

RECOVER_STUCK_CLAIMS = f"""
SELECT url, coalesce(c.result, 'unclaimed') AS result,
       CASE WHEN c.result IS NULL THEN 'NEW' WHEN c.result = 'acked' THEN 'FETCHED'
            ELSE 'ERROR' END AS status,
       CASE WHEN c.result = 'acked' THEN ended_at + to_minutes(5)
            ELSE nextfetchdate END AS nextfetchdate
FROM frontier f LEFT JOIN ({SETTLED_CLAIMS}) c USING (url)
WHERE f.status = 'FETCHING'
QUALIFY row_number() OVER (PARTITION BY url ORDER BY claimed_at DESC, claim_id DESC) = 1
"""
