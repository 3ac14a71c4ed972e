"""DuckDB reference queries for the final results of the relational streaming jobs.

These are used only by tests, which compare each job's output with the query of the same name.
"""

from trawline.plans.sql.frontier import SETTLED_CLAIMS, frontier_after_events
from trawline.plans.sql.terms import is_not_blank, period_start

STREAM_FRONTIER = frontier_after_events("seq")

STREAM_EXPIRE_CLAIMS = SETTLED_CLAIMS


def _build_settled_frontier_sql(claims_sql: str) -> str:
    return f"""
    WITH per_url AS (
        SELECT url, last(result ORDER BY ended_at, claim_id) AS last_result,
               max(ended_at) FILTER (result = 'acked') + to_minutes(5) AS due
        FROM ({claims_sql}) GROUP BY url)
    SELECT url, CASE WHEN last_result = 'acked' THEN 'FETCHED'
                     WHEN last_result IS NOT NULL THEN 'ERROR' ELSE status END AS status,
           coalesce(due, nextfetchdate) AS nextfetchdate, metadata, bucket, host, depth, last_result
    FROM frontier LEFT JOIN per_url USING (url)
    """


def _build_phase_claims_sql(phase: int, arrival_cutoff: str, clock: str) -> str:
    return f"""(
    WITH arrived AS (SELECT * FROM claim_log WHERE logged_at <= {arrival_cutoff}),
    claims AS (
        SELECT * REPLACE (if(result = 'expired' AND ended_at >= {clock}, 'open', result) AS result)
        FROM ({SETTLED_CLAIMS.replace("claim_log", "arrived")}))
    SELECT {phase} AS phase, claim_id, url, result, status, nextfetchdate
    FROM claims LEFT JOIN ({_build_settled_frontier_sql("FROM claims WHERE result <> 'open'")}) USING (url))
    """


STREAM_SETTLE_FRONTIER = _build_settled_frontier_sql(SETTLED_CLAIMS)

STREAM_CLAIM_TIMEOUTS = STREAM_SETTLE_FRONTIER

_LAST_CLAIM = "(SELECT max(logged_at) FROM claim_log WHERE kind = 'CLAIM')"
_FOR_EVER = "timestamptz 'infinity'"

TIME_OUT_IDLE_CLAIMS = f"""
{_build_phase_claims_sql(1, _LAST_CLAIM, _LAST_CLAIM)}
UNION ALL {_build_phase_claims_sql(2, _LAST_CLAIM, f"{_LAST_CLAIM} + to_seconds(301)")}
UNION ALL {_build_phase_claims_sql(3, _FOR_EVER, _FOR_EVER)}
"""

STREAM_CRAWL_METRICS = f"""
SELECT {period_start("event_ts")} AS window_start, stage, status,
       count(DISTINCT seq) AS event_count
FROM status_events GROUP BY ALL
"""

STREAM_NEW_DISCOVERIES = f"""
WITH judged AS (
    SELECT *, coalesce(event_ts >= lag(event_ts) OVER in_time + to_hours(1), true) AS passed,
           row_number() OVER in_time AS number, count(*) OVER (PARTITION BY url) AS total
    FROM (SELECT DISTINCT seq, url, event_ts FROM status_events
          WHERE status = 'DISCOVERED' AND {is_not_blank("url")})
    WINDOW in_time AS (PARTITION BY url ORDER BY event_ts, seq))
SELECT seq, url, event_ts,
       coalesce(lead(number) OVER (PARTITION BY url ORDER BY number), total + 1) - number - 1
           AS suppressed
FROM judged WHERE passed
"""
