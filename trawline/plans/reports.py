"""Crawl reporting jobs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from trawline.operators import reports
from trawline.operators.claims import resolve_claims
from trawline.operators.enrichment import enrich_pages
from trawline.operators.frontier import is_due_by
from trawline.operators.politeness import check_robots
from trawline.plans.fetching import robots_directives
from trawline.settings import DEFAULTS, PAGE_LIMITS, Settings
from trawline.sources.frontier import scan_frontier
from trawline.sources.inputs import Source, read_optional, read_table
from trawline.sources.outputs import Output


def frontier_status_counts(spark: SparkSession, source: Source | str) -> DataFrame:
    """Count frontier URLs by status, with a grand total."""
    return reports.count_by_status(read_table(spark, source, "frontier"))


def frontier_url_aliases(
    spark: SparkSession, source: Source | str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Find frontier URLs that share a canonical URL and so cause duplicate fetches."""
    frontier = read_table(spark, source, "frontier")
    return reports.group_aliases(
        reports.get_url_aliases(frontier, settings.as_of, settings.schedule)
    )


def redundant_frontier_urls(
    spark: SparkSession, source: Source | str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return one row per frontier URL made redundant by a shorter alias."""
    frontier = read_table(spark, source, "frontier")
    aliases = reports.get_url_aliases(frontier, settings.as_of, settings.schedule)
    return reports.find_redundant_aliases(aliases).select(
        "url", "kept_url", "url_count", "is_due"
    )


def recrawl_backlog(
    spark: SparkSession, source: Source | str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Report each host's backlog size and time to clear, counting refetches and retries too."""
    statuses = [
        status for group in reports.BACKLOG_STATUSES.values() for status in group
    ]
    due_urls = scan_frontier(spark, source, statuses).filter(is_due_by(settings.as_of))
    checked_urls = check_robots(due_urls, robots_directives(spark, source, settings))
    return reports.recrawl_backlog(checked_urls, settings.politeness)


def index_frontier_gaps(spark: SparkSession, source: Source | str) -> DataFrame:
    """Find URLs whose state is inconsistent between the frontier and the search index."""
    frontier = read_table(spark, source, "frontier")
    return reports.find_index_gaps(frontier, read_table(spark, source, "search_index"))


def crawl_progress(
    spark: SparkSession, source: Source | str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Report claimed and pending URL counts per time window."""
    resolved_claims = _load_resolved_claims(spark, source, settings)
    return reports.compute_claim_progress(
        resolved_claims, settings.monitoring.period_seconds
    )


def approx_claim_latency(
    spark: SparkSession, source: Source | str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Estimate the median and tail latency from claim to acknowledgement."""
    return reports.estimate_claim_latency(
        _load_resolved_claims(spark, source, settings)
    )


def approx_urls_per_host(
    spark: SparkSession, source: Source | str, output: str | None = None
) -> DataFrame:
    """Estimate daily and cumulative distinct URLs discovered per host, to detect crawler traps.

    Each run appends sketches of its events to `url_sketches` and publishes `url_growth` from all
    sketches. Only new events are needed, and reprocessing events does not change the estimates.
    """
    out = Output(spark, output)
    sketches = out.table("url_sketches")
    sketches.append(
        reports.build_daily_url_sketches(read_table(spark, source, "status_events"))
    )
    return out.table("url_growth").publish(reports.url_growth(sketches.read()))


def host_fetch_health(spark: SparkSession, source: Source | str) -> DataFrame:
    """Summarise fetch results, volume and load time per host."""
    return reports.summarize_fetch_health(read_table(spark, source, "responses"))


def sample_fetches(
    spark: SparkSession, source: Source | str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Sample fetched URLs deterministically for inspection, with the total response count."""
    responses = read_table(spark, source, "responses")
    return reports.sample_by_url(responses, settings.monitoring.sample_one_in).select(
        "fetch_id",
        "url",
        "status_code",
        length("content").alias("content_bytes"),
        "total_rows",
    )


def extraction_method_report(
    spark: SparkSession, source: Source | str, settings: Settings = PAGE_LIMITS
) -> DataFrame:
    """Count extraction methods (rendered, raw HTML or fallback) and their reasons per host."""
    rendered = read_optional(spark, source, "rendered_pages")
    enriched = enrich_pages(
        read_table(spark, source, "responses"), rendered, settings.extraction
    )
    return reports.summarize_extraction_methods(enriched)


def _load_resolved_claims(
    spark: SparkSession, source: Source | str, settings: Settings
) -> DataFrame:
    claim_log = read_table(spark, source, "claim_log")
    return resolve_claims(claim_log, settings.schedule.claim_timeout_seconds)
