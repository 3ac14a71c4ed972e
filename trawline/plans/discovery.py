"""Jobs that discover URLs in robots.txt files, sitemaps, page links and redirects."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, when

from trawline.cluster.scratch import AppendOnlyTable, materialize, temporary_tables
from trawline.operators import discovery, graph, reports
from trawline.operators.frontier import add_urls
from trawline.operators.ranking import latest_per
from trawline.plans.steps import read_responses
from trawline.settings import DEFAULTS, PAGE_LIMITS, Settings
from trawline.sources.frontier import publish_frontier
from trawline.sources.inputs import Source, read_table
from trawline.sources.lookups import read_rule_set
from trawline.sources.outputs import Output


def robots_sitemaps(spark: SparkSession, source: Source | str) -> DataFrame:
    """List the sitemap URLs declared in robots.txt files."""
    return discovery.extract_robots_sitemaps(read_table(spark, source, "robots_files"))


def sitemap_entries(
    spark: SparkSession,
    source: Source | str,
    output: str | None = None,
    settings: Settings = PAGE_LIMITS,
) -> DataFrame:
    """Expand fetched sitemaps into URLs, flagging those that fail the admission rules.

    Publishes `sitemap_entries`. Sitemaps that are malformed or were truncated at the size limit
    are written to `broken_sitemaps` with the reason.
    """
    rules = read_rule_set(spark, source, settings.admission.rule_set)
    out = Output(spark, output)
    responses = read_responses(spark, source)
    with temporary_tables(spark):
        sitemaps = materialize(
            discovery.parse_sitemaps(responses, settings.extraction.max_body_bytes)
        )
        invalid_sitemaps = sitemaps.filter(col("entries").isNull())
        reason = (
            when(col("body_truncated"), "too_large")
            .otherwise("malformed")
            .alias("reason")
        )
        out.table("broken_sitemaps").publish(
            invalid_sitemaps.select("fetch_id", "url", "depth", "fetched_at", reason)
        )
        entries = discovery.apply_admission_rules(
            discovery.discover_sitemap_urls(sitemaps), rules, settings.admission
        )
        return out.table("sitemap_entries").publish(
            entries.select(
                "fetch_id", "url", "kind", "lastmod", "depth", "reject_reason"
            )
        )


def seed_from_sitemaps(
    spark: SparkSession,
    source: Source | str,
    output: str | None = None,
    settings: Settings = PAGE_LIMITS,
) -> DataFrame:
    """Traverse the sitemaps listed in robots.txt files and add admitted URLs to the frontier.

    Publishes all discovered URLs, including those already in the frontier, as `sitemap_urls`.
    """
    out = Output(spark, output)
    rules = read_rule_set(spark, source, settings.admission.rule_set)
    frontier = read_table(spark, source, "frontier")
    responses = read_table(spark, source, "responses")

    latest_fetch_ids = latest_per(responses, ["url"], discovery.FETCH_ORDER).select(
        "fetch_id"
    )
    max_bytes = settings.extraction.max_body_bytes
    all_sitemaps = discovery.parse_sitemaps(read_responses(spark, source), max_bytes)
    # Use an inner join: a semi-join would be pushed below the parsing and shuffle response bodies.
    sitemaps = all_sitemaps.join(latest_fetch_ids, "fetch_id")
    with temporary_tables(spark):
        discovered_urls = graph.walk_sitemaps(
            robots_sitemaps(spark, source), sitemaps, rules, settings.admission
        )
        existing_urls = frontier.select("url", lit(False).alias("is_new"))
        flagged_urls = discovered_urls.join(existing_urls, "url", "left").fillna(
            {"is_new": True}
        )
        published = out.table("sitemap_urls").publish(flagged_urls)
    publish_frontier(
        out, add_urls(frontier, published.filter("is_new"), settings.as_of)
    )
    return published


def extract_outlinks(
    spark: SparkSession,
    source: Source | str,
    output: str | None = None,
    settings: Settings = PAGE_LIMITS,
) -> DataFrame:
    """Publish `links`: each fetched page's distinct absolute links, in page order.

    The table also includes the `page_links` count, which exceeds the outlink limit for pages whose
    link list was truncated.
    """
    outlinks = discovery.link_discoveries(
        read_responses(spark, source),
        settings.extraction,
        settings.admission.max_outlinks,
    )
    links = outlinks.select(
        "fetch_id",
        "pos",
        col("source_url").alias("src"),
        col("url").alias("dst"),
        "page_links",
    )
    return Output(spark, output).table("links").publish(links).drop("page_links")


def expand_frontier(
    spark: SparkSession, source: Source | str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Find URLs within the depth limit of the seeds, each with its minimum depth and a parent."""
    return _find_reachable_urls(spark, source, settings.admission.max_depth)


def reach_by_depth(spark: SparkSession, source: Source | str) -> DataFrame:
    """Count the URLs and hosts that each additional level of crawl depth would add."""
    frontier = read_table(spark, source, "frontier")
    return reports.compute_reach_by_depth(
        _find_reachable_urls(spark, source, None), frontier
    )


def resolve_redirect_chains(spark: SparkSession, source: Source | str) -> DataFrame:
    """Resolve each stored redirect chain to its final URL and flag loops."""
    return graph.resolve_redirects(read_table(spark, source, "responses"))


def _find_reachable_urls(
    spark: SparkSession, source: Source | str, max_depth: int | None
) -> DataFrame:
    seeds = graph.get_seed_urls(read_table(spark, source, "frontier"))
    links = graph.get_discovered_links(read_table(spark, source, "status_events"))
    links_table = AppendOnlyTable(links)
    reachable_urls = graph.find_reachable_urls(seeds, links_table.newest, max_depth)
    links_table.discard()
    return reachable_urls
