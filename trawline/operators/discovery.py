"""Derive frontier events from responses: fetch statuses and discovered URLs."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    coalesce,
    col,
    explode,
    get,
    lit,
    posexplode,
    size,
    transform,
    when,
)

from trawline.functions.admission import UrlRule, reject_reason
from trawline.functions.arrays import bind, empty_if_null
from trawline.functions.markup import Needs
from trawline.functions.responses import (
    fetch_status,
    is_redirect,
    is_sitemap,
    get_redirect_url,
    get_crawl_depth,
)
from trawline.functions.robots import extract_sitemap_urls
from trawline.functions.selectors import all_values, hrefs
from trawline.functions.sitemaps import sitemap_entries
from trawline.functions.text import trim
from trawline.functions.urls import is_web_url, resolve_url, rewrite_url
from trawline.operators.pages import decode_responses, parse_pages, screen_pages
from trawline.settings import AdmissionSettings, ExtractionSettings

FETCH_ORDER = ("fetched_at", "fetch_id")
EVENT_COLUMNS = (
    "fetch_id",
    "status",
    "url",
    "event_ts",
    "depth",
    "stage",
    "source_url",
)


def apply_admission_rules(
    discoveries: DataFrame, rules: Sequence[UrlRule], settings: AdmissionSettings
) -> DataFrame:
    """Add a `reject_reason` column to the discovered URLs, null for those that are admitted."""
    if settings.rewrite_urls:
        discoveries = discoveries.withColumn("url", rewrite_url(col("url")))
    return discoveries.withColumn("reject_reason", reject_reason(rules, settings))


def admitted(discoveries: DataFrame) -> DataFrame:
    """Return the rows that `apply_admission_rules` did not reject."""
    return discoveries.filter(col("reject_reason").isNull()).drop("reject_reason")


def match_responses(checked_urls: DataFrame, responses: DataFrame) -> DataFrame:
    """Join robots-checked URLs to their responses, adding `outcome` and, if fetched, `fetch_id`.

    `responses` must have at most one row per URL. An allowed URL with no response is PENDING.
    """
    allowed = col("allowed")
    fetch_id = col("fetch_id")
    unfetched_outcome = when(~allowed, "DENIED").when(fetch_id.isNull(), "PENDING")
    return checked_urls.join(
        responses.select("url", fetch_id, "status_code"), "url", "left"
    ).select(
        *("url", "nextfetchdate", "depth", "allowed", "crawl_delay"),
        when(allowed, fetch_id).alias("fetch_id"),
        unfetched_outcome.otherwise(fetch_status()).alias("outcome"),
    )


def build_robots_denied_events(checked_urls: DataFrame, as_of: datetime) -> DataFrame:
    """Build an ERROR event for each URL disallowed by its host's robots.txt."""
    return checked_urls.filter(~col("allowed")).select(
        "url",
        lit("ERROR").alias("status"),
        lit(as_of).alias("event_ts"),
        get_crawl_depth().alias("depth"),
        lit("fetch").alias("stage"),
    )


def with_fetch_result_flag(events: DataFrame) -> DataFrame:
    """Add the `is_own` flag, used to sort a URL's discovery events before its fetch result."""
    return events.withColumn("is_own", col("status") != "DISCOVERED")


def build_fetch_events(
    responses: DataFrame, stage: str, *extra_columns: str
) -> DataFrame:
    """Build a fetch status event for each response's URL, tagged with `stage`."""
    return responses.select(
        "fetch_id",
        fetch_status().alias("status"),
        "url",
        col("fetched_at").alias("event_ts"),
        get_crawl_depth().alias("depth"),
        lit(stage).alias("stage"),
        lit(None).cast("string").alias("source_url"),
        *extra_columns,
    )


def discover_redirect_targets(responses: DataFrame) -> DataFrame:
    """Build a DISCOVERED event for each redirect target."""
    target = explode(array_compact(array(get_redirect_url())))
    return _to_discovery_events(
        responses.filter(is_redirect()).withColumn("target", target), "fetch"
    )


def parse_sitemaps(responses: DataFrame, max_body_bytes: int | None) -> DataFrame:
    """Filter to sitemap responses and parse their `entries`, which are null for malformed XML."""
    decoded = decode_responses(responses.filter(is_sitemap()), max_body_bytes)
    entries = sitemap_entries(col("html")).alias("entries")
    return decoded.select(
        "fetch_id", "url", "depth", "fetched_at", "body_truncated", entries
    )


def discover_sitemap_urls(sitemaps: DataFrame) -> DataFrame:
    """Build a DISCOVERED event, with `kind` and `lastmod`, for each entry from `parse_sitemaps`."""
    entries = sitemaps.withColumn("entry", explode(empty_if_null(col("entries"))))
    return _to_discovery_events(
        entries.withColumn("target", col("entry.url")),
        "sitemap",
        "entry.kind",
        "entry.lastmod",
    )


def discover_response_urls(
    responses: DataFrame, max_body_bytes: int | None
) -> DataFrame:
    """Build DISCOVERED events from redirects and sitemap entries, without following page links."""
    sitemap_events = discover_sitemap_urls(parse_sitemaps(responses, max_body_bytes))
    return discover_redirect_targets(responses).unionByName(
        sitemap_events.select(*EVENT_COLUMNS)
    )


def link_discoveries(
    responses: DataFrame, settings: ExtractionSettings, limit: int | None
) -> DataFrame:
    """Build DISCOVERED events, with `pos`, for the first `limit` distinct web links on each page.

    `page_links` is the link count before the limit is applied, so it identifies truncated pages.
    """
    url = col("url")
    base_url = coalesce(resolve_url(url, trim(get(all_values("base@href"), 0))), url)
    targets = F.filter(transform(hrefs(), trim), lambda href: href.rlike(r"\A[^#]"))
    resolved = bind(
        base_url, lambda base: transform(targets, lambda href: resolve_url(base, href))
    )
    links = F.filter(array_distinct(resolved), is_web_url)
    limited_links = col("links") if limit is None else F.slice("links", 1, limit)
    pages = parse_pages(
        screen_pages(responses, settings), Needs(selectors=["a", "base"])
    )
    pages_with_links = pages.withColumn("links", links).withColumn(
        "page_links", size("links")
    )
    exploded = pages_with_links.select(
        "*", posexplode(limited_links).alias("pos", "target")
    )
    return _to_discovery_events(exploded, "parse", "pos", "page_links")


def extract_robots_sitemaps(robots_files: DataFrame) -> DataFrame:
    """Return a (`host`, `sitemap_url`) row for each sitemap listed in a host's robots.txt."""
    sitemap_url = explode(extract_sitemap_urls(col("body")))
    return robots_files.select("host", sitemap_url.alias("sitemap_url"))


def _to_discovery_events(
    responses: DataFrame, stage: str, *extra_columns: str
) -> DataFrame:
    return responses.select(
        "fetch_id",
        lit("DISCOVERED").alias("status"),
        col("target").alias("url"),
        col("fetched_at").alias("event_ts"),
        (get_crawl_depth() + 1).alias("depth"),
        lit(stage).alias("stage"),
        col("url").alias("source_url"),
        *extra_columns,
    )
