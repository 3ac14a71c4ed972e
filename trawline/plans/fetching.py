"""Jobs that build fetch lists for the fetcher and process its responses."""

from pyspark.sql import DataFrame, SparkSession

from trawline.cluster.scratch import temporary_tables
from trawline.functions.responses import body_bytes, is_success
from trawline.operators import politeness
from trawline.operators.discovery import build_fetch_events, discover_redirect_targets
from trawline.operators.merging import prefilter_by_keys
from trawline.operators.pages import truncate_bodies
from trawline.plans.frontier import due_urls
from trawline.settings import DEFAULTS, PAGE_LIMITS, Settings
from trawline.sources.inputs import Source, read_table
from trawline.sources.outputs import Output


def robots_directives(
    spark: SparkSession, source: Source | str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Parse each host's robots.txt into the rules and crawl delay that apply to this crawler."""
    robots_files = read_table(spark, source, "robots_files")
    return politeness.parse_robots_directives(robots_files, settings.politeness.agent)


def robots_check(
    spark: SparkSession, source: Source | str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Check whether robots.txt allows each frontier URL and report the matching rule."""
    urls = read_table(spark, source, "frontier").select("url")
    checked = politeness.check_robots(urls, robots_directives(spark, source, settings))
    return checked.select("url", "allowed", "rule_path")


def top_urls_per_host(
    spark: SparkSession, source: Source | str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Build a fair fetch list from the earliest-due URLs of the most overdue hosts."""
    return politeness.top_urls_per_host(
        due_urls(spark, source, settings), settings.politeness
    )


def polite_fetch_lists(
    spark: SparkSession,
    source: Source | str,
    output: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Partition due URLs into `fetch_lists`, spacing each host's requests by its crawl delay."""
    checked = politeness.check_robots(
        due_urls(spark, source, settings), robots_directives(spark, source, settings)
    )
    return publish_fetch_lists(Output(spark, output), checked, settings)


def publish_fetch_lists(
    output: Output, checked: DataFrame, settings: Settings, tag: str | None = None
) -> DataFrame:
    """Publish URLs checked against robots.txt as `fetch_lists`, partitioned by `list_no`.

    Reading a list's files in name order yields rows sorted by `not_before`. Files are split by time
    range, so even the list for a very large host is written by many tasks.
    """
    table = output.table("fetch_lists")
    if not table.has(tag):
        with temporary_tables(output.spark):
            fetch_lists = politeness.build_polite_fetch_lists(
                checked, settings.as_of, settings.politeness
            )
            table.publish(
                fetch_lists.orderBy("list_no", "not_before", "url"), tag, ["list_no"]
            )
    return table.read(tag)


def publish_fetch_status_events(
    spark: SparkSession,
    source: Source | str,
    output: str | None = None,
    settings: Settings = PAGE_LIMITS,
) -> DataFrame:
    """Publish `fetch_events` and `fetched_pages` from the responses for due URLs."""
    out = Output(spark, output)
    due = due_urls(spark, source, settings).select("url")
    responses = prefilter_by_keys(read_table(spark, source, "responses"), due, "url")
    responses = responses.join(due, "url", "semi")

    successful = truncate_bodies(
        responses.filter(is_success()), settings.extraction.max_body_bytes
    )
    fetched = out.table("fetched_pages").publish(
        successful.withColumn("body_bytes", body_bytes())
    )

    unsuccessful = responses.filter(~is_success().eqNullSafe(True))
    events = (
        build_fetch_events(fetched, "fetch", "body_bytes")
        .unionByName(
            build_fetch_events(unsuccessful, "fetch"), allowMissingColumns=True
        )
        .unionByName(discover_redirect_targets(responses), allowMissingColumns=True)
    )
    published = out.table("fetch_events").publish(events)
    return published.select(
        "fetch_id", "status", "url", "event_ts", "depth", "body_bytes"
    )
