"""End-to-end crawl jobs over stored responses.

Each job first publishes `visits`: the URLs to process and the response matched to each. All other
outputs are derived from that table, so rerunning an interrupted crawl completes the same work,
even if time has passed and new responses have arrived.
"""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from trawline.cluster.parallel import run_concurrently, repartition_if_needed
from trawline.cluster.scratch import temporary_tables
from trawline.functions.responses import get_crawl_depth
from trawline.functions.urls import host_key
from trawline.operators.discovery import (
    FETCH_ORDER,
    apply_admission_rules,
    admitted,
    match_responses,
    build_robots_denied_events,
    link_discoveries,
    build_fetch_events,
    discover_response_urls,
    with_fetch_result_flag,
)
from trawline.operators.frontier import apply_events
from trawline.operators.merging import prefilter_by_keys
from trawline.operators.politeness import check_robots, parse_robots_directives
from trawline.operators.ranking import earliest_per, latest_per
from trawline.operators.selection import with_row_position, transform_selected_rows
from trawline.plans.fetching import publish_fetch_lists
from trawline.plans.frontier import due_urls
from trawline.plans.index import RecordBuilder, get_or_create_index
from trawline.settings import PAGE_LIMITS, Settings
from trawline.sources.frontier import publish_frontier
from trawline.sources.inputs import Source, read_table
from trawline.sources.lookups import read_rule_set
from trawline.sources.outputs import Output

# On timestamp ties, a URL's discovery events (lowest depth first) precede its own fetch event.
_EVENT_ORDER = ("event_ts", "is_own", "depth")


class _CrawlInputs:
    """The inputs of a crawl, all loaded and validated before any output is written."""

    def __init__(self, source: Source, output: Output, settings: Settings) -> None:
        spark = output.spark
        self._output, self._settings = output, settings
        self._responses = read_table(spark, source, "responses")
        self._robots_files = read_table(spark, source, "robots_files")
        self._rules = read_rule_set(spark, source, settings.admission.rule_set)

    def visit(self, urls: DataFrame, dedup_fn: Callable, tag: str) -> DataFrame:
        """Publish the URLs as `visits`, each matched to the response that `dedup_fn` keeps.

        Large inputs are prefiltered so only relevant responses are ranked and robots files parsed.
        """
        hosts = urls.select(host_key(col("url")).alias("host"))
        robots_files = prefilter_by_keys(self._robots_files, hosts, "host")
        checked_urls = check_robots(
            urls, parse_robots_directives(robots_files, self._settings.politeness.agent)
        )
        responses = dedup_fn(
            prefilter_by_keys(self._responses, urls, "url"), ["url"], FETCH_ORDER
        )
        return self._output.table("visits").publish(
            match_responses(checked_urls, responses), tag
        )

    def responses_near(self, visits: DataFrame) -> DataFrame:
        """Return the responses in the visits' `fetch_id` range, a superset of the matched ones.

        IDs increase with arrival time, so the range filter prunes the scan.
        """
        min_id, max_id = visits.agg(F.min("fetch_id"), F.max("fetch_id")).first()
        return self._responses.filter(col("fetch_id").between(lit(min_id), lit(max_id)))

    def discoveries(
        self, responses: DataFrame, visits: DataFrame, follow_links: bool
    ) -> DataFrame:
        """Discover URLs in the visits' responses, run `apply_admission_rules` and materialize."""
        extraction = self._settings.extraction
        admission = self._settings.admission

        def discover_urls(selected: DataFrame) -> DataFrame:
            discovered = discover_response_urls(selected, extraction.max_body_bytes)
            if follow_links:
                links = link_discoveries(
                    repartition_if_needed(selected, "fetch_id"),
                    extraction,
                    admission.max_outlinks,
                )
                discovered = discovered.unionByName(
                    links.drop("pos"), allowMissingColumns=True
                )
            return apply_admission_rules(discovered, self._rules, admission)

        responses = with_row_position(responses)
        return transform_selected_rows(
            responses.join(visits, "fetch_id", "semi"), discover_urls, responses
        )


def crawl_round(
    spark: SparkSession,
    source: Source | str,
    output: str | None = None,
    settings: Settings = PAGE_LIMITS,
) -> DataFrame:
    """Run one crawl cycle over all due URLs and return the updated frontier.

    Publishes `visits`, then `fetch_lists`, `search_index`, `crawl_events` and
    `rejected_discoveries`, and finally `frontier`. If `output` is the input directory, each run
    continues from the previous one.
    """
    source = Source.of(source, checked=True)
    out = Output(spark, output)
    crawl = _CrawlInputs(source, out, settings)
    builder = RecordBuilder(source, out, settings)
    frontier = read_table(spark, source, "frontier")
    index = get_or_create_index(source, out)

    tag = out.run_tag("crawl", settings.run_id)
    visits = crawl.visit(due_urls(spark, source, settings), earliest_per, tag)
    responses = crawl.responses_near(visits)

    def publish_events() -> DataFrame:
        discovered = crawl.discoveries(responses, visits, follow_links=False)
        out.table("rejected_discoveries").publish(
            discovered.dropna(subset="reject_reason"), tag
        )
        fetch_events = build_fetch_events(
            prefilter_by_keys(responses, visits, "fetch_id"), "fetch"
        )
        events = fetch_events.join(visits.select("fetch_id"), "fetch_id").unionByName(
            admitted(discovered)
        )
        denied_events = build_robots_denied_events(visits, settings.as_of)
        return out.table("crawl_events").publish(
            events.unionByName(denied_events, allowMissingColumns=True), tag
        )

    with temporary_tables(spark):
        *_, events = run_concurrently(
            spark,
            lambda: publish_fetch_lists(out, visits, settings, tag),
            lambda: builder.upsert(
                index, responses, visits.dropna(subset="fetch_id"), tag
            ),
            publish_events,
        )
    next_frontier = apply_events(
        frontier, with_fetch_result_flag(events), _EVENT_ORDER, settings.schedule
    )
    return publish_frontier(out, next_frontier, tag)


def run_link_following_crawl(
    spark: SparkSession,
    source: Source | str,
    output: str | None = None,
    settings: Settings = PAGE_LIMITS,
) -> DataFrame:
    """Run a breadth-first crawl from the due seed URLs, also following page links.

    Each depth publishes its own `visits`, `fetch_lists` and `link_discoveries`, and no URL is
    visited twice. The result is written to `crawled_urls`.
    """
    source = Source.of(source, checked=True)
    out = Output(spark, output)
    crawl = _CrawlInputs(source, out, settings)
    max_depth = settings.admission.max_depth
    run_tag = out.run_tag("links", settings.run_id, "crawled_urls")

    def discover_next_urls(visits: DataFrame, depth: int, tag: str) -> DataFrame:
        responses = crawl.responses_near(visits).withColumn("depth", lit(depth))
        with temporary_tables(spark):
            discovered = crawl.discoveries(responses, visits, follow_links=True)
            published = out.table("link_discoveries").publish(discovered, tag)
        return (
            admitted(published)
            .groupBy("url")
            .agg(F.min("event_ts").alias("nextfetchdate"))
        )

    urls = due_urls(spark, source, settings).filter(get_crawl_depth() == 0)
    visited = None
    for depth in range(max_depth + 1):
        tag = f"{run_tag}-depth_{depth}"
        visits = crawl.visit(urls.withColumn("depth", lit(depth)), latest_per, tag)
        visited = visits if visited is None else visited.unionByName(visits)
        publish_lists = partial(publish_fetch_lists, out, visits, settings, tag)
        if depth == max_depth or visits.isEmpty():
            publish_lists()
            break
        _, discovered = run_concurrently(
            spark, publish_lists, partial(discover_next_urls, visits, depth, tag)
        )
        urls = discovered.join(visited, "url", "anti")
    return out.table("crawled_urls").publish(
        visited.select("url", "depth", "outcome"), run_tag
    )
