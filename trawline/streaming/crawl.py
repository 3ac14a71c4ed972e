"""Continuous crawl job that updates both the index and the frontier from each response."""

from collections.abc import Iterator
from contextlib import closing, contextmanager

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from trawline.cluster.parallel import run_concurrently
from trawline.functions.responses import is_sitemap
from trawline.operators.discovery import (
    apply_admission_rules,
    admitted,
    build_fetch_events,
    discover_response_urls,
    with_fetch_result_flag,
)
from trawline.operators.selection import with_row_position
from trawline.settings import PAGE_LIMITS, Settings
from trawline.sources.inputs import Source
from trawline.sources.lookups import read_rule_set
from trawline.streaming.feeds import Feed, create_stream_output
from trawline.streaming.frontier import LiveFrontier
from trawline.streaming.index import LiveIndex

# A response's discovery events sort before its own status event.
_ARRIVAL_ORDER_COLUMNS = ("fetch_id", "is_own")


def continuous_crawl(
    spark: SparkSession,
    source: Source | str,
    output: str | None = None,
    settings: Settings = PAGE_LIMITS,
) -> DataFrame:
    """Index each incoming response and update the frontier with its status and discovered URLs.

    Both writes in a batch are idempotent, so a failure between them causes no data loss or
    duplicates. Returns the frontier with each URL's `indexed_at` timestamp.
    """
    source = Source.of(source, checked=True)
    sink = create_stream_output(spark, output, settings)
    rules = read_rule_set(spark, source, settings.admission.rule_set)
    feed = Feed(source, "responses", sink, settings.streaming)
    index = LiveIndex(source, sink, settings, feed)
    frontier = LiveFrontier(source, sink, settings.schedule)

    def update_frontier(responses: DataFrame, tag: str) -> None:
        discovered_df = discover_response_urls(
            responses, settings.extraction.max_body_bytes
        )
        admitted_df = admitted(
            apply_admission_rules(discovered_df, rules, settings.admission)
        )
        events_df = build_fetch_events(responses, "fetch").unionByName(admitted_df)
        frontier.apply(with_fetch_result_flag(events_df), _ARRIVAL_ORDER_COLUMNS, tag)

    def process_batch(responses: DataFrame, tag: str) -> None:
        with _persist_without_page_bodies(responses) as pruned_df:
            run_concurrently(
                spark,
                lambda: index.add(responses, tag, pruned_df),
                lambda: update_frontier(pruned_df, tag),
            )

    with closing(index):
        feed.run("crawl", with_row_position(feed.rows), process_batch)
    return frontier.read().join(index.read().select("url", "indexed_at"), "url", "left")


@contextmanager
def _persist_without_page_bodies(responses: DataFrame) -> Iterator[DataFrame]:
    """Yield the batch with `content` kept only for sitemaps, persisted to disk until exit.

    Spark does not prune the columns of a micro-batch, so every action on the original batch reads
    all of its response bodies.
    """
    pruned_df = responses.withColumn("content", when(is_sitemap(), col("content")))
    pruned_df.persist(StorageLevel.DISK_ONLY)
    try:
        # Materialize the cache first, or concurrent readers would each scan the source files.
        pruned_df.write.save(format="noop", mode="append")
        yield pruned_df
    finally:
        pruned_df.unpersist()
