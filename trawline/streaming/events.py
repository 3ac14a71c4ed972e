"""Event-time aggregations over the status event stream.

Late events are never dropped, so a watermark cannot be used to evict state from a state store.
State (processed event IDs and running results) is instead kept in tables split into parts. Each
batch reads and rewrites only the parts that its events can affect.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    lit,
    struct,
    unix_micros,
    unix_seconds,
)

from trawline.functions.times import (
    MICROS_PER_SECOND,
    micros_between,
    floor_to_interval,
)
from trawline.operators.frontier import has_url
from trawline.operators.merging import prefilter_by_keys, merge_by_key
from trawline.settings import DEFAULTS, Settings
from trawline.sources.inputs import Source
from trawline.sources.outputs import Output
from trawline.sources.periods import PeriodTable
from trawline.streaming.feeds import Feed, create_stream_output

_METRICS_SCHEMA = (
    "window_start timestamp, stage string, status string, event_count bigint"
)
_EMITTED_DISCOVERY_SCHEMA = (
    "seq bigint, url string, event_ts timestamp, suppressed bigint, last_seen timestamp"
)


def stream_crawl_metrics(
    spark: SparkSession,
    source: Source | str,
    output: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Count status events by tumbling window, stage and status into `crawl_metrics`."""
    sink = create_stream_output(spark, output, settings)
    window_key = unix_seconds("window_start")
    metrics = PeriodTable(
        sink, "crawl_metrics", _METRICS_SCHEMA, "window_start", (window_key, window_key)
    )
    window_start = floor_to_interval(
        col("event_ts"), settings.monitoring.period_seconds
    )

    def update_counts(events: DataFrame, tag: str) -> None:
        increments = events.select(
            window_start.alias("window_start"), "stage", "status", lit(1)
        )
        affected_parts = metrics.parts_spanning(increments, window_key)
        grouped = (
            metrics.scan(affected_parts)
            .union(increments)
            .groupBy("window_start", "stage", "status")
        )
        metrics.replace(
            affected_parts, grouped.agg(F.sum("event_count").alias("event_count")), tag
        )

    feed = Feed(source, "status_events", sink, settings.streaming)
    events = feed.rows.select("seq", "event_ts", "stage", "status")
    _run_deduplicated_stream(sink, "crawl_metrics", feed, events, update_counts)
    return metrics.scan(metrics.parts())


def stream_new_discoveries(
    spark: SparkSession,
    source: Source | str,
    output: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Emit a discovery only if its URL was not discovered in the preceding `rediscovery_seconds`.

    After each batch, `passed_discoveries` holds the first discovery of each session, with its
    duplicate count (`suppressed`) and latest event time (`last_seen`). Late events are applied in
    event-time order, so they may supersede a row or merge two sessions.
    """
    sink = create_stream_output(spark, output, settings)
    gap_seconds = settings.streaming.rediscovery_seconds
    start_micros = unix_micros("event_ts")
    end_micros = unix_micros("last_seen")
    buckets = settings.storage.discovery_buckets
    emitted = PeriodTable(
        sink,
        "passed_discoveries",
        _EMITTED_DISCOVERY_SCHEMA,
        "last_seen",
        (start_micros, end_micros),
        buckets,
    )

    def update_sessions(discoveries: DataFrame, tag: str) -> None:
        # An event can only affect sessions of the same URL that lie within the session gap of it.
        gap_micros = gap_seconds * MICROS_PER_SECOND
        affected_parts = emitted.parts_spanning(
            discoveries, start_micros, gap_micros, in_any_period=True
        )
        stored = emitted.scan(affected_parts)
        urls = discoveries.select("url").distinct()
        existing = prefilter_by_keys(stored, urls, "url").join(urls, "url", "semi")
        sessions = existing.unionByName(
            aggregate_discoveries_by_slot(discoveries, gap_seconds)
        )
        unchanged = merge_by_key(stored, urls, _exclude_urls)
        emitted.replace(
            affected_parts,
            merge_discovery_sessions(sessions, gap_seconds).unionByName(unchanged),
            tag,
        )

    feed = Feed(source, "status_events", sink, settings.streaming)
    events = feed.rows.filter((col("status") == "DISCOVERED") & has_url())
    _run_deduplicated_stream(
        sink,
        "new_discoveries",
        feed,
        events.select("seq", "event_ts", "url"),
        update_sessions,
    )
    return emitted.scan(emitted.parts()).drop("last_seen")


def aggregate_discoveries_by_slot(
    discoveries: DataFrame, gap_seconds: int
) -> DataFrame:
    """Return the first discovery and duplicate count per URL and time slot of `gap_seconds`.

    Using min and max allows partial aggregation before the shuffle, unlike a per-URL sort.
    """
    slots = discoveries.groupBy(
        "url", floor_to_interval(col("event_ts"), gap_seconds)
    ).agg(
        F.min(struct("event_ts", "seq")).alias("first"),
        (count("*") - 1).alias("suppressed"),
        F.max("event_ts").alias("last_seen"),
    )
    return slots.select("first.seq", "url", "first.event_ts", "suppressed", "last_seen")


def merge_discovery_sessions(sessions: DataFrame, gap_seconds: int) -> DataFrame:
    """Merge each URL's discovery sessions that are less than `gap_seconds` apart.

    The input has about one row per URL and time slot, however often the URL was discovered.
    """
    url_window = Window.partitionBy("url").orderBy("event_ts", "seq")
    previous_end = F.max("last_seen").over(
        url_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_new_session = (
        micros_between(previous_end, col("event_ts")) >= gap_seconds * MICROS_PER_SECOND
    )
    return (
        sessions.withColumn("follows_silence", is_new_session)
        .withColumn("run", count_if("follows_silence").over(url_window))
        .groupBy("url", "run")
        .agg(
            F.min(struct("event_ts", "seq")).alias("first"),
            (F.sum(col("suppressed") + 1) - 1).alias("suppressed"),
            F.max("last_seen").alias("last_seen"),
        )
        .select("first.seq", "url", "first.event_ts", "suppressed", "last_seen")
    )


def _exclude_urls(rows: DataFrame, urls: DataFrame) -> DataFrame:
    return rows.join(urls, "url", "anti")


def _run_deduplicated_stream(
    sink: Output,
    job_name: str,
    feed: Feed,
    events: DataFrame,
    handler: Callable[[DataFrame, str], None],
) -> None:
    """Deduplicate events across batches and call `handler` with each batch's new events and tag.

    IDs increase in arrival order, so a new event falls outside the ID range of every stored part
    and does not trigger a scan.
    """
    seq = col("seq")
    seen_events = PeriodTable(
        sink, f"seen_events/{job_name}", events.schema.toDDL(), "event_ts", (seq, seq)
    )

    def process_new_events(batch: DataFrame, tag: str) -> None:
        new_events = batch.distinct()
        if candidate_parts := seen_events.parts_spanning(batch, seq):
            seq_range = min(part.low for part in candidate_parts), max(
                part.high for part in candidate_parts
            )
            previous_events = seen_events.scan(candidate_parts).filter(
                seq.between(*seq_range)
            )
            new_events = new_events.join(
                prefilter_by_keys(previous_events, batch, "seq"), "seq", "anti"
            )
        seen_events.replace([], new_events, tag)
        handler(seen_events.written(tag), tag)

    feed.run(job_name, events.filter(col("event_ts").isNotNull()), process_new_events)
