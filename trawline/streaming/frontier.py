"""Incremental frontier updates from a stream of status events."""

from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from trawline.operators.frontier import has_url, rows_after_events
from trawline.operators.merging import prefilter_by_keys
from trawline.settings import DEFAULTS, ScheduleSettings, Settings
from trawline.sources.frontier import (
    read_current_frontier,
    publish_frontier,
    publish_frontier_delta,
)
from trawline.sources.inputs import Source, read_state
from trawline.sources.outputs import Output
from trawline.sources.schemas import get_columns
from trawline.streaming.feeds import Feed, create_stream_output


class LiveFrontier:
    """Maintains the output's `frontier` table, initialized from the source frontier.

    Each batch publishes a complete version but writes only the affected rows.
    """

    def __init__(
        self, source: Source | str, output: Output, schedule: ScheduleSettings
    ) -> None:
        self._output, self._schedule = output, schedule
        if not output.table("frontier").version:
            initial = read_state(source, output, "frontier")
            publish_frontier(output, initial.select(get_columns("frontier")))

    def apply(self, events: DataFrame, order: Sequence[str], tag: str) -> None:
        """Apply a batch of events and publish the updated frontier."""
        update_fn = partial(
            rows_after_events, events=events, order=order, schedule=self._schedule
        )
        self.change(events, update_fn, tag)

    def change(
        self, urls: DataFrame, update_fn: Callable[[DataFrame], DataFrame], tag: str
    ) -> None:
        """Apply `update_fn` to the current rows prefiltered by `urls` and publish the delta."""
        publish_frontier_delta(
            self._output, update_fn(prefilter_by_keys(self.state(), urls, "url")), tag
        )

    def read(self) -> DataFrame:
        """Return the current frontier without its internal state columns."""
        return self.state().select(get_columns("frontier"))

    def state(self) -> DataFrame:
        """Return the current frontier, including state carried over from earlier batches."""
        return read_current_frontier(self._output)


def stream_frontier(
    spark: SparkSession,
    source: Source | str,
    output: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Apply status events to the frontier in arrival order, without dropping late events.

    Events with no URL are written to `events_without_url`.
    """
    sink = create_stream_output(spark, output, settings)
    frontier = LiveFrontier(source, sink, settings.schedule)

    def process_batch(events: DataFrame, tag: str) -> None:
        invalid_events = events.filter(~has_url())
        sink.table("events_without_url").upsert(
            invalid_events, ["seq"], ["event_ts"], tag
        )
        frontier.apply(events, ["seq"], tag)

    feed = Feed(source, "status_events", sink, settings.streaming)
    feed.run("frontier", feed.rows, process_batch)
    return frontier.read()
