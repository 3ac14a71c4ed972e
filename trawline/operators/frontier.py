"""Update the frontier: add seeds, claim due URLs and apply status events."""

from collections.abc import Sequence
from datetime import datetime
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    greatest,
    least,
    length,
    lit,
    struct,
    when,
)

from trawline.functions.arrays import make_struct
from trawline.functions.json_values import (
    is_single_object,
    get_string_member,
    truncate_numbers,
)
from trawline.functions.responses import get_crawl_depth
from trawline.functions.text import is_filled, trim
from trawline.functions.times import add_minutes
from trawline.functions.urls import url_host, is_web_url
from trawline.operators.merging import prefilter_by_keys, merge_by_key
from trawline.settings import ScheduleSettings
from trawline.sources.schemas import get_columns

# The most overdue URL comes first; null dates sort before all others.
DUE_ORDER = ("nextfetchdate", "url")
TIME_ORDER = ("event_ts", "seq")


def is_due_by(as_of: datetime) -> Column:
    """Check whether the row's due date is null or no later than `as_of`."""
    next_fetch_date = col("nextfetchdate")
    return next_fetch_date.isNull() | (next_fetch_date <= lit(as_of))


def is_due(as_of: datetime, statuses: Sequence[str]) -> Column:
    """Check whether the frontier row is ready to be fetched."""
    return col("status").isin(*statuses) & is_due_by(as_of) & has_url()


def has_url() -> Column:
    """Check whether the row's URL is neither null nor blank."""
    return is_filled(col("url"))


def parse_seeds(lines: DataFrame, max_url_length: int) -> DataFrame:
    """Parse each seed line into a `url` or a `reject_reason`, skipping blanks and comments."""
    text, url = trim(col("line")), col("url")
    is_json = text.startswith("{")
    json_text = truncate_numbers(text)
    seed_url = when(~is_json, text).when(
        ~col("is_broken"), get_string_member(json_text, "url")
    )
    reason = (
        when(col("is_broken"), "broken_json")
        .when(url.isNull(), "no_url")
        .when(length(url) > max_url_length, "too_long")
        .when(~is_web_url(url), "malformed")
    )
    return (
        lines.filter((text != "") & ~text.startswith("#"))
        .withColumn("is_broken", is_json & ~is_single_object(json_text))
        .withColumn("url", seed_url)
        .select("line_id", "line", "url", reason.alias("reject_reason"))
    )


def add_urls(frontier: DataFrame, urls: DataFrame, as_of: datetime) -> DataFrame:
    """Return the frontier with the rows from `build_new_rows` appended."""
    return frontier.unionByName(build_new_rows(frontier, urls, as_of))


def build_new_rows(frontier: DataFrame, urls: DataFrame, as_of: datetime) -> DataFrame:
    """Build a NEW row for each URL that is not yet in the frontier, at its minimum `depth`."""
    min_depths = urls.groupBy("url").agg(F.min("depth").alias("depth"))
    new_rows = min_depths.join(
        prefilter_by_keys(frontier, urls, "url"), "url", "anti"
    ).withColumns(
        {
            "status": lit("NEW"),
            "nextfetchdate": lit(as_of),
            "metadata": lit(None).cast("string"),
            "bucket": lit(0),
            "host": url_host(col("url")),
        }
    )
    return new_rows.select(get_columns("frontier"))


def get_next_batch(
    frontier: DataFrame, as_of: datetime, schedule: ScheduleSettings
) -> DataFrame:
    """Return a batch of the most overdue rows, with `claimed_at` set."""
    due_rows = frontier.filter(is_due(as_of, schedule.due_statuses))
    batch = due_rows.orderBy(*DUE_ORDER).limit(schedule.claim_batch_size)
    return batch.withColumn("claimed_at", lit(as_of))


def mark_claimed(frontier: DataFrame, batch: DataFrame) -> DataFrame:
    """Mark the batch's frontier rows as FETCHING and set `claimed_at` on those rows only."""
    status = when(col("claimed_at").isNotNull(), "FETCHING").otherwise(col("status"))
    claims = batch.select("url", "claimed_at")
    return frontier.join(claims, "url", "left").withColumn("status", status)


def apply_events(
    frontier: DataFrame,
    events: DataFrame,
    order: Sequence[str],
    schedule: ScheduleSettings,
) -> DataFrame:
    """Upsert events into the frontier as if they were applied sequentially in the given order."""
    merged = merge_by_key(
        frontier, events, partial(_merge, order=order, schedule=schedule)
    )
    return merged.select(get_columns("frontier"))


def rows_after_events(
    frontier: DataFrame,
    events: DataFrame,
    order: Sequence[str],
    schedule: ScheduleSettings,
) -> DataFrame:
    """Apply one of several event batches like `apply_events`, returning only its URLs' rows.

    Each row stores the events that determine its state in the column `applied`. When the row is
    passed back in, duplicate and out-of-order events give the same result as in-order processing,
    so no event log is needed.
    """
    merged = _merge(frontier, events, order, schedule, how="right")
    return merged.select(*get_columns("frontier"), "applied")


def compute_event_changes(
    frontier: DataFrame,
    events: DataFrame,
    order: Sequence[str],
    schedule: ScheduleSettings,
) -> DataFrame:
    """Return the rows that `apply_events` would insert or update, with their old values."""
    old_status = col("stored.status")
    old_date = col("stored.nextfetchdate")
    is_new = col("stored").isNull()
    is_unchanged = col("status").eqNullSafe(old_status) & col(
        "nextfetchdate"
    ).eqNullSafe(old_date)
    return (
        _merge(
            prefilter_by_keys(frontier, events, "url"),
            events,
            order,
            schedule,
            how="right",
        )
        .filter(is_new | ~is_unchanged)
        .select(
            "url",
            when(is_new, "insert").otherwise("update").alias("change"),
            *("status", "nextfetchdate", "host", "depth"),
            old_status.alias("old_status"),
            old_date.alias("old_nextfetchdate"),
        )
    )


def _aggregate_events(
    events: DataFrame, order: Sequence[str], schedule: ScheduleSettings
) -> DataFrame:
    """Reduce each URL's events to the three that determine its state.

    `last` sets the status, `dated` (the last event with a delay) sets the next fetch date, and
    `first` initializes a new row. Min and max are partially aggregated before the shuffle, so a
    hot URL causes no skew.
    """
    status = col("status")
    event_ts = col("event_ts")
    sort_key = struct(*order).alias("place")
    stored_status = (
        when(status == "DISCOVERED", "NEW")
        .when(status == "REDIRECTION", "REDIRECT")
        .otherwise(status)
    )
    delay = when(status == "FETCHED", schedule.refetch_minutes).when(
        status == "ERROR", schedule.retry_minutes
    )
    scheduling_event = when(
        delay.isNotNull(), struct(sort_key, add_minutes(event_ts, delay).alias("due"))
    )
    return (
        events.filter(has_url())
        .groupBy("url")
        .agg(
            F.max(struct(sort_key, stored_status.alias("status"))).alias("last"),
            F.max(scheduling_event).alias("dated"),
            F.min(struct(sort_key, event_ts, get_crawl_depth().alias("depth"))).alias(
                "first"
            ),
        )
    )


def _merge(
    frontier: DataFrame,
    events: DataFrame,
    order: Sequence[str],
    schedule: ScheduleSettings,
    how: str = "full",
) -> DataFrame:
    value_columns = [name for name in frontier.columns if name != "url"]
    stored = col("stored")
    applied = col("applied")
    is_new = stored.isNull()

    last_event = col("last")
    scheduling_event = col("dated")
    first_event = when(is_new, col("first"))
    if "applied" in value_columns:
        previous = stored["applied"]
        last_event = greatest(last_event, previous["last"])
        scheduling_event = greatest(scheduling_event, previous["dated"])
        first_event = first_event.when(
            previous["first"].isNotNull(), least("first", previous["first"])
        )
    event_state = make_struct(
        last=last_event, dated=scheduling_event, first=first_event
    )

    insert_event = applied["first"]
    next_fetch_date = coalesce(
        applied["dated"]["due"], insert_event["event_ts"], stored["nextfetchdate"]
    )
    return (
        frontier.select("url", struct(*value_columns).alias("stored"))
        .join(_aggregate_events(events, order, schedule), "url", how)
        .select("url", stored, event_state.alias("applied"))
        .withColumns(
            {
                "status": coalesce(applied["last"]["status"], stored["status"]),
                "nextfetchdate": next_fetch_date,
                "metadata": stored["metadata"],
                "bucket": when(is_new, 0).otherwise(stored["bucket"]),
                "host": when(is_new, url_host(col("url"))).otherwise(stored["host"]),
                "depth": coalesce(insert_event["depth"], stored["depth"]),
            }
        )
    )
