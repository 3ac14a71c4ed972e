"""Settle claims from the streaming claim log and write their results back to the frontier.

A watermark would drop late events, so state is stored in tables instead:

- `provisional_claims` holds the state of every claim, including its verdict once it has an outcome
  or has timed out. A row is rewritten only when it changes.
- `open_claims` holds the IDs still awaiting an outcome or timeout, roughly the in-flight claims.
  The clock is stored with them, so it stays monotonic across late batches and restarts.
- `settled_claims` receives each claim exactly once, when no late event can change its verdict:
  either both an ACK and a FAIL have been seen, or the feed has ended.
"""

import dataclasses
from collections.abc import Callable
from datetime import UTC, datetime, timedelta
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    isnotnull,
    least,
    lit,
    struct,
    timestamp_micros,
    unix_micros,
    when,
)

from trawline.cluster.scratch import materialize, temporary_tables
from trawline.functions.times import EPOCH, epoch_micros
from trawline.operators.claims import apply_verdicts, aggregate_claims, verdict
from trawline.operators.merging import prefilter_by_keys
from trawline.settings import DEFAULTS, ScheduleSettings, Settings
from trawline.sources.inputs import Source, empty_table, read_table
from trawline.sources.outputs import Output
from trawline.sources.schemas import get_columns
from trawline.streaming.feeds import Feed, prepare_replay, create_stream_output
from trawline.streaming.frontier import LiveFrontier

Clock = Callable[[], datetime]

_TIMESTAMP_COLUMNS = ("claimed_at", "acked_at", "failed_at")
_SETTLED_COLUMNS = (
    "claim_id",
    "url",
    "claimed_at",
    "verdict.result",
    "verdict.ended_at",
)
_PROVISIONAL_SCHEMA = (
    "claim_id bigint, url string, claimed_at timestamp, acked_at timestamp, failed_at timestamp,"
    " verdict struct<result: string, ended_at: timestamp>, is_final boolean, overturns boolean,"
    " revision int"
)


class ClaimStore:
    """State store for one stream's claims, backed by tables whose names start with `prefix`."""

    def __init__(
        self, output: Output, schedule: ScheduleSettings, prefix: str = ""
    ) -> None:
        self._known, self._open, self._settled = (
            output.table(f"{prefix}{state}_claims")
            for state in ("provisional", "open", "settled")
        )
        self._timeout = schedule.claim_timeout_seconds
        self._none = output.spark.read.schema(_PROVISIONAL_SCHEMA).parquet()

    @property
    def closing_tag(self) -> str:
        """The write tag that `close` uses, given the batches processed so far."""
        version = self._open.version
        is_closed = self._open.has(f"closing-{version}")
        return f"closing-{version if is_closed else version + 1}"

    def known(self) -> DataFrame:
        """Return the latest row for each claim in `provisional_claims`."""
        return self._known.read() if self._known.version else self._none

    def settled(self) -> DataFrame:
        """Return the claims whose verdict is final."""
        return (
            self._settled.read()
            if self._settled.version
            else self._none.select(*_SETTLED_COLUMNS)
        )

    def has_begun(self, tag: str) -> bool:
        """Return whether `record` has committed anything for the batch with this tag."""
        return self._known.has(tag)

    def record(
        self, batch_df: DataFrame, tag: str, now: datetime | None = None
    ) -> DataFrame:
        """Apply a batch of claim events and return the claims that changed.

        The clock advances to `now` if given, otherwise to the batch's latest event time.
        """
        ids_df = batch_df.select("claim_id", "logged_at").unionByName(
            self._open_ids(), True
        )
        *id_range, max_event_micros = ids_df.agg(
            F.min("claim_id"), F.max("claim_id"), unix_micros(F.max("logged_at"))
        ).first()
        clock = self._clock_at(epoch_micros(now) if now else max_event_micros)
        # IDs increase over time, so the range filter avoids scanning most older claims.
        state_df = self.known().filter(col("claim_id").between(*map(lit, id_range)))
        state_df = prefilter_by_keys(state_df, ids_df, "claim_id").join(
            ids_df, "claim_id", "semi"
        )
        changed_df = self._revise(state_df, batch_df, timestamp_micros(lit(clock)), tag)

        is_open = col("claimed_at").isNotNull() & col("verdict").isNull()
        unchanged_open_df = self._open_ids().join(changed_df, "claim_id", "anti")
        open_df = unchanged_open_df.union(changed_df.filter(is_open).select("claim_id"))
        self._open.publish(open_df, tag, notes={"clock": clock})
        return changed_df

    def pass_time(self, tag: str, now: datetime) -> bool:
        """Advance the clock and return True if there are no open claims that could expire."""
        is_idle = self._open_ids().isEmpty()
        if is_idle:
            clock = self._clock_at(epoch_micros(now))
            self._open.publish(
                self._none.select("claim_id"), tag, notes={"clock": clock}
            )
        return is_idle

    def close(self) -> DataFrame:
        """Finalize all verdicts at the end of the log and return the claims that changed."""
        pending_df = self.known().filter(~col("is_final"))
        empty_df = empty_table(pending_df.sparkSession, "claim_log")
        changed_df = self._revise(pending_df, empty_df, None, self.closing_tag)
        self._open.publish(
            self._none.select("claim_id"), self.closing_tag, notes=self._open.notes
        )
        return changed_df

    def _clock_at(self, micros: int | None) -> int | None:
        """Return the later of `micros` and the stored clock value."""
        return max({micros, self._open.notes.get("clock")} - {None}, default=None)

    def _open_ids(self) -> DataFrame:
        return (self._open.read() if self._open.version else self._none).select(
            "claim_id"
        )

    def _revise(
        self, state_df: DataFrame, batch_df: DataFrame, clock: Column | None, tag: str
    ) -> DataFrame:
        """Upsert claims changed by new events or timeouts. Finalize verdicts if `clock` is None."""
        previous = col("before")
        new_verdict = col("verdict")
        state_df = state_df.select(
            "claim_id", struct(*state_df.columns).alias("before")
        )
        merged_df = aggregate_claims(batch_df).join(state_df, "claim_id", "full")
        merged_df = merged_df.withColumns(
            {c: least(c, previous[c]) for c in ("url", *_TIMESTAMP_COLUMNS)}
        )

        candidate = verdict(self._timeout)
        is_due = is_final = lit(True)
        if clock is not None:
            is_due = (candidate["result"] != "expired") | (
                candidate["ended_at"] < clock
            )
            is_due |= previous["verdict"].isNotNull()
            is_final = isnotnull("acked_at") & isnotnull("failed_at")
        state_cols = (*_TIMESTAMP_COLUMNS, "verdict", "is_final")
        is_unchanged = struct(*state_cols).eqNullSafe(
            struct(*[previous[c] for c in state_cols])
        )
        updates_df = (
            merged_df.withColumn(
                "verdict", when(isnotnull("claimed_at") & is_due, candidate)
            )
            .withColumn("is_final", new_verdict.isNotNull() & is_final)
            .filter(~is_unchanged & ~previous["is_final"].eqNullSafe(True))
            .withColumn(
                "overturns", coalesce(new_verdict != previous["verdict"], lit(False))
            )
            .withColumn("revision", coalesce(previous["revision"] + 1, lit(0)))
            .select(self._none.columns)
        )
        self._known.upsert(updates_df, ["claim_id"], ["revision"], tag)
        changed_df = self._known.written(tag)
        self._settled.append(
            changed_df.filter("is_final").select(*_SETTLED_COLUMNS), tag
        )
        return changed_df


class ClaimSettler:
    """Tracks claims and applies their verdicts to the output's frontier in each micro-batch.

    If a late event changes a verdict, the URL's state is recomputed from all of its claims, which
    fully reverts the old verdict.
    """

    def __init__(
        self, source: Source | str, output: Output, schedule: ScheduleSettings
    ) -> None:
        self._spark = output.spark
        self._schedule = schedule
        self._book = ClaimStore(output, schedule, "settling/")
        self._frontier = LiveFrontier(source, output, schedule)

    def follow(self, feed: Feed, clock: Clock | None = None) -> None:
        """Process the feed using event time, or a `clock` that advances while the feed is idle."""

        def process_batch(batch_df: DataFrame, tag: str) -> None:
            now = clock() if clock else None
            is_idle = now and not self._book.has_begun(tag) and batch_df.isEmpty()
            if not (is_idle and (feed.has_ended or self._book.pass_time(tag, now))):
                self._write_back(self._book.record(batch_df, tag, now), tag)

        if clock:
            feed.run("timing_out", feed.with_heartbeat(), process_batch)
        else:
            feed.run("settling", feed.rows, process_batch)
        if feed.has_ended:
            with temporary_tables(self._spark):
                self._write_back(
                    self._book.close(), f"settling-{self._book.closing_tag}"
                )

    def frontier(self) -> DataFrame:
        """Return the current frontier with each URL's `last_result`."""
        df = self._frontier.state()
        result = col("settled.last.result") if "settled" in df.columns else lit(None)
        return df.select(
            *get_columns("frontier"), result.cast("string").alias("last_result")
        )

    def claims(self) -> DataFrame:
        """Return each claim's current `result` with its URL's status and next fetch date."""
        claims_df = self._book.known().filter(isnotnull("claimed_at"))
        result = coalesce("verdict.result", lit("open")).alias("result")
        return claims_df.join(self._frontier.read(), "url", "left").select(
            "claim_id", "url", result, "status", "nextfetchdate"
        )

    def _write_back(self, changed_df: DataFrame, tag: str) -> None:
        verdicts_df = changed_df.withColumn("replaces", lit(False))
        if not (corrections_df := changed_df.filter("overturns")).isEmpty():
            urls_df = materialize(corrections_df.select("url").distinct())
            history_df = prefilter_by_keys(self._book.known(), urls_df, "url").join(
                urls_df, "url", "semi"
            )
            verdicts_df = verdicts_df.unionByName(
                history_df.withColumn("replaces", lit(True))
            )
        verdicts_df = verdicts_df.filter(isnotnull("verdict")).select(
            *_SETTLED_COLUMNS, "replaces"
        )
        update_fn = partial(
            apply_verdicts, verdicts=verdicts_df, schedule=self._schedule
        )
        self._frontier.change(verdicts_df, update_fn, tag)


def wall_clock() -> datetime:
    """Return the current UTC time."""
    return datetime.now(UTC)


def stream_expire_claims(
    spark: SparkSession,
    source: Source | str,
    output: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Match streaming claims with their outcomes and expire the claims that time out.

    Returns `settled_claims` if the feed has ended, otherwise the current verdicts.
    """
    sink = create_stream_output(spark, output, settings)
    store = ClaimStore(sink, settings.schedule)
    feed = Feed(source, "claim_log", sink, settings.streaming)
    feed.run("claims", feed.rows, store.record)
    if not feed.has_ended:
        return store.known().filter(isnotnull("verdict")).select(*_SETTLED_COLUMNS)
    store.close()
    return store.settled()


def stream_settle_frontier(
    spark: SparkSession,
    source: Source | str,
    output: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Stream acknowledgements, failures and timeouts from the claim log into the frontier.

    Timeouts use event time, so a claim expires once an event later than its deadline arrives. Each
    batch commits a frontier version. Returns the frontier with each URL's `last_result`.
    """
    sink = create_stream_output(spark, output, settings)
    settler = ClaimSettler(source, sink, settings.schedule)
    settler.follow(Feed(source, "claim_log", sink, settings.streaming))
    return settler.frontier()


def stream_claim_timeouts(
    spark: SparkSession,
    source: Source | str,
    output: str | None = None,
    settings: Settings = DEFAULTS,
    clock: Clock = wall_clock,
) -> DataFrame:
    """Update the frontier like `stream_settle_frontier`, but with processing-time timeouts.

    The clock is read at every trigger, so claims time out on schedule even if the fetchers stop
    sending events. A claim that arrives past its deadline expires in the same batch.
    """
    sink = create_stream_output(spark, output, settings)
    settler = ClaimSettler(source, sink, settings.schedule)
    settler.follow(Feed(source, "claim_log", sink, settings.streaming), clock)
    return settler.frontier()


def time_out_idle_claims(
    spark: SparkSession,
    source: Source | str,
    output: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Simulate how the stored claims resolve if the fetchers go idle after the last claim.

    Replays the log like `stream_claim_timeouts`, in three phases: (1) events up to the last claim
    arrive; (2) the feed is idle while the clock passes the timeout; (3) the remaining events arrive
    and the feed ends. Writes and returns `claims_by_phase`: every claim's `result` after each
    `phase`, with its URL's frontier status and next fetch date at that point.
    """
    sink = create_stream_output(spark, output, settings)
    log_df = read_table(spark, source, "claim_log")
    settler = ClaimSettler(source, sink, settings.schedule)
    report = sink.table("claims_by_phase")
    [micros] = (
        log_df.filter(col("kind") == "CLAIM")
        .agg(unix_micros(F.max("logged_at")))
        .first()
    )
    last_claimed_at = EPOCH + timedelta(microseconds=micros or 0)
    overdue_at = last_claimed_at + timedelta(
        seconds=settings.schedule.claim_timeout_seconds + 1
    )
    replay_source = Source(feeds={"claim_log": f"{sink.folder}/replays/phase_*/0*"})

    def run_phase(
        phase: int, predicate: Column, now: datetime, is_last: bool = False
    ) -> None:
        if report.has(tag := f"phase-{phase}"):
            return
        replay = sink.table(f"replays/phase_{phase}")
        num_batches = settings.streaming.replay_batches
        num_files = prepare_replay(
            replay, log_df.filter(predicate), "claim_log", 1 if is_last else num_batches
        )
        overrides = {
            "files_per_batch": num_files,
            "trigger_seconds": None,
            "feed_ended": is_last,
        }
        feed = Feed(
            replay_source,
            "claim_log",
            sink,
            dataclasses.replace(settings.streaming, **overrides),
        )
        settler.follow(feed, lambda: now)
        report.append(settler.claims().select(lit(phase).alias("phase"), "*"), tag)

    run_phase(1, col("logged_at") <= last_claimed_at, last_claimed_at)
    run_phase(2, lit(False), overdue_at)
    run_phase(3, col("logged_at") > last_claimed_at, overdue_at, is_last=True)
    return report.read()
