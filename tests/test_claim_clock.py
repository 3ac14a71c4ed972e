"""Test that the claim timeout clock persists across micro-batches, idle periods and restarts."""

import pytest

from tests.odd_rows import claim, queued
from tests.streams import ONE_FILE_PER_BATCH, StreamInputDir, stopping
from tests.tables import at, write_tables
from trawline.sources.frontier import read_current_frontier
from trawline.sources.outputs import Output
from trawline.streaming.claims import stream_claim_timeouts, stream_settle_frontier


@pytest.fixture
def feed(tmp_path):
    in_flight = [queued(url, "FETCHING") for url in "ab"]
    return StreamInputDir(
        tmp_path, "claim_log", write_tables(tmp_path / "in", frontier=in_flight)
    )


def collect_statuses(frontier_df):
    return [row.status for row in frontier_df.orderBy("url").collect()]


def test_claim_overdue_by_event_time_expires_in_same_batch(spark, feed, tmp_path):
    feed.add(claim("a", CLAIM=3600))
    stream_settle_frontier(spark, feed.source, tmp_path, ONE_FILE_PER_BATCH)
    feed.add(claim("b", CLAIM=0))
    frontier_df = stream_settle_frontier(
        spark, feed.source, tmp_path, ONE_FILE_PER_BATCH
    )
    assert collect_statuses(frontier_df) == ["FETCHING", "ERROR"]


def test_clock_survives_restart_and_is_monotonic(spark, feed, tmp_path):
    def run_at(seconds):
        return stream_claim_timeouts(
            spark, feed.source, tmp_path, ONE_FILE_PER_BATCH, lambda: at(seconds)
        )

    feed.add(claim("a", CLAIM=0))
    assert collect_statuses(run_at(300)) == ["FETCHING", "FETCHING"]
    with stopping("open_claims", version=2, after_write=True):
        run_at(301)
    assert collect_statuses(run_at(0)) == ["ERROR", "FETCHING"]

    frontier_table = Output(spark, tmp_path).table("frontier")
    version_before = frontier_table.version
    run_at(5000)
    assert frontier_table.version == version_before
    feed.add(claim("b", CLAIM=1000))
    assert collect_statuses(run_at(0)) == ["ERROR", "ERROR"]


def test_claims_time_out_while_stream_is_idle(spark, feed, tmp_path):
    feed.add(claim("a", CLAIM=0) + claim("b", CLAIM=200))
    timestamps = [at(200), at(400)]
    observed_statuses = []

    def fake_clock():
        observed_statuses.append(
            collect_statuses(read_current_frontier(Output(spark, tmp_path)))
        )
        if not timestamps:
            raise RuntimeError("stopped by the test")
        return timestamps.pop(0)

    settings = ONE_FILE_PER_BATCH.updated({"streaming": {"trigger_seconds": 1}})
    with pytest.raises(Exception, match="stopped by the test"):
        stream_claim_timeouts(spark, feed.source, tmp_path, settings, fake_clock)
    assert observed_statuses[1:] == [["FETCHING", "FETCHING"], ["ERROR", "FETCHING"]]
