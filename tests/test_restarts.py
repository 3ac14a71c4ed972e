"""Tests that restarting a job interrupted between writes causes no data loss or duplicates."""

import random
from pathlib import Path

import pytest

from tests.brute_force import crawl_jobs, request_jobs, urls
from tests.odd_rows import SITE, claim, make_event, queued, response
from tests.streams import (
    ONE_FILE_PER_BATCH,
    FINAL_RUN_SETTINGS,
    StreamInputDir,
    stopping,
)
from tests.tables import assert_same_rows, at, write_tables
from trawline import PAGE_LIMITS, Settings, Source
from trawline.plans.crawl import crawl_round, run_link_following_crawl
from trawline.plans.frontier import claim_due_batch, recover_stuck_claims
from trawline.plans.upkeep import refilter_stored_crawl
from trawline.sources import periods
from trawline.sources.outputs import Output
from trawline.streaming import sql
from trawline.streaming.claims import stream_expire_claims, stream_settle_frontier
from trawline.streaming.crawl import continuous_crawl
from trawline.streaming.documents import stream_extract_documents
from trawline.streaming.events import stream_crawl_metrics, stream_new_discoveries
from trawline.streaming.frontier import stream_frontier
from trawline.streaming.index import stream_index_pages


def split_into_random_thirds(rows):
    rows = random.Random(5).sample(rows, len(rows))
    return [rows[start::3] for start in range(3)]


def test_restarted_claim_does_not_claim_second_batch(spark, tmp_path):
    source = write_tables(tmp_path, frontier=[queued(f"{SITE}/{n}") for n in range(5)])
    base_settings = Settings().updated({"schedule": {"claim_batch_size": 2}})
    claims_table = Output(spark, tmp_path).table("claimed_urls")

    def run_claim(settings):
        frontier_df = claim_due_batch(spark, source, tmp_path, settings)
        return sorted(row.url[-1] for row in frontier_df.collect() if row.claimed_at)

    with stopping("frontier"):
        run_claim(base_settings)
    assert (run_claim(base_settings), claims_table.version) == (["0", "1"], 1)
    for _ in range(2):
        assert (
            run_claim(base_settings.updated({"run_id": "noon"})),
            claims_table.version,
        ) == (["2", "3"], 2)


def test_stuck_claim_recovery_is_idempotent(spark, crawl, tables, tmp_path):
    frontier = Output(spark, tmp_path).table("frontier")
    assert not recover_stuck_claims(spark, crawl, tmp_path).isEmpty()
    recovered_df = frontier.read()
    assert recovered_df.count() == len(tables["frontier"])
    rerun_df = recover_stuck_claims(
        spark, Source(crawl, {"frontier": frontier.path}), tmp_path
    )
    assert rerun_df.isEmpty()
    assert_same_rows(frontier.read(), recovered_df)


def test_crawl_round_resumes_from_published_tables(spark, crawl, tables, tmp_path):
    with stopping("frontier"):
        crawl_round(spark, crawl, tmp_path)
    assert_same_rows(
        crawl_round(spark, crawl, tmp_path), crawl_jobs.crawl_round(tables)
    )

    output = Output(spark, tmp_path)
    for name in ("visits", "fetch_lists", "crawl_events", "rejected_discoveries"):
        assert (
            output.table(name).version == 1 and not output.table(name).read().isEmpty()
        )
    base_dir, delta_dir = output.table("search_index").folders()
    assert "." not in Path(base_dir).name and delta_dir.endswith(".crawl_1")
    is_allowed = urls.build_robots_checker(tables)
    responses = crawl_jobs.earliest(tables["responses"])
    allowed_urls = {
        row["url"] for row in crawl_jobs.due(tables) if is_allowed(row["url"])
    }
    indexed_urls = {
        url
        for url in allowed_urls & responses.keys()
        if crawl_jobs.is_page(responses[url])
    }
    indexed_urls |= {row["url"] for row in tables["search_index"]}
    assert_same_rows(
        output.table("search_index").read().select("url"),
        [[url] for url in indexed_urls],
    )


def test_link_crawl_resumes_after_last_completed_depth(spark, crawl, tables, tmp_path):
    with stopping("visits", version=2):
        run_link_following_crawl(spark, crawl, tmp_path)
    resumed_df = run_link_following_crawl(spark, crawl, tmp_path)
    assert_same_rows(resumed_df, crawl_jobs.link_following_crawl(tables))
    assert Output(spark, tmp_path).table("visits").version == 3


@pytest.mark.parametrize(
    "job, table, written",
    [
        (stream_frontier, "status_events", "frontier"),
        (stream_crawl_metrics, "status_events", "crawl_metrics"),
        (stream_new_discoveries, "status_events", "passed_discoveries"),
        (stream_expire_claims, "claim_log", "settled_claims"),
        (stream_settle_frontier, "claim_log", "provisional_claims"),
    ],
)
def test_streams_handle_out_of_order_rows_duplicates_and_restart(
    spark, crawl, tables, database, tmp_path, job, table, written
):
    input_dir = StreamInputDir(tmp_path, table, crawl)
    first, second, third = split_into_random_thirds(tables[table])
    input_dir.add(first, second)
    with stopping(written, version=2, after_write=True):
        job(spark, input_dir.source, tmp_path, ONE_FILE_PER_BATCH)
    input_dir.add(third + first)
    expected = database.sql(getattr(sql, job.__name__.upper())).fetchall()
    assert_same_rows(
        job(spark, input_dir.source, tmp_path, FINAL_RUN_SETTINGS), expected
    )


def test_streamed_requests_are_counted_exactly_once(spark, tables, tmp_path):
    input_dir = StreamInputDir(tmp_path, "extract_requests")
    input_dir.add(*split_into_random_thirds(tables["extract_requests"]))
    with stopping("current_documents", version=2):
        stream_extract_documents(spark, input_dir.source, tmp_path, ONE_FILE_PER_BATCH)
    documents_df = stream_extract_documents(
        spark, input_dir.source, tmp_path, ONE_FILE_PER_BATCH
    )
    assert_same_rows(documents_df, request_jobs.stream_extract_documents(tables))
    rejected_df = Output(spark, tmp_path).table("refused_requests").read()
    expected = [row for row in request_jobs.validate_requests(tables) if row[1] != 200]
    assert_same_rows(rejected_df.select("request_id", "outcome", "reason"), expected)


def test_continuous_crawl_resumes_between_index_and_frontier_writes(
    spark, crawl, tables, tmp_path
):
    settings = PAGE_LIMITS.updated({"streaming": {"replay_batches": 2}})
    with stopping("frontier", version=2):
        continuous_crawl(spark, crawl, tmp_path, settings)
    resumed_df = continuous_crawl(spark, crawl, tmp_path, settings)
    assert_same_rows(resumed_df, crawl_jobs.continuous_crawl(tables))
    output = Output(spark, tmp_path)
    assert (output.table("frontier").version, output.table("search_index").version) == (
        3,
        3,
    )


def test_streaming_index_trains_incrementally_and_counts_replayed_batch_once(
    spark, tmp_path
):
    def make_response(name, attribute, text):
        html = f"<html {attribute}><body><p>{text * 3}</p></body></html>"
        return response(f"{SITE}/{name}", html)

    english = "The harbour ferry leaves at dawn. "
    german = "Das Schiff bringt Brot zur Insel. "
    input_dir = StreamInputDir(tmp_path, "responses")
    output = Output(spark, tmp_path)
    input_dir.add([make_response(n, "lang=en", english) for n in range(1000)])
    stream_index_pages(spark, input_dir.source, tmp_path, ONE_FILE_PER_BATCH)
    input_dir.add(
        [
            make_response("declaring", "lang=de", german),
            make_response("silent", "", german),
        ]
    )
    with stopping("search_index", version=3):
        stream_index_pages(spark, input_dir.source, tmp_path, ONE_FILE_PER_BATCH)
    index_df = stream_index_pages(spark, input_dir.source, tmp_path, ONE_FILE_PER_BATCH)

    frequencies = dict(output.table("document_frequencies").read().collect())
    assert [frequencies.get(term) for term in (None, "ferry", "schiff")] == [
        1002,
        1000,
        2,
    ]
    languages = dict(index_df.select("url", "languages").collect())
    assert (
        languages[f"{SITE}/silent"]
        == languages[f"{SITE}/declaring"]
        != languages[f"{SITE}/0"]
    )


@pytest.mark.parametrize(
    "settings", [ONE_FILE_PER_BATCH, FINAL_RUN_SETTINGS], ids=["live", "ended"]
)
def test_language_detection_trains_on_stored_and_new_records(spark, tmp_path, settings):
    german = "Das Schiff bringt Brot zur Insel. " * 3
    french = "Le bateau quitte le port tôt. " * 3
    stored = [dict(url="stored", text=french, languages=["Fr"], indexed_at=at(0))]
    input_dir = StreamInputDir(
        tmp_path, "responses", write_tables(tmp_path / "in", search_index=stored)
    )
    bodies = {
        "declaring": f"<html lang=de><p>{german}",
        "de": f"<p>{german}",
        "fr": f"<p>{french}",
    }
    input_dir.add([response(f"{SITE}/{name}", html) for name, html in bodies.items()])
    index_df = stream_index_pages(spark, input_dir.source, tmp_path, settings)
    languages = dict(index_df.select("url", "languages").collect())
    assert (languages[f"{SITE}/de"], languages[f"{SITE}/fr"]) == (["De"], ["Fr"])


def test_claims_are_written_once_when_late_row_changes_result(spark, tmp_path):
    input_dir = StreamInputDir(tmp_path, "claim_log")
    [claim_row, ack_row], [other_claim_row] = claim("a", CLAIM=0, ACK=20), claim(
        "b", CLAIM=5000
    )
    input_dir.add([claim_row, *claim("nobody", FAIL=1)])
    assert stream_expire_claims(
        spark, input_dir.source, tmp_path, ONE_FILE_PER_BATCH
    ).isEmpty()
    input_dir.add([other_claim_row])
    provisional_df = stream_expire_claims(
        spark, input_dir.source, tmp_path, ONE_FILE_PER_BATCH
    )
    assert_same_rows(provisional_df.select("url", "result"), [("a", "expired")])
    assert_same_rows(
        Output(spark, tmp_path).table("open_claims").read(),
        [[other_claim_row["claim_id"]]],
    )
    input_dir.add([ack_row, claim_row])
    for _ in range(2):
        settled_df = stream_expire_claims(
            spark, input_dir.source, tmp_path, FINAL_RUN_SETTINGS
        )
    open_claims = Output(spark, tmp_path).table("open_claims")
    assert (open_claims.version, open_claims.read().count()) == (4, 0)

    expected = [("a", "acked", at(20)), ("b", "expired", at(5300))]
    written_df = spark.read.parquet(
        *Output(spark, tmp_path).table("settled_claims").folders()
    )
    for df in (settled_df, written_df):
        assert_same_rows(df.select("url", "result", "ended_at"), expected)


def test_frontier_applies_provisional_results_and_reverts_superseded_ones(
    spark, tmp_path
):
    fetching_rows = [queued("a", "FETCHING", 7), queued("b", "FETCHING")]
    input_dir = StreamInputDir(
        tmp_path, "claim_log", write_tables(tmp_path / "in", frontier=fetching_rows)
    )
    *acked_claim_rows, earlier_failure = claim("b", CLAIM=1000, ACK=1020, FAIL=1010)

    def process_batch(rows):
        input_dir.add(rows)
        frontier_df = stream_settle_frontier(
            spark, input_dir.source, tmp_path, ONE_FILE_PER_BATCH
        )
        return frontier_df.select("status", "nextfetchdate", "last_result")

    expired_row = ("ERROR", at(7), "expired")
    provisional_df = process_batch([*claim("a", CLAIM=0), *acked_claim_rows])
    assert_same_rows(provisional_df, [expired_row, ("FETCHED", at(1320), "acked")])
    assert_same_rows(
        process_batch([earlier_failure]), [expired_row, ("ERROR", None, "failed")]
    )


def test_batch_reads_only_affected_partitions_and_counts_late_events(spark, tmp_path):
    input_dir = StreamInputDir(tmp_path, "status_events")
    day_seconds = 86_400
    input_dir.add(
        [make_event("a", "FETCHED", 0), make_event("a", "FETCHED", 3 * day_seconds)]
    )
    stream_crawl_metrics(spark, input_dir.source, tmp_path, ONE_FILE_PER_BATCH)
    unaffected_files = list(
        tmp_path.glob(f"**/period={at(3 * day_seconds).timestamp():.0f}/part-*")
    )
    original_bytes = {path: path.read_bytes() for path in unaffected_files}
    for path in unaffected_files:
        path.write_bytes(b"made unreadable for the test")

    input_dir.add([make_event("a", "FETCHED", 1)])
    stream_crawl_metrics(spark, input_dir.source, tmp_path, ONE_FILE_PER_BATCH)
    for path in unaffected_files:
        path.write_bytes(original_bytes[path])
    metrics_df = Output(spark, tmp_path).table("crawl_metrics").read()
    assert len(unaffected_files) == 2
    assert_same_rows(
        metrics_df.select("window_start", "event_count"),
        [(at(0), 2), (at(3 * day_seconds), 1)],
    )


def test_passed_discoveries_are_current_after_every_batch(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(periods, "_MOST_FOLDERS_PER_PERIOD", 1)
    input_dir = StreamInputDir(tmp_path, "status_events")
    earliest, middle, latest = (
        make_event("a", "DISCOVERED", second) for second in (-3000, 100, 3000)
    )
    input_dir.add(
        [earliest, latest], [middle], [latest], [make_event("a", "FETCHED", 0)]
    )
    stream_new_discoveries(spark, input_dir.source, tmp_path, ONE_FILE_PER_BATCH)
    table = Output(spark, tmp_path).table("passed_discoveries")
    separate = [(at(-3000), 0), (at(3000), 0)]
    merged = [(at(-3000), 2)]
    for tag, expected in (
        ("new_discoveries-0", separate),
        ("new_discoveries-1", merged),
        (None, merged),
    ):
        assert_same_rows(table.read(tag).select("event_ts", "suppressed"), expected)


def test_replay_rejects_log_with_appended_rows(spark, tmp_path):
    events = [make_event("a", "FETCHED", second) for second in range(2)]
    stream_crawl_metrics(
        spark, write_tables(tmp_path, status_events=events[:1]), tmp_path
    )
    with pytest.raises(ValueError, match="has changed since its replay"):
        stream_crawl_metrics(
            spark, write_tables(tmp_path, status_events=events), tmp_path
        )


def test_refilter_recovers_from_interruption_and_is_idempotent(spark, tmp_path):
    allowed_url = f"{SITE}/page"
    excluded_url = f"{SITE}/logo.png"
    index_rows = [
        dict(url=url, text="kept whole", indexed_at=at(0))
        for url in (allowed_url, excluded_url)
    ]
    data_dir = write_tables(
        tmp_path,
        frontier=map(queued, (allowed_url, excluded_url)),
        search_index=index_rows,
        robots_files=[],
    )
    with stopping("frontier"):
        refilter_stored_crawl(spark, data_dir, data_dir)
    kept_row = (allowed_url, 0, None, "kept", "kept")
    removed_row = (excluded_url, 0, "rule", "removed", "removed")
    assert_same_rows(
        refilter_stored_crawl(spark, data_dir, data_dir), [kept_row, removed_row]
    )
    removed_df = Output(spark, data_dir).table("removed_from_search_index").read()
    assert_same_rows(
        removed_df.select("url", "text", "reason"),
        [(excluded_url, "kept whole", "rule")],
    )
    assert_same_rows(refilter_stored_crawl(spark, data_dir, data_dir), [kept_row])
