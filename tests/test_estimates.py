"""Tests that fetch lists, samples and approximate aggregates stay within their stated bounds."""

import math
from collections import Counter, defaultdict
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tests.brute_force import crawl_jobs, urls
from tests.odd_rows import SITE, claim, make_event, queued, response, robots
from tests.tables import assert_same_rows, at, write_tables
from trawline.plans.fetching import polite_fetch_lists
from trawline.plans.reports import (
    approx_claim_latency,
    approx_urls_per_host,
    sample_fetches,
)
from trawline.sources.outputs import Output


def test_fetch_lists_contain_all_allowed_due_urls_in_due_order(
    spark, crawl, tables, tmp_path
):
    rows = polite_fetch_lists(spark, crawl, tmp_path).collect()
    is_allowed = urls.build_robots_checker(tables)
    slots = Counter()
    expected = []
    due = [
        row
        for row in crawl_jobs.due(tables)
        if urls.is_web(row["url"]) and is_allowed(row["url"])
    ]
    for row in sorted(
        due, key=lambda r: (bool(r["nextfetchdate"]), r["nextfetchdate"], r["url"])
    ):
        host = urls.host_key(row["url"])
        expected.append((row["url"], host, slots[host]))
        slots[host] += 1
    assert_same_rows([(row.url, row.host, row.slot) for row in rows], expected)
    assert len({(row.host, row.list_no) for row in rows}) == len(slots)

    [table_dir] = Output(spark, tmp_path).table("fetch_lists").folders()
    for list_no in {row.list_no for row in rows}:
        files = sorted(Path(table_dir, f"list_no={list_no}").glob("*.parquet"))
        timestamps = [
            ts for file in files for ts in pq.read_table(file)["not_before"].to_pylist()
        ]
        assert timestamps and timestamps == sorted(timestamps)


def test_requests_are_spaced_by_host_crawl_delay(spark, tmp_path):
    delays = {"0.25": 0.25, "0": 1.0, "99": 30.0, "soon": 1.0}
    hosts = {f"h{n}.example": list(delays)[n % 4] for n in range(200)}
    source = write_tables(
        tmp_path,
        frontier=[queued(f"https://{host}/{n}") for host in hosts for n in range(3)],
        robots_files=[
            robots(h, f"User-agent: *\nCrawl-delay: {d}") for h, d in hosts.items()
        ],
    )
    rows = polite_fetch_lists(spark, source).collect()
    assert_same_rows(
        [(row.host, row.delay_s, row.not_before) for row in rows],
        [
            (host, delays[d], at(n * delays[d]))
            for host, d in hosts.items()
            for n in range(3)
        ],
    )
    hosts_per_list = Counter(row.list_no for row in rows if row.slot == 0)
    assert set(hosts_per_list) == set(range(10)) and max(hosts_per_list.values()) < 40


def test_sample_includes_all_fetches_for_ten_percent_of_urls(spark, tmp_path):
    fetches = [
        response(f"{SITE}/{n}", body) for body in ("ab", None) for n in range(2000)
    ]
    rows = sample_fetches(spark, write_tables(tmp_path, responses=fetches)).collect()
    url_counts = Counter(row.url for row in rows)
    assert abs(len(url_counts) - 200) <= 1.5 * math.sqrt(2000) and set(
        url_counts.values()
    ) == {2}
    assert {(row.content_bytes, row.total_rows) for row in rows} == {
        (2, 4000),
        (None, 4000),
    }

    subset_df = sample_fetches(
        spark, write_tables(tmp_path / "fewer", responses=fetches[:500])
    )
    assert {row.url for row in subset_df.collect()} == url_counts.keys() & {
        f["url"] for f in fetches[:500]
    }


def test_approx_url_counts_deduplicate_across_days_and_runs(spark, tmp_path):
    url_ids_by_day = {0: range(20_000), 1: range(10_000, 40_000), 3: range(5)}
    events = [
        make_event(f"https://Trap.example/{n}", "DISCOVERED", (day + 1) * 86_400 - 1)
        for day, url_ids in url_ids_by_day.items()
        for n in url_ids
    ]
    events += [
        make_event(None, "DISCOVERED", 0),
        make_event("https://other.example/", "FETCHED", 0),
    ]
    for name, batch in {
        "earlier": events[:30_000] * 2,
        "later": events[25_000:],
    }.items():
        source = write_tables(tmp_path / name, status_events=batch)
        rows = (
            approx_urls_per_host(spark, source, tmp_path).orderBy("event_day").collect()
        )
    assert [(r.host, r.event_day.day) for r in rows] == [
        ("trap.example", d) for d in (16, 17, 19)
    ]
    estimates = [count for row in rows for count in (row.day_urls, row.total_urls)]
    assert estimates == pytest.approx(
        [20_000, 20_000, 30_000, 40_000, 5, 40_000], rel=0.03
    )


def test_latency_quantile_rank_error_is_within_half_a_percent(spark, tmp_path):
    claim_log = claim("https://late.example/", CLAIM=0, ACK=301)
    latencies = defaultdict(list)
    for n in range(9000):
        url = "not a url" if n == 0 else f"https://h{min(n % 7, 2)}.example/"
        latency_ms = n * 7919 % 250_000
        claim_log += claim(url, CLAIM=n, ACK=n + latency_ms / 1000)
        for host in ("", urls.host_key(url)):
            latencies[host].append(latency_ms)
    rows = approx_claim_latency(
        spark, write_tables(tmp_path, claim_log=claim_log)
    ).collect()
    assert {row.host for row in rows} == set(latencies)
    for row in rows:
        sorted_latencies = sorted(latencies[row.host])
        count = len(latencies[row.host])
        assert (row.claim_count, row.is_total) == (count, row.host == "")
        for quantile, estimate in zip((0.5, 0.95, 0.99), row[-3:]):
            min_rank = max(1, math.floor((quantile - 0.005) * count))
            max_rank = min(count, math.ceil((quantile + 0.005) * count) + 1)
            assert (
                sorted_latencies[min_rank - 1]
                <= estimate
                <= sorted_latencies[max_rank - 1]
            )
