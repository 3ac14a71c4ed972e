"""Tests that a batch reads and rewrites only the affected buckets and parts."""

from collections import defaultdict
from pathlib import Path

import pytest
from pyspark.sql.functions import col, concat, isnull, lit, md5

from tests.odd_rows import SITE, make_event, page, response
from tests.streams import ONE_FILE_PER_BATCH, StreamInputDir, stopping
from tests.tables import assert_same_rows, at, write_tables
from trawline import PAGE_LIMITS, Source
from trawline.plans.index import upsert_search_index
from trawline.sources import periods
from trawline.sources.buckets import BucketedTable
from trawline.sources.outputs import Output
from trawline.sources.periods import PeriodTable
from trawline.streaming.events import stream_crawl_metrics, stream_new_discoveries

SECONDS_PER_DAY = 86_400


@pytest.fixture
def opened(monkeypatch):
    """Record the parts read by each `PeriodTable` scan, keyed by table name."""
    scans = defaultdict(list)
    original_scan = PeriodTable.scan

    def spy_scan(table, parts):
        scans[Path(table.path).parent.name + "/" + Path(table.path).name].append(
            list(parts)
        )
        return original_scan(table, parts)

    monkeypatch.setattr(PeriodTable, "scan", spy_scan)
    return scans


def pages(spark, start, end, value):
    url = concat(lit(f"{SITE}/"), md5(col("id").cast("string")))
    return spark.range(start, end).select(url.alias("url"), lit(value).alias("value"))


def newer(stored, changes):
    return stored.join(changes, "url", "anti").unionByName(
        changes, allowMissingColumns=True
    )


def counts(table):
    return dict(table.read().groupBy("value").count().collect())


def test_small_batch_rewrites_only_affected_buckets(spark, tmp_path):
    table = BucketedTable(Output(spark, tmp_path, keep_versions=1), "index", 10_000)
    table.rewrite(pages(spark, 0, 2000, "old"), 160_000)
    before = set(table.folders())
    table.merge(pages(spark, 1999, 2001, "new").withColumn("note", lit("added")), newer)
    after = set(table.folders())
    assert len(before) == len(after) == 16 and 1 <= len(after - before) <= 2
    assert {str(path) for path in tmp_path.glob("index/*/url_bucket=*")} == after
    assert counts(table) == {"old": 1999, "new": 2}
    assert table.read().filter(isnull("note")).count() == 1999

    table.merge(pages(spark, 0, 0, "none"), newer)
    assert set(table.folders()) == after


def test_merge_compacts_upserts_and_rebuckets_oversized_table(spark, tmp_path):
    table = BucketedTable(Output(spark, tmp_path), "index", 4000)
    table.rewrite(pages(spark, 0, 100, "a"), 8000)
    table.upsert(pages(spark, 0, 10, "b"), ["url"], ["value"])
    table.merge(pages(spark, 5, 15, "c"), newer)
    assert (len(table.folders()), counts(table)) == (2, {"a": 85, "b": 5, "c": 10})
    for start in (100, 1000):
        table.merge(pages(spark, start, start + 900, "d"), newer)
    assert len(table.folders()) > 4 and counts(table) == {
        "a": 85,
        "b": 5,
        "c": 10,
        "d": 1800,
    }


def test_index_upsert_is_incremental_and_recovers_from_interruption(spark, tmp_path):
    stored = [
        dict(url=f"{SITE}/{n}", text=f"{n**9:x}", indexed_at=at(-5))
        for n in range(3000)
    ]
    first_source = write_tables(tmp_path / "first", search_index=stored, responses=[])
    settings = PAGE_LIMITS.updated({"storage": {"index_bucket_bytes": 20_000}})
    upsert_search_index(spark, first_source, tmp_path, settings)
    table = Output(spark, tmp_path).table("search_index")
    before = set(table.folders())

    responses = [response(f"{SITE}/7", page())]
    second_source = Source(write_tables(tmp_path / "second", responses=responses))
    with stopping("search_index", version=2):
        upsert_search_index(spark, second_source, tmp_path, settings)
    assert set(table.folders()) == before
    merged_df = upsert_search_index(spark, second_source, tmp_path, settings)
    assert dict(merged_df.groupBy("action").count().collect()) == {
        "kept": 2999,
        "replaced": 1,
    }
    assert len(before) > 3 and len(set(table.folders()) - before) == 1
    assert_same_rows(
        table.read().select(merged_df.columns[:-1]), merged_df.drop("action")
    )


def test_deduplication_prunes_parts_by_id_range(spark, tmp_path, opened):
    input_dir = StreamInputDir(tmp_path, "status_events")
    batches = [
        [make_event("a", "FETCHED", 30 * batch) for _ in range(5)] for batch in range(6)
    ]
    input_dir.add(*batches, [batches[2][1], make_event("a", "FETCHED", 0)])
    metrics_df = stream_crawl_metrics(
        spark, input_dir.source, tmp_path, ONE_FILE_PER_BATCH
    )
    assert_same_rows(metrics_df.select("event_count"), [[6]] + [[5]] * 5)

    [[part]] = opened["seen_events/crawl_metrics"]
    assert (
        part.folder.startswith("00000003")
        and part.low == part.high == batches[2][1]["seq"]
    )
    *batch_scans, _ = opened[f"{tmp_path.name}/crawl_metrics"]
    assert list(map(len, batch_scans)) == [0] * 6 + [1]


def test_parts_are_compacted_in_tiers(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(periods, "_MOST_FOLDERS_PER_PERIOD", 1)
    id_col = col("id")
    table = PeriodTable(
        Output(spark, tmp_path), "t", "id long, ts timestamp", "ts", (id_col,) * 2
    )
    for batch in range(5):
        df = spark.range(10 * batch, 10 * batch + 10).withColumn("ts", lit(at(batch)))
        table.replace([], df, f"a-{batch}")
        assert table.written(f"a-{batch}").count() == 10
    assert [part[3:] for part in table.parts()] == [(0, 39, 2), (40, 49, 0)]
    assert_same_rows(table.read().select("id"), spark.range(50))


def test_month_late_discovery_scans_only_one_part(spark, tmp_path, opened):
    input_dir = StreamInputDir(tmp_path, "status_events")
    urls = [f"{SITE}/{n}" for n in range(40)]
    input_dir.add(
        [
            make_event(url, "DISCOVERED", day * SECONDS_PER_DAY)
            for url in urls
            for day in (0, 10, 20, 30)
        ]
    )
    input_dir.add([make_event(urls[0], "DISCOVERED", -60)])
    passed_df = stream_new_discoveries(
        spark, input_dir.source, tmp_path, ONE_FILE_PER_BATCH
    )

    _, late_batch_scan, final_scan = opened[f"{tmp_path.name}/passed_discoveries"]
    assert (len(late_batch_scan), len(final_scan)) == (1, 4 * 8)
    assert passed_df.count() == 160
    changed_df = passed_df.filter("suppressed > 0").select("url", "event_ts")
    assert_same_rows(changed_df, [(urls[0], at(-60))])
