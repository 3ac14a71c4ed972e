"""Tests for version expiry: retained versions stay intact and a run deletes only its own files."""

from pathlib import Path

import pytest
from pyspark.sql.functions import lit, raise_error

from tests.odd_rows import make_event, queued
from tests.streams import ONE_FILE_PER_BATCH, StreamInputDir, stopping
from tests.tables import assert_same_rows, write_tables
from trawline import Source
from trawline.cluster.storage import Location
from trawline.plans.retention import (
    LAST_TWO_VERSIONS,
    expire_old_versions,
    expire_table_versions,
)
from trawline.plans.sql.frontier import EXPIRE_OLD_VERSIONS
from trawline.sources.outputs import Output, VersionedTable
from trawline.sources.versions import VersionHistory, VersionExpired
from trawline.streaming.events import stream_crawl_metrics
from trawline.streaming.frontier import stream_frontier

KEEP_TWO_VERSIONS = ONE_FILE_PER_BATCH.updated({"storage": {"keep_versions": 2}})


def get_file_sizes(directory) -> dict[Path, int]:
    return {
        path: path.stat().st_size
        for path in Path(directory).rglob("*")
        if path.is_file()
    }


def numbered(spark, value, num_keys=4):
    return spark.range(num_keys, numPartitions=1).withColumn("value", lit(value))


def test_storage_and_listing_calls_do_not_grow_with_version_count(
    spark, tmp_path, monkeypatch
):
    history = VersionHistory(Location(spark, tmp_path))
    sizes = []
    listings = []
    list_names = Location.names
    monkeypatch.setattr(
        Location, "names", lambda *args: listings.append(batch) or list_names(*args)
    )
    for batch in range(200):
        assert not history.has(f"a-{batch}")
        name = history.new_folder(f"a-{batch}")
        head = history.head()
        (tmp_path / name).mkdir()
        (tmp_path / name / "part").write_bytes(bytes(10_000))
        history.commit(
            head.changed(base=head.base or [name], later=[name]), f"a-{batch}"
        )
        history.expire(3)
        sizes.append(sum(get_file_sizes(tmp_path).values()))
    assert set(listings) == {0} and max(sizes) < 1.01 * sizes[3]
    assert list(history.kept()) == [198, 199, 200] and not history.reclaimable()


def test_expiry_preserves_folders_shared_with_retained_versions(spark, tmp_path):
    table = VersionedTable(spark, tmp_path, keep_versions=2)
    table.publish(numbered(spark, 1))
    for version in range(2, 9):
        table.upsert(numbered(spark, version, 3), ["id"], ["value"], compact_after=4)
        previous_rows = [*((key, version - 1) for key in range(3)), (3, 1)]
        assert_same_rows(table.read(version - 1), previous_rows)
    assert sorted(map(str, tmp_path.glob("0*"))) == table.folders()


def test_expired_version_is_unreadable_and_its_batch_is_not_reapplied(spark, tmp_path):
    table = VersionedTable(spark, tmp_path, keep_versions=1)
    tags = ["noon-job", "a-0", "b-0", "a-1"]
    for _ in range(2):
        for value, tag in enumerate(tags):
            table.append(numbered(spark, value, 1), tag)
        table = VersionedTable(spark, tmp_path, keep_versions=1)
    assert_same_rows(table.read(), [(0, value) for value in range(4)])
    for version_or_tag in (1, 3, *tags[:-1]):
        with pytest.raises(VersionExpired):
            table.read(version_or_tag)
    for version_or_tag in (0, 5, "a-2", "dusk-job"):
        with pytest.raises(FileNotFoundError, match="no complete version"):
            table.read(version_or_tag)


def test_reader_fails_instead_of_dropping_rows_when_version_expires(spark, tmp_path):
    table = VersionedTable(spark, tmp_path, keep_versions=1)
    stale_df = table.publish(numbered(spark, 0))
    table.publish(numbered(spark, 1))
    with pytest.raises(Exception, match="FILE_NOT_EXIST"):
        stale_df.collect()


def test_expiry_skips_in_progress_write_and_cleans_up_failed_write(
    spark, tmp_path, monkeypatch
):
    table = VersionedTable(spark, tmp_path)
    commit = VersionedTable(spark, tmp_path).history.commit
    table.publish(numbered(spark, 0))
    with pytest.raises(Exception, match="disk full"):
        table.publish(spark.range(1).select(raise_error("disk full").cast("string")))
    table.publish(numbered(spark, 1))

    def expire_then_commit(*args):
        assert len(table.history.expire(1)) == 2 and not table.history.reclaimable()
        return commit(*args)

    monkeypatch.setattr(table.history, "commit", expire_then_commit)
    assert_same_rows(table.publish(numbered(spark, 2, 1)), [(0, 2)])
    table.history.expire(1)
    assert [str(path) for path in tmp_path.glob("0*")] == table.folders()
    assert table.history.expire(1) == []
    with pytest.raises(ValueError, match="at least one"):
        table.history.expire(0)


def test_interrupted_expiry_preserves_retained_versions_and_resumes(spark, tmp_path):
    table = VersionedTable(spark, tmp_path)
    for value in range(4):
        table.publish(numbered(spark, value, 1))
    original_remove = Location.remove
    allowed_calls = iter(range(3))
    with pytest.MonkeyPatch.context() as patch, pytest.raises(StopIteration):
        patch.setattr(
            Location,
            "remove",
            lambda location: (next(allowed_calls), original_remove(location)),
        )
        table.history.expire(2)
    assert_same_rows(table.read(3).union(table.read(4)), [(0, 2), (0, 3)])
    with pytest.raises(VersionExpired):
        table.read(2)
    remaining_paths = table.history.reclaimable()
    assert len(remaining_paths) == 1 and table.history.expire(2) == remaining_paths


def test_files_from_another_run_are_listed_but_not_deleted(spark, tmp_path):
    table = Output(spark, tmp_path).table("search_index")
    table.publish(numbered(spark, 0))
    [obsolete_dir] = table.folders()
    table.publish(numbered(spark, 1))
    for value in (2, 3):
        table.append(numbered(spark, value))
    sizes_before = get_file_sizes(tmp_path)

    source = Source(
        write_tables(tmp_path / "plain", frontier=[]), {"search_index": table.path}
    )
    listed_paths = [
        row.path
        for row in expire_table_versions(spark, source, LAST_TWO_VERSIONS).collect()
    ]
    assert listed_paths == [f"{table.path}/_versions/0000000{n}" for n in (1, 2)] + [
        obsolete_dir
    ]
    assert sizes_before.keys() <= get_file_sizes(tmp_path).keys()
    assert [table.read(version).count() for version in table.history.kept()] == [8, 12]


@pytest.mark.parametrize("pointer", ["", "1"])
def test_finds_latest_version_with_empty_or_stale_head_pointer(
    spark, tmp_path, pointer
):
    table = VersionedTable(spark, tmp_path)
    for batch in range(3):
        table.append(numbered(spark, batch), f"a-{batch}")
    Location(spark, tmp_path / "_versions" / "head").write_text(pointer, replace=True)
    reopened = VersionedTable(spark, tmp_path)
    assert (reopened.version, reopened.has("a-2"), reopened.has("a-3")) == (
        3,
        True,
        False,
    )


def test_conflicting_commit_is_rejected(spark, tmp_path):
    table = VersionedTable(spark, tmp_path)
    stale_head = table.history.head()
    VersionedTable(spark, tmp_path).publish(numbered(spark, 0))
    with pytest.raises(FileExistsError):
        table.history.commit(stale_head, None)


def test_interrupted_backlog_resumes_and_retains_two_versions(
    spark, crawl, database, tmp_path
):
    with stopping("frontier", version=2):
        expire_old_versions(spark, crawl, tmp_path)
    [first_run_dir] = tmp_path.glob("frontier/0*")
    retained_df = expire_old_versions(spark, crawl, tmp_path)
    assert_same_rows(retained_df, database.sql(EXPIRE_OLD_VERSIONS).fetchall())
    table = Output(spark, tmp_path).table("frontier")
    assert table.history.reclaimable() == [
        f"{table.path}/_versions/00000001",
        str(first_run_dir),
    ]


def test_stream_expires_frontier_versions_incrementally(spark, tmp_path):
    input_dir = StreamInputDir(
        tmp_path, "status_events", write_tables(tmp_path / "in", frontier=[queued("a")])
    )
    input_dir.add(
        *([make_event("b", status, 0)] for status in ("DISCOVERED", "ERROR", "FETCHED"))
    )
    frontier_df = stream_frontier(spark, input_dir.source, tmp_path, KEEP_TWO_VERSIONS)
    assert_same_rows(
        frontier_df.select("url", "status"), [("a", "NEW"), ("b", "FETCHED")]
    )
    assert list(Output(spark, tmp_path).table("frontier").history.kept()) == [3, 4]


def test_replaced_state_is_deleted_and_expired_batch_replay_is_idempotent(
    spark, tmp_path
):
    input_dir = StreamInputDir(tmp_path, "status_events")
    day_seconds = 86_400
    input_dir.add(
        [make_event("a", "FETCHED", 0), make_event("a", "FETCHED", day_seconds)]
    )
    input_dir.add(*([make_event("a", "FETCHED", day_seconds)] for _ in range(3)))
    stream_crawl_metrics(spark, input_dir.source, tmp_path, KEEP_TWO_VERSIONS)
    assert len(list(tmp_path.glob("crawl_metrics/**/period=*"))) == 1 + 2

    (tmp_path / "checkpoints").rename(tmp_path / "lost checkpoints")
    metrics_df = stream_crawl_metrics(
        spark, input_dir.source, tmp_path, KEEP_TWO_VERSIONS
    )
    assert_same_rows(metrics_df.select("event_count"), [[1], [4]])
    assert Output(spark, tmp_path).table("crawl_metrics").version == 4
