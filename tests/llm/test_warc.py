"""Tests that WARC archives round-trip, are byte-reproducible and never expose partial writes."""

import base64
import gzip
import hashlib
import random
import re
from collections import Counter

import pytest
from pyspark.sql.functions import lit

from tests.tables import assert_same_rows, at
from trawline.llm.queries import archived_pages
from trawline.llm.warc import read_warc, write_warc
from trawline.llm.warc_records import write_file

SCHEMA = "page_id long, url string, html string"
REPORT = ["page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"]


def expected_records(pages, min_revisit_bytes=0):
    page_id_by_payload = {}
    for page_id, _, html in sorted(
        pages, key=lambda page: (page[0] is None, page[0] or 0)
    ):
        payload = (html or "").encode()
        digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
        if payload in page_id_by_payload and len(payload) >= min_revisit_bytes:
            yield page_id, len(payload), digest, "revisit", page_id_by_payload[payload]
        else:
            page_id_by_payload[payload] = page_id
            yield page_id, len(payload), digest, "response", None


def read_files(directory):
    return {
        path.name: path.read_bytes()
        for path in sorted(directory.iterdir())
        if path.is_file()
    }


def test_archived_pages_match_reference_on_corpus(spark, corpus, rows_of):
    pages = [tuple(row.values()) for row in rows_of("pages")]
    assert_same_rows(
        archived_pages(spark, corpus).select(REPORT), expected_records(pages)
    )


@pytest.mark.parametrize("min_revisit_bytes", [0, 3])
def test_edge_case_rows_round_trip(spark, tmp_path, min_revisit_bytes):
    # The payload that mimics a WARC record and the header-injection URL are synthetic test data.
    pages = [
        (5, "https://a.example/", "é😀"),
        (2, "https://z.example/", "é😀"),
        (2, "https://z.example/", "é😀"),
        (None, "https://a.example/", "é😀"),
        (0, None, None),
        (7, "", ""),
        (8, "https://a.example/ü\r\nWARC-Type: revisit", "\r\n\r\nWARC/1.1\r\n\0"),
        (9, "https://a.example/" + "x" * 5000, "<p>long " * 1_000_000),
    ]
    pages_df = spark.createDataFrame(pages, SCHEMA).withColumns(
        {"id": lit(1), "date": lit(at(1))}
    )
    write_warc(
        pages_df, tmp_path, min_revisit_bytes=min_revisit_bytes, time_column="date"
    )
    records = read_warc(spark, tmp_path).collect()
    actual = [[record[name] for name in REPORT] for record in records]
    assert_same_rows(actual, expected_records(pages, min_revisit_bytes))

    records_by_id = {r.record_id: r for r in records}
    html = {page_id: text or "" for page_id, _, text in pages}
    assert len(records_by_id) == len(pages)
    for record in records:
        response_record = records_by_id[record.refers_to_record or record.record_id]
        assert response_record.payload.decode() == html[record.page_id]
        assert record.date == "2024-01-16T00:00:01Z"


def test_files_are_sorted_rolled_by_size_and_independent_of_partitioning(
    spark, tmp_path
):
    rng = random.Random(0)
    urls = [
        f"https://h{rng.randrange(99) if n % 3 else 'hot'}.example/" for n in range(900)
    ]
    pages = [(n, url, rng.randbytes(n % 4 * 200).hex()) for n, url in enumerate(urls)]
    pages_df = spark.createDataFrame(pages, SCHEMA)
    manifest = write_warc(pages_df, tmp_path / "a", file_bytes=10_000).collect()
    for _ in range(2):
        write_warc(pages_df.repartition(7), tmp_path / "b", file_bytes=10_000)

    files = read_files(tmp_path / "a")
    assert files == read_files(tmp_path / "b")
    expected = [
        (name, len(data), hashlib.sha256(data).hexdigest())
        for name, data in files.items()
    ]
    assert_same_rows([(row.file, row.bytes, row.sha256) for row in manifest], expected)
    assert (
        max(map(len, files.values())) <= 10_000
        and max(row.part for row in manifest) > 0
    )
    records_per_shard = Counter(
        row.shard for row in manifest for _ in range(row.records)
    )
    assert max(records_per_shard.values()) < len(pages) / 6
    page_ids = re.findall(
        rb"\r\nWARC-Page-ID: (\d+)", gzip.decompress(b"".join(files.values()))
    )
    assert list(map(int, page_ids)) == sorted(range(900), key=urls.__getitem__)
    assert_same_rows(
        read_warc(spark, tmp_path / "b").select(REPORT), expected_records(pages)
    )


def test_reader_ignores_uncommitted_files_and_rejects_corrupt_files(spark, tmp_path):
    def failing_chunks():
        yield b"half a file"
        raise OSError("executor lost")

    with pytest.raises(OSError, match="executor lost"):
        write_file(str(tmp_path), "part-00000-00000", failing_chunks())
    assert not read_files(tmp_path)
    write_file(str(tmp_path), "part-00000-00000", [b"a file that no manifest lists"])
    pages_df = spark.createDataFrame([(1, "https://a.example/", "intact")], SCHEMA)
    path = tmp_path / write_warc(pages_df, tmp_path).first().file
    assert read_warc(spark, tmp_path).count() == 1

    # Simulate payload corruption.
    corrupted = gzip.decompress(path.read_bytes()).replace(b"intact", b"broken")
    path.write_bytes(gzip.compress(corrupted))
    with pytest.raises(Exception, match="is damaged"):
        read_warc(spark, tmp_path).collect()


def test_handles_empty_input(spark, tmp_path):
    assert write_warc(spark.createDataFrame([], SCHEMA), tmp_path).isEmpty()
    assert read_warc(spark, tmp_path).collect() == []


def test_resolves_path_against_default_fs_and_rejects_unsupported_filesystem(
    spark, tmp_path
):
    hadoop_conf = spark._jsc.hadoopConfiguration()
    pages_df = spark.createDataFrame([(1, "a", "b")], SCHEMA)
    original_fs = hadoop_conf.get("fs.defaultFS")
    hadoop_conf.set("fs.viewfs.mounttable.archives.link./mounted", tmp_path.as_uri())
    hadoop_conf.set("fs.defaultFS", "viewfs://archives/")
    try:
        with pytest.raises(ValueError, match="viewfs"):
            write_warc(pages_df, "/mounted/pages")
    finally:
        hadoop_conf.set("fs.defaultFS", original_fs)
    assert not list(tmp_path.iterdir())
