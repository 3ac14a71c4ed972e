"""Write pages to WARC files that are byte-identical across runs, and read them back.

1. A narrow table of keys, sizes and digests determines which pages become revisit records
   (duplicate payloads) and the boundaries that range-partition pages by URL and id into shards of
   similar byte size. Boundaries are sampled by row hash, so they do not depend on the input
   partitioning; a hot URL spans several shards.
2. Payloads are shuffled once, by shard, and sorted within partitions. Revisit markers are unioned
   with the pages and sort next to them, which avoids joining the payloads.
3. Each task streams its shard to files, rolling over when the next record would not fit.
   Headers, record ids and digests are derived from the content.
4. A file is renamed to its final name once complete, and is committed once the manifest lists it,
   so readers never see partial output from a retried task or an aborted job.

Executors write with PyArrow, so the folder must be on a file system that both PyArrow and Spark can
access: a shared mount, HDFS, S3 or GCS. A folder without a scheme resolves to Spark's default file
system, and unsupported schemes are rejected before anything is written.

Edge cases: null HTML becomes an empty payload, a null or empty URL becomes `about:blank`, and
characters that are invalid in a header are percent-encoded. A null id is omitted from the record
and sorts last. Among duplicate payloads, the page with the lowest (id, URL, date) gets the response
record; among duplicate rows, the first does. Other columns are ignored, and empty input produces an
empty manifest.
"""

import io
from collections.abc import Iterable, Iterator
from itertools import count, groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    asc_nulls_last,
    coalesce,
    col,
    convert_timezone,
    date_format,
    get,
    greatest,
    isnull,
    left,
    length,
    lit,
    nullif,
    pmod,
    sha2,
    struct,
    unhex,
    when,
    xxhash64,
)

from trawline.cluster.scratch import materialize, temporary_tables
from trawline.cluster.storage import Location
from trawline.llm.batches import map_rows, whole_text
from trawline.llm.joins import find_duplicates_with_original
from trawline.llm.literals import nested_literal
from trawline.llm.warc_records import (
    check_folder,
    compute_digest,
    build_warcinfo_record,
    build_page_record,
    read_fields,
    read_file,
    write_file,
)
from trawline.sources.outputs import VersionedTable

_UNKNOWN_DATE = "1970-01-01T00:00:00Z"
_KEY = ["url", "id", "date", "fingerprint"]
_HEADER_BYTES = 400
_FILES_PER_SHARD = 8
# Give small tables enough shards to keep many cores busy.
_MIN_SHARDS = 64
_MIN_SHARD_BYTES = 1024 * 1024
# Boundaries are collected to the driver, so cap their count and length. Past the caps, shards grow.
_MAX_SHARDS = 16_384
_BOUNDARY_URL_CHARS = 256
_SAMPLES_PER_SHARD = 16

_MANIFEST_SCHEMA = pa.schema(
    {
        "shard": pa.int32(),
        "part": pa.int32(),
        "file": pa.string(),
        "records": pa.int64(),
        "bytes": pa.int64(),
        "sha256": pa.string(),
    }
)
_RECORD_SCHEMA = pa.schema(
    {
        "page_id": pa.int64(),
        "url": pa.string(),
        "date": pa.string(),
        "record_id": pa.string(),
        "record_type": pa.string(),
        "refers_to": pa.int64(),
        "refers_to_record": pa.string(),
        "payload_bytes": pa.int64(),
        "payload_digest": pa.string(),
        "payload": pa.binary(),
        "file": pa.string(),
    }
)


def write_warc(
    pages: DataFrame,
    folder: str,
    file_bytes: int = 1_000_000_000,
    min_revisit_bytes: int = 0,
    id_column: str = "page_id",
    url_column: str = "url",
    html_column: str = "html",
    time_column: str | None = None,
) -> DataFrame:
    """Write all pages to WARC files and return the manifest, with one row per file.

    No file exceeds `file_bytes` unless a single record does. Payloads smaller than
    `min_revisit_bytes` are never deduplicated. Missing timestamps default to the Unix epoch.
    Writing to the same folder again publishes a new manifest and leaves the old files in place.
    """
    utc_time = convert_timezone(
        None, lit("UTC"), time_column or lit(None).cast("timestamp")
    )
    records = pages.select(
        coalesce(nullif(whole_text(url_column), lit("")), lit("about:blank")).alias(
            "url"
        ),
        col(id_column).cast("long").alias("id"),
        coalesce(date_format(utc_time, "yyyy-MM-dd'T'HH:mm:ss'Z'"), lit(_UNKNOWN_DATE)),
        coalesce(col(html_column).cast("binary"), lit(b"")),
    ).toDF("url", "id", "date", "payload")
    records = records.withColumn("fingerprint", unhex(sha2("payload", 256)))

    def write_shards(rows: Iterator[dict]) -> Iterator[dict]:
        for shard, shard_rows in groupby(rows, itemgetter("shard")):
            yield from _write_shard(
                folder, shard, _serialize_records(shard_rows), file_bytes
            )

    spark, folder = pages.sparkSession, _resolve_folder(pages.sparkSession, folder)
    with temporary_tables(spark):
        sharded = _partition_by_shard(records, file_bytes, min_revisit_bytes)
        return _get_manifest_table(spark, folder).publish(
            map_rows(sharded, write_shards, _MANIFEST_SCHEMA)
        )


def read_warc(
    spark: SparkSession, folder: str, with_payloads: bool = True
) -> DataFrame:
    """Read the response and revisit records from the files listed in a folder's manifest.

    A revisit has a null `payload`, but carries the payload's size and digest and references the
    original page (`refers_to`) and record. Corrupt files or missing records raise an error.
    """

    def read_files(entries: Iterator[dict]) -> Iterator[dict]:
        for entry in entries:
            record_count = 0
            for headers, block in read_file(folder, entry["file"]):
                if headers["warc-type"] != "warcinfo":
                    record_count += 1
                    yield _parse_page_record(headers, block, with_payloads) | {
                        "file": entry["file"]
                    }
            if record_count != entry["records"]:
                raise ValueError(
                    f"{entry['file']} has {record_count} of its {entry['records']} records"
                )

    folder = _resolve_folder(spark, folder)
    manifest = _get_manifest_table(spark, folder).read()
    return map_rows(
        manifest.repartition(max(1, manifest.count())), read_files, _RECORD_SCHEMA
    )


def _resolve_folder(spark: SparkSession, folder: str) -> str:
    """Fully qualify and validate the folder path so tasks do not mistake it for a local one."""
    qualified = Location(spark, folder).qualified()
    check_folder(qualified)
    return qualified


def _get_manifest_table(spark: SparkSession, folder: str) -> VersionedTable:
    return VersionedTable(spark, f"{folder}/manifest", "json")


def _partition_by_shard(
    records: DataFrame, file_bytes: int, min_revisit_bytes: int
) -> DataFrame:
    """Partition records by `shard` and sort them, with revisit markers just before their record."""
    keys = materialize(records.select(*_KEY, length("payload").alias("bytes")))
    boundaries = _compute_shard_boundaries(keys, file_bytes)
    markers = _find_revisit_markers(keys.filter(col("bytes") >= min_revisit_bytes))
    return (
        records.unionByName(markers, allowMissingColumns=True)
        .withColumn("shard", _shard_id(boundaries))
        .repartitionById(len(boundaries) + 1, "shard")
        .sortWithinPartitions(
            "url", asc_nulls_last("id"), *_KEY[2:], isnull("original")
        )
    )


def _find_revisit_markers(keys: DataFrame) -> DataFrame:
    """Return the keys of pages that share a payload, each with the `original` page for it."""
    rank = struct(isnull("id").alias("lacks_id"), "id", "url", "date")
    return find_duplicates_with_original(keys, "fingerprint", rank).select(
        *_KEY, "original"
    )


def _compute_shard_boundaries(keys: DataFrame, file_bytes: int) -> list[dict]:
    """Compute the lower bound of each shard after the first, from a size-weighted hash sample."""
    record_bytes = col("bytes") + _HEADER_BYTES
    total_bytes = keys.agg(F.sum(record_bytes)).first()[0] or 0
    shard_bytes = min(
        max(total_bytes / _MIN_SHARDS, _MIN_SHARD_BYTES), _FILES_PER_SHARD * file_bytes
    )
    shard_bytes = max(shard_bytes, total_bytes / _MAX_SHARDS)
    bytes_per_sample = max(1, int(shard_bytes / _SAMPLES_PER_SHARD))
    sample = keys.filter(pmod(xxhash64(*_KEY), lit(bytes_per_sample)) < record_bytes)
    weight = F.sum(greatest(record_bytes, lit(bytes_per_sample)))

    boundaries, current_bytes = [], 0
    for range_key, estimated_bytes in sorted(
        sample.groupBy(_place()).agg(weight).collect()
    ):
        if current_bytes >= shard_bytes:
            boundaries.append(range_key.asDict())
            current_bytes = 0
        current_bytes += estimated_bytes
    return boundaries


def _place() -> Column:
    """Build a bounded-length range partition key. Very long URLs with the same prefix share one."""
    is_short_url = length("url") < _BOUNDARY_URL_CHARS
    sort_id = coalesce(when(is_short_url, col("id")), lit(2**63 - 1))
    return struct(
        left("url", lit(_BOUNDARY_URL_CHARS)).alias("url"), sort_id.alias("id")
    )


def _shard_id(boundaries: list[dict]) -> Column:
    """Count the boundaries at or below a record's range partition key, using binary search."""
    boundary_array = nested_literal(boundaries, "array<struct<url: string, id: long>>")
    strides = nested_literal(
        [2**power for power in reversed(range(len(boundaries).bit_length()))],
        "array<int>",
    )

    def advance(shard: Column, stride: Column) -> Column:
        return shard + when(
            get(boundary_array, shard + stride - 1) <= _place(), stride
        ).otherwise(0)

    return aggregate(strides, lit(0), advance)


def _serialize_records(rows: Iterable[dict]) -> Iterator[bytes]:
    """Yield a compressed record for each page. Revisit markers must directly precede their page."""
    for (url, page_id, date, _), group in groupby(rows, itemgetter(*_KEY)):
        original, duplicate_index = None, 0
        for row in group:
            if row["original"]:
                original = row["original"]
                continue
            is_original = original and itemgetter(*_KEY[:3])(original) == (
                url,
                page_id,
                date,
            )
            yield build_page_record(
                row,
                duplicate_index,
                None if is_original and not duplicate_index else original,
            )
            duplicate_index += 1


def _write_shard(
    folder: str, shard: int, records: Iterator[bytes], file_bytes: int
) -> Iterator[dict]:
    """Write records to files that roll over at `file_bytes`, yielding a manifest row per file."""
    next_record, record_count = next(records, None), 0

    def iter_file_records() -> Iterator[bytes]:
        nonlocal next_record, record_count
        warcinfo = build_warcinfo_record(compute_digest(next_record), _UNKNOWN_DATE)
        size, record_count = len(warcinfo), 0
        yield warcinfo
        while next_record and (
            not record_count or size + len(next_record) <= file_bytes
        ):
            yield next_record
            size, record_count, next_record = (
                size + len(next_record),
                record_count + 1,
                next(records, None),
            )

    for part in count():
        if not next_record:
            return
        file_info = write_file(
            folder, f"part-{shard:05d}-{part:05d}", iter_file_records()
        )
        yield {"shard": shard, "part": part, "records": record_count, **file_info}


def _parse_page_record(
    headers: dict[str, str], block: bytes, with_payload: bool
) -> dict:
    stream = io.BytesIO(block)
    digest = headers["warc-payload-digest"].removeprefix("sha1:")
    http_headers = read_fields(stream)
    payload = stream.read()
    is_response = headers["warc-type"] == "response"
    if is_response and compute_digest(payload) != digest:
        raise ValueError(
            f"the payload of {headers['warc-record-id']} does not match its digest"
        )
    page_id, refers_to = map(headers.get, ("warc-page-id", "warc-refers-to-page-id"))
    return {
        "page_id": page_id and int(page_id),
        "url": headers["warc-target-uri"],
        "date": headers["warc-date"],
        "record_id": headers["warc-record-id"],
        "record_type": headers["warc-type"],
        "refers_to": refers_to and int(refers_to),
        "refers_to_record": headers.get("warc-refers-to"),
        "payload_bytes": (
            len(payload) if is_response else int(http_headers["content-length"])
        ),
        "payload_digest": digest,
        "payload": payload if is_response and with_payload else None,
    }
