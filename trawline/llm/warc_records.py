"""Read and write records and files in the web archive format, WARC 1.1 (ISO 28500)."""

import base64
import gzip
import hashlib
import os
import string
import uuid
from collections.abc import Iterable, Iterator, Mapping
from typing import BinaryIO
from urllib.parse import quote

from pyarrow import fs

_VERSION = b"WARC/1.1\r\n"
_BLANK_LINE = b"\r\n\r\n"
_IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)
_COMPRESSION_LEVEL = 6
_SCHEMES = ("file", "hdfs", "s3", "s3a", "gs")
_BUFFER_BYTES = 1024 * 1024


def compute_digest(data: bytes) -> str:
    """Return the base32-encoded SHA-1 digest conventionally used in WARC files."""
    return base64.b32encode(hashlib.sha1(data).digest()).decode()


def build_page_record(
    page: Mapping, duplicate_index: int, original: Mapping | None
) -> bytes:
    """Build a page's response record, or a revisit record if `original` already stores the payload.

    `page` and `original` both have `url`, `id` and `date` keys. `duplicate_index` is the number of
    identical records preceding this one.
    """
    payload = page["payload"]
    digest = compute_digest(payload)
    http_headers = b"HTTP/1.1 200 OK\r\n" + _serialize_fields(
        {"Content-Type": "text/html; charset=utf-8", "Content-Length": len(payload)}
    )
    headers = {
        "WARC-Type": "revisit" if original else "response",
        "WARC-Record-ID": _make_record_id(
            page["url"], page["id"], page["date"], digest, duplicate_index
        ),
        "WARC-Date": page["date"],
        "WARC-Target-URI": _encode_uri(page["url"]),
        "WARC-Page-ID": page["id"],
        "WARC-Payload-Digest": f"sha1:{digest}",
        "Content-Type": "application/http; msgtype=response",
    }
    if not original:
        return _serialize_record(headers, http_headers + payload)
    revisit_headers = {
        "WARC-Profile": _IDENTICAL_PAYLOAD_PROFILE,
        "WARC-Refers-To": _make_record_id(
            original["url"], original["id"], original["date"], digest, 0
        ),
        "WARC-Refers-To-Date": original["date"],
        "WARC-Refers-To-Target-URI": _encode_uri(original["url"]),
        "WARC-Refers-To-Page-ID": original["id"],
    }
    return _serialize_record(headers | revisit_headers, http_headers)


def build_warcinfo_record(name: str, date: str) -> bytes:
    """Build the warcinfo record that starts each file."""
    headers = {
        "WARC-Type": "warcinfo",
        "WARC-Record-ID": _make_record_id(name, date),
        "WARC-Date": date,
        "Content-Type": "application/warc-fields",
    }
    return _serialize_record(
        headers,
        _serialize_fields({"software": "trawline", "format": "WARC File Format 1.1"}),
    )


def write_file(folder: str, stem: str, records: Iterable[bytes]) -> dict:
    """Write records to a temporary file, then rename it with its content digest as a suffix.

    Writes are idempotent: the same records produce the same file, and no other file is overwritten.
    Returns a dict with the `file` name, `bytes` and `sha256`.
    """
    filesystem, root = _open_folder(folder)
    filesystem.create_dir(root)
    temp_path = f"{root}/.{stem}.{uuid.uuid4().hex}.open"
    digest = hashlib.sha256()
    size = 0
    stream = filesystem.open_output_stream(temp_path, None, _BUFFER_BYTES)
    try:
        with stream:
            for record in records:
                size += stream.write(record)
                digest.update(record)
    except Exception:
        filesystem.delete_file(temp_path)
        raise
    name = f"{stem}-{digest.hexdigest()[:32]}.warc.gz"
    if filesystem.get_file_info(f"{root}/{name}").is_file:
        filesystem.delete_file(temp_path)
    else:
        filesystem.move(temp_path, f"{root}/{name}")
    return {"file": name, "bytes": size, "sha256": digest.hexdigest()}


def read_file(folder: str, name: str) -> Iterator[tuple[dict[str, str], bytes]]:
    """Yield each record's headers, keyed by lowercase name, and its content block.

    Raises an error if a record is truncated or does not match its SHA-1 digest.
    """
    filesystem, root = _open_folder(folder)
    with filesystem.open_input_stream(
        f"{root}/{name}", None, _BUFFER_BYTES
    ) as compressed:
        stream = gzip.GzipFile(fileobj=compressed, mode="rb")
        while version := stream.readline():
            if not version.startswith(b"WARC/"):
                raise ValueError(f"{name} holds something other than a record")
            headers = read_fields(stream)
            block = stream.read(int(headers["content-length"]))
            algorithm, _, expected_digest = headers.get(
                "warc-block-digest", ""
            ).partition(":")
            is_digest_valid = algorithm != "sha1" or expected_digest == compute_digest(
                block
            )
            if stream.read(len(_BLANK_LINE)) != _BLANK_LINE or not is_digest_valid:
                raise ValueError(
                    f"the record {headers['warc-record-id']} of {name} is damaged"
                )
            yield headers, block


def read_fields(stream: BinaryIO) -> dict[str, str]:
    """Parse `name: value` lines up to the next blank line into a dict keyed by lowercase name."""
    fields = {}
    while line := stream.readline().strip():
        name, _, value = line.decode(errors="replace").partition(":")
        fields[name.lower()] = value.strip()
    return fields


def _serialize_record(headers: Mapping, block: bytes) -> bytes:
    """Serialize a record as a separate gzip member with no timestamp."""
    block_headers = {
        "WARC-Block-Digest": f"sha1:{compute_digest(block)}",
        "Content-Length": len(block),
    }
    record = (
        _VERSION + _serialize_fields({**headers, **block_headers}) + block + _BLANK_LINE
    )
    return gzip.compress(record, _COMPRESSION_LEVEL, mtime=0)


def _serialize_fields(fields: Mapping) -> bytes:
    lines = [f"{name}: {value}" for name, value in fields.items() if value is not None]
    return "\r\n".join(lines).encode() + _BLANK_LINE


def _make_record_id(*key_parts: object) -> str:
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, ascii(key_parts)).urn}>"


def _encode_uri(url: str) -> str:
    return quote(url, safe=string.punctuation)


def check_folder(folder: str) -> None:
    """Raise ValueError if executors do not support the folder's URI scheme."""
    if (scheme := folder.partition(":")[0]) not in _SCHEMES:
        raise ValueError(
            f"archives cannot be kept on {scheme}:, only on {', '.join(_SCHEMES)}"
        )


def _open_folder(folder: str) -> tuple[fs.FileSystem, str]:
    if folder.startswith("file:") or "://" not in folder:
        return fs.LocalFileSystem(), os.path.abspath(folder.removeprefix("file:"))
    return fs.FileSystem.from_uri(folder.replace("s3a://", "s3://", 1))
