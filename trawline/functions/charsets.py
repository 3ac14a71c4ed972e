"""Resolve a response's charset and decode its body."""

import re

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    lit,
    lower,
    make_valid_utf8,
    regexp_extract,
    str_to_map,
    when,
)

from trawline.functions.batches import apply_row_udf
from trawline.functions.responses import metadata_value
from trawline.functions.text import non_empty

DEFAULT_CHARSET = "UTF-8"

# Canonical names of the supported charsets.
CHARSETS = (
    *"UTF-8 UTF-16 UTF-16BE UTF-16LE US-ASCII".split(),
    *(f"ISO-8859-{part}" for part in (*range(1, 10), 13, 15, 16)),
    *(f"windows-{code_page}" for code_page in range(1250, 1259)),
    *"Shift_JIS EUC-JP ISO-2022-JP EUC-KR GB2312 GBK GB18030 Big5 KOI8-R KOI8-U TIS-620".split(),
)
# Aliases commonly sent by servers.
CHARSET_ALIASES = {
    "utf8": "UTF-8",
    "ascii": "US-ASCII",
    "latin1": "ISO-8859-1",
    "sjis": "Shift_JIS",
    **{f"cp{code_page}": f"windows-{code_page}" for code_page in range(1250, 1259)},
}
# Metadata keys that may specify the charset, in priority order.
CHARSET_KEYS = (
    "charset",
    "parse.charset",
    "parse.Content-Encoding",
    "Content-Encoding",
    "Content-Type",
)


def response_charset() -> Column:
    """Return the first supported charset in the metadata (bare or after `charset=`), or UTF-8."""
    canonical_names = {name.lower(): name for name in CHARSETS} | CHARSET_ALIASES
    names = "|".join(map(re.escape, canonical_names))
    pattern = (
        rf"(?is)\A(?:.*?charset=)?+\p{{IsWhite_Space}}*({names})\p{{IsWhite_Space}}*\z"
    )
    candidates = [
        non_empty(regexp_extract(metadata_value(key), pattern, 1))
        for key in CHARSET_KEYS
    ]
    charset_map = str_to_map(lit(",".join(map(":".join, canonical_names.items()))))
    return charset_map[lower(coalesce(*candidates, lit(DEFAULT_CHARSET)))]


def decode_body(content: Column, charset: Column) -> Column:
    """Decode bytes to text, replacing each invalid sequence with U+FFFD.

    UTF-8, which covers most pages, is decoded in the JVM. Spark's `decode` supports few other
    charsets and fails on invalid bytes, so only non-UTF-8 bodies are sent to a Python UDF.
    """
    is_utf8 = charset == DEFAULT_CHARSET
    non_utf8_text = apply_row_udf(
        _decode, pa.string(), when(~is_utf8, content), charset
    )
    return when(is_utf8, make_valid_utf8(content.cast("string"))).otherwise(
        non_utf8_text
    )


def _decode(body: bytes | None, charset: str) -> str | None:
    return None if body is None else body.decode(charset, "replace")
