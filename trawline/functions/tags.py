"""HTML start tag extraction using only native Spark expressions.

Meta tags, links, anchors, the title and JSON-LD blocks do not need a DOM tree. A single regex skips
text, comments, scripts and other tags just as the tokenizer does, and captures only the requested
tags. Its loops are possessive, so it runs in linear time and constant stack space on any page.
"""

import re
from collections.abc import Collection
from functools import cache

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    coalesce,
    lit,
    lower,
    map_from_entries,
    regexp_extract,
    regexp_replace,
    replace,
    size,
    transform,
    when,
    zip_with,
)

from trawline.functions import tokens
from trawline.functions.arrays import bind, distinct_by, make_struct
from trawline.functions.entities import decode_entities
from trawline.functions.text import matches

_NAME = rf"\A{tokens.TAG_NAME}"
_ATTRIBUTE_SOURCE = f"{_NAME}({tokens.TAG_BODY})>"


def extract_start_tags(html: Column, names: Collection[str] | None) -> Column:
    """Extract the start tags in `names` (all tags if None), in document order.

    Each tag is returned as its source text after the `<`. Raw text elements, such as title and
    script, also include their content. Null HTML yields an empty array.
    """
    return matches(coalesce(html, lit("")), _next_tag_pattern(names), 2)


@cache
def start_tags(column: str) -> Column:
    """Parse `extract_start_tags` output into structs with a lowercase `tag` and decoded `attrs`."""

    def parse_tag(raw_tag: Column) -> Column:
        name = lower(regexp_extract(raw_tag, _NAME, 0))
        attributes = bind(
            regexp_extract(raw_tag, _ATTRIBUTE_SOURCE, 1), _parse_attributes
        )
        return make_struct(tag=name, attrs=attributes, written=raw_tag)

    return transform(column, parse_tag)


def tags_to_elements(tags: Column) -> Column:
    """Convert tags to `elements` for selectors. Each spans its own entry in `tags_to_texts`."""

    def to_element(tag: Column, position: Column) -> Column:
        text_span = {"first_text": position, "end_text": position + 1}
        return make_struct(tag=tag["tag"], attrs=tag["attrs"], **text_span)

    return transform(tags, to_element)


def tags_to_texts(tags: Column) -> Column:
    """Map title tags to their decoded text and all other tags to an empty string."""

    def extract_text(tag: Column) -> Column:
        decoded = decode_entities(_normalize_html_text(_raw_text(tag)))
        return when(tag["tag"] == "title", decoded).otherwise("")

    return transform(tags, extract_text)


def extract_scripts_by_type(tags: Column, media_type: str) -> Column:
    """Extract the content of script tags whose `type` is exactly `media_type`."""

    def is_matching_script(tag: Column) -> Column:
        return (tag["tag"] == "script") & (tag["attrs"]["type"] == media_type)

    return transform(F.filter(tags, is_matching_script), _raw_text)


def _raw_text(tag: Column) -> Column:
    return regexp_extract(tag["written"], f"(?s){_ATTRIBUTE_SOURCE}(.*)", 2)


def _next_tag_pattern(names: Collection[str] | None) -> str:
    """Build a regex that scans from the previous match to the next requested tag (group 2)."""

    def build_tag_pattern(name_group: int) -> str:
        raw = rf"({tokens.RAW_TAG_NAME}){tokens.TAG_BODY}>{tokens.raw_text_pattern(name_group)}"
        return f"{raw}|{tokens.TAG_NAME}{tokens.TAG_BODY}>"

    target_name = "[a-zA-Z]"
    if names is not None:
        target_name = f"(?i:{'|'.join(map(re.escape, sorted(names)))}){tokens.NAME_END}"
    end_tag = f"/{tokens.TAG_NAME}{tokens.TAG_BODY}>"
    skipped = (
        f"<(?!{target_name})(?:{end_tag}|{build_tag_pattern(1)}|{tokens.OTHER_MARKUP}|)"
    )
    return rf"(?s)\G(?:[^<]++|{skipped})*+<({build_tag_pattern(3)})"


def _parse_attributes(source: Column) -> Column:
    """Parse a tag's attributes into a map, keeping the first value for duplicate names."""

    def build_entry(name: Column, value: Column) -> Column:
        decoded = decode_entities(_normalize_html_text(value), in_attribute=True)
        value = when(value.rlike(r"[&\r\x00]"), decoded).otherwise(value)
        return make_struct(name=lower(name), value=value)

    def deduplicate(entries: Column) -> Column:
        has_duplicates = size(array_distinct(entries["name"])) < size(entries)
        deduplicated = distinct_by(entries, lambda entry: entry["name"])
        return when((size(entries) > 1) & has_duplicates, deduplicated).otherwise(
            entries
        )

    names, values = (matches(source, tokens.ATTRIBUTE, group) for group in (1, 2))
    return map_from_entries(bind(zip_with(names, values, build_entry), deduplicate))


def _normalize_html_text(text: Column) -> Column:
    """Normalize line endings and replace NUL characters as a browser would."""
    return replace(regexp_replace(text, r"\r\n?", "\n"), lit("\0"), lit("\ufffd"))
