"""Parse HTML into flat array columns, natively in Spark or in one Arrow UDF if nesting matters."""

import logging
import re
from collections.abc import Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column

from trawline.functions import tags
from trawline.functions.arrays import bind, make_struct
from trawline.functions.batches import apply_row_udf
from trawline.functions.json_values import parse_marked_objects
from trawline.functions.outline import ElementPredicate, Outline
from trawline.functions.selectors import Selector
from trawline.functions.tokens import parse_attributes

_JSONLD = "application/ld+json"
_POSITIONS = ("first_text", "end_text", "first_block", "end_block")
_ELEMENT = pa.struct(
    [("tag", pa.string()), ("attrs", pa.map_(pa.string(), pa.string()))]
    + [(position, pa.int32()) for position in _POSITIONS]
)
_PART_TYPES = {
    "elements": pa.list_(_ELEMENT),
    "texts": pa.list_(pa.string()),
    "blocks": pa.list_(pa.struct([("text", pa.string()), ("link_chars", pa.int32())])),
    "ancestors": pa.list_(pa.list_(pa.string())),
    "jsonld": pa.list_(pa.string()),
}


@dataclass(frozen=True)
class Needs:
    """The page columns that expressions require, since Spark cannot prune Python UDF output.

    `parts` may include any of these columns:

    - `texts`: text nodes, excluding comments, scripts and styles
    - `blocks`: visible text blocks, each with its link character count
    - `ancestors`: the enclosing block elements of each block
    - `jsonld`: top-level JSON-LD objects, as returned by `parse_marked_objects`

    Setting `selectors` adds an `elements` column of candidate matches, each with its attributes
    and its index ranges in the requested texts and blocks. Title text is available even if `texts`
    is not requested.
    """

    parts: Sequence[str] = ()
    selectors: Sequence[str] = ()

    def __or__(self, other: "Needs") -> "Needs":
        return Needs((*self.parts, *other.parts), (*self.selectors, *other.selectors))

    @property
    def columns(self) -> list[str]:
        """The names of all required columns."""
        return sorted({*self.parts, *(["elements"] if self.selectors else [])})

    @property
    def is_flat(self) -> bool:
        """Whether all required columns can be derived from start tags without building a tree."""
        return set(self.parts) <= {"jsonld"}


def extract_candidate_tags(html: Column, needs: Needs) -> Column:
    """Extract the raw start tags that may be relevant to a flat `Needs`."""
    tag_names = [Selector.of(selector).tag for selector in needs.selectors]
    tag_names += ["script"] if "jsonld" in needs.parts else []
    return tags.extract_start_tags(html, set(tag_names) if all(tag_names) else None)


def parse_flat_markup(column: str, needs: Needs) -> Column:
    """Parse `extract_candidate_tags` output to `elements`, `texts`, `jsonld_blocks` as needed."""
    tag_names = [
        (Selector.of(selector).tag or "title").lower() for selector in needs.selectors
    ]

    def build_struct(start_tags: Column) -> Column:
        fields = {"elements": tags.tags_to_elements(start_tags)} if tag_names else {}
        if "title" in tag_names:
            fields["texts"] = tags.tags_to_texts(start_tags)
        if "jsonld" in needs.parts:
            fields["jsonld_blocks"] = tags.extract_scripts_by_type(start_tags, _JSONLD)
        return make_struct(**fields)

    return bind(tags.start_tags(column), build_struct)


def parse_jsonld_objects(blocks: Column) -> Column:
    """Parse `jsonld_blocks` into `jsonld` without sending the rest of the page to Python."""

    def parse_blocks(json_texts: list[str]) -> list[str]:
        return [
            item for json_text in json_texts for item in parse_marked_objects(json_text)
        ]

    return apply_row_udf(parse_blocks, _PART_TYPES["jsonld"], blocks)


def parse_markup(html: Column, needs: Needs, flag_failures: bool = False) -> Column:
    """Parse HTML into a struct of the required columns (empty for null input) and `unreadable`.

    No known input breaks the parser. A parse error fails the job unless `flag_failures` is set,
    in which case the caller must handle the pages flagged as `unreadable`.
    """
    parts = needs.columns
    prefilter = _build_element_prefilter(needs.selectors)
    fields = [(part, _PART_TYPES[part]) for part in parts]
    result_type = pa.struct([("unreadable", pa.bool_()), *fields])

    def parse_page(html_bytes: bytes | None) -> tuple:
        try:
            outline = Outline((html_bytes or b"").decode(errors="replace"), prefilter)
            return (False, *[_get_outline_part(outline, part) for part in parts])
        except Exception:
            if not flag_failures:
                raise
            logging.getLogger(__name__).warning(
                "a page could not be read", exc_info=True
            )
            return (True, *[[] for _ in parts])

    # Cast to binary so that a page with invalid UTF-8 cannot fail its whole batch.
    return apply_row_udf(parse_page, result_type, html.cast("binary"))


def _build_element_prefilter(selectors: Sequence[str]) -> ElementPredicate:
    """Build a cheap predicate on a tag and its raw attributes that has no false negatives."""
    parsed = list(map(Selector.of, selectors))
    tag_names = {selector.tag.lower() for selector in parsed if not selector.attribute}
    values = {re.escape(selector.value) for selector in parsed if selector.attribute}
    # Also match "&", since character references could encode any value.
    has_value = re.compile(
        "|".join([*sorted(values), "&"]) if values else "(?!)", re.I
    ).search
    return lambda tag, raw_attrs: tag in tag_names or raw_attrs and has_value(raw_attrs)


def _get_outline_part(outline: Outline, part: str) -> list:
    match part:
        case "elements":
            return [
                (tag, parse_attributes(raw_attrs) if raw_attrs else None, *positions)
                for tag, raw_attrs, *positions in outline.elements
            ]
        case "ancestors":
            return outline.ancestors()
        case "jsonld":
            return [
                item
                for raw_attrs, script_text in outline.scripts
                if parse_attributes(raw_attrs).get("type") == _JSONLD
                for item in parse_marked_objects(script_text)
            ]
    return getattr(outline, part)
