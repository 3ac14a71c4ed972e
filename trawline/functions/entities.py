"""Decode HTML entities using native Spark expressions."""

import json
from functools import cache
from html.entities import html5

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_join,
    coalesce,
    concat,
    conv,
    decode,
    from_json,
    get,
    length,
    lit,
    lpad,
    regexp_extract,
    regexp_replace,
    split,
    substr,
    transform,
    translate,
    unhex,
    when,
)

from trawline.functions.arrays import bind

# Entity names recognized without a trailing semicolon, longest first.
_LEGACY_ENTITY_NAMES = sorted(
    (name for name in html5 if not name.endswith(";")), key=len, reverse=True
)
_LEGACY_ENTITY = rf"\A(?:{'|'.join(_LEGACY_ENTITY_NAMES)})"
_NAMED_ENTITY = r"\A[a-zA-Z0-9]+;"
# In attributes, only whole names not followed by `=` are decoded, so `?a=1&copy=2` is unchanged.
_NAME_IN_ATTRIBUTE = r"\A[a-zA-Z0-9]+[;=]?"
# Extra digits can be ignored because the captured value is then already outside the Unicode range.
_NUMERIC_ENTITY = r"\A#(?:0*([0-9]{1,8})[0-9]*|[xX]0*(\p{XDigit}{1,7})\p{XDigit}*);?"

# Numeric entities in the C1 control range decode to the corresponding windows-1252 characters.
_C1_CONTROLS = "".join(map(chr, range(0x80, 0xA0)))
_C1_REPLACEMENTS = "".join(
    c.encode("latin-1").decode("cp1252", "ignore") or c for c in _C1_CONTROLS
)


def decode_entities(text: Column, in_attribute: bool = False) -> Column:
    """Decode HTML entities in one pass, following browser rules for body text or attributes."""
    patterns = (
        (_NAME_IN_ATTRIBUTE,) if in_attribute else (_NAMED_ENTITY, _LEGACY_ENTITY)
    )

    def decode_fragment(fragment: Column, pos: Column) -> Column:
        return when(pos == 0, fragment).otherwise(
            _decode_leading_entity(fragment, patterns)
        )

    return array_join(transform(split(text, "&"), decode_fragment), "")


def _decode_leading_entity(fragment: Column, name_patterns: tuple[str, ...]) -> Column:
    def replace_prefix(pattern: str, character: Column) -> Column:
        return concat(character, regexp_replace(fragment, pattern, ""))

    def decode_named_entity(name: Column) -> Column:
        suffix = substr(fragment, length(name) + 1)
        return when(name != "", concat(_named_entity_map()[name], suffix))

    decimal = regexp_extract(fragment, _NUMERIC_ENTITY, 1).try_cast("int")
    hexadecimal = conv(regexp_extract(fragment, _NUMERIC_ENTITY, 2), 16, 10).try_cast(
        "int"
    )
    numeric = replace_prefix(
        _NUMERIC_ENTITY, bind(coalesce(decimal, hexadecimal), _decode_code_point)
    )
    names = [regexp_extract(fragment, pattern, 0) for pattern in name_patterns]
    named = get(array_compact(transform(array(*names), decode_named_entity)), 0)
    return coalesce(numeric, named, concat(lit("&"), fragment))


def _decode_code_point(code: Column) -> Column:
    is_invalid = (code == 0) | code.between(0xD800, 0xDFFF) | (code > 0x10FFFF)
    character = decode(unhex(lpad(F.hex(code), 8, "0")), "UTF-32")
    return when(is_invalid, "\ufffd").otherwise(
        translate(character, _C1_CONTROLS, _C1_REPLACEMENTS)
    )


@cache
def _named_entity_map() -> Column:
    return from_json(lit(json.dumps(html5)), "map<string,string>")
