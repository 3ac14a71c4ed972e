"""Parse JSON with mixed-type values, such as JSON-LD and caller-supplied hints.

Objects are stored as `map<string,variant>`, which preserves both key order and value types. A
variant does not preserve number formatting and cannot represent every number, so JSON-LD numbers
are encoded as strings: a NUL marker followed by the original literal. Actual strings that start
with a NUL are escaped with a second one.
"""

import json
import re
import uuid

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    coalesce,
    concat,
    from_json,
    get,
    lit,
    map_filter,
    map_values,
    regexp_replace,
    schema_of_variant,
    substr,
    to_json,
    try_variant_get,
    when,
)

from trawline.functions.arrays import bind, filter_map

OBJECT_TYPE = "map<string,variant>"
STRICT_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

_OPENING_QUOTE = r'(?<!\\)"'
_NUL = re.escape(json.dumps("\0").strip('"'))
_REST_OF_VALUE = r'(?:[^"\\]++|\\.)*+"(?!\s*:)'
_STRING_WITH_NUL = re.compile(f"{_OPENING_QUOTE}({_NUL})(?={_REST_OF_VALUE})")
_STRING_OR_DIGITS = r'(?s)("(?:[^"\\]++|\\.)*+"?)|(\d\d)\d++'
_EMPTY_VALUE = rf'\A(?:null|""|\[]|\{{}}|false|"{_NUL}-?[0.]+(?:[eE].*)?")\z'


def parse_marked_objects(json_text: str) -> list[str]:
    """Return the top-level object, or each object in a top-level array, with numbers NUL-marked.

    Runs in Python because Spark's JSON parsers accept trailing garbage and keep duplicate keys.
    """
    json_text = _STRING_WITH_NUL.sub(
        r'"\1\1', json_text.replace("\0", "\N{REPLACEMENT CHARACTER}")
    )
    mark = "\0{}".format
    try:
        value = json.loads(
            json_text, parse_int=mark, parse_float=mark, parse_constant=_reject_constant
        )
        values = value if isinstance(value, list) else [value]
        return [json.dumps(item) for item in values if isinstance(item, dict)]
    except (ValueError, RecursionError):
        return []


def unmark_numbers(marked_json: Column) -> Column:
    """Restore the original number literals in a JSON string from `parse_marked_objects`."""
    restored = regexp_replace(
        marked_json, f'{_OPENING_QUOTE}{_NUL}([-+.0-9eE]+)"(?!:)', "$1"
    )
    return regexp_replace(restored, f"{_OPENING_QUOTE}{_NUL}(?={_REST_OF_VALUE})", '"')


def truncate_numbers(text: Column) -> Column:
    """Truncate the numbers in JSON text without changing its strings or its validity.

    Use only when numeric values are not needed. Spark's JSON parsers reject numbers longer than
    1,000 digits, even in fields they skip.
    """
    return regexp_replace(text, _STRING_OR_DIGITS, "$1$2")


def is_single_object(text: Column) -> Column:
    """Check whether the text is exactly one JSON object.

    `from_json` stops after the first value and ignores trailing content. To detect that, the text
    is parsed as the first element of an array whose second element must be a random sentinel.
    """
    sentinel = uuid.uuid4().hex
    wrapped = concat(lit("["), text, lit(f',{{"end_{sentinel}": true}}]'))
    values = from_json(wrapped, f"array<struct<end_{sentinel}: boolean>>", STRICT_JSON)

    def has_object_and_sentinel(parsed: Column) -> Column:
        return (
            get(parsed, 0).isNotNull() & get(parsed, 1)[f"end_{sentinel}"].isNotNull()
        )

    return bind(values, has_object_and_sentinel)


def get_string_member(text: Column, key: str) -> Column:
    """Return the last value for a key in a JSON object if it is a string, skipping other keys."""
    value = from_json(text, f"`{key}` variant", STRICT_JSON)[key]
    return bind(
        value, lambda v: when(schema_of_variant(v) == "STRING", v.cast("string"))
    )


def get_matching_members(members: Column, key_pattern: str) -> Column:
    """Return the values whose keys match the pattern, in source order."""
    return map_values(map_filter(members, lambda key, _: key.rlike(key_pattern)))


def get_first_non_empty(members: Column, *keys: str) -> Column:
    """Return the first non-empty value among the given keys."""
    values = [members[key] for key in keys]
    return coalesce(
        *[when(~to_json(value).rlike(_EMPTY_VALUE), value) for value in values]
    )


def as_string(value: Column) -> Column:
    """Return the value if it is a string, otherwise null."""
    text = value.cast("string")
    is_number = text.startswith("\0") & ~text.startswith("\0\0")
    return when(
        (schema_of_variant(value) == "STRING") & ~is_number, _strip_marker(text)
    )


def as_scalar_text(value: Column) -> Column:
    """Return a non-empty string unchanged, a number or boolean as JSON text, otherwise null."""
    is_scalar = to_json(value).rlike(r'\A(?![\[{]|""\z)')
    return when(is_scalar, _strip_marker(value.cast("string")))


def as_object(value: Column) -> Column:
    """Return the value as a map if it is an object, otherwise null."""
    return try_variant_get(value, "$", OBJECT_TYPE)


def as_list(value: Column) -> Column:
    """Return the elements of a JSON array, or wrap any other value in a single-element array."""
    return coalesce(try_variant_get(value, "$", "array<variant>"), array(value))


def as_name(value: Column) -> Column:
    """Return a string value or an object's string `name` field, otherwise null."""
    return as_string(coalesce(try_variant_get(value, "$.name", "variant"), value))


def filter_strings(values: Column) -> Column:
    """Return only the string values in the array."""
    return filter_map(values, as_string)


def _strip_marker(text: Column) -> Column:
    return when(text.startswith("\0"), substr(text, lit(2))).otherwise(text)


def _reject_constant(name: str) -> None:
    raise ValueError(f"{name} is not JSON")
