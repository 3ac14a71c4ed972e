"""Tokenization of HTML into tags and text, following the HTML standard."""

import re
from collections.abc import Iterator
from html import unescape
from html.entities import html5
from itertools import batched

# These patterns behave the same in Python and Java, so Spark expressions reuse them.
_SPACE = r"\t\n\f\r "
TAG_NAME = rf"[a-zA-Z][^{_SPACE}/>]*+"
NAME_END = rf"(?=[{_SPACE}/>])"
# Everything between the tag name and the closing `>`. Quoted values may also contain `>`.
TAG_BODY = (
    rf"""[^>=]*+(?:=[{_SPACE}]*+(?:"[^"]*+"?|'[^']*+'?|[^{_SPACE}>]*+)[^>=]*+)*+"""
)
# An attribute name and value. A value with an unterminated quote is treated as unquoted.
_VALUE = rf"""(?<=")[^"]*+(?=")|(?<=')[^']*+(?=')|(?<!["'])[^{_SPACE}]*+"""
ATTRIBUTE = rf"""([^{_SPACE}/][^{_SPACE}/=]*+)(?:[{_SPACE}]*+=[{_SPACE}]*+["']?({_VALUE})["']?)?"""

# These elements contain raw text up to their end tag. Inline SVG may use a self-closing `<title/>`.
RAW_TAG_NAME = (
    rf"(?i:script|(?:style|title)(?!/>)|textarea|iframe|noembed|noframes|xmp){NAME_END}"
)

_COMMENT = r"!--(?:-?>|.*?--!?>|.*)"
_TRUNCATED_TAG = r"/?[a-zA-Z].*"
_DECLARATION = r"(?:[!?]|/(?=.))[^>]*>?"
OTHER_MARKUP = f"{_COMMENT}|{_TRUNCATED_TAG}|{_DECLARATION}"


def raw_text_pattern(name_group: int) -> str:
    """Build a regex for the content of the raw text element whose name is in `name_group`.

    Within a script, the end tag of a script nested in an HTML comment does not close the outer one.
    """
    comment_text = rf"(?:(?!-->|<!--|</?\{name_group}).)*+"
    nested_scripts = rf"(?i:!--(?:{comment_text}<script{comment_text}</script)++)"
    return rf"[^<]*+(?:<(?!/(?i:\{name_group}){NAME_END}){nested_scripts}?[^<]*+)*+"


_RAW_ELEMENT = f"({RAW_TAG_NAME})({TAG_BODY})>({raw_text_pattern(1)})"
_TOKEN = re.compile(
    f"(?as)<(?:{_RAW_ELEMENT}|(/?)({TAG_NAME})({TAG_BODY})>|{OTHER_MARKUP})"
)
_ATTRIBUTE = re.compile(ATTRIBUTE)
_ENTITY = re.compile(r"&(?:#[0-9]+;?|#[xX][0-9a-fA-F]+;?|([a-zA-Z0-9]+[;=]?))")
# Eight digits already exceed the Unicode range, and Python rejects ints with thousands of digits.
_LONG_NUMERIC_REFERENCE = re.compile(r"&#(?=[0-9]{9})0*([0-9]{1,8})[0-9]*")


def tokenize(html: str) -> Iterator[tuple[str | None, ...]]:
    """Yield one tuple for the start of the page, then one per tag, raw text element and comment.

    Each tuple holds a raw text element's name, attribute source and text; a tag's slash, name and
    attribute source; and the trailing text. Fields that do not apply are None.
    """
    normalized = html.removeprefix("\ufeff").replace("\r\n", "\n").replace("\r", "\n")
    return batched([None] * _TOKEN.groups + _TOKEN.split(normalized), _TOKEN.groups + 1)


def decode_references(text: str) -> str:
    """Decode the HTML character references in the text."""
    return unescape(_LONG_NUMERIC_REFERENCE.sub(r"&#\1", text)) if "&" in text else text


def parse_attributes(source: str) -> dict[str, str]:
    """Parse a start tag's attributes, keeping the first value for duplicate names.

    Query parameters that resemble entities, as in `?a=1&copy=2`, are not decoded.
    """
    attributes = {}
    for name, raw_value in _ATTRIBUTE.findall(source):
        value = raw_value.replace("\0", "\ufffd")
        if "&" in value:
            value = _ENTITY.sub(_decode_attribute_reference, value)
        attributes.setdefault(name.lower(), value)
    return attributes


def _decode_attribute_reference(reference: re.Match) -> str:
    raw_reference, name = reference.group(0, 1)
    return html5.get(name, raw_reference) if name else decode_references(raw_reference)
