"""Extract postal addresses from a page's JSON-LD, `<address>` elements and body text."""

from functools import cache

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_join,
    array_remove,
    col,
    concat,
    get,
    length,
    lit,
    lower,
    regexp_count,
    regexp_extract,
    split,
    struct,
    transform,
    try_element_at,
    when,
)

from trawline.functions.arrays import bind, distinct_by, flat_map
from trawline.functions.json_values import (
    as_object,
    as_scalar_text,
    as_string,
    get_matching_members,
)
from trawline.functions.markup import Needs
from trawline.functions.selectors import slice_element_texts, select_all
from trawline.functions.text import non_empty, squish, trim

# Maps each address field to its schema.org property.
ADDRESS_PROPERTIES = {
    "street_address": "streetAddress",
    "locality": "addressLocality",
    "region": "addressRegion",
    "postal_code": "postalCode",
    "country": "addressCountry",
}
ADDRESS_FIELDS = (*ADDRESS_PROPERTIES, "raw")

# Keywords that indicate a street address.
STREET_WORDS = (
    "street st. road rd. avenue ave. boulevard blvd lane ln. way platz straße strasse خیابان"
    " no. no: suite apt apartment"
).split()
# Text of this length or longer is treated as prose rather than an address.
MAX_PROSE_CHARS = 400
_PASSAGE_TAGS = ("p", "div", "li")

TAG_ADDRESS_NEEDS = Needs(["texts"], ["address"])
TEXT_ADDRESS_NEEDS = Needs(["texts"], _PASSAGE_TAGS)
ADDRESS_NEEDS = Needs(["jsonld"]) | TAG_ADDRESS_NEEDS | TEXT_ADDRESS_NEEDS

_STREET_WORD_PATTERN = (
    r"(?iU)\b(?:" + "|".join(rf"\Q{word}\E" for word in STREET_WORDS) + r")\b"
)
_POSTAL_CODE_PATTERN = r"(?U)\b\d{3,6}\b"
_THREE_WORDS_PATTERN = r"(?U)\A\S++\s++\S++\s++\S"
_LETTER = "[A-Za-z\u00c0-\u017f\u0600-\u06ff]"


@cache
def jsonld_addresses() -> Column:
    """Extract JSON-LD objects that have an address `@type` or are the value of an `address` key."""

    def find_address_objects(item: Column) -> Column:
        is_address = lower(as_string(item["@type"])).isin("postaladdress", "address")
        nested = transform(get_matching_members(item, r"(?i)\Aaddress\z"), as_object)
        return array_compact(concat(array(when(is_address, item)), nested))

    def parse_address(members: Column) -> Column:
        def build_from_values(values: Column) -> Column:
            fields = {field: values[i] for i, field in enumerate(ADDRESS_PROPERTIES)}
            return _build_address(
                "jsonld", raw=squish(array_join(values, " ")), **fields
            )

        values = array(*[members[key] for key in ADDRESS_PROPERTIES.values()])
        return bind(transform(values, as_scalar_text), build_from_values)

    addresses = transform(flat_map(col("items"), find_address_objects), parse_address)
    return F.filter(addresses, lambda address: address["raw"] != "")


@cache
def tag_addresses() -> Column:
    """Parse `<address>` tags. The postal code is the last part with three consecutive digits."""

    def parse_address(raw: Column) -> Column:
        def build_from_parts(parts: Column) -> Column:
            postal_codes = F.filter(parts, lambda part: part.rlike(r"(?U)\d{3}"))
            return _split_address(
                "tag", raw, parts, try_element_at(postal_codes, lit(-1))
            )

        return bind(_split_address_parts(raw), build_from_parts)

    return transform(
        array_remove(_join_element_texts(select_all("address")), ""), parse_address
    )


@cache
def text_addresses() -> Column:
    """Parse short `<p>`, `<div>` and `<li>` tags that contain a street keyword or postal code."""

    def looks_like_address(text: Column) -> Column:
        digit_count = regexp_count(text, lit(r"(?U)\d"))
        letter_count = regexp_count(text, lit(_LETTER))
        return (
            (length(text) < MAX_PROSE_CHARS)
            & text.rlike(_THREE_WORDS_PATTERN)
            & (text.rlike(_POSTAL_CODE_PATTERN) | text.rlike(_STREET_WORD_PATTERN))
            & ((digit_count <= 6) | (digit_count <= 2 * letter_count))
        )

    def parse_address(raw: Column) -> Column:
        postal_code = non_empty(regexp_extract(raw, _POSTAL_CODE_PATTERN, 0))
        return bind(
            _split_address_parts(raw),
            lambda parts: _split_address("text", raw, parts, postal_code),
        )

    # At least every other text fragment is non-empty, so elements with more fragments than this
    # are too long and can be skipped without concatenating their text.
    small_elements = F.filter(
        select_all(*_PASSAGE_TAGS),
        lambda element: element["end_text"] - element["first_text"]
        <= MAX_PROSE_CHARS + 1,
    )
    address_texts = F.filter(_join_element_texts(small_elements), looks_like_address)
    return transform(transform(address_texts, squish), parse_address)


@cache
def merged_addresses() -> Column:
    """Combine all addresses, most structured source first, and deduplicate by normalized text."""
    addresses = concat(jsonld_addresses(), tag_addresses(), text_addresses())
    return distinct_by(addresses, lambda address: lower(squish(address["raw"])))


def _join_element_texts(elements: Column) -> Column:
    """Join each element's trimmed text fragments with spaces."""

    def join_texts(texts: Column) -> Column:
        return transform(
            elements,
            lambda element: array_join(
                array_remove(slice_element_texts(element, texts), ""), " "
            ),
        )

    return bind(transform("texts", trim), join_texts)


def _split_address_parts(raw: Column) -> Column:
    return array_remove(transform(split(raw, r"[\n,;]"), trim), "")


def _split_address(
    source: str, raw: Column, parts: Column, postal_code: Column
) -> Column:
    return _build_address(
        source,
        raw=raw,
        street_address=get(parts, 0),
        locality=get(parts, 1),
        postal_code=postal_code,
    )


def _build_address(source: str, **fields: Column) -> Column:
    null_string = lit(None).cast("string")
    values = [fields.get(field, null_string).alias(field) for field in ADDRESS_FIELDS]
    return struct(lit(source).alias("source"), *values)
