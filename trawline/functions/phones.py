"""Extract phone and fax numbers and normalize them to E.164 format."""

import json
import sys
from dataclasses import asdict, dataclass
from functools import cache, partial

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    coalesce,
    col,
    concat,
    from_json,
    get,
    length,
    lit,
    regexp_extract,
    regexp_replace,
    substr,
    transform,
    translate,
    when,
)

from trawline.functions.arrays import bind, filter_map, flat_map, sorted_set
from trawline.functions.json_values import (
    as_list,
    as_object,
    get_first_non_empty,
    filter_strings,
)
from trawline.functions.selectors import hrefs
from trawline.functions.text import matches, trim

DEFAULT_COUNTRY = "US"

# Patterns for a phone number, a number following the word "fax", and an extension.
PHONE_NUMBER = r"(?U)\+?\d[\d\s().-]{6,}\d"
FAX_NUMBER = r"(?U)[fF][aA][xX][:\s]*([+\d][\d\s().-]{6,}\d)"
EXTENSION = r"(?U)\s[eE][xX][tT][:.]?\s*\d+\z"

_PLANS_TYPE = "array<struct<country:string,calling_code:string,trunk_prefix:string,lengths:array<int>>>"


@dataclass(frozen=True)
class DialPlan:
    """A country's numbering rules; `lengths` are the digit counts of its national numbers."""

    country: str
    calling_code: str
    trunk_prefix: str | None
    lengths: tuple[int, ...]


@cache
def phone_candidates() -> Column:
    """Extract candidate numbers from `tel:` links, JSON-LD, the raw HTML and the main content.

    Favours recall over precision, so dates and IP addresses also match.
    """

    def extract_contact_numbers(contact: Column) -> Column:
        return array(
            get_first_non_empty(contact, "telephone", "phone"), contact["faxNumber"]
        )

    def extract_item_numbers(item: Column) -> Column:
        number = get_first_non_empty(item, "telephone", "phone", "contactTelephone")
        contacts = filter_map(as_list(item["contactPoint"]), as_object)
        return concat(
            array(number, item["faxNumber"]),
            flat_map(contacts, extract_contact_numbers),
        )

    link_numbers = transform(
        hrefs(), lambda href: regexp_extract(href, r"(?Uis)\A\s*tel:(.*)", 1)
    )
    jsonld_numbers = filter_strings(flat_map(col("items"), extract_item_numbers))
    return sorted_set(
        transform(concat(link_numbers, jsonld_numbers), trim),
        matches(col("html"), PHONE_NUMBER),
        matches(col("content"), PHONE_NUMBER),
    )


def fax_candidates() -> Column:
    """Extract numbers that directly follow the word "fax" in the raw HTML."""
    return sorted_set(matches(col("html"), FAX_NUMBER, 1))


def normalize_numbers(
    candidates: Column, country: Column, plans: tuple[DialPlan, ...]
) -> Column:
    """Normalize numbers to E.164 format and deduplicate them.

    Numbers starting with + are matched to a dial plan by calling code, and all others by the
    page's country. If no plan matches, the number is reduced to its digits and plus signs.
    """
    sorted_plans = [
        asdict(plan) for plan in sorted(plans, key=lambda plan: plan.country)
    ]
    all_plans = from_json(lit(json.dumps(sorted_plans)), _PLANS_TYPE)
    page_country = coalesce(country, lit(DEFAULT_COUNTRY))
    return sorted_set(
        transform(candidates, lambda x: _normalize(x, page_country, all_plans))
    )


def _normalize(candidate: Column, country: Column, plans: Column) -> Column:
    has_calling_code = candidate.startswith("+")

    def build_e164_candidates(digits: Column) -> Column:
        def to_national(plan: Column) -> Column:
            without_code = _strip_prefix(digits, plan["calling_code"])
            return when(has_calling_code, without_code).when(
                plan["country"] == country, digits
            )

        matching_plans = F.filter(plans, lambda plan: to_national(plan).isNotNull())
        return filter_map(
            matching_plans,
            lambda plan: bind(to_national(plan), partial(_format_e164, plan)),
        )

    digits = _extract_ascii_digits(regexp_replace(candidate, EXTENSION, ""))
    fallback = regexp_replace(candidate, r"(?U)[^\d+]", "")
    return coalesce(get(bind(digits, build_e164_candidates), 0), fallback)


def _strip_prefix(digits: Column, prefix: Column) -> Column:
    return when(digits.startswith(prefix), substr(digits, length(prefix) + 1))


def _format_e164(plan: Column, national: Column) -> Column:
    candidates = [
        when(array_contains(plan["lengths"], length(number)), number)
        for number in (_strip_prefix(national, plan["trunk_prefix"]), national)
    ]
    return concat(lit("+"), plan["calling_code"], coalesce(*candidates))


def _extract_ascii_digits(text: Column) -> Column:
    return translate(regexp_replace(text, r"(?U)\D+", ""), *_digit_translation_table())


@cache
def _digit_translation_table() -> tuple[str, str]:
    """Return all Unicode decimal digits and their ASCII equivalents."""
    digits = "".join(filter(str.isdecimal, map(chr, range(sys.maxunicode + 1))))
    return digits, "".join(str(int(digit)) for digit in digits)
