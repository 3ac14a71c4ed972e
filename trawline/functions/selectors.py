"""Selector expressions over the `elements` and `texts` columns of a parsed page.

A selector is a tag name, one CSS attribute condition, or both. It may end in `@attribute` to
extract that attribute instead of the element's text:

    h1                              the text of an h1
    meta[name=author]@content       the content of a meta whose name is exactly "author"
    div[class*=post i]              a div whose class contains "post", case-insensitively
    [class~=comment]                any element with the class name "comment"
"""

import re
from collections.abc import Sequence
from dataclasses import dataclass
from functools import cache, reduce
from operator import and_, or_

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_compact,
    array_contains,
    array_join,
    coalesce,
    col,
    get,
    lit,
    lower,
    split,
    transform,
    when,
)

from trawline.functions.arrays import find_first, make_struct
from trawline.functions.text import is_filled, squish

OG_LOCALE = "meta[property=og:locale]"

_SELECTOR = re.compile(
    r"(?P<tag>[\w:-]+)?"
    r"(?:\[(?P<attribute>[\w:-]+)(?P<test>[*~]?=)(?P<value>[^\]]*?)(?P<any_case> i)?\])?"
    r"(?:@(?P<reads>[\w:-]+))?"
)


@dataclass(frozen=True)
class Selector:
    """A parsed selector: a predicate on an element and the value to extract from it."""

    tag: str | None
    attribute: str | None
    test: str | None
    value: str | None
    any_case: str | None
    reads: str | None

    @classmethod
    def of(cls, text: str) -> "Selector":
        """Parse a selector string, raising `ValueError` if it is invalid."""
        match = _SELECTOR.fullmatch(text)
        if not match or not (match["tag"] or match["attribute"]):
            raise ValueError(f"not a selector: {text!r}")
        return cls(**match.groupdict())

    def matches(self, element: Column) -> Column:
        """Check whether the element matches this selector."""
        conditions = [element["tag"] == self.tag.lower()] if self.tag else []
        if self.attribute:
            conditions.append(self._passes(attribute(element, self.attribute.lower())))
        return reduce(and_, conditions)

    def read(self, element: Column) -> Column:
        """Extract the selected attribute or text from the element."""
        return (
            attribute(element, self.reads.lower())
            if self.reads
            else element_text(element)
        )

    def _passes(self, actual: Column) -> Column:
        expected = self.value
        if self.any_case:
            actual = lower(actual)
            expected = expected.lower()
        if self.test == "*=":
            return actual.contains(expected)
        if self.test == "~=":
            return array_contains(split(actual, r"(?U)\s+"), expected)
        return actual == expected


def attribute(element: Column, name: str) -> Column:
    """Return the element's attribute value, or null if it is missing."""
    return element["attrs"][name]


def slice_element_texts(element: Column, text_nodes: Column) -> Column:
    """Return the slice of a page's text nodes that lies inside the element."""
    return F.slice(
        text_nodes,
        element["first_text"] + 1,
        element["end_text"] - element["first_text"],
    )


def contains_element(outer: Column, inner: Column) -> Column:
    """Check whether the text of `inner` starts within the text span of `outer`."""
    return (outer["first_text"] <= inner["first_text"]) & (
        inner["first_text"] < outer["end_text"]
    )


def element_text(element: Column) -> Column:
    """Return the element's text, including that of its descendants."""
    return array_join(slice_element_texts(element, col("texts")), "")


def meta_text(element: Column) -> Column:
    """Return a meta element's `content`, falling back to `value` if it is missing or empty."""
    content = attribute(element, "content")
    return when(content != "", content).otherwise(attribute(element, "value"))


@cache
def select_all(*selectors: str) -> Column:
    """Return the elements matching any of the selectors, in document order."""
    parsed = [Selector.of(selector) for selector in selectors]
    return F.filter(
        "elements",
        lambda element: reduce(
            or_, [sel.matches(element) for sel in parsed], lit(False)
        ),
    )


@cache
def select_first(selector: str) -> Column:
    """Return the first element matching the selector, or null if there is none."""
    return find_first(col("elements"), Selector.of(selector).matches)


@cache
def all_values(*selectors: str) -> Column:
    """Extract the selected value of each matching element, unmodified and in document order."""
    parsed = [Selector.of(selector) for selector in selectors]

    def extract_value(element: Column) -> Column:
        return coalesce(
            *[when(sel.matches(element), sel.read(element)) for sel in parsed]
        )

    return array_compact(transform("elements", extract_value))


@cache
def first_value(selectors: Sequence[str]) -> Column:
    """Return the first non-blank value, with whitespace normalized.

    Matches are ranked by selector order, then document order. A value is extracted only if it could
    outrank the current best, so matches nested in the best match add no extraction cost.
    """
    if not selectors:
        return lit(None).cast("string")
    parsed = [Selector.of(selector) for selector in selectors]

    def update_best(best: Column, element: Column) -> Column:
        candidates = []
        for rank, selector in enumerate(parsed):
            value = selector.read(element)
            candidate = when(is_filled(value), make_struct(rank=lit(rank), value=value))
            candidates.append(
                when(selector.matches(element) & (best["rank"] > rank), candidate)
            )
        return coalesce(*candidates, best)

    no_match = make_struct(rank=lit(len(parsed)), value=lit(None).cast("string"))
    return squish(aggregate("elements", no_match, update_best)["value"])


def hrefs() -> Column:
    """Return the unresolved `href` of every anchor that has one."""
    return all_values("a@href")


def html_lang() -> Column:
    """Return the `lang` attribute of the html element."""
    return get(all_values("html@lang"), 0)


def og_locale() -> Column:
    """Return the content of the first Open Graph locale tag."""
    return attribute(select_first(OG_LOCALE), "content")
