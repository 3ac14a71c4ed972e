"""Infer a page's author, date, site name, categories and tags.

Each field takes the first available candidate in priority order: metadata tags, JSON-LD, visible
content, and finally the URL.
"""

from functools import cache

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    concat,
    concat_ws,
    exists,
    find_in_set,
    get,
    lit,
    lower,
    regexp_extract,
    regexp_replace,
    transform,
    try_url_decode,
    when,
)

from trawline.functions.arrays import (
    bind,
    filter_map,
    find_first,
    flat_map,
    null_if_empty,
    make_struct,
)
from trawline.functions.json_values import as_list, as_name
from trawline.functions.keywords import clean_keywords
from trawline.functions.markup import Needs
from trawline.functions.selectors import (
    all_values,
    attribute,
    contains_element,
    first_value,
    html_lang,
    select_all,
)
from trawline.functions.text import squish
from trawline.functions.urls import parsed_host, url_path
from trawline.settings import SelectorSettings

BYLINE_SELECTORS = ("a[rel~=author i]", "[class~=author i]", "[class*=byline i]")
DATELINE_SELECTORS = (
    "time",
    "[class~=date i]",
    "[class*=publish i]",
    "[class*=byline i]",
)
SITE_NAME_SELECTORS = (
    "meta[property=og:site_name]@content",
    "meta[name=application-name]@content",
)
CATEGORY_SELECTORS = ("meta[property=article:section]@content", "a[rel~=category i]")
TAG_SELECTORS = ("meta[property=article:tag]@content", "a[rel=tag i]")
TAG_LINKS = "a[href*=/tag]"
MENU_SELECTORS = ("header", "nav", "aside")

MONTHS = "jan feb mar apr may jun jul aug sep oct nov dec".split()
_YEAR = r"((?:19|20)[0-9]{2})"
_NUMBER = r"([0-9]{1,2})"
_MONTH_NAME = rf"({'|'.join(MONTHS)})[a-z]*\.?"
# Date patterns, mapped to the order of their year, month and day capture groups.
DATE_PATTERNS = {
    rf"{_YEAR}[-/.年]{_NUMBER}[-/.月]{_NUMBER}": "ymd",
    rf"{_NUMBER}[./]{_NUMBER}[./]{_YEAR}": "dmy",
    rf"{_NUMBER}(?:st|nd|rd|th|\.)? {_MONTH_NAME},? {_YEAR}": "dmy",
    rf"\b{_MONTH_NAME} {_NUMBER}(?:st|nd|rd|th)?,? {_YEAR}": "mdy",
    rf"\A{_YEAR}([0-9]{{2}})([0-9]{{2}})": "ymd",
}

# Byline prefixes in English, German, French and Spanish.
_BYLINE_PREFIX = r"(?i:(?:written |posted )?by|von|par|por|author:)"
_NAME = r"(\p{Lu}[\p{L}.'’-]*+(?: \p{Lu}[\p{L}.'’-]*+){1,3})"
_COPYRIGHT_HOLDER = (
    r"(?:©|Copyright(?: ©)?)(?: [0-9]{4}(?: ?[-–] ?[0-9]{4})?,?)? ([^|·•]+)"
)


def provenance_needs(selectors: SelectorSettings) -> Needs:
    """Return the page parts and selectors required by this module's expressions."""
    configured = selectors.author + selectors.published_date + selectors.last_modified
    configured += selectors.canonical + selectors.description
    built_in = (
        BYLINE_SELECTORS + DATELINE_SELECTORS + SITE_NAME_SELECTORS + CATEGORY_SELECTORS
    )
    built_in += TAG_SELECTORS + MENU_SELECTORS + (TAG_LINKS, "html", "title")
    return Needs(["texts", "blocks", "jsonld"], configured + built_in)


@cache
def inferred_author(selectors: SelectorSettings) -> Column:
    """Return the page's author as a struct of `value` and `source`, or null if not found."""
    byline = regexp_extract(
        first_value(BYLINE_SELECTORS), rf"\A(?:{_BYLINE_PREFIX} )?+{_NAME}", 1
    )
    return _first_non_blank_candidate(
        declared=first_value(selectors.author),
        jsonld=_structured_name("author"),
        byline=byline,
        text=_first_match_in_blocks(
            rf"\A{_BYLINE_PREFIX} {_NAME}(?: *[,|·•–-].*| on .*)?\z"
        ),
    )


@cache
def inferred_date(selectors: SelectorSettings) -> Column:
    """Return the page's date as a struct of `value` and `source`, or null if not found."""
    candidates = _build_candidates(
        declared=first_value(selectors.published_date),
        jsonld=_structured_name("datePublished"),
        byline=first_value(DATELINE_SELECTORS),
        url=url_path(col("url")),
        text=_first_match_in_blocks(
            r"(?i)\A(?:published|posted|updated|last updated|date)\b(.*)"
        ),
        modified=first_value(selectors.last_modified),
    )
    parsed = transform(
        candidates, lambda x: x.withField("value", extract_date(x["value"]))
    )
    return find_first(parsed, lambda x: x["value"].isNotNull())


@cache
def inferred_site_name() -> Column:
    """Return the site name as a struct of `value` and `source`, or null if not found."""
    copyright_holder = regexp_replace(
        _first_match_in_blocks(_COPYRIGHT_HOLDER),
        r"(?i)[.,]? all rights reserved.*",
        "",
    )
    return _first_non_blank_candidate(
        declared=first_value(SITE_NAME_SELECTORS),
        jsonld=_structured_name("publisher"),
        title=regexp_extract(first_value(("title",)), r"\A.+ [|·•–—] (.+)", 1),
        copyright=copyright_holder,
        url=regexp_replace(lower(parsed_host(col("url"))), r"\Awww\.", ""),
    )


@cache
def inferred_categories() -> Column:
    """Return the page's declared categories, falling back to a URL path segment."""
    text_categories = _first_match_in_blocks(
        r"(?i)\A(?:(?:filed under|posted in):?|categor(?:y|ies):)(.+)"
    )
    declared = concat(
        all_values(*CATEGORY_SELECTORS),
        _structured_names("articleSection"),
        array(text_categories),
    )
    url_segment = regexp_extract(
        url_path(col("url")),
        r"(?i)\A/(?:.*?\bcategor(?:y|ies)/|(?=[^/]+/.))(\p{L}[^/]{2,})",
        1,
    )
    return clean_keywords(
        coalesce(null_if_empty(array_compact(declared)), array(url_segment))
    )


@cache
def inferred_tags() -> Column:
    """Collect tags from metadata, visible tag lists and links to tag pages outside menus."""

    def extract_non_menu_tags(menus: Column) -> Column:
        def extract_link_tag(link: Column) -> Column:
            name = regexp_extract(attribute(link, "href"), r"/tags?/([^/?#;]+)", 1)
            in_menu = exists(menus, lambda menu: contains_element(menu, link))
            return when(~in_menu, try_url_decode(name))

        return transform(select_all(TAG_LINKS), extract_link_tag)

    link_tags = bind(select_all(*MENU_SELECTORS), extract_non_menu_tags)
    text_tags = _first_match_in_blocks(r"(?i)\A(?:tags|tagged(?: with)?):(.+)")
    return clean_keywords(
        concat(all_values(*TAG_SELECTORS), link_tags, array(text_tags))
    )


@cache
def page_facts(selectors: SelectorSettings) -> Column:
    """Return a struct of all inferred metadata plus the declared language, URL and description."""
    return make_struct(
        author=inferred_author(selectors)["value"],
        date=inferred_date(selectors)["value"],
        language=html_lang(),
        url=first_value(selectors.canonical),
        sitename=inferred_site_name()["value"],
        description=first_value(selectors.description),
        categories=null_if_empty(inferred_categories()),
        tags=null_if_empty(inferred_tags()),
    )


def extract_date(text: Column) -> Column:
    """Extract a valid date from the text, or return null. Ambiguous dates are parsed day-first."""

    def extract_parts(date_pattern: str, order: str) -> Column:
        pattern = rf"(?i)(?<![0-9]){date_pattern}(?![0-9])"
        groups = [order.index(part) + 1 for part in "ymd"]
        parts = array(*[regexp_extract(text, pattern, group) for group in groups])
        return when(text.rlike(pattern), parts)

    def to_date(parts: Column) -> Column:
        month_from_name = find_in_set(lower(parts[1]), lit(",".join(MONTHS)))
        month = coalesce(parts[1].try_cast("int"), month_from_name)
        return concat_ws("-", parts[0], month, parts[2]).try_cast("date")

    candidates = array(
        *[extract_parts(pattern, order) for pattern, order in DATE_PATTERNS.items()]
    )
    return when(
        text.rlike(_YEAR), get(filter_map(array_compact(candidates), to_date), 0)
    )


def _build_candidates(**values: Column) -> Column:
    candidates = [
        make_struct(value=value, source=lit(source)) for source, value in values.items()
    ]
    return array(*candidates)


def _first_non_blank_candidate(**values: Column) -> Column:
    normalized = transform(
        _build_candidates(**values), lambda x: x.withField("value", squish(x["value"]))
    )
    return find_first(normalized, lambda x: x["value"] != "")


def _first_match_in_blocks(pattern: str) -> Column:
    block = find_first(col("blocks.text"), lambda text: text.rlike(pattern))
    return regexp_extract(block, pattern, 1)


def _structured_names(key: str) -> Column:
    return filter_map(flat_map(col("items"), lambda item: as_list(item[key])), as_name)


def _structured_name(key: str) -> Column:
    return get(_structured_names(key), 0)
