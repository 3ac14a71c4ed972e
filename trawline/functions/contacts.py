"""Extract a page's email addresses and social links, and infer its country."""

from functools import cache

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    col,
    length,
    lit,
    regexp_extract,
    regexp_replace,
    size,
    split,
    transform,
    upper,
    when,
)

from trawline.functions.arrays import (
    bind,
    filter_map,
    find_first,
    empty_if_null,
    sorted_set,
    make_struct,
)
from trawline.functions.json_values import as_object, as_string, get_first_non_empty
from trawline.functions.markup import Needs
from trawline.functions.selectors import OG_LOCALE, hrefs, html_lang, og_locale
from trawline.functions.text import matches, trim
from trawline.functions.urls import parsed_host

# Matches an email address.
EMAIL_PATTERN = r"[a-zA-Z0-9._%+-]++@[a-zA-Z0-9.-]+\.[a-zA-Z]{2,}"
# Anchor at a word start or the previous match's end to stay linear on long tokens such as base64.
_EMAIL_START = r"(?:(?<![\w.%+-])|\G)"

# URL prefix pattern for each platform, without the scheme. `.example` is for sample crawls.
SOCIAL_PREFIXES = {
    "facebook": r"(?:www\.)?facebook\.(?:com|example)/",
    "twitter": r"(?:www\.)?twitter\.(?:com|example)/",
    "instagram": r"(?:www\.)?instagram\.(?:com|example)/",
    "linkedin": r"(?:www\.)?linkedin\.(?:com|example)/",
    "youtube": r"(?:www\.)?youtube\.(?:com|example)/",
    "telegram": r"(?:t|telegram)\.(?:me|example)/",
    "whatsapp": r"wa\.(?:me|example)/",
    "tiktok": r"(?:www\.)?tiktok\.(?:com|example)/",
    "xing": r"(?:www\.)?xing\.(?:com|example)/",
    "pinterest": r"(?:www\.)?pinterest\.",
}

# Top-level domains used to infer a page's country.
COUNTRY_TLDS = "us uk de fr ir ca au nl es it ch se no be dk fi at br in jp kr".split()

ANCHOR_NEEDS = Needs(selectors=["a"])
COUNTRY_NEEDS = Needs(["jsonld"], ["html", OG_LOCALE])


@cache
def emails() -> Column:
    """Extract email addresses from the raw HTML and from mailto links."""
    fragments = F.filter(split("html", "<"), lambda fragment: fragment.contains("@"))
    html_emails = matches(array_join(fragments, "<"), _EMAIL_START + EMAIL_PATTERN)
    mailto_emails = transform(
        hrefs(), lambda href: trim(regexp_extract(href, r"(?i)\Amailto:([^?]*)", 1))
    )
    return sorted_set(html_emails, mailto_emails)


def _build_social_link_pattern(*prefixes: str) -> str:
    return rf"(?i)https?://(?:{'|'.join(prefixes)})[^\p{{IsWhite_Space}}\"'>]+"


@cache
def social_links() -> Column:
    """Return a struct of `platform` and `links` for each social platform the page links to.

    The HTML is scanned once for all platforms, and only the matches are then grouped by platform.
    An href that embeds a social link, as in share buttons, is kept in full.
    """
    combined_pattern = _build_social_link_pattern(*SOCIAL_PREFIXES.values())
    candidates = make_struct(
        written=empty_if_null(matches(col("html"), combined_pattern)),
        anchors=F.filter(hrefs(), lambda href: href.rlike(combined_pattern)),
    )

    def get_platform_links(links: Column, platform: str) -> Column:
        pattern = _build_social_link_pattern(SOCIAL_PREFIXES[platform])
        html_links = matches(array_join(links["written"], " "), pattern)
        anchors = filter_map(
            links["anchors"], lambda href: when(href.rlike(pattern), trim(href))
        )
        return make_struct(
            platform=lit(platform), links=sorted_set(html_links, anchors)
        )

    def group_by_platform(links: Column) -> Column:
        platforms = array(
            *[get_platform_links(links, name) for name in sorted(SOCIAL_PREFIXES)]
        )
        matched = F.filter(platforms, lambda platform: size(platform["links"]) > 0)
        return empty_if_null(
            when(size(links["written"]) + size(links["anchors"]) > 0, matched)
        )

    return bind(candidates, group_by_platform)


@cache
def inferred_country() -> Column:
    """Return a struct of the inferred `country` (uppercased, unvalidated) and `source`, or null."""

    def extract_address_country(item: Column) -> Column:
        address = as_object(
            get_first_non_empty(item, "address", "Address", "postalAddress")
        )
        country = bind(
            address,
            lambda members: get_first_non_empty(members, "addressCountry", "country"),
        )
        return trim(bind(country, as_string))

    def extract_region(
        locale: Column, separator: str, fallback_separator: str
    ) -> Column:
        return regexp_extract(
            locale, rf"(?s)\A(?:.*{separator}|.*{fallback_separator})(.*)", 1
        )

    tld = regexp_extract(
        parsed_host(col("url")), rf"(?i)(?<![^.])(?:{'|'.join(COUNTRY_TLDS)})\z", 0
    )
    country_by_source = {
        "jsonld": find_first(
            transform("items", extract_address_country), lambda c: length(c) >= 2
        ),
        "og:locale": extract_region(og_locale(), "_", "-"),
        "html_lang": extract_region(trim(html_lang()), "-", "_"),
        "tld": regexp_replace(tld, "(?i)uk", "GB"),
    }
    candidates = [
        make_struct(country=upper(country), source=lit(source))
        for source, country in country_by_source.items()
    ]
    return find_first(array(*candidates), lambda candidate: candidate["country"] != "")
