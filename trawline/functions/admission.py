"""URL admission filters for the crawl frontier."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import array, coalesce, col, length, lit, lower, when

from trawline.functions.arrays import bind
from trawline.functions.urls import (
    TRACKING_PARAMETERS,
    is_web_url,
    parsed_host,
    registered_domain,
    has_repeated_segment,
)
from trawline.settings import AdmissionSettings


@dataclass(frozen=True)
class UrlRule:
    """A rule that allows or denies URLs containing a match for its regex."""

    rule_no: int
    allows: bool
    regex: str


def _regex_alternation(words: str) -> str:
    return f"(?:{'|'.join(words.split())})"


def _build_denylist_rules(*patterns: str, first_no: int) -> tuple[UrlRule, ...]:
    deny_rules = [
        UrlRule(number, False, regex) for number, regex in enumerate(patterns, first_no)
    ]
    return (*deny_rules, UrlRule(first_no + len(deny_rules), True, "^"))


# The built-in rules exclude non-HTML files, backend paths, listings, feeds, share links,
# session IDs and outbound redirects.
_FILE_EXTENSIONS = (
    "css js gif jpg jpeg png ico bmp svg webp woff woff2 ttf eot"
    " pdf doc docx xls xlsx ppt pptx zip rar tar gz 7z"
    " mp3 mp4 avi mov wmv flv swf m4v mkv"
)
_MEDIA_EXTENSIONS = (
    "css js bmp gif jpg jpeg png tif tiff mid mp2 mp3 mp4 wav avi mov mpeg ram m4v pdf rm smil wmv"
    " swf wma zip rar gz"
)
_BACKEND_DIRS = (
    "wp-admin wp-includes wp-content/uploads admin administrator cgi-bin includes misc modules"
    " profiles scripts themes"
)
_LISTING_DIRS = "tag tags category categories author date archive"
_FEED_PREFIXES = "search feed rss atom"
_SHARE_LINKS = (
    r"facebook\.com/sharer twitter\.com/intent linkedin\.com/sharing pinterest\.com/pin"
    r" plus\.google\.com/share"
)
_SESSION_PARAMETERS = "PHPSESSID jsessionid JSESSIONID sid"
_REDIRECT_DIRS = "goto redirect click out exit"

DEFAULT_RULE_SETS = {
    "standard": _build_denylist_rules(
        rf"\.{_regex_alternation(_FILE_EXTENSIONS)}(?:\?|$)",
        f"/{_regex_alternation(_BACKEND_DIRS)}/",
        f"/{_regex_alternation(_LISTING_DIRS)}/",
        f"/{_regex_alternation(_FEED_PREFIXES)}",
        _regex_alternation(_SHARE_LINKS),
        f"[?&]{_regex_alternation(_SESSION_PARAMETERS)}=",
        f"[?&]{_regex_alternation(' '.join(TRACKING_PARAMETERS))}=",
        f"/{_regex_alternation(_REDIRECT_DIRS)}/",
        first_no=1,
    ),
    "media": _build_denylist_rules(
        rf"(?i)\.{_regex_alternation(_MEDIA_EXTENSIONS)}$", first_no=101
    ),
}


def first_matching_rule_no(url: Column, rules: Sequence[UrlRule]) -> Column:
    """Return the number of the first rule that matches the URL, or null if none does."""
    # With (?d), `.` and `$` treat only a line feed as a line terminator, as in Perl.
    rule_numbers = [
        when(url.rlike(f"(?d){rule.regex}"), rule.rule_no) for rule in rules
    ]
    return coalesce(*rule_numbers, lit(None).cast("long"))


def is_allow_rule(rule_no: Column, rules: Sequence[UrlRule]) -> Column:
    """Return whether `rule_no` identifies an allow rule; false if it is null (no rule matched)."""
    allow_rule_numbers = [rule.rule_no for rule in rules if rule.allows]
    return coalesce(rule_no.isin(allow_rule_numbers), lit(False))


def same_host(source_host: Column, host: Column) -> Column:
    """Return whether two parsed hosts match, ignoring case; false if either URL was malformed."""
    return _non_null_equal(lower(source_host), lower(host))


def same_domain(
    source_host: Column, host: Column, multi_label_suffixes: Sequence[str]
) -> Column:
    """Return whether two hosts share a registered domain; false if either URL was malformed."""
    domains = [
        registered_domain(name, multi_label_suffixes) for name in (source_host, host)
    ]
    return _non_null_equal(*domains)


def reject_reason(rules: Sequence[UrlRule], settings: AdmissionSettings) -> Column:
    """Return the rejection reason for the row's `url` and `depth`, or null if it is admitted.

    Scopes other than `any` require a `source_url` column. The scope check is skipped where
    `source_url` is null, as it is for seed URLs.
    """
    url = col("url")
    reason = (
        when(~is_web_url(url), "malformed")
        .when(length(url) > settings.max_url_length, "too_long")
        .when(
            has_repeated_segment(url, settings.segment_repeat_limit), "path_repetition"
        )
        .when(coalesce("depth", lit(0)) > settings.max_depth, "too_deep")
    )
    if settings.scope != "any":
        reason = reason.when(
            _is_out_of_scope(col("source_url"), url, settings), "out_of_scope"
        )
    return reason.when(
        ~is_allow_rule(first_matching_rule_no(url, rules), rules), "rule"
    )


def _is_out_of_scope(
    source_url: Column, url: Column, settings: AdmissionSettings
) -> Column:
    def is_in_scope(hosts: Column) -> Column:
        if settings.scope == "host":
            return same_host(hosts[0], hosts[1])
        return same_domain(hosts[0], hosts[1], settings.multi_label_suffixes)

    return source_url.isNotNull() & ~bind(
        array(parsed_host(source_url), parsed_host(url)), is_in_scope
    )


def _non_null_equal(left: Column, right: Column) -> Column:
    return coalesce(left == right, lit(False))
