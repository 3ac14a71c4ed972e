"""URL expressions.

URLs are parsed with regexes because `parse_url` rejects many URLs found in crawl data, such as
those with spaces in the path or underscores in the host.
"""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_join,
    array_remove,
    coalesce,
    concat,
    concat_ws,
    lit,
    lower,
    regexp_extract,
    regexp_replace,
    reverse,
    sha1,
    size,
    sort_array,
    substr,
    substring_index,
    transform,
    when,
)

from trawline.functions.arrays import bind, distinct_by, make_struct
from trawline.functions.text import matches, non_empty

UNKNOWN_HOST = "unknown"

# Query parameters used only for traffic attribution.
TRACKING_PARAMETERS = "utm_source utm_medium utm_campaign utm_content utm_term gclid fbclid _ga _gid _gat".split()
# Common session ID parameter names.
SESSION_PARAMETER = r"(?i:_?(?:l|j|bv_)?(?:sid|phpsessid|sessionid))"

_SCHEME = r"[A-Za-z][A-Za-z0-9+.-]*"
_ORIGIN = rf"\A{_SCHEME}://[^/?#]+"
_AUTHORITY = r"(?:[^/?#@]*+@)*+(\[[0-9A-Fa-f:.]+\]|[^\p{IsWhite_Space}:/?#]+)(?::[0-9]*)?(?:[/?#]|\z)"
# Splits an absolute or relative URL into scheme plus authority, path, and query (including `?`).
_URL_PARTS = rf"\A((?:{_SCHEME}:)?(?://[^/?#]*)?)([^?#]*)([^#]*)"
_IP_ADDRESS = r"\A(?:\[.*\]|[0-9]+(?:\.[0-9]+){3})\z"


def _origin(url: Column) -> Column:
    return regexp_extract(url, _URL_PARTS, 1)


def url_path(url: Column) -> Column:
    """Extract the path, excluding the query and fragment."""
    return regexp_extract(url, _URL_PARTS, 2)


def _query(url: Column) -> Column:
    return regexp_extract(url, _URL_PARTS, 3)


def request_target(url: Column) -> Column:
    """Return the HTTP request target: the path (`/` if empty) and the query."""
    return concat(lit("/"), regexp_extract(url, rf"{_ORIGIN}/?([^#]*)", 1))


def is_web_url(url: Column) -> Column:
    """Check whether the URL is HTTP(S) with a well-formed authority. Return false for null."""
    return url.isNotNull() & url.rlike(rf"\A(?i:https?)://{_AUTHORITY}")


def parsed_host(url: Column) -> Column:
    """Return the host in its original case, or null if the URL is malformed."""
    return non_empty(regexp_extract(url, rf"\A{_SCHEME}://{_AUTHORITY}", 1))


def url_host(url: Column) -> Column:
    """Return the host in its original case, or `unknown` if the URL is malformed."""
    return coalesce(parsed_host(url), lit(UNKNOWN_HOST))


def host_key(url: Column) -> Column:
    """Return the lowercase host, used as the grouping key for URLs."""
    return lower(url_host(url))


def registered_domain(host: Column, multi_label_suffixes: Sequence[str]) -> Column:
    """Return the lowercase public suffix plus one label (eTLD+1). IP addresses are kept whole."""
    hostname = lower(host)
    suffixes = [suffix.lower() for suffix in multi_label_suffixes]
    domain = when(hostname.rlike(_IP_ADDRESS), hostname)
    for label_count in sorted(
        {suffix.count(".") + 1 for suffix in suffixes}, reverse=True
    ):
        has_known_suffix = substring_index(hostname, ".", -label_count).isin(suffixes)
        domain = domain.when(
            has_known_suffix, substring_index(hostname, ".", -label_count - 1)
        )
    return domain.otherwise(substring_index(hostname, ".", -2))


def has_repeated_segment(url: Column, min_count: int) -> Column:
    """Check whether any path segment occurs at least `min_count` times, as in crawler traps."""
    return url_path(url).rlike(rf"(?s)/([^/]++)(?>.*?/\1(?![^/])){{{min_count - 1}}}")


def normalize_url(url: Column) -> Column:
    """Lowercase the origin and remove the fragment, any default port and an empty query.

    Values without a scheme and an authority are returned unchanged.
    """
    origin = regexp_replace(
        lower(_origin(url)), r"(?s)\A(?:(http://.*):80|(https://.*):443)\z", "$1$2"
    )
    target = regexp_replace(request_target(url), r"\A([^?]*+)\?\z", "$1")
    return when(url.rlike(_ORIGIN), concat(origin, target)).otherwise(url)


def document_id(company_id: Column, url: Column) -> Column:
    """Hash the company ID and normalized URL, so that equivalent URLs share a document ID."""
    return sha1(concat(coalesce(company_id, lit("")), lit("|"), normalize_url(url)))


def document_owner(company_id: Column, url: Column) -> Column:
    """Return the document's company ID, falling back to its URL if the ID is null or empty."""
    return coalesce(non_empty(company_id), url)


def rewrite_url(url: Column, sort_query: bool = False) -> Column:
    """Remove session IDs, tracking parameters, the fragment and duplicate slashes from a web URL.

    Other values are returned unchanged.
    """
    path = regexp_replace(url_path(url), rf";{SESSION_PARAMETER}=[^;/]*", "")
    path = regexp_replace(path, "//+", "/")

    excluded = "|".join([SESSION_PARAMETER, *TRACKING_PARAMETERS])
    query = regexp_replace(
        substr(_query(url), lit(2)), rf"(?<![^&])(?:{excluded})=[^&]*", ""
    )
    parameters = matches(query, "[^&]+")
    if sort_query:
        parameters = sort_array(parameters)

    rewritten = concat_ws(
        "?", concat(_origin(url), path), non_empty(array_join(parameters, "&"))
    )
    return when(is_web_url(url), rewritten).otherwise(url)


def resolve_url(base: Column, link: Column) -> Column:
    """Resolve the link against `base` per RFC 3986, dropping its fragment."""

    def resolve(target: Column) -> Column:
        page_url = regexp_extract(base, r"\A[^?#]*", 0)
        base_dir = when(
            page_url.rlike(rf"\A(?:{_SCHEME}:)?//[^/]*\z"), concat(page_url, lit("/"))
        )
        base_dir = base_dir.otherwise(
            regexp_extract(page_url, rf"(?s)\A(?:.*/|{_SCHEME}:)", 0)
        )
        prefix = (
            when(target.rlike(rf"\A{_SCHEME}:"), "")
            .when(target.startswith("//"), regexp_extract(base, rf"\A{_SCHEME}:", 0))
            .when(target.startswith("/"), _origin(base))
            .otherwise(base_dir)
        )
        return (
            when(target == "", substring_index(base, "#", 1))
            .when(target.startswith("?"), concat(page_url, target))
            .otherwise(bind(concat(prefix, target), _remove_dot_segments))
        )

    return bind(substring_index(link, "#", 1), resolve)


def _remove_dot_segments(url: Column) -> Column:
    path = regexp_replace(url_path(url), r"\A(?:\.\.?(?:/|\z))++", "")
    segments = matches(regexp_replace(path, r"/\.\.?\z", "$0/"), "/[^/]*|[^/]+")
    resolved = array_join(
        bind(array_remove(segments, "/."), _resolve_parent_segments), ""
    )
    has_dot_segment = url.rlike(r"\.(?![^/?])")
    return when(has_dot_segment, concat(_origin(url), resolved, _query(url))).otherwise(
        url
    )


def _resolve_parent_segments(segments: Column) -> Column:
    """Return the path segments that remain after resolving each `/..`.

    A regular segment increases the depth by one and `/..` decreases it. The result is the last
    regular segment at each depth up to the final depth. A fold would take quadratic time.
    """

    def keep_last_per_depth(regular_positions: Column) -> Column:
        final_depth = 2 * size(regular_positions) - size(segments)
        entries = transform(
            regular_positions,
            lambda pos, i: make_struct(pos=pos, level=2 * i - pos + 1),
        )
        candidates = F.filter(
            reverse(entries), lambda entry: entry["level"] <= final_depth
        )
        last_per_depth = reverse(distinct_by(candidates, lambda entry: entry["level"]))
        return transform(last_per_depth, lambda entry: segments[entry["pos"]])

    positions = transform(segments, lambda segment, pos: when(segment != "/..", pos))
    return bind(array_compact(positions), keep_last_per_depth)
