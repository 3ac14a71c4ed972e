"""SQL expression builders shared by the reference queries. Each takes and returns SQL text."""

AS_OF = "timestamptz '2024-01-16 00:00:00+00'"
SPACE = r"[\s\x0b\x85\p{Z}]"

_SCHEME = "[A-Za-z][A-Za-z0-9+.-]*"
_SESSION = "(?i:_?(l|j|bv_)?(sid|phpsessid|sessionid))"
_TRACKING = "utm_(source|medium|campaign|content|term)|gclid|fbclid|_ga|_gid|_gat"


def trim(text: str) -> str:
    """Strip leading and trailing whitespace."""
    return f"regexp_replace({text}, '^{SPACE}+|{SPACE}+$', '', 'g')"


def is_not_blank(text: str) -> str:
    """Check whether the text contains a non-whitespace character."""
    return f"NOT regexp_full_match({text}, '{SPACE}*')"


def parsed_host(url: str) -> str:
    """Extract the URL's host, preserving case, or null if it is malformed."""
    authority = f"regexp_extract({url}, '^{_SCHEME}://([^/?#]*)', 1)"
    host_and_port = rf"^(\[[0-9A-Fa-f:.]+\]|[^:{SPACE[1:-1]}]+)(:[0-9]*)?$"
    return f"nullif(regexp_extract(string_split({authority}, '@')[-1], '{host_and_port}', 1), '')"


def host(url: str) -> str:
    """Extract the URL's host, preserving case and defaulting to `unknown`."""
    return f"coalesce({parsed_host(url)}, 'unknown')"


def is_web(url: str) -> str:
    """Check whether the URL is a well-formed HTTP or HTTPS URL."""
    return f"({parsed_host(url)} IS NOT NULL AND regexp_matches({url}, '(?i)^https?:'))"


def domain(host_name: str) -> str:
    """Extract the registered domain from a lowercase host."""
    return rf"""CASE
        WHEN regexp_full_match({host_name}, '\[.*\]|\d+(\.\d+){{3}}') THEN {host_name}
        WHEN regexp_matches({host_name}, '\.(co\.(uk|jp|kr|example)|com\.(au|br))$')
            THEN array_to_string(string_split({host_name}, '.')[-3:], '.')
        ELSE array_to_string(string_split({host_name}, '.')[-2:], '.') END"""


def path(url: str) -> str:
    """Extract the path from an absolute URL."""
    return f"regexp_extract({url}, '^[^/]*//[^/?#]*([^?#]*)', 1)"


def url_query(url: str) -> str:
    """Extract the URL's query string, without the leading `?`."""
    return rf"regexp_extract({url}, '^[^?#]*\?([^#]*)', 1)"


def normalize_url(url: str) -> str:
    """Normalize a URL: lowercase the origin and drop the default port and fragment."""
    origin = f"lower(regexp_extract({url}, '^{_SCHEME}://[^/?#]+'))"
    return rf"""CASE WHEN {origin} = '' THEN {url} ELSE
        regexp_replace({origin}, '(?s)^(http://.*):80$|^(https://.*):443$', '\1\2')
        || coalesce(nullif({path(url)}, ''), '/')
        || coalesce('?' || nullif({url_query(url)}, ''), '') END"""


def rewrite_url(url: str, sort_query: bool) -> str:
    """Remove session IDs, tracking parameters, the fragment and duplicate slashes from a URL."""
    parameters = f"""list_filter(string_split({url_query(url)}, '&'),
        lambda p: p <> '' AND NOT regexp_matches(p, '^({_SESSION}|{_TRACKING})='))"""
    if sort_query:
        parameters = f"list_sort({parameters})"
    return f"""CASE WHEN NOT {is_web(url)} THEN {url} ELSE
        regexp_extract({url}, '^[^/]*//[^/?#]*')
        || regexp_replace(regexp_replace({path(url)}, ';{_SESSION}=[^;/]*', '', 'g'),
                          '/+', '/', 'g')
        || coalesce('?' || nullif(array_to_string({parameters}, '&'), ''), '') END"""


def period_start(timestamp: str) -> str:
    """Floor a timestamp to the start of its 30-second interval."""
    return f"to_timestamp(floor(epoch_us({timestamp}) / 30000000) * 30)"
