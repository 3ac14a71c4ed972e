"""Column expressions for stored HTTP responses."""

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, get, length, lit, when

from trawline.functions.text import is_filled, trim
from trawline.functions.urls import resolve_url

# Metadata keys that may hold the content type, most reliable first.
CONTENT_TYPE_KEYS = ("Content-Type", "parse.Content-Type", "http.content.type")


def metadata_values(key: str) -> Column:
    """Return all values for a metadata key."""
    return col("metadata")[key]


def metadata_value(key: str) -> Column:
    """Return the first value for a metadata key."""
    return get(metadata_values(key), 0)


def first_non_blank_value(*keys: str) -> Column:
    """Return the first non-blank `metadata_value` among the given keys."""
    values = [metadata_value(key) for key in keys]
    return coalesce(*[when(is_filled(value), value) for value in values])


def is_success() -> Column:
    """Check whether the status code is 2xx."""
    return col("status_code").between(200, 299)


def is_redirect() -> Column:
    """Check whether the status code is 3xx."""
    return col("status_code").between(300, 399)


def _is_marked_as_sitemap() -> Column:
    return metadata_value("isSitemap").eqNullSafe("true")


def is_sitemap() -> Column:
    """Check whether the response is a successfully fetched sitemap."""
    return is_success() & _is_marked_as_sitemap()


def is_page() -> Column:
    """Check whether the response is successful and is not a sitemap."""
    return is_success() & ~_is_marked_as_sitemap()


def fetch_status() -> Column:
    """Return FETCHED for 2xx, REDIRECTION for 3xx, and ERROR for any other or missing status."""
    return (
        when(is_success(), "FETCHED")
        .when(is_redirect(), "REDIRECTION")
        .otherwise("ERROR")
    )


def get_redirect_url() -> Column:
    """Return the absolute URL of the redirect target, or null if there is none."""
    location = metadata_value("Location")
    return when(
        is_redirect() & is_filled(location), resolve_url(col("url"), trim(location))
    )


def get_crawl_depth() -> Column:
    """Return the recorded crawl depth, defaulting to 0."""
    return coalesce("depth", lit(0))


def body_bytes() -> Column:
    """Return the stored body size in bytes, or 0 if there is no body."""
    return coalesce(length("content"), lit(0))
