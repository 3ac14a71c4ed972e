"""Decode and parse stored responses, and validate which pages can become documents.

A page's markup is in the `html` column throughout this module.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    create_map,
    explode,
    from_json,
    inline_outer,
    length,
    lit,
    replace,
    substring,
    transform,
    when,
)

from trawline.functions.batches import limit_arrow_batch_size
from trawline.functions.charsets import decode_body, response_charset
from trawline.functions.content import content_needs, main_content
from trawline.functions.json_values import OBJECT_TYPE
from trawline.functions.markup import (
    Needs,
    parse_flat_markup,
    parse_jsonld_objects,
    parse_markup,
    extract_candidate_tags,
)
from trawline.functions.responses import (
    CONTENT_TYPE_KEYS,
    body_bytes,
    first_non_blank_value,
    is_page,
)
from trawline.functions.text import head, is_longer_than
from trawline.functions.urls import is_web_url
from trawline.settings import ExtractionSettings

# These columns are as large as the page itself and must be dropped in the stage that parses it.
MARKUP_COLUMNS = ("body", "html", "elements", "texts", "blocks", "jsonld", "items")

ACCEPTED = 200
NO_CONTENT = 204
# HTTP-style status code for each reject reason.
OUTCOMES = {
    "bad_url": 422,
    "empty_html": 422,
    "not_html": NO_CONTENT,
    "too_large": 400,
    "unreadable": 500,
    "too_short": NO_CONTENT,
}


def truncate_bodies(responses: DataFrame, max_bytes: int | None) -> DataFrame:
    """Truncate `content` to `max_bytes`, if set, and add a `body_truncated` flag."""
    if max_bytes is None:
        return responses.withColumn("body_truncated", lit(False))
    content = substring("content", 1, max_bytes)
    return responses.withColumns(
        {"content": content, "body_truncated": body_bytes() > max_bytes}
    )


def decode_responses(responses: DataFrame, max_body_bytes: int | None) -> DataFrame:
    """Add each response's `charset` and replace its binary `content` with the decoded `html`."""
    limit_arrow_batch_size(responses.sparkSession)
    return (
        truncate_bodies(responses, max_body_bytes)
        .withColumn("charset", response_charset())
        .withColumn("html", decode_body(col("content"), col("charset")))
        .drop("content")
    )


def strip_nul_chars(html: Column) -> Column:
    """Remove NUL characters from the markup."""
    return replace(html, lit("\0"))


def screen_pages(responses: DataFrame, settings: ExtractionSettings) -> DataFrame:
    """Return the fetched pages, each with either a `reject_reason` or cleaned, truncated `html`.

    The decoded body is kept as `body`.
    """
    body = col("body")
    content_type = col("content_type")
    cleaned = col("cleaned")
    reason = (
        when(body.isNull() | (body == ""), "empty_html")
        .when(~content_type.rlike("(?i)html|xml"), "non_html_content")
        .when(~body.contains("<"), "content_not_html_like")
    )
    is_truncated = is_longer_than(cleaned, settings.max_screened_chars)
    return (
        decode_responses(responses.filter(is_page()), settings.max_body_bytes)
        .withColumnRenamed("html", "body")
        .withColumn("content_type", first_non_blank_value(*CONTENT_TYPE_KEYS))
        .withColumn("reject_reason", reason)
        .withColumn(
            "cleaned", when(col("reject_reason").isNull(), strip_nul_chars(body))
        )
        .withColumns(
            {
                "html": head(cleaned, settings.max_screened_chars),
                "truncated": is_truncated,
            }
        )
        .withColumn("input_length", length("html"))
        .drop("cleaned")
    )


def parse_pages(pages: DataFrame, parse_spec: Needs) -> DataFrame:
    """Add the markup columns requested by `parse_spec`, plus typed `items` if it has `jsonld`."""
    if not parse_spec.is_flat:
        return _with_markup(pages, parse_markup(col("html"), parse_spec))
    with_tags = pages.withColumn(
        "tags", extract_candidate_tags(col("html"), parse_spec)
    )
    # A single-row generator parses the tags once, however often its output columns are referenced.
    parsed = with_tags.select(
        *pages.columns, inline_outer(array(parse_flat_markup("tags", parse_spec)))
    )
    if "jsonld" not in parse_spec.parts:
        return parsed
    limit_arrow_batch_size(pages.sparkSession)
    jsonld_objects = parse_jsonld_objects(col("jsonld_blocks"))
    return _with_items(
        parsed.withColumn("jsonld", jsonld_objects).drop("jsonld_blocks")
    )


def validate_pages(
    pages: DataFrame,
    settings: ExtractionSettings,
    parse_spec: Needs = Needs(),
    parse_if: Column | None = None,
) -> DataFrame:
    """Parse the pages, including any extra markup in `parse_spec`, and apply `classify_pages`.

    Only pages matching `parse_if` are parsed; by default, those that pass input validation.
    The other rows are kept and treated as empty pages.
    """
    html = when(
        input_reject_reason(settings).isNull() if parse_if is None else parse_if,
        col("html"),
    )
    markup = parse_markup(
        html, parse_spec | content_needs(settings.selectors), flag_failures=True
    )
    return classify_pages(_with_markup(pages, markup), settings)


def classify_pages(parsed: DataFrame, settings: ExtractionSettings) -> DataFrame:
    """Add each parsed page's main `content`, `outcome` code and reject `reason`, if any."""
    reason = (
        input_reject_reason(settings)
        .when(col("unreadable"), "unreadable")
        .when(length("content") < settings.min_content_chars, "too_short")
    )
    outcome_by_reason = create_map(
        *[lit(item) for entry in OUTCOMES.items() for item in entry]
    )
    return (
        parsed.withColumn("content", main_content(settings.selectors)["content"])
        .withColumn("reason", reason)
        .withColumn(
            "outcome", coalesce(outcome_by_reason[col("reason")], lit(ACCEPTED))
        )
    )


def accepted(classified: DataFrame) -> DataFrame:
    """Return the classified pages that have no reject reason."""
    return filter_without_pushdown(classified, col("reason").isNull())


def filter_without_pushdown(pages: DataFrame, condition: Column) -> DataFrame:
    """Filter on an expensive derived column while preventing predicate pushdown.

    A plain filter would be pushed below the projection and compute the column twice. Exploding an
    array of zero or one elements keeps the same rows and is not pushed down.
    """
    keep_marker = explode(when(condition, array(lit(True))))
    return pages.withColumn("kept", keep_marker).drop("kept")


def fill_nulls_with_source(
    pages: DataFrame, column: str, fallback: Column, source: str
) -> DataFrame:
    """Fill nulls in `column` from `fallback`, recording `source` in `<column>_source`."""
    fallback_value = col("offered")
    source_col = f"{column}_source"
    updates = {
        column: coalesce(column, fallback_value),
        source_col: coalesce(source_col, when(fallback_value.isNotNull(), source)),
    }
    return pages.withColumn("offered", fallback).withColumns(updates).drop("offered")


def input_reject_reason(settings: ExtractionSettings) -> Column:
    """Return the reason a page is rejected before parsing, or null if its input is valid."""
    html = col("html")
    return (
        when(~is_web_url(col("url")), "bad_url")
        .when(html.isNull() | (html == ""), "empty_html")
        .when(~html.contains("<"), "not_html")
        .when(is_longer_than(html, settings.max_html_chars), "too_large")
    )


def _with_markup(pages: DataFrame, markup: Column) -> DataFrame:
    limit_arrow_batch_size(pages.sparkSession)
    parsed = pages.withColumn("markup", markup).select(*pages.columns, "markup.*")
    return _with_items(parsed) if "jsonld" in parsed.columns else parsed


def _with_items(parsed: DataFrame) -> DataFrame:
    return parsed.withColumn(
        "items", transform("jsonld", lambda obj: from_json(obj, OBJECT_TYPE))
    )
