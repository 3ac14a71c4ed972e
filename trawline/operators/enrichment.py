"""Select each fetched page's text from its rendering, its raw HTML, or a fallback.

Both versions of a page are reduced to text map-side. Only that text is shuffled for the join, never
the response body, its HTML or the parsed markup.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    isnotnull,
    length,
    lit,
    nvl,
    struct,
    when,
    xxhash64,
)

from trawline.cluster.parallel import repartition_if_needed
from trawline.cluster.scratch import materialize
from trawline.functions.content import body_text
from trawline.functions.markup import Needs
from trawline.functions.responses import is_page
from trawline.operators.merging import PARSING_COST, is_large
from trawline.operators.pages import (
    ACCEPTED,
    NO_CONTENT,
    input_reject_reason,
    screen_pages,
    validate_pages,
)
from trawline.operators.ranking import latest_per
from trawline.operators.sieve import BloomFilter
from trawline.settings import ExtractionSettings
from trawline.sources.schemas import get_columns

RENDERED = "rendered+main_content"
RAW = "main_content"
FALLBACK = "fallback"

# The columns that `choose_text` reads from each page version, and the diagnostics that it adds.
VERSION_COLUMNS = (
    *("outcome", "content", "fallback_text", "reject_reason"),
    *("content_type", "input_length", "truncated", "body_truncated"),
)
DIAGNOSTIC_COLUMNS = (
    *("method", "reason", "status", "extracted_length"),
    *("input_content_type", "input_length", "truncated", "text_from_cut_input"),
)


def rendering_hash() -> Column:
    """Return a hash of a stored rendering, used as a tiebreaker for equal timestamps."""
    return xxhash64(*get_columns("rendered_pages")).alias("rendering_hash")


def renderings_to_pages(rendered_pages: DataFrame) -> DataFrame:
    """Convert stored renderings to page rows with a `rendering_hash`."""
    renderings = repartition_if_needed(_with_hash(rendered_pages), "rendering_hash")
    return renderings.withColumnRenamed("html_content", "html")


def union_raw_and_rendered(
    responses: DataFrame, rendered_pages: DataFrame, settings: ExtractionSettings
) -> DataFrame:
    """Union screened pages with renderings (null `fetch_id`) to process both in one pass."""
    renderings = _with_hash(rendered_pages).withColumn("status_code", lit(ACCEPTED))
    combined = responses.unionByName(renderings, allowMissingColumns=True)
    repartitioned = repartition_if_needed(
        combined, coalesce("fetch_id", "rendering_hash"), bulk=responses
    )
    screened = screen_pages(repartitioned, settings)
    reason = when(isnotnull("fetch_id"), col("reject_reason"))
    return screened.withColumns(
        {"html": nvl("html", "html_content"), "reject_reason": reason}
    )


def get_latest_renderings(renderings: DataFrame) -> DataFrame:
    """Return the latest rendering for each URL. Markup should already have been dropped."""
    return latest_per(renderings, ["url"], ["timestamp_ms", "rendering_hash"])


def parse_page_versions(
    pages: DataFrame,
    settings: ExtractionSettings,
    parse_spec: Needs = Needs(),
    is_raw: bool | Column = True,
) -> DataFrame:
    """Validate pages and add `fallback_text`, for which even rejected raw pages are parsed."""
    validated = validate_pages(
        pages,
        settings,
        parse_spec,
        lit(is_raw) | input_reject_reason(settings).isNull(),
    )
    is_unparsed = col("reject_reason").isNotNull() | col("unreadable")
    fallback = when(is_unparsed, coalesce("body", lit(""))).otherwise(body_text())
    return validated.withColumn("fallback_text", when(lit(is_raw), fallback))


def choose_text(version_pairs: DataFrame) -> DataFrame:
    """Add `text` and the `DIAGNOSTIC_COLUMNS` from a page's `raw` and optional `rendered` version.

    The rendering takes precedence if its outcome is `ACCEPTED` or `NO_CONTENT`. In the latter case
    the page really is empty or blocked, so extraction from its raw HTML is not tried.
    """
    raw = col("raw")
    rendered = col("rendered")
    method = col("method")
    should_try_raw = ~coalesce(
        rendered["outcome"].isin(ACCEPTED, NO_CONTENT), lit(False)
    )
    status = when(~should_try_raw, rendered["outcome"]).when(
        raw["reject_reason"].isNull(), raw["outcome"]
    )
    source = when(should_try_raw, RAW).otherwise(RENDERED)
    content = when(method == RENDERED, rendered["content"]).when(
        method == RAW, raw["content"]
    )
    reason = coalesce(concat(lit("http_"), col("status")), raw["reject_reason"])
    has_input = should_try_raw & ~raw["reject_reason"].eqNullSafe("empty_html")
    is_truncated = coalesce(raw["body_truncated"] | raw["truncated"], lit(False))
    return (
        version_pairs.withColumn("status", status)
        .withColumn(
            "method", when(col("status") == ACCEPTED, source).otherwise(FALLBACK)
        )
        .withColumns(
            {
                "text": coalesce(content, raw["fallback_text"]),
                "reason": when(method == FALLBACK, reason),
                "extracted_length": length(content),
                "input_content_type": when(has_input, raw["content_type"]),
                "input_length": when(should_try_raw, raw["input_length"]),
                "truncated": when(should_try_raw, raw["truncated"]),
                "text_from_cut_input": (method != RENDERED) & is_truncated,
            }
        )
    )


def enrich_pages(
    responses: DataFrame, rendered_pages: DataFrame, settings: ExtractionSettings
) -> DataFrame:
    """Return every fetched page with its `text` and the `DIAGNOSTIC_COLUMNS`.

    Each rendering is parsed once, however often its URL was fetched. Adaptive query execution
    handles join skew from frequently fetched URLs.
    """
    validated = validate_pages(renderings_to_pages(rendered_pages), settings)
    version = struct("outcome", "content").alias("rendered")
    projected = validated.select("url", "timestamp_ms", "rendering_hash", version)
    rendered = materialize(get_latest_renderings(projected))
    pages = repartition_if_needed(responses.filter(is_page()), "fetch_id")
    if is_large(pages, PARSING_COST):
        pages = _clear_superseded_bodies(pages, rendered)
    raw = parse_page_versions(screen_pages(pages, settings), settings).select(
        "fetch_id",
        "url",
        "fetched_at",
        "metadata",
        struct(*VERSION_COLUMNS).alias("raw"),
    )
    return choose_text(raw.join(rendered, "url", "left"))


def _with_hash(rendered_pages: DataFrame) -> DataFrame:
    return rendered_pages.select("*", rendering_hash())


def _clear_superseded_bodies(pages: DataFrame, rendered: DataFrame) -> DataFrame:
    """Null out `content` to skip parsing pages whose text will come from a rendering.

    A few such pages keep their content because of Bloom filter false positives.
    """
    accepted_renderings = rendered.filter(col("rendered.outcome") == ACCEPTED)
    pages_to_parse = pages.select("fetch_id", "url").join(
        accepted_renderings, "url", "anti"
    )
    flagged = BloomFilter(pages_to_parse, "fetch_id").marked(pages, "is_needed")
    return flagged.withColumn("content", when(col("is_needed"), col("content")))
