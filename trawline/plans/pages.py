"""Jobs that load, validate and parse pages."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    arrays_zip,
    coalesce,
    col,
    element_at,
    get,
    length,
    lit,
    map_keys,
    posexplode,
    size,
    struct,
    transform,
    when,
)

from trawline.cluster.parallel import repartition_if_needed
from trawline.cluster.scratch import materialize, temporary_tables
from trawline.functions import content, provenance
from trawline.functions.arrays import bind
from trawline.functions.json_values import as_string, unmark_numbers
from trawline.functions.languages import LANGUAGE_NEEDS, declared_languages
from trawline.functions.markup import Needs
from trawline.functions.selectors import (
    attribute,
    element_text,
    first_value,
    hrefs,
    html_lang,
    select_all,
    select_first,
)
from trawline.functions.text import head, non_empty, squish, word_count
from trawline.functions.urls import document_id, url_host, is_web_url
from trawline.operators import pages
from trawline.plans.steps import read_parsed_requests, read_requests
from trawline.settings import DEFAULTS, PAGE_LIMITS, SelectorSettings, Settings
from trawline.sources.inputs import Source, TextFiles, read_table
from trawline.sources.lines import read_json_lines
from trawline.sources.outputs import Output
from trawline.sources.schemas import get_columns


def load_requests(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Load JSON Lines files into `extract_requests`, quarantining bad lines in `corrupt_lines`.

    The source must configure the `extract_requests` table as `TextFiles`.
    """
    files = Source.of(source).locate(spark, "extract_requests")
    if not isinstance(files, TextFiles):
        raise ValueError(
            "name the request files as the text files of the table extract_requests"
        )
    out = Output(spark, output)
    lines = read_json_lines(
        spark, files.path, "extract_requests", ["request_id", "received_at"]
    )
    is_corrupt = col("corrupt_line").isNotNull()
    with temporary_tables(spark):
        lines = materialize(lines)
        corrupt_lines = lines.filter(is_corrupt).select("file_name", "corrupt_line")
        out.table("corrupt_lines").publish(corrupt_lines)
        requests = lines.filter(~is_corrupt).select(get_columns("extract_requests"))
        return out.table("extract_requests").publish(requests)


def validate_requests(
    spark: SparkSession,
    source: Source | str,
    output: str | None = None,
    settings: Settings = PAGE_LIMITS,
) -> DataFrame:
    """Validate each request and return its outcome code and rejection reason, if any.

    Publishes `judged_requests`, partitioned by `verdict` (`accepted` or `refused`).
    """
    validated = pages.validate_pages(read_requests(spark, source), settings.extraction)
    verdict = when(col("reason").isNull(), "accepted").otherwise("refused")
    requests = validated.withColumnRenamed("html", "html_content").select(
        *get_columns("extract_requests"), "outcome", "reason", verdict.alias("verdict")
    )
    table = Output(spark, output).table("judged_requests")
    published = table.publish(requests, partition_by=["verdict"])
    return published.select("request_id", "outcome", "reason")


def decode_pages(
    spark: SparkSession, source: Source | str, settings: Settings = PAGE_LIMITS
) -> DataFrame:
    """Decode each response body using the charset declared in its metadata."""
    responses = read_table(spark, source, "responses")
    decoded = pages.decode_responses(responses, settings.extraction.max_body_bytes)
    return decoded.select("fetch_id", "charset", "html")


def screen_pages(
    spark: SparkSession, source: Source | str, settings: Settings = PAGE_LIMITS
) -> DataFrame:
    """Flag fetched pages that are empty or not HTML, and clean and truncate the rest."""
    screened = pages.screen_pages(
        read_table(spark, source, "responses"), settings.extraction
    )
    return screened.select(
        "fetch_id", "content_type", "reject_reason", "html", "input_length", "truncated"
    )


def page_tags(spark: SparkSession, source: Source | str) -> DataFrame:
    """Extract each page's language, title, meta tags, link tags and anchor targets."""
    title = bind(
        select_first("title"), lambda element: non_empty(squish(element_text(element)))
    )
    metas = _attributes(
        "meta", "name", "property", "itemprop", "http-equiv", "content", "value"
    )
    needs = Needs(selectors=["html", "title", "meta", "link", "a"])
    return read_parsed_requests(spark, source, needs).select(
        "request_id",
        html_lang().alias("html_lang"),
        title.alias("title"),
        metas.alias("metas"),
        _attributes("link", "rel", "href").alias("links"),
        hrefs().alias("hrefs"),
    )


def extract_text_blocks(spark: SparkSession, source: Source | str) -> DataFrame:
    """Split each page's visible text into blocks, with ancestor tags and link character counts."""
    parsed = read_parsed_requests(spark, source, Needs(["blocks", "ancestors"]))
    block = posexplode(arrays_zip("blocks", "ancestors")).alias("pos", "block")
    return parsed.select("request_id", block).select(
        "request_id",
        "pos",
        element_at("block.ancestors", -1).alias("tag"),
        "block.ancestors",
        "block.blocks.text",
        "block.blocks.link_chars",
    )


def extract_body_text(spark: SparkSession, source: Source | str) -> DataFrame:
    """Extract all visible text from each page, with word and character counts."""
    return (
        read_parsed_requests(spark, source, Needs(["blocks"]))
        .withColumn("text", content.body_text())
        .select(
            "request_id",
            "text",
            word_count(col("text")).alias("word_count"),
            length("text").alias("character_count"),
            coalesce(length("html"), lit(0)).alias("html_chars"),
        )
    )


def extract_scoped_text(
    spark: SparkSession, source: Source | str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Extract text from content containers, excluding headers, footers, menus and forms."""
    return (
        read_parsed_requests(
            spark, source, content.content_needs(settings.extraction.selectors)
        )
        .withColumn("kept", content.scoped_blocks(settings.extraction.selectors))
        .select(
            "request_id",
            array_join("kept", "\n").alias("text"),
            size("kept").alias("block_count"),
        )
    )


def main_content(
    spark: SparkSession, source: Source | str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Extract each page's main text, excluding boilerplate, reader comments and tables."""
    parsed = read_parsed_requests(
        spark, source, content.content_needs(settings.extraction.selectors)
    )
    main = content.main_content(settings.extraction.selectors)
    return parsed.withColumn("main", main).select(
        "request_id", "main.content", "main.scoped"
    )


def extract_page_metadata(
    spark: SparkSession, source: Source | str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Extract each page's canonical URL, title, description, keywords and author."""
    fields = ("canonical", "title", "description", "keywords", "author")
    return _extract_fields(spark, source, settings.extraction.selectors, *fields)


def extract_page_dates(
    spark: SparkSession, source: Source | str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Extract each page's declared publication and modification dates as unparsed strings."""
    fields = ("published_date", "last_modified")
    return _extract_fields(spark, source, settings.extraction.selectors, *fields)


def jsonld_items(spark: SparkSession, source: Source | str) -> DataFrame:
    """List each page's top-level JSON-LD objects, skipping malformed blocks."""
    entry = posexplode(arrays_zip("jsonld", "items")).alias("pos", "entry")
    return (
        read_parsed_requests(spark, source, Needs(["jsonld"]))
        .select("request_id", entry)
        .select(
            "request_id",
            "pos",
            as_string(col("entry.items")["@type"]).alias("item_type"),
            map_keys("entry.items").alias("item_keys"),
            unmark_numbers(col("entry.jsonld")).alias("item"),
        )
    )


def infer_page_provenance(
    spark: SparkSession, source: Source | str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Infer each page's author, date and site name with their sources, plus categories and tags."""
    selectors = settings.extraction.selectors
    inferred_fields = {
        "author": provenance.inferred_author(selectors),
        "date": provenance.inferred_date(selectors),
        "site_name": provenance.inferred_site_name(),
    }
    columns = [
        column
        for name in inferred_fields
        for column in (
            col(f"{name}.value").alias(name),
            col(f"{name}.source").alias(f"{name}_source"),
        )
    ]
    return (
        read_parsed_requests(spark, source, provenance.provenance_needs(selectors))
        .withColumns(inferred_fields)
        .select(
            "request_id",
            *columns,
            provenance.inferred_categories().alias("categories"),
            provenance.inferred_tags().alias("tags"),
        )
    )


def page_overview(
    spark: SparkSession, source: Source | str, settings: Settings = PAGE_LIMITS
) -> DataFrame:
    """Return the ID, host, title, language and visible text of stored pages with enough text."""
    limits = settings.extraction
    url = col("url")
    html = col("html")
    needs = Needs(["blocks", "texts"], limits.selectors.title) | LANGUAGE_NEEDS
    stored_pages = (
        repartition_if_needed(read_table(spark, source, "pages"), "page_id")
        .filter(is_web_url(url))
        .withColumn(
            "html", head(pages.strip_nul_chars(html), limits.max_screened_chars)
        )
    )
    return (
        pages.parse_pages(stored_pages, needs)
        .withColumn("text", content.body_text())
        .filter(html.contains("<") & (length("text") >= limits.min_content_chars))
        .select(
            "page_id",
            document_id(lit(""), url).alias("document_id"),
            url_host(url).alias("host"),
            first_value(limits.selectors.title).alias("title"),
            get(declared_languages(), 0)["code"].alias("language"),
            "text",
            word_count(col("text")).alias("word_count"),
        )
    )


def _attributes(tag: str, *names: str) -> Column:
    def as_struct(element: Column) -> Column:
        return struct(
            *[attribute(element, name).alias(name.replace("-", "_")) for name in names]
        )

    return transform(select_all(tag), as_struct)


def _extract_fields(
    spark: SparkSession, source: Source | str, selectors: SelectorSettings, *fields: str
) -> DataFrame:
    columns = [first_value(getattr(selectors, field)).alias(field) for field in fields]
    needs = Needs(
        ["texts"],
        [selector for field in fields for selector in getattr(selectors, field)],
    )
    return read_parsed_requests(spark, source, needs).select("request_id", *columns)
