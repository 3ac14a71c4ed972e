"""Build search-index records from responses and upsert them into an index."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    isnotnull,
    lit,
    struct,
    to_json,
    when,
)

from trawline.functions.arrays import null_if_empty, make_struct
from trawline.functions.markup import Needs
from trawline.functions.phones import DialPlan
from trawline.functions.responses import (
    first_non_blank_value,
    metadata_value,
    metadata_values,
)
from trawline.functions.selectors import first_value
from trawline.functions.text import trim
from trawline.functions.urls import document_id, document_owner
from trawline.operators.documents import (
    CorpusModels,
    complete_documents,
    document_parse_spec,
    draft_documents,
)
from trawline.operators.enrichment import (
    FALLBACK,
    DIAGNOSTIC_COLUMNS,
    RAW,
    RENDERED,
    VERSION_COLUMNS,
    union_raw_and_rendered,
    choose_text,
    parse_page_versions,
)
from trawline.operators.merging import merge_by_key
from trawline.settings import ExtractionSettings, Settings

# The metadata keys that expose a page's extraction diagnostics to the field mapping.
DIAGNOSTIC_KEYS = {
    "extraction.method": "method",
    "extraction.reason": "reason",
    "extraction.status": "status",
    "extraction.length": "extracted_length",
    "extraction.input_content_type": "input_content_type",
    "extraction.input_length": "input_length",
    "extraction.truncated": "truncated",
    "extraction.text_from_cut_input": "text_from_cut_input",
}

_PAGE_FIELDS = (
    "title description keywords author canonical published_date last_modified".split()
)
_DRAFT_COLUMNS = (
    *("content", "html_chars", "contact_us", "declared"),
    *("description", "description_source", "keywords", "keywords_source"),
)
_RESPONSE_COLUMNS = ("fetched_at", "metadata", "status_code", "charset")
_RAW_VERSION_COLUMNS = sorted(
    {*_RESPONSE_COLUMNS, *VERSION_COLUMNS, *_DRAFT_COLUMNS, "title", "page"}
)


def draft_versions(
    responses: DataFrame,
    rendered_pages: DataFrame,
    plans: tuple[DialPlan, ...],
    settings: ExtractionSettings,
) -> DataFrame:
    """Run the first pass: build a separate draft document for each fetched page and rendering.

    A draft's `page` struct holds the selector results. Drafts of renderings have a null `fetch_id`.
    """
    page_fields = {
        name: first_value(getattr(settings.selectors, name)) for name in _PAGE_FIELDS
    }
    selectors = [
        selector
        for name in _PAGE_FIELDS
        for selector in getattr(settings.selectors, name)
    ]
    versions = union_raw_and_rendered(responses, rendered_pages, settings)
    # Both columns come from the response, so they are populated once a version has been chosen.
    null_columns = dict.fromkeys(
        ("company_id", "fetch_metadata"), lit(None).cast("string")
    )
    parse_spec = document_parse_spec(settings.selectors) | Needs(["texts"], selectors)
    validated = parse_page_versions(
        versions.withColumns(null_columns), settings, parse_spec, isnotnull("fetch_id")
    )
    drafts = draft_documents(validated, plans, settings, make_struct(**page_fields))
    return drafts.select("fetch_id", "url", *_RAW_VERSION_COLUMNS)


def choose_drafts(versions: DataFrame) -> DataFrame:
    """Return each page's text and diagnostics, with the draft of the version the text came from.

    `versions` is materialized `draft_versions` output with one page and at most one rendering for
    each `url`.
    """
    is_raw = isnotnull("fetch_id")
    method = col("method")
    raw = versions.filter(is_raw).select(
        "url", "fetch_id", struct(*_RAW_VERSION_COLUMNS).alias("raw")
    )
    rendered = versions.filter(~is_raw).select(
        "url", struct("outcome", "title", *_DRAFT_COLUMNS).alias("rendered")
    )
    version_pairs = raw.join(rendered, "url", "left")

    def get_draft_field(name: str) -> Column:
        raw_value = col("raw")[name]
        rendered_value = col("rendered")[name]
        return when(method == RENDERED, rendered_value).when(method == RAW, raw_value)

    company = first_non_blank_value("company_id")
    fallback_title = first_non_blank_value("parse.title", "title")
    fetch_metadata = make_struct(
        title=fallback_title,
        content_type=col("raw.content_type"),
        statusCode=col("raw.status_code"),
        charset=col("raw.charset"),
    )
    return choose_text(
        version_pairs.withColumn("metadata", col("raw.metadata"))
    ).select(
        *(
            "fetch_id",
            "url",
            "raw.fetched_at",
            "metadata",
            "raw.page",
            *DIAGNOSTIC_COLUMNS,
        ),
        *[get_draft_field(name).alias(name) for name in _DRAFT_COLUMNS],
        when(method == FALLBACK, col("text")).alias("fallback_text"),
        coalesce(get_draft_field("title"), trim(fallback_title)).alias("title"),
        document_id(company, col("url")).alias("document_id"),
        document_owner(company, col("url")).alias("company_id"),
        to_json(fetch_metadata).alias("fetch_metadata"),
    )


def complete_records(
    drafts: DataFrame, models: CorpusModels, settings: Settings
) -> DataFrame:
    """Run the second pass: build one index record per materialized draft, with its `fetch_id`."""
    documents = complete_documents(
        drafts, "fetch_id", models, settings.as_of, settings.extraction
    )
    return documents.select(
        "url",
        "fetch_id",
        coalesce("content", "fallback_text").alias("text"),
        col("fetched_at").alias("indexed_at"),
        *_index_fields(settings.indexing.fields),
    )


def upsert_records(index: DataFrame, records: DataFrame) -> DataFrame:
    """Upsert records into the index, keeping the newer one per URL and adding the `action` taken.

    The incoming record wins ties, and records are replaced whole. A column that is missing from
    one side is null in that side's records.
    """
    return merge_by_key(index, records, _keep_newer)


def _keep_newer(index: DataFrame, records: DataFrame) -> DataFrame:
    schema = index.unionByName(records, allowMissingColumns=True).schema
    stored, incoming = col("stored"), col("new")

    def pack_as_struct(df: DataFrame, name: str) -> DataFrame:
        fields = [
            (
                col(f.name)
                if f.name in df.columns
                else lit(None).cast(f.dataType).alias(f.name)
            )
            for f in schema
            if f.name != "url"
        ]
        return df.select("url", struct(*fields).alias(name))

    action = (
        when(stored.isNull(), "inserted")
        .when(incoming["indexed_at"] >= stored["indexed_at"], "replaced")
        .otherwise("kept")
    )
    return (
        pack_as_struct(index, "stored")
        .join(pack_as_struct(records, "new"), "url", "full")
        .withColumn("action", action)
        .withColumn("winner", when(col("action") == "kept", stored).otherwise(incoming))
        .select("url", "winner.*", "action")
    )


def _index_fields(field_mapping: Mapping[str, str]) -> list[Column]:
    """Return a column per mapped metadata key, aliased to its field name; drop unmapped keys."""
    merged = _merged_metadata()
    return [
        merged.get(key, metadata_value(key)).alias(name)
        for key, name in field_mapping.items()
    ]


def _merged_metadata() -> dict[str, Column]:
    """Return the metadata set by parsing and extraction, by key. Later stages only fill nulls."""
    page_fields = col("page")

    def get_extracted(name: str) -> Column:
        return when(col("method") != FALLBACK, col(name))

    def get_stored_list(key: str) -> Column:
        return null_if_empty(metadata_values(key))

    unsplit_keywords = when(
        page_fields["keywords"].isNotNull(), array(page_fields["keywords"])
    )
    sources = {
        "parse.title": [
            metadata_value("parse.title"),
            page_fields["title"],
            get_extracted("title"),
        ],
        "parse.keywords": [
            get_stored_list("parse.keywords"),
            unsplit_keywords,
            get_extracted("keywords"),
        ],
        "parse.description": [
            metadata_value("parse.description"),
            page_fields["description"],
        ],
        "seo_description": [
            metadata_value("seo_description"),
            get_extracted("seo_description"),
        ],
        "languages": [get_stored_list("languages"), get_extracted("languages")],
        "company_id": [metadata_value("company_id"), get_extracted("company_id")],
        "parse.author": [page_fields["author"]],
        "canonical": [page_fields["canonical"]],
        "parse.publishedDate": [page_fields["published_date"]],
        "parse.lastModified": [page_fields["last_modified"]],
        "document_id": [get_extracted("document_id")],
        "contact_us": [to_json(get_extracted("contact_us"))],
        "extraction_metadata": [to_json(get_extracted("extraction_metadata"))],
        **{key: [col(name)] for key, name in DIAGNOSTIC_KEYS.items()},
    }
    return {key: coalesce(*values) for key, values in sources.items()}
