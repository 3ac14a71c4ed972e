"""Jobs that extract documents from pages."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, when

from trawline.cluster.scratch import materialize, temporary_tables
from trawline.functions.markup import Needs
from trawline.functions.provenance import page_facts, provenance_needs
from trawline.operators.documents import (
    DOCUMENT_COLUMNS,
    complete_documents,
    document_parse_spec,
    draft_documents,
)
from trawline.operators.enrichment import (
    DIAGNOSTIC_COLUMNS,
    RAW,
    RENDERED,
    renderings_to_pages,
    enrich_pages,
    get_latest_renderings,
)
from trawline.operators.pages import ACCEPTED, NO_CONTENT, validate_pages
from trawline.plans.steps import accepted_requests, load_or_fit_corpus_models
from trawline.settings import PAGE_LIMITS, ExtractionSettings, Settings
from trawline.sources.inputs import Source, read_optional, read_table
from trawline.sources.lookups import read_dial_plans
from trawline.sources.outputs import Output

# Outcome code for a rendering that was rejected before extraction.
_EXTRACTION_REFUSED = 502


def extract_documents(
    spark: SparkSession,
    source: Source | str,
    output: str | None = None,
    settings: Settings = PAGE_LIMITS,
) -> DataFrame:
    """Extract a full document from each accepted request and publish `extracted_documents`.

    A document has a stable ID, title, main content, description, keywords, languages and contacts,
    along with the provenance of each field.
    """
    out = Output(spark, output)
    extraction = settings.extraction
    replies = read_optional(spark, source, "model_replies")
    accepted = accepted_requests(
        spark, source, extraction, _build_parse_spec(extraction)
    )
    pages = accepted.withColumn("method", lit(RAW))
    with temporary_tables(spark):
        drafts = materialize(_build_drafts(spark, source, pages, extraction))
        models = load_or_fit_corpus_models(source, out, drafts, extraction)
        documents = complete_documents(
            drafts, "request_id", models, settings.as_of, extraction, replies
        )
        return out.table("extracted_documents").publish(
            documents.select("request_id", *DOCUMENT_COLUMNS)
        )


def render_and_extract(
    spark: SparkSession,
    source: Source | str,
    output: str | None = None,
    settings: Settings = PAGE_LIMITS,
) -> DataFrame:
    """Extract a document from each URL's latest rendering and publish `rendered_documents`.

    The `outcome` is 200 if a document was extracted, 204 if the page has no content, and 502
    otherwise.
    """
    out = Output(spark, output)
    extraction = settings.extraction
    renderings = renderings_to_pages(read_table(spark, source, "rendered_pages"))
    null_string = lit(None).cast("string")
    pages = validate_pages(
        renderings, extraction, _build_parse_spec(extraction)
    ).withColumns(
        {"company_id": null_string, "metadata": null_string, "method": lit(RENDERED)}
    )
    outcome = col("outcome")
    with temporary_tables(spark):
        latest = materialize(
            get_latest_renderings(_build_drafts(spark, source, pages, extraction))
        )
        drafts = latest.filter(outcome == ACCEPTED)
        models = load_or_fit_corpus_models(source, out, drafts, extraction)
        documents = complete_documents(
            drafts, "url", models, settings.as_of, extraction
        )
        rejection_code = when(outcome == NO_CONTENT, outcome).otherwise(
            _EXTRACTION_REFUSED
        )
        rejected = latest.filter(outcome != ACCEPTED).withColumn(
            "outcome", rejection_code
        )
        outcome_columns = ("timestamp_ms", "outcome", "reason")
        return out.table("rendered_documents").publish(
            documents.select(*DOCUMENT_COLUMNS, *outcome_columns).unionByName(
                rejected.select("url", *outcome_columns), allowMissingColumns=True
            )
        )


def enrich_fetched_pages(
    spark: SparkSession,
    source: Source | str,
    output: str | None = None,
    settings: Settings = PAGE_LIMITS,
) -> DataFrame:
    """Select rendered, raw or fallback text for each fetched page and publish `enriched_pages`."""
    renderings = read_optional(spark, source, "rendered_pages")
    responses = read_table(spark, source, "responses")
    with temporary_tables(spark):
        enriched = enrich_pages(responses, renderings, settings.extraction)
        pages = enriched.select(
            "fetch_id", "url", "fetched_at", "metadata", "text", *DIAGNOSTIC_COLUMNS
        )
        published = Output(spark, output).table("enriched_pages").publish(pages)
    result_columns = (
        "fetch_id",
        "url",
        "method",
        "reason",
        "status",
        "text",
        "extracted_length",
    )
    return published.select(*result_columns)


def _build_parse_spec(settings: ExtractionSettings) -> Needs:
    return document_parse_spec(settings.selectors) | provenance_needs(
        settings.selectors
    )


def _build_drafts(
    spark: SparkSession,
    source: Source | str,
    pages: DataFrame,
    settings: ExtractionSettings,
) -> DataFrame:
    dial_plans = read_dial_plans(spark, source)
    return draft_documents(pages, dial_plans, settings, page_facts(settings.selectors))
