"""Jobs that extract, clean and generate keywords."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, size

from trawline.cluster.scratch import materialize, temporary_tables
from trawline.functions import keywords
from trawline.functions.arrays import empty_if_null
from trawline.functions.markup import Needs
from trawline.operators.documents import get_latest_replies
from trawline.operators.keywords import (
    document_frequencies,
    fill_keywords,
    keyword_method,
    top_terms,
    with_own_keywords,
)
from trawline.plans.steps import (
    accepted_requests,
    read_parsed_requests,
    read_texts,
    load_or_publish_model,
)
from trawline.settings import DEFAULTS, TEXT_OPENINGS, ExtractionSettings, Settings
from trawline.sources.inputs import Source, read_optional, read_table
from trawline.sources.outputs import Output


def clean_keywords(spark: SparkSession, source: Source | str) -> DataFrame:
    """Split and clean the keyword strings stored in the search index."""
    cleaned = keywords.clean_keywords(col("keywords"))
    return read_table(spark, source, "search_index").select(
        "url", cleaned.alias("keywords")
    )


def meta_keywords(
    spark: SparkSession, source: Source | str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Extract each page's keywords from its meta tags."""
    extracted = keywords.meta_keywords(settings.extraction.max_declared_keywords)
    parsed = read_parsed_requests(spark, source, keywords.META_KEYWORD_NEEDS)
    return parsed.select("request_id", extracted.alias("keywords"))


def extract_jsonld_keywords(
    spark: SparkSession, source: Source | str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Extract each page's keywords from its JSON-LD objects."""
    extracted = keywords.jsonld_keywords(settings.extraction.max_declared_keywords)
    parsed = read_parsed_requests(spark, source, Needs(["jsonld"]))
    return parsed.select("request_id", extracted.alias("keywords"))


def clean_model_keywords(
    spark: SparkSession, source: Source | str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Parse each request's latest raw keyword reply into a cleaned keyword list."""
    replies = get_latest_replies(read_table(spark, source, "model_replies"), "keywords")
    cleaned = keywords.clean_model_keywords(
        col("keywords_reply"), settings.extraction.max_generated_keywords
    )
    return replies.select("request_id", cleaned.alias("keywords"))


def tfidf_keywords(
    spark: SparkSession,
    source: Source | str,
    output: str | None = None,
    settings: Settings = TEXT_OPENINGS,
) -> DataFrame:
    """Rank each text's terms by TF-IDF and publish them as `ranked_terms`.

    Also publishes `document_frequencies`. To reuse that table when scoring a later batch, add it
    to the source's `tables`.
    """
    out = Output(spark, output)
    texts = read_texts(spark, source)
    fitted = document_frequencies(texts, "text", settings.extraction)
    frequencies = load_or_publish_model(source, out, "document_frequencies", fitted)
    ranked = top_terms(texts, "doc_id", "text", frequencies, settings.extraction)
    return out.table("ranked_terms").publish(ranked)


def whole_text_keywords(
    spark: SparkSession,
    source: Source | str,
    output: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Run `tfidf_keywords` on the full text of each document."""
    return tfidf_keywords(spark, source, output, settings)


def resolve_keywords(
    spark: SparkSession,
    source: Source | str,
    output: str | None = None,
    settings: Settings = TEXT_OPENINGS,
) -> DataFrame:
    """Publish `page_keywords`, using the first non-empty keyword source for each accepted page."""
    out = Output(spark, output)
    extraction = settings.extraction
    replies = get_latest_replies(
        read_optional(spark, source, "model_replies"), "keywords"
    )
    with temporary_tables(spark):
        pages, frequencies = _prepare_corpus(source, out, extraction)
        resolved = fill_keywords(
            pages, "request_id", frequencies, extraction, replies
        ).select(
            "request_id",
            "keywords",
            keyword_method().alias("method"),
            coalesce("keywords_source", lit("none")).alias("source"),
            size(empty_if_null(col("keywords"))).alias("keyword_count"),
        )
        return out.table("page_keywords").publish(resolved)


def _prepare_corpus(
    source: Source | str, out: Output, settings: ExtractionSettings
) -> tuple[DataFrame, DataFrame]:
    """Return the accepted pages with their declared keywords, and the document frequencies.

    The pages are materialized so that they are parsed only once.
    """
    accepted = accepted_requests(out.spark, source, settings, keywords.KEYWORD_NEEDS)
    with_declared = with_own_keywords(accepted, settings)
    pages = materialize(
        with_declared.select("request_id", "content", "keywords", "keywords_source")
    )
    fitted = document_frequencies(pages, "content", settings)
    return pages, load_or_publish_model(source, out, "document_frequencies", fitted)
