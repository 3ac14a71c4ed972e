"""Build documents in two passes.

The first pass extracts the metadata that a page declares, using only that page's row. The resulting
drafts are much smaller than the pages, and only they go into the second pass, which generates
missing fields with models trained on the whole corpus.
"""

from collections.abc import Mapping
from dataclasses import dataclass
from datetime import datetime
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    greatest,
    isnull,
    length,
    lit,
    size,
    unix_millis,
    when,
)

from trawline.functions.arrays import bind, null_if_empty, empty_if_null, make_struct
from trawline.functions.descriptions import description_needs, own_description
from trawline.functions.json_values import is_single_object, get_string_member
from trawline.functions.keywords import KEYWORD_NEEDS, own_keywords
from trawline.functions.languages import LANGUAGE_NEEDS, declared_languages
from trawline.functions.markup import Needs
from trawline.functions.phones import DialPlan
from trawline.functions.selectors import first_value
from trawline.functions.text import non_empty, trim, word_count
from trawline.functions.urls import document_id, document_owner
from trawline.operators.contacts import CONTACT_PARSE_SPEC, contact_record
from trawline.operators.descriptions import fill_descriptions
from trawline.operators.keywords import (
    generated_keywords,
    keyword_method,
    take_generated,
)
from trawline.operators.languages import LanguageDetector, fill_languages
from trawline.operators.merging import join_where
from trawline.operators.pages import MARKUP_COLUMNS
from trawline.operators.ranking import latest_per
from trawline.settings import ExtractionSettings, SelectorSettings

DOCUMENT_COLUMNS = (
    "document_id",
    "url",
    "company_id",
    "title",
    "content",
    "seo_description",
    "keywords",
    "languages",
    "contact_us",
    "metadata",
    "extraction_metadata",
    "timestamp",
)
REQUEST_ORDER = ("received_at", "request_id")


@dataclass(frozen=True)
class CorpusModels:
    """Models trained on a corpus for keyword generation and language detection."""

    frequencies: DataFrame
    detector: LanguageDetector


def get_latest_replies(model_replies: DataFrame, task: str) -> DataFrame:
    """Return each request's latest stored reply for the task, in the column `<task>_reply`."""
    replies = model_replies.filter(col("task") == task)
    latest = latest_per(replies, ["request_id"], ["replied_at", "reply"])
    return latest.select("request_id", col("reply").alias(f"{task}_reply"))


@cache
def identity(selectors: SelectorSettings) -> Mapping[str, Column]:
    """Return expressions for a page's `document_id`, owning `company_id` and `title`.

    If the page has no title, fall back to the one in its `fetch_metadata`.
    """
    company, url = col("company_id"), col("url")
    metadata = col("fetch_metadata")
    fallback_title = when(
        is_single_object(metadata),
        bind(trim(get_string_member(metadata, "title")), non_empty),
    )
    return {
        "document_id": document_id(company, url),
        "company_id": document_owner(company, url),
        "title": coalesce(first_value(selectors.title), fallback_title),
    }


def document_parse_spec(selectors: SelectorSettings) -> Needs:
    """Return the parse spec for the markup that a draft requires besides the main content."""
    metadata_spec = description_needs(selectors) | KEYWORD_NEEDS | LANGUAGE_NEEDS
    return metadata_spec | CONTACT_PARSE_SPEC | Needs(["texts"], selectors.title)


def draft_documents(
    validated_pages: DataFrame,
    plans: tuple[DialPlan, ...],
    settings: ExtractionSettings,
    page_metadata: Column,
) -> DataFrame:
    """Run the first pass: extract declared metadata from validated pages and drop their markup.

    Besides what `document_parse_spec` lists, the pages need `company_id`, `fetch_metadata` and
    `method`. `page_metadata` is a struct of extra fields that is stored in the document unchanged.
    """
    extracted_columns = {
        **identity(settings.selectors),
        "contact_us": contact_record(plans),
        "declared": declared_languages(),
        "page": page_metadata,
        "html_chars": length("html"),
    }
    struct_columns = {
        "own_description": own_description(settings.selectors),
        "own_keywords": own_keywords(settings.max_declared_keywords),
    }
    passthrough_columns = [
        name
        for name in validated_pages.columns
        if name not in (*MARKUP_COLUMNS, *extracted_columns)
    ]
    return validated_pages.withColumns(extracted_columns | struct_columns).select(
        *passthrough_columns,
        *extracted_columns,
        "own_description.description",
        col("own_description.source").alias("description_source"),
        "own_keywords.*",
    )


def complete_documents(
    drafts: DataFrame,
    join_key: str,
    models: CorpusModels,
    as_of: datetime,
    settings: ExtractionSettings,
    model_replies: DataFrame | None = None,
) -> DataFrame:
    """Run the second pass: populate the `DOCUMENT_COLUMNS` of materialized drafts.

    Only drafts with missing fields are joined with the generated values.
    """
    replies = (
        None if model_replies is None else get_latest_replies(model_replies, "keywords")
    )
    generated = generated_keywords(
        drafts, join_key, models.frequencies, settings, replies
    )
    is_incomplete = isnull("keywords")
    if model_replies is not None:
        generated = generated.join(
            get_latest_replies(model_replies, "summary"), join_key, "full"
        )
        is_incomplete |= isnull("description")
    pages = take_generated(join_where(drafts, is_incomplete, generated, join_key))
    pages = fill_languages(pages, models.detector, settings)
    pages = fill_descriptions(pages, settings)
    return pages.withColumns(
        {
            "seo_description": col("description"),
            "extraction_metadata": _extraction_metadata(as_of, settings),
            "timestamp": unix_millis(lit(as_of)),
        }
    )


def _extraction_metadata(as_of: datetime, settings: ExtractionSettings) -> Column:
    """Build a struct that records how each part of the document was obtained."""
    description = make_struct(
        source=col("description_source"),
        length=length("description"),
        max_chars=lit(settings.description_chars),
        mode=lit(settings.description_mode),
    )
    languages = make_struct(
        method=col("language_method"),
        source_details=col("declared"),
        probabilities=null_if_empty(col("likely.probability")),
        count=greatest(
            *[size(empty_if_null(col(name))) for name in ("declared", "languages")]
        ),
    )
    keywords = make_struct(
        method=keyword_method(), source=col("keywords_source"), count=size("keywords")
    )
    return make_struct(
        method=col("method"),
        fetch_metadata=col("fetch_metadata"),
        extraction_time=lit(as_of.timestamp()),
        page=col("page"),
        word_count=word_count(col("content")),
        character_count=length("content"),
        received_html_chars=col("html_chars"),
        seo_description=when(col("description").isNotNull(), description),
        languages=languages,
        keywords=when(col("keywords").isNotNull(), keywords),
        contact_us_extracted=col("contact_us").isNotNull(),
    )
