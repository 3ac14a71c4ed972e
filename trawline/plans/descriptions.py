"""Jobs that extract or generate descriptions and summaries."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, when

from trawline.functions.descriptions import (
    DESCRIPTION_METAS,
    declared_description,
    description_needs,
)
from trawline.functions.keywords import clean_model_keywords
from trawline.functions.markup import Needs
from trawline.functions.text import head, snippet, snippet_truncation_type, squish
from trawline.functions.text_models import generate_reply, trial_model
from trawline.operators.descriptions import (
    fill_descriptions,
    summarize,
    with_declared_description,
)
from trawline.operators.documents import get_latest_replies
from trawline.plans.steps import accepted_requests, read_parsed_requests, read_texts
from trawline.settings import DEFAULTS, PAGE_LIMITS, TEXT_OPENINGS, Settings
from trawline.sources.inputs import Source, read_optional, read_table


def extract_declared_descriptions(
    spark: SparkSession, source: Source | str
) -> DataFrame:
    """Extract the description that each page declares in meta tags or JSON-LD."""
    parsed = read_parsed_requests(
        spark, source, Needs(["jsonld"], list(DESCRIPTION_METAS.values()))
    )
    return parsed.withColumn("found", declared_description()).select(
        "request_id", "found.*"
    )


def make_snippets(
    spark: SparkSession, source: Source | str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Truncate each indexed text to a snippet and report the truncation type."""
    line = col("line")
    max_chars = settings.extraction.description_chars
    return (
        read_table(spark, source, "search_index")
        .withColumn("line", squish(col("text")))
        .select(
            "url",
            snippet(line, max_chars).alias("snippet"),
            snippet_truncation_type(line, max_chars).alias("cut"),
        )
    )


def summarize_texts(
    spark: SparkSession, source: Source | str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Build an extractive summary of each text, ranking sentences by centrality."""
    summarized = summarize(read_texts(spark, source), col("text"), settings.extraction)
    return summarized.select("doc_id", "sentence_count", "picked", "summary")


def resolve_descriptions(
    spark: SparkSession, source: Source | str, settings: Settings = PAGE_LIMITS
) -> DataFrame:
    """Resolve a description for each accepted page.

    Prefers the declared description, then a model summary, then one extracted from the content.
    """
    extraction = settings.extraction
    replies = get_latest_replies(
        read_optional(spark, source, "model_replies"), "summary"
    )
    accepted = accepted_requests(
        spark, source, extraction, description_needs(extraction.selectors)
    )
    pages = with_declared_description(accepted, extraction)
    # Carry content through the join only for pages that may need a summary.
    pages = pages.withColumn(
        "content", when(col("description").isNull(), col("content"))
    )
    return fill_descriptions(
        pages.join(replies, "request_id", "left"), extraction
    ).select(
        "request_id",
        col("description_source").alias("source"),
        "description",
        length("description").alias("description_length"),
    )


def apply_text_model(
    spark: SparkSession, source: Source | str, settings: Settings = TEXT_OPENINGS
) -> DataFrame:
    """Generate a summary and keywords for each text using the configured text models.

    A failed model call yields null for that row and column only. Falls back to `trial_model`,
    which needs no weights, when no model is configured.
    """
    extraction = settings.extraction
    text = col("text")
    keywords_reply = col("keywords_reply")
    reply_columns = {
        "summary_reply": generate_reply(
            head(text, extraction.summary_input_chars),
            extraction.summary_model or trial_model,
        ),
        "keywords_reply": generate_reply(
            head(text, extraction.keyword_input_chars),
            extraction.keyword_model or trial_model,
        ),
    }
    keywords = clean_model_keywords(keywords_reply, extraction.max_generated_keywords)
    return (
        read_texts(spark, source)
        .withColumns(reply_columns)
        .select(
            "doc_id",
            snippet(col("summary_reply"), extraction.description_chars).alias(
                "summary"
            ),
            when(keywords_reply.isNotNull(), keywords).alias("keywords"),
        )
    )
