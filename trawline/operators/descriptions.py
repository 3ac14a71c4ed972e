"""Populate page descriptions from the declared value, a model summary or an extractive summary."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, size, when

from trawline.functions.arrays import bind
from trawline.functions.batches import limit_arrow_batch_size
from trawline.functions.descriptions import own_description
from trawline.functions.summaries import (
    select_summary_positions,
    split_sentences,
    build_summary,
)
from trawline.functions.text import head, non_empty, snippet
from trawline.functions.text_models import generate_reply
from trawline.operators.pages import fill_nulls_with_source
from trawline.settings import ExtractionSettings


def summarize(df: DataFrame, text: Column, settings: ExtractionSettings) -> DataFrame:
    """Add the text's `sentence_count`, selected sentence positions (`picked`) and `summary`."""
    limit_arrow_batch_size(df.sparkSession)
    sentences = col("sentences")
    summary = build_summary(sentences, col("picked"), settings.description_chars)
    return (
        df.withColumn("sentences", split_sentences(text))
        .withColumn(
            "picked", select_summary_positions(sentences, settings.summary_sentences)
        )
        .withColumns({"sentence_count": size(sentences), "summary": summary})
        .drop("sentences")
    )


def with_declared_description(
    pages: DataFrame, settings: ExtractionSettings
) -> DataFrame:
    """Add each parsed page's declared `description`, if any, and its `description_source`."""
    return pages.withColumn("own", own_description(settings.selectors)).select(
        *pages.columns, "own.description", col("own.source").alias("description_source")
    )


def fill_descriptions(pages: DataFrame, settings: ExtractionSettings) -> DataFrame:
    """Generate a description from `content` for pages that lack one.

    A stored reply in the `summary_reply` column takes precedence over calling the configured
    model. Each fallback receives only the texts that still have no description.
    """
    pending_content = when(col("description").isNull(), col("content"))
    replies = [col("summary_reply")] if "summary_reply" in pages.columns else []
    if settings.summary_model:
        replies.append(
            generate_reply(
                head(pending_content, settings.summary_input_chars),
                settings.summary_model,
            )
        )
    if settings.description_mode == "model":
        for reply in replies:
            truncated = bind(snippet(reply, settings.description_chars), non_empty)
            pages = fill_nulls_with_source(
                pages, "description", truncated, "generated:model"
            )
    if settings.description_mode != "none":
        summarized = summarize(pages, pending_content, settings)
        filled = fill_nulls_with_source(
            summarized, "description", col("summary"), "generated:lsa"
        )
        pages = filled.select(pages.columns)
    return pages
