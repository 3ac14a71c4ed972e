"""Backfill missing fields of stored index records from their text and URL.

A string is missing if it is null or blank. An array is missing if it has no non-blank elements.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    coalesce,
    col,
    greatest,
    isnull,
    length,
    lit,
    struct,
    transform,
    when,
)

from trawline.functions.arrays import null_if_empty, empty_if_null, make_struct
from trawline.functions.text import is_filled, trim
from trawline.operators.descriptions import fill_descriptions
from trawline.operators.documents import CorpusModels
from trawline.operators.keywords import fill_keywords
from trawline.operators.languages import fill_languages
from trawline.operators.merging import merge_by_key
from trawline.settings import ExtractionSettings

GENERATED_FIELDS = ("description", "keywords", "languages")
_FIELDS = (*GENERATED_FIELDS, "company_id")


def index_to_drafts(index: DataFrame, settings: ExtractionSettings) -> DataFrame:
    """Convert index records with enough text to drafts, setting missing fields to null."""
    language_codes = array_distinct(_non_blank_values("languages"))
    null_source = lit(None).cast("string")
    return index.filter(length(trim(col("text"))) >= settings.min_content_chars).select(
        "url",
        col("text").alias("content"),
        *[
            when(is_filled(col(n)), col(n)).alias(n)
            for n in ("description", "company_id")
        ],
        null_if_empty(_non_blank_values("keywords")).alias("keywords"),
        null_if_empty(language_codes).alias("languages"),
        transform(language_codes, lambda code: make_struct(code=code)).alias(
            "declared"
        ),
        *[null_source.alias(f"{name}_source") for name in ("description", "keywords")],
    )


def generate_missing_fields(
    drafts: DataFrame, models: CorpusModels, settings: ExtractionSettings
) -> DataFrame:
    """Generate values for missing fields, returning a row for each `url` that can be backfilled.

    Fields that were already populated are null in the result. Complete records are filtered out
    first, and each model runs only on the texts that need it.
    """
    missing_flags = make_struct(**{name: isnull(name) for name in _FIELDS})
    incomplete = drafts.filter(greatest(*map(isnull, _FIELDS))).withColumn(
        "gaps", missing_flags
    )
    filled = fill_keywords(incomplete, "url", models.frequencies, settings)
    filled = fill_descriptions(
        fill_languages(filled, models.detector, settings), settings
    )
    filled = filled.withColumn("company_id", col("url"))
    values = [when(col("gaps")[name], col(name)).alias(name) for name in _FIELDS]
    return filled.select("url", *values).dropna("all", subset=_FIELDS)


def with_fields(index: DataFrame, fields: DataFrame) -> DataFrame:
    """Merge `generate_missing_fields` output into the index, leaving other values unchanged."""

    def merge(existing: DataFrame, updates: DataFrame) -> DataFrame:
        nested_updates = updates.select("url", struct(*_FIELDS).alias("found_fields"))
        values = {name: coalesce(col("found_fields")[name], name) for name in _FIELDS}
        return (
            existing.join(nested_updates, "url", "left")
            .withColumns(values)
            .select(existing.columns)
        )

    return merge_by_key(index, fields, merge)


def _non_blank_values(column: str) -> Column:
    return F.filter(empty_if_null(col(column)), is_filled)
