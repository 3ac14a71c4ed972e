"""Jobs that extract declared languages, fit language profiles and detect languages."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, size

from trawline.cluster.scratch import materialize, temporary_tables
from trawline.functions import languages
from trawline.operators.languages import (
    LanguageDetector,
    fill_languages,
    label_by_declared_language,
    language_profiles,
    trigram_counts,
)
from trawline.plans.steps import (
    accepted_requests,
    read_parsed_requests,
    read_texts,
    load_or_publish_model,
)
from trawline.settings import DEFAULTS, TEXT_OPENINGS, Settings
from trawline.sources.inputs import Source
from trawline.sources.outputs import Output

# Hold out one in every N texts from training to evaluate the detector's accuracy.
HOLD_OUT_ONE_IN = 5


def extract_declared_languages(spark: SparkSession, source: Source | str) -> DataFrame:
    """Extract each page's declared languages and the source of each declaration."""
    parsed = read_parsed_requests(spark, source, languages.LANGUAGE_NEEDS)
    return parsed.withColumn("declared", languages.declared_languages()).select(
        "request_id",
        col("declared.code").alias("languages"),
        col("declared.source").alias("sources"),
    )


def fit_language_profiles(
    spark: SparkSession, source: Source | str, output: str | None = None
) -> DataFrame:
    """Fit and publish `language_profiles`, the trigram statistics of each labelled language.

    To use them for detection in other jobs, configure the table as the source's `trigram_counts`.
    """
    with temporary_tables(spark):
        counts = materialize(trigram_counts(read_texts(spark, source)))
        return (
            Output(spark, output)
            .table("language_profiles")
            .publish(language_profiles(counts))
        )


def detect_languages(
    spark: SparkSession,
    source: Source | str,
    output: str | None = None,
    settings: Settings = TEXT_OPENINGS,
) -> DataFrame:
    """Train a detector on labelled texts and predict the likely languages of each text.

    Publishes the detector's `trigram_counts`, and the result as `text_languages`.
    """
    out = Output(spark, output)
    texts = read_texts(spark, source)
    is_held_out = col("doc_id") % HOLD_OUT_ONE_IN == 0
    counts = load_or_publish_model(
        source, out, "trigram_counts", trigram_counts(texts.filter(~is_held_out))
    )
    scored = LanguageDetector(counts).with_likely(
        texts, col("text"), settings.extraction
    )
    predictions = scored.select(
        "doc_id",
        is_held_out.alias("held_out"),
        col("likely.language").alias("languages"),
        col("likely.probability").alias("probabilities"),
    )
    return out.table("text_languages").publish(predictions)


def whole_text_languages(
    spark: SparkSession,
    source: Source | str,
    output: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Run `detect_languages`, scoring the full text of each document."""
    return detect_languages(spark, source, output, settings)


def resolve_languages(
    spark: SparkSession,
    source: Source | str,
    output: str | None = None,
    settings: Settings = TEXT_OPENINGS,
) -> DataFrame:
    """Resolve each accepted page's languages from its declarations, falling back to detection.

    The detector is trained on pages that declare a language. Publishes its `trigram_counts`, and
    the result as `page_languages`.
    """
    out = Output(spark, output)
    extraction = settings.extraction
    with_declared = accepted_requests(
        spark, source, extraction, languages.LANGUAGE_NEEDS
    ).select("request_id", "content", languages.declared_languages().alias("declared"))
    with temporary_tables(spark):
        pages = materialize(with_declared)
        fitted = trigram_counts(label_by_declared_language(pages))
        detector = LanguageDetector(
            load_or_publish_model(source, out, "trigram_counts", fitted)
        )
        resolved = fill_languages(pages, detector, extraction).select(
            "request_id",
            size("declared").alias("declared_count"),
            "languages",
            col("language_method").alias("method"),
        )
        return out.table("page_languages").publish(resolved)
