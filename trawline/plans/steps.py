"""Pipeline steps shared by multiple jobs."""

from pyspark.sql import DataFrame, SparkSession

from trawline.cluster.parallel import run_concurrently, repartition_if_needed
from trawline.functions.markup import Needs
from trawline.operators.documents import CorpusModels
from trawline.operators.keywords import document_frequencies
from trawline.operators.languages import (
    LanguageDetector,
    label_by_declared_language,
    trigram_counts,
)
from trawline.operators.pages import accepted, parse_pages, validate_pages
from trawline.settings import ExtractionSettings
from trawline.sources.inputs import Source, read_table
from trawline.sources.outputs import Output

MODEL_TABLES = ("document_frequencies", "trigram_counts")


def read_requests(spark: SparkSession, source: Source | str) -> DataFrame:
    """Read extraction requests as pages, repartitioning if needed for expensive per-row work."""
    requests = repartition_if_needed(
        read_table(spark, source, "extract_requests"), "request_id"
    )
    return requests.withColumnRenamed("html_content", "html")


def read_parsed_requests(
    spark: SparkSession, source: Source | str, needs: Needs
) -> DataFrame:
    """Read all requests without validation and parse the markup specified by `needs`."""
    return parse_pages(read_requests(spark, source), needs)


def accepted_requests(
    spark: SparkSession,
    source: Source | str,
    settings: ExtractionSettings,
    needs: Needs,
) -> DataFrame:
    """Return the requests that pass validation, with their parsed markup and main content."""
    return accepted(validate_pages(read_requests(spark, source), settings, needs))


def read_responses(spark: SparkSession, source: Source | str) -> DataFrame:
    """Read stored responses, repartitioning if needed for expensive per-row work."""
    return repartition_if_needed(read_table(spark, source, "responses"), "fetch_id")


def read_texts(spark: SparkSession, source: Source | str) -> DataFrame:
    """Read the plain-text corpus, repartitioning if needed for expensive per-row work."""
    return repartition_if_needed(read_table(spark, source, "documents"), "doc_id")


def load_or_publish_model(
    source: Source | str,
    output: Output,
    table: str,
    fitted: DataFrame,
    tag: str | None = None,
) -> DataFrame:
    """Load the model table if it is in `source.tables`; otherwise publish and return `fitted`."""
    if table in Source.of(source).tables:
        return read_table(output.spark, source, table)
    return output.table(table).publish(fitted, tag)


def load_or_fit_corpus_models(
    source: Source | str,
    output: Output,
    corpus: DataFrame,
    settings: ExtractionSettings,
    tag: str | None = None,
) -> CorpusModels:
    """Load or fit both corpus models via `load_or_publish_model`.

    `corpus` must have a `content` column and a `declared` languages column.
    """
    frequencies = document_frequencies(corpus, "content", settings)
    counts = trigram_counts(label_by_declared_language(corpus))
    return CorpusModels(
        *run_concurrently(
            output.spark,
            lambda: load_or_publish_model(
                source, output, "document_frequencies", frequencies, tag
            ),
            lambda: LanguageDetector(
                load_or_publish_model(source, output, "trigram_counts", counts, tag)
            ),
        )
    )
