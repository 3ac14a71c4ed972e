"""Streaming document extraction that keeps the latest version of each document."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count
from pyspark.sql.types import StructType

from trawline.cluster.parallel import run_concurrently, repartition_if_needed
from trawline.cluster.scratch import materialize
from trawline.functions.markup import Needs
from trawline.functions.text import word_count
from trawline.operators.documents import REQUEST_ORDER, identity
from trawline.operators.pages import validate_pages
from trawline.settings import PAGE_LIMITS, Settings
from trawline.sources.inputs import Source
from trawline.streaming.feeds import Feed, create_stream_output

_DOCUMENT_SCHEMA = (
    "document_id string, request_id bigint, received_at timestamp, url string, company_id string,"
    " title string, content string, word_count int"
)


def stream_extract_documents(
    spark: SparkSession,
    source: Source | str,
    output: str | None = None,
    settings: Settings = PAGE_LIMITS,
) -> DataFrame:
    """Extract documents from streamed requests and upsert the latest into `current_documents`.

    Each request is also logged exactly once, in `accepted_requests` or `refused_requests`. Returns
    one row per document ID, with its version count in `versions`.
    """
    sink = create_stream_output(spark, output, settings)
    extraction = settings.extraction
    documents = sink.table("current_documents")
    accepted_log = sink.table("accepted_requests")
    columns = StructType.fromDDL(_DOCUMENT_SCHEMA).names

    def process_batch(requests: DataFrame, tag: str) -> None:
        pages = repartition_if_needed(requests, "request_id").withColumnRenamed(
            "html_content", "html"
        )
        validated = validate_pages(
            pages, extraction, Needs(["texts"], extraction.selectors.title)
        )
        extracted = materialize(
            validated.withColumns(identity(extraction.selectors))
            .withColumn("word_count", word_count(col("content")))
            .select(*columns, "outcome", "reason")
        )
        accepted = extracted.filter(col("reason").isNull()).select(columns)
        rejected = extracted.filter(col("reason").isNotNull()).select(
            "request_id", "received_at", "url", "outcome", "reason"
        )
        run_concurrently(
            spark,
            lambda: documents.upsert(accepted, ["document_id"], REQUEST_ORDER, tag),
            lambda: accepted_log.append(
                accepted.select("request_id", "document_id"), tag
            ),
            lambda: sink.table("refused_requests").append(rejected, tag),
        )

    feed = Feed(source, "extract_requests", sink, settings.streaming)
    feed.run("documents", feed.rows, process_batch)
    if not documents.version:
        return spark.createDataFrame([], f"{_DOCUMENT_SCHEMA}, versions bigint")
    version_counts = (
        accepted_log.read().groupBy("document_id").agg(count("*").alias("versions"))
    )
    return documents.read().join(version_counts, "document_id")
