"""Test that Arrow batches passed to Python UDFs stay small regardless of partition size."""

import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from tests.odd_rows import PROSE, SITE, page, make_request, response
from tests.tables import assert_same_rows, write_tables
from trawline.cluster import parallel
from trawline.jobs import discover_jobs

JOBS = discover_jobs()
BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"
MAX_BATCH_BYTES = 3 * 1024 * 1024
URLS = [f"{SITE}/{n}" for n in range(60)]
# The page and its email address are synthetic test data.
LONG_PAGE = page(f"<a href='mailto:ferry@odd.example'></a><!--{'. ' * 50_000}-->")


@pytest.fixture
def largest_batch(spark, configure, monkeypatch, tmp_path):
    """Use default Arrow limits and return a callable giving the largest batch so far, in bytes."""
    configure(
        {
            "spark.sql.execution.arrow.maxRecordsPerBatch": "10000",
            BATCH_BYTES_CONF: "64m",
        }
    )
    spark.conf.unset(BATCH_BYTES_CONF)
    monkeypatch.setattr(parallel, "stored_bytes", lambda df: 10**14)
    log_path = tmp_path / "batches"
    original_arrow_udf = arrow_udf

    def instrumented_arrow_udf(func, return_type):
        def record_batch_size(*columns: pa.Array) -> pa.Array:
            with log_path.open("a") as log_file:
                log_file.write(f"{sum(column.nbytes for column in columns)}\n")
            return func(*columns)

        return original_arrow_udf(record_batch_size, return_type)

    monkeypatch.setattr(F, "arrow_udf", instrumented_arrow_udf)
    return lambda: max(map(int, log_path.read_text().split()))


@pytest.fixture
def long_responses(tmp_path):
    responses = [
        response(url, LONG_PAGE, metadata={"charset": "latin1"}) for url in URLS
    ]
    return write_tables(tmp_path, responses=responses)


def test_responses_are_decoded_and_parsed_in_small_batches(
    spark, long_responses, largest_batch
):
    records_df = JOBS["index_fetched_pages"](spark, long_responses)
    assert_same_rows(records_df.select("url", "text"), [(url, PROSE) for url in URLS])
    assert largest_batch() < MAX_BATCH_BYTES


def test_custom_batch_size_applies_without_truncating_pages(
    spark, long_responses, largest_batch
):
    spark.conf.set(BATCH_BYTES_CONF, "1000")
    JOBS["decode_pages"](spark, long_responses).collect()
    assert len(LONG_PAGE) < largest_batch() < 2 * len(LONG_PAGE)


def test_extraction_notes_cover_full_pages_in_small_batches(
    spark, long_responses, largest_batch
):
    notes_df = JOBS["index_extraction_notes"](spark, long_responses)
    expected = [(url, len(LONG_PAGE), False) for url in URLS]
    assert_same_rows(
        notes_df.select("url", "input_length", "text_from_cut_input"), expected
    )
    assert largest_batch() < MAX_BATCH_BYTES


def test_requests_are_extracted_in_small_batches(spark, tmp_path, largest_batch):
    source = write_tables(
        tmp_path, extract_requests=[make_request(LONG_PAGE, url) for url in URLS]
    )
    documents_df = JOBS["extract_documents"](spark, source)
    assert_same_rows(
        documents_df.select("url", "content"), [(url, PROSE) for url in URLS]
    )
    assert largest_batch() < MAX_BATCH_BYTES


@pytest.mark.parametrize("job", ["summarize_texts", "whole_text_languages"])
def test_texts_are_scored_in_small_batches(spark, tmp_path, largest_batch, job):
    docs = [dict(doc_id=n, text="ferry " * 17_000, lang="en") for n in range(60)]
    assert len(
        JOBS[job](spark, write_tables(tmp_path, documents=docs)).collect()
    ) == len(docs)
    assert largest_batch() < MAX_BATCH_BYTES


def test_contacts_are_extracted_in_small_batches(spark, tmp_path, largest_batch):
    requests = [make_request(LONG_PAGE, url, company_id="ferries") for url in URLS]
    df = JOBS["company_contact_directory"](
        spark, write_tables(tmp_path, extract_requests=requests)
    )
    assert_same_rows(
        df.select("detail", "document_count"), [("ferry@odd.example", len(URLS))]
    )
    assert largest_batch() < MAX_BATCH_BYTES
