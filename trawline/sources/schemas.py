"""Input table schemas and schema validation."""

from pyspark.sql.types import (
    DataType,
    NumericType,
    StructType,
    TimestampNTZType,
    TimestampType,
)

SCHEMAS = {
    # The crawl queue, one row per known URL.
    "frontier": (
        "url string, status string, nextfetchdate timestamp, metadata string, bucket int,"
        " host string, depth int"
    ),
    # Crawl seeds. Each line is a URL or a JSON object with a `url` key.
    "start_urls": "line_id bigint, line string",
    # URL status events from the crawl stages. Rows with the same `seq` are duplicates.
    "status_events": (
        "seq bigint, url string, status string, stage string, event_ts timestamp, depth int,"
        " source_url string"
    ),
    # URL claims (CLAIM) and outcomes (ACK, FAIL). Rows with the same ID and kind are duplicates.
    "claim_log": "claim_id bigint, url string, kind string, logged_at timestamp",
    # HTTP responses received by the fetcher.
    "responses": (
        "fetch_id bigint, url string, status_code int, content binary,"
        " metadata map<string,array<string>>, depth int, fetched_at timestamp"
    ),
    # Browser-rendered pages, captured after script execution.
    "rendered_pages": "url string, html_content string, fetch_metadata string, timestamp_ms bigint",
    # Pages submitted for document extraction. Both metadata columns are JSON strings.
    "extract_requests": (
        "request_id bigint, url string, html_content string, company_id string, metadata string,"
        " fetch_metadata string, received_at timestamp"
    ),
    # Raw responses from an external language model; `task` is summary or keywords.
    "model_replies": "request_id bigint, task string, reply string, replied_at timestamp",
    # Fields common to all index records.
    "search_index": (
        "url string, text string, title string, description string, keywords array<string>,"
        " languages array<string>, company_id string, indexed_at timestamp"
    ),
    "robots_files": "host string, body string, fetched_at timestamp",
    "url_rules": "rule_no bigint, rule_set string, allows boolean, regex string",
    "dial_plans": "country string, calling_code string, trunk_prefix string, lengths array<int>",
    "pages": "page_id bigint, url string, html string",
    "documents": "doc_id bigint, text string, lang string",
    # The two models trained on a corpus. The row without a term holds the total document count.
    "document_frequencies": "term string, documents bigint",
    "trigram_counts": "lang string, ngram string, occurrences bigint",
}


def get_schema(table: str) -> StructType:
    """Return the table's declared schema."""
    return StructType.fromDDL(SCHEMAS[table])


def get_columns(table: str) -> list[str]:
    """Return the table's declared column names."""
    return get_schema(table).names


def validate_schema(table: str, actual: StructType) -> None:
    """Raise ValueError unless `actual` has every declared column with a compatible type."""
    actual_types = {field.name.lower(): field.dataType for field in actual}
    errors = []
    for field in get_schema(table):
        expected = field.dataType.simpleString()
        if field.name not in actual_types:
            errors.append(f"{field.name} is missing")
        elif _get_type_category(actual_types[field.name]) != _get_type_category(
            field.dataType
        ):
            errors.append(
                f"{field.name} is {actual_types[field.name].simpleString()}, not {expected}"
            )
    if errors:
        raise ValueError(
            f"{table} does not have its declared schema: {'; '.join(errors)}"
        )


def _get_type_category(data_type: DataType) -> str:
    if isinstance(data_type, NumericType):
        return "number"
    if isinstance(data_type, TimestampType | TimestampNTZType):
        return "timestamp"
    return data_type.simpleString()
