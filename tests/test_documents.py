"""Test documents and index records: match extracted fields exactly, sanity-check generated ones."""

import json
from collections import Counter

import pytest

from tests import odd_rows
from tests.brute_force import contacts, crawl_jobs, pages, request_jobs, urls
from tests.brute_force.crawl_jobs import value, values
from tests.brute_force.dom import jsonld
from tests.odd_rows import (
    RENDERED_PROSE,
    PROSE,
    SITE,
    page,
    make_rendering,
    make_request,
    response,
)
from tests.tables import assert_same_rows, plain, write_tables
from trawline import Settings, Source
from trawline.functions import markup
from trawline.plans.contacts import extract_jsonld_addresses, extract_text_addresses
from trawline.plans.documents import (
    enrich_fetched_pages,
    extract_documents,
    render_and_extract,
)
from trawline.plans.index import (
    append_new_index_records,
    index_fetched_pages,
    upsert_search_index,
)
from trawline.plans.pages import jsonld_items, main_content, extract_page_metadata
from trawline.sources.outputs import Output
from trawline.streaming.index import stream_index_pages

GENERATED = object()


def first_non_null(*candidates):
    return next((candidate for candidate in candidates if candidate is not None), None)


def expected_document(tables, url, html, company_id):
    contact_lists = contacts.record(url, html, tables["dial_plans"])
    return {
        "document_id": urls.document_id(company_id, url),
        "company_id": company_id or url,
        "title": pages.metadata(html)["title"],
        "content": pages.main_content(html),
        "seo_description": pages.own_description(html)[0] or GENERATED,
        "keywords": pages.meta_keywords(html)
        or pages.jsonld_keywords(html)
        or GENERATED,
        "languages": list(pages.declared_languages(html))[:4] or GENERATED,
        "contact_us": (
            [items or None for items in contact_lists] if any(contact_lists) else None
        ),
    }


def expected_record(tables, fetch_row, renderings):
    *_, text, html = crawl_jobs.enrich(fetch_row, renderings)
    metadata = pages.metadata(crawl_jobs.screen_response(fetch_row)[2])
    raw_company_id = value(fetch_row, "company_id")
    company_id = raw_company_id if (raw_company_id or "").strip() else None
    document = (
        expected_document(tables, fetch_row["url"], html, company_id) if html else {}
    )
    title_hint = (html and (value(fetch_row, "title") or "").strip()) or None
    titles = [
        value(fetch_row, "parse.title"),
        metadata["title"],
        document.get("title"),
        title_hint,
    ]
    raw_keywords = metadata["keywords"] and [metadata["keywords"]]
    return metadata | {
        "fetch_id": fetch_row["fetch_id"],
        "text": text,
        "indexed_at": fetch_row["fetched_at"],
        "title": first_non_null(*titles),
        "keywords": values(fetch_row, "parse.keywords")
        or raw_keywords
        or document.get("keywords"),
        "description": first_non_null(
            value(fetch_row, "seo_description"), document.get("seo_description")
        ),
        "languages": values(fetch_row, "languages") or document.get("languages"),
        "company_id": first_non_null(raw_company_id, document.get("company_id")),
        "document_id": document.get("document_id"),
    }


def expected_records(tables, deduplicate=crawl_jobs.latest):
    renderings = crawl_jobs.get_latest_renderings(tables)
    responses_by_url = deduplicate(
        list(filter(crawl_jobs.is_page, tables["responses"]))
    )
    return {
        url: expected_record(tables, row, renderings)
        for url, row in responses_by_url.items()
    }


def expected_upsert(tables):
    merged = {
        r["url"]: dict(r, action="kept", fetch_id=None) for r in tables["search_index"]
    }
    for url, record in expected_records(tables).items():
        if url not in merged:
            merged[url] = dict(record, action="inserted")
        elif record["indexed_at"] >= merged[url]["indexed_at"]:
            merged[url] = dict(record, action="replaced")
    return merged


def assert_matches(rows, key, expected):
    """Assert that fields present on both sides match and that generated fields are populated.

    Only language detection may fail, and rarely: for text in a script absent from the training data.
    """
    assert sorted(row[key] for row in rows) == sorted(expected)
    undetected_count = 0
    for row in [row.asDict() for row in rows]:
        for name in row.keys() & expected[row[key]].keys():
            expected_value = expected[row[key]][name]
            if expected_value is not GENERATED:
                assert plain(row[name]) == plain(expected_value), (row[key], name)
            elif not row[name] and any(
                map(str.isalpha, row.get("content") or row["text"])
            ):
                assert name == "languages", (row[key], name)
                undetected_count += 1
    assert undetected_count <= len(rows) / 500


def test_jsonld_items_preserve_order_types_and_last_value_per_key(spark, crawl, tables):
    rows = jsonld_items(spark, crawl).collect()
    actual = {
        (r.request_id, r.pos): (r.item_type, r.item_keys, json.loads(r.item))
        for r in rows
    }
    expected = {}
    for request_id, _, html in request_jobs.get_request_tuples(tables):
        for pos, item in enumerate(jsonld(html)):
            item_type = item["@type"] if isinstance(item.get("@type"), str) else None
            expected[request_id, pos] = item_type, list(item), item
    assert actual == expected


def test_extracts_one_document_per_accepted_request(spark, crawl, tables):
    rows = extract_documents(spark, crawl).collect()
    expected = {
        r["request_id"]: expected_document(
            tables, r["url"], r["html_content"], r["company_id"]
        )
        | {
            "url": r["url"],
            "metadata": r["metadata"],
            "title": request_jobs.resolve_title(r),
        }
        for r in request_jobs.accepted(tables)
    }
    assert_matches(rows, "request_id", expected)
    for row in rows:
        metadata = row.extraction_metadata
        assert metadata.word_count == len(row.content.split())
        assert metadata.seo_description.length == len(row.seo_description)
        assert metadata.contact_us_extracted == (row.contact_us is not None)
    sources = {row.extraction_metadata.seo_description.source for row in rows}
    assert sources == {"main_content", "meta", "generated:model", "generated:lsa"}


def test_extracts_latest_rendering_per_url(spark, crawl, tables):
    expected = {}
    for url, html in crawl_jobs.get_latest_renderings(tables).items():
        code, reason = pages.outcome(url, html)
        document = (
            expected_document(tables, url, html, None)
            if code == 200
            else {"content": None}
        )
        expected[url] = document | {
            "outcome": code if code < 400 else 502,
            "reason": reason,
        }
    assert_matches(render_and_extract(spark, crawl).collect(), "url", expected)


def test_indexing_fills_only_missing_fields(spark, crawl, tables, tmp_path):
    rows = index_fetched_pages(spark, crawl, tmp_path).collect()
    assert_matches(rows, "url", expected_records(tables))
    for row in rows:
        assert (row.extraction_metadata is None) == (row.document_id is None)
        assert all(
            json.loads(text)
            for text in (row.contact_us, row.extraction_metadata)
            if text
        )
    assert_same_rows(Output(spark, tmp_path).table("index_lines").read(), rows)


def test_upsert_is_idempotent(spark, crawl, tables, tmp_path):
    index = Output(spark, tmp_path).table("search_index")
    rows = upsert_search_index(spark, crawl, tmp_path).collect()
    assert_matches(rows, "url", expected_upsert(tables))
    first_run_df = index.read()
    assert {"author", "contact_us"} <= set(first_run_df.columns)

    upsert_search_index(spark, Source(crawl, {"search_index": index.path}), tmp_path)
    assert index.version == 2
    assert_same_rows(index.read(), first_run_df)


def test_create_only_indexing_keeps_first_record(spark, crawl, tables, tmp_path):
    fetch_counts = Counter(
        r["url"] for r in filter(crawl_jobs.is_page, tables["responses"])
    )
    expected = {
        url: dict(record, action="created", refused=fetch_counts[url] - 1)
        for url, record in expected_records(tables, crawl_jobs.earliest).items()
    }
    for stored in tables["search_index"]:
        expected[stored["url"]] = dict(
            stored, action="kept", refused=fetch_counts[stored["url"]]
        )
    assert_matches(
        append_new_index_records(spark, crawl, tmp_path).collect(), "url", expected
    )

    rerun_rows = append_new_index_records(spark, crawl, tmp_path).collect()
    assert Counter(row.action for row in rerun_rows) == {"kept": len(expected)}


def test_streaming_index_matches_batch_upsert(spark, crawl, tables, tmp_path):
    rows = stream_index_pages(spark, crawl, tmp_path).collect()
    assert_matches(rows, "url", expected_upsert(tables))
    events_df = (
        Output(spark, tmp_path)
        .table("index_events")
        .read()
        .select("fetch_id", "status")
    )
    page_responses = filter(crawl_jobs.is_page, tables["responses"])
    assert_same_rows(
        events_df, [(row["fetch_id"], "FETCHED") for row in page_responses]
    )


def test_oversized_and_unparseable_pages_are_not_dropped(spark, tmp_path, monkeypatch):
    bad_html = "<p>made to fail for the test"
    original_parser = markup.Outline

    def failing_parser(html, is_wanted):
        if html == bad_html:
            raise RuntimeError("a fault in the reader")
        return original_parser(html, is_wanted)

    monkeypatch.setattr(markup, "Outline", failing_parser)
    responses = [
        response(f"{SITE}/long", "<p>\0" + "é" * 3_000_000),
        response(SITE, bad_html),
    ]
    oversized_rendering = make_rendering(f"{SITE}/long", "<p>" + "x" * 1_000_000)
    source = write_tables(
        tmp_path, responses=responses, rendered_pages=[oversized_rendering]
    )
    assert_same_rows(
        enrich_fetched_pages(spark, source).select("method", "reason", "text"),
        [("main_content", None, "é" * 899_997), ("fallback", "http_500", bad_html)],
    )
    write_tables(tmp_path, extract_requests=[make_request(bad_html)])
    with pytest.raises(Exception, match="a fault in the reader"):
        main_content(spark, source).collect()


def test_deeply_nested_pages_parse_correctly_in_linear_time(spark, tmp_path):
    html = "<section><div>a" * 30_000 + "<nav><p>menu</p></nav><p>12 Quay Road"
    source = write_tables(tmp_path, extract_requests=[make_request(html)])
    assert (
        main_content(spark, source).first().content == "a\n" * 30_000 + "12 Quay Road"
    )
    assert extract_text_addresses(spark, source).count() == 192


def test_extracts_only_outermost_of_deeply_nested_headings(spark, tmp_path):
    html = "<h1> </h1>" + "<h1><span>tide " * 50_000
    source = write_tables(tmp_path, extract_requests=[make_request(html)])
    assert extract_page_metadata(spark, source).first().title == " ".join(
        ["tide"] * 50_000
    )


def test_jsonld_preserves_numeric_literals(spark, tmp_path):
    nul_string = json.dumps("\x005")
    members = f'"postalCode": 12345.0, "addressRegion": {nul_string}, {nul_string}: 1e999, "n": {"7" * 1100}'
    item = f'{{"@type": "Address", {members}}}'
    html = odd_rows.jsonld(item, '{"@type": 5}')
    source = write_tables(tmp_path, extract_requests=[make_request(html)])
    assert_same_rows(
        jsonld_items(spark, source).drop("request_id"),
        [
            (
                0,
                "Address",
                ["@type", "postalCode", "addressRegion", "\x005", "n"],
                item,
            ),
            (1, None, ["@type"], '{"@type": 5}'),
        ],
    )
    assert extract_jsonld_addresses(spark, source).first().raw == "\x005 12345.0"


def test_document_extraction_uses_full_text(spark, tmp_path):
    long_html = "<p>" + "the " * 6000 + "lighthouse"
    requests = [make_request(page(html_tag="<html lang=en>")), make_request(long_html)]
    documents_df = extract_documents(
        spark, write_tables(tmp_path, extract_requests=requests)
    )
    document = documents_df.orderBy("request_id").collect()[1]
    assert (document.keywords, document.languages) == (["lighthouse"], ["En"])
    assert document.extraction_metadata.languages.probabilities == [1]


def test_stream_without_initial_index_trains_language_model_on_input_pages(
    spark, tmp_path
):
    responses = [
        response(f"{SITE}/silent", f"<p>{PROSE} {RENDERED_PROSE}"),
        response(f"{SITE}/declaring", page(html_tag="<html lang=en>")),
    ]
    settings = Settings().updated({"streaming": {"replay_batches": 1}})
    df = stream_index_pages(
        spark, write_tables(tmp_path, responses=responses), None, settings
    )
    assert [row.languages for row in df.collect()] == [["En"], ["En"]]


def test_field_mapping_determines_indexed_columns(spark, tmp_path):
    fetch_row = response(
        f"{SITE}/", page("<h1>Ferries</h1>"), metadata={"Server": "tiny", "X": "y"}
    )
    source = write_tables(tmp_path, responses=[fetch_row])
    field_mapping = {"parse.title": "headline", "Server": "server", "absent": "nothing"}
    settings = Settings().updated({"indexing": {"fields": field_mapping}})
    [record] = index_fetched_pages(spark, source, settings=settings).collect()
    assert record.__fields__ == [
        "url",
        "text",
        "indexed_at",
        "headline",
        "server",
        "nothing",
    ]
    assert record[3:] == ("Ferries", "tiny", None)
