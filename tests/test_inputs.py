"""Tests for reading tables, text files and URL rules, and for quarantining invalid input."""

import json

import pytest

from tests.odd_rows import (
    SITE,
    claim,
    make_event,
    queued,
    make_request,
    response,
    sitemap,
    urlset,
)
from tests.tables import assert_same_rows, at, write_tables
from trawline import JdbcTable, Settings, Source, TextFiles
from trawline.operators.frontier import parse_seeds
from trawline.plans.crawl import crawl_round
from trawline.plans.discovery import extract_outlinks, sitemap_entries
from trawline.plans.frontier import due_urls, inject_seeds, merge_status_events
from trawline.plans.pages import load_requests, validate_requests
from trawline.plans.staging import stage_frontier_changes, stage_queue_writes
from trawline.plans.urls import admit_discoveries, filter_url_rules
from trawline.sources.inputs import read_table
from trawline.sources.outputs import Output


def write_text_file(path, *lines):
    path.write_text("\n".join(lines) + "\n", encoding="utf-8")
    return TextFiles(str(path))


def test_text_seeds_initialize_frontier_and_invalid_lines_are_quarantined(
    spark, tmp_path
):
    invalid_lines = {
        '{"url": ': "broken_json",
        '{"url": "https://a.example/"},{}] junk': "broken_json",
        '{"url": 7}': "no_url",
        f"{SITE}/{'x' * 2048}": "too_long",
        "odd.example": "malformed",
    }
    extra_keys_line = f'{{"url": "{SITE}/c", "m": {{"k": 1, "k": 2}}}}'
    seeds = write_text_file(
        tmp_path / "seeds", f" {SITE}/a", "", "# b", extra_keys_line, *invalid_lines
    )
    for _ in range(2):
        frontier_df = inject_seeds(
            spark, Source(tables={"start_urls": seeds}), tmp_path
        )
        expected = [
            (f"{SITE}/{path}", "NEW", at(0), None, 0, "odd.example", 0) for path in "ac"
        ]
        assert_same_rows(frontier_df, expected)
    rejected_df = Output(spark, tmp_path).table("rejected_seeds").read()
    assert_same_rows(rejected_df.select("line", "reject_reason"), invalid_lines.items())


def test_parse_seeds_handles_arbitrary_length_numbers(spark):
    digits = "7" * 1100
    url = f"{SITE}/{digits}"
    expected = [
        (
            f'{{"n": -{digits}.{digits}e{digits}, "quote": "\\"", "url": "{url}"}}',
            url,
            None,
        ),
        (f'{{"n": 0{digits}, "url": "{url}"}}', None, "broken_json"),
        (f'{{"url": {digits}}}', None, "no_url"),
    ]
    lines_df = spark.createDataFrame(
        [(1, row[0]) for row in expected], "line_id long, line string"
    )
    assert_same_rows(parse_seeds(lines_df, 2048).drop("line_id"), expected)


def test_every_request_line_is_loaded_or_quarantined(spark, tmp_path):
    fields = {
        "request_id": 1,
        "url": "",
        "html_content": 'é\n"\u2028',
        "metadata": '{"a": 1}',
    }
    valid_line = json.dumps(
        {**fields, "received_at": "2024-01-16T01:00:00.000001+01:00"}
    )
    # The corrupt lines are synthetic test data.
    corrupt_lines = [
        valid_line[:-1],
        valid_line + "x",
        f"[{valid_line}]",
        "",
        "{}",
        valid_line.replace(": 1,", ': "one",'),
    ]
    corrupt_lines.append(valid_line + ",{}] junk")
    requests_file = write_text_file(
        tmp_path / "requests.jsonl", *corrupt_lines[:3], valid_line, *corrupt_lines[3:]
    )

    loaded_df = load_requests(
        spark, Source(tables={"extract_requests": requests_file}), tmp_path
    )
    assert_same_rows(
        loaded_df, [(1, "", 'é\n"\u2028', None, '{"a": 1}', None, at(0.000001))]
    )
    quarantined_rows = Output(spark, tmp_path).table("corrupt_lines").read().collect()
    assert sorted(row.corrupt_line for row in quarantined_rows) == sorted(corrupt_lines)
    assert all(row.file_name.endswith("requests.jsonl") for row in quarantined_rows)
    assert_same_rows(read_table(spark, tmp_path, "extract_requests"), loaded_df)


def test_oversized_and_short_requests_are_rejected_with_distinct_reasons(
    spark, tmp_path
):
    html = "<p>" + "é" * 999_997
    requests = [
        make_request(html),
        make_request(html + "x"),
        make_request(f"<p>&#{'9' * 5000};"),
    ]
    source = write_tables(tmp_path, extract_requests=requests)
    validated_df = validate_requests(spark, source, tmp_path).drop("request_id")
    assert_same_rows(
        validated_df, [(200, None), (400, "too_large"), (204, "too_short")]
    )
    [table_dir] = Output(spark, tmp_path).table("judged_requests").folders()
    assert (
        spark.read.parquet(f"{table_dir}/verdict=accepted").first().html_content == html
    )
    assert spark.read.parquet(f"{table_dir}/verdict=refused").count() == 2


def test_events_without_url_and_malformed_sitemaps_are_quarantined(spark, tmp_path):
    events_without_url = [make_event(None, "FETCHED", 1), make_event(" ", "ERROR", 2)]
    sitemaps = [
        sitemap(f"{SITE}/cut.xml", "<urlset><url>"),
        sitemap(f"{SITE}/ok.xml", urlset()),
    ]
    source = write_tables(
        tmp_path, frontier=[], status_events=events_without_url * 2, responses=sitemaps
    )
    assert merge_status_events(spark, source, tmp_path).isEmpty()
    assert sitemap_entries(spark, source, tmp_path).isEmpty()
    out = Output(spark, tmp_path)
    assert_same_rows(
        out.table("events_without_url").read().select("url"), [[None], [" "]]
    )
    assert_same_rows(
        out.table("broken_sitemaps").read().select("url"), [[f"{SITE}/cut.xml"]]
    )


def test_exceeded_limits_are_recorded_and_limits_can_be_disabled(spark, tmp_path):
    oversized_xml = urlset(f"{SITE}/a").replace("<url>", " " * 6_000_000 + "<url>")
    anchors = "".join(f"<a href=/{n}>" for n in range(250))
    source = write_tables(
        tmp_path,
        responses=[
            sitemap(f"{SITE}/large.xml", oversized_xml),
            response(f"{SITE}/", anchors),
        ],
        extract_requests=[make_request("<p>" + "x" * 1_000_000)],
    )
    out = Output(spark, tmp_path)
    unlimited_settings = Settings()
    assert sitemap_entries(spark, source, tmp_path).isEmpty()
    assert out.table("broken_sitemaps").read().first().reason == "too_large"
    assert extract_outlinks(spark, source, tmp_path).count() == 200
    assert out.table("links").read().first().page_links == 250

    assert sitemap_entries(spark, source, None, unlimited_settings).count() == 1
    assert extract_outlinks(spark, source, None, unlimited_settings).count() == 250
    assert (
        validate_requests(spark, source, None, unlimited_settings).first().outcome
        == 200
    )


def test_unknown_rule_set_raises(spark, crawl):
    settings = Settings().updated({"admission": {"rule_set": "stnadard"}})
    with pytest.raises(ValueError, match="no rule set 'stnadard'"):
        admit_discoveries(spark, crawl, None, settings)


def test_loads_allow_and_deny_rules_from_text_file(spark, tmp_path):
    input_dir = write_tables(
        tmp_path, frontier=[queued(f"{SITE}/{p}") for p in ("a/b", "a", "c")]
    )
    rules = write_text_file(
        tmp_path / "rules.txt", "# first match wins", "-.*/b$", "", "+/a"
    )
    result_df = filter_url_rules(spark, Source(input_dir, {"url_rules": rules}))
    assert_same_rows(
        result_df.select("rule_no", "allowed"), [(2, False), (4, True), (None, False)]
    )


def test_invalid_regex_raises_before_reading_urls(spark, tmp_path):
    rules = [dict(rule_no=7, rule_set="standard", allows=True, regex="(unclosed")]
    with pytest.raises(ValueError, match="rule 7"):
        filter_url_rules(spark, write_tables(tmp_path, url_rules=rules))


@pytest.mark.parametrize(
    "admission, reasons",
    [
        ({}, [None, None, "rule", "rule", None]),
        ({"rule_set": "media", "max_depth": 1}, [None, None, None, None, "too_deep"]),
        (
            {"rewrite_urls": True, "max_url_length": 26},
            [None, None, None, "too_long", None],
        ),
        ({"scope": "host"}, ["out_of_scope", "out_of_scope", "rule", "rule", None]),
        ({"scope": "domain"}, [None, "out_of_scope", "rule", "rule", None]),
    ],
)
def test_admission_applies_settings_and_built_in_rules(
    spark, tmp_path, admission, reasons
):
    urls = [
        "http://www.odd.example/",
        "https://far.example/",
        f"{SITE}/?_ga=1",
        f"{SITE}/feedback",
    ]
    events = [make_event(url, "DISCOVERED", 0, source_url=SITE) for url in urls]
    events.append(make_event("https://far.example/", "DISCOVERED", 0, depth=2))
    settings = Settings().updated({"admission": admission})
    result_df = admit_discoveries(
        spark, write_tables(tmp_path, status_events=events), None, settings
    )
    assert [row.reject_reason for row in result_df.orderBy("seq").collect()] == reasons


def test_crawl_validates_all_schemas_before_writing(spark, crawl, tmp_path):
    invalid_path = str(tmp_path / "renderings")
    spark.createDataFrame([("a", 1)], "url string, html_content int").write.parquet(
        invalid_path
    )
    with pytest.raises(
        ValueError, match="html_content is int.*timestamp_ms is missing"
    ):
        crawl_round(
            spark, Source(crawl, {"rendered_pages": invalid_path}), tmp_path / "out"
        )
    assert not (tmp_path / "out").exists()


def test_stages_changes_with_jdbc_source_and_sink(spark, tmp_path):
    # Use an in-memory database in the test JVM. The password is a dummy value.
    spark._jvm.System.setProperty(
        "derby.stream.error.file", str(tmp_path / "derby.log")
    )
    url = "jdbc:derby:memory:crawl;create=true"
    credentials = {"user": "app", "password": "not-secret"}
    source = write_tables(
        tmp_path,
        frontier=[
            queued(f"{SITE}/same", seconds=-1),
            queued(f"{SITE}/failed", seconds=1),
        ],
        status_events=[
            make_event(f"{SITE}/same", "DISCOVERED", 5),
            make_event(f"{SITE}/failed", "ERROR", 0),
            make_event(f"{SITE}/new", "DISCOVERED", 7, depth=1),
        ],
    )
    column_types = {"createTableColumnTypes": "url VARCHAR(2048), status VARCHAR(20)"}
    read_table(spark, source, "frontier").write.jdbc(
        url, "queue", properties=credentials | column_types
    )
    predicates = tuple(f'MOD(LENGTH("url"), 2) = {remainder}' for remainder in (0, 1))
    source = Source(
        source, {"frontier": JdbcTable(url, "queue", credentials, predicates)}
    )
    assert "not-secret" not in repr(source) and "derby" not in repr(source)
    assert_same_rows(due_urls(spark, source).select("url"), [[f"{SITE}/same"]])

    for _ in range(2):
        assert_same_rows(
            stage_frontier_changes(
                spark, source, staging=JdbcTable(url, "staged", credentials)
            ),
            [
                (f"{SITE}/failed", "update", "ERROR", at(1800), None, 0, "NEW", at(1)),
                (f"{SITE}/new", "insert", "NEW", at(7), "odd.example", 1, None, None),
            ],
        )

    claim_only_settings = Settings().updated({"schedule": {"staged_phases": "claim"}})
    staged_df = stage_queue_writes(
        spark, source, None, claim_only_settings, JdbcTable(url, "writes", credentials)
    )
    assert_same_rows(
        staged_df.select("phase", "url", "status"), [(2, f"{SITE}/same", "FETCHING")]
    )


def test_jdbc_read_is_partitioned_for_supported_dialects():
    table = JdbcTable("jdbc:mysql://db.invalid/crawl", "frontier", tasks=2)
    assert table.splits("url") == [
        f"crc32(coalesce(url, ' ')) % 2 = {task}" for task in (0, 1)
    ]
    assert (
        table.splits(None)
        == JdbcTable("jdbc:other:crawl", "frontier").splits("url")
        == []
    )


def test_new_seed_can_be_claimed_and_acknowledged_in_one_cycle(spark, tmp_path):
    lines = [dict(line_id=1, line=SITE), dict(line_id=2, line="no url")]
    claim_log = claim(SITE, CLAIM=0, ACK=900)
    source = write_tables(tmp_path, frontier=[], start_urls=lines, claim_log=claim_log)
    for _ in range(2):
        staged_df = stage_queue_writes(spark, source, tmp_path)
    assert_same_rows(
        staged_df.select("phase", "change", "old_status", "status", "nextfetchdate"),
        [
            (1, "insert", None, "NEW", at(0)),
            (2, "update", "NEW", "FETCHING", at(0)),
            (3, "update", "FETCHING", "FETCHED", at(1200)),
        ],
    )
    out = Output(spark, tmp_path)
    assert_same_rows(out.table("rejected_seeds").read(), [(2, "no url", "malformed")])
    assert out.table("claimed_urls").read().first().url == SITE
