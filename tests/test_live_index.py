"""Tests that streaming indexing parses each page once and uses all available cores."""

from pathlib import Path

from tests.odd_rows import RENDERED_PROSE, PROSE, SITE, page, make_rendering, response
from tests.streams import FINAL_RUN_SETTINGS, StreamInputDir
from tests.tables import assert_same_rows, write_tables
from tests.test_scale import write_part_files
from trawline.cluster import parallel
from trawline.cluster.scratch import get_checkpoint_dir
from trawline.functions import markup
from trawline.operators.enrichment import union_raw_and_rendered
from trawline.plans.index import RecordBuilder
from trawline.settings import ExtractionSettings
from trawline.sources.inputs import read_table
from trawline.sources.outputs import Output
from trawline.streaming.index import stream_index_pages


def test_bounded_stream_parses_each_page_once(spark, tmp_path, monkeypatch):
    stream_input = StreamInputDir(tmp_path, "responses")
    updated_html = f"<p>{RENDERED_PROSE}"
    a, b, c = [f"{SITE}/{name}" for name in "abc"]
    stream_input.add(
        [response(a, page()), response(b, page())], [response(c, code=404)]
    )
    stream_input.add(
        [
            response(a, updated_html, seconds=20),
            response(b, updated_html, seconds=0),
            response(c, page()),
        ]
    )
    parse_log = tmp_path / "parses"
    original_outline = markup.Outline

    def spy_outline(html, is_wanted):
        with parse_log.open("a") as log_file:
            log_file.write("x")
        return original_outline(html, is_wanted)

    monkeypatch.setattr(markup, "Outline", spy_outline)
    index_df = stream_index_pages(
        spark, stream_input.source, tmp_path, FINAL_RUN_SETTINGS
    )
    assert_same_rows(
        index_df.select("url", "text"), [(a, RENDERED_PROSE), (b, PROSE), (c, PROSE)]
    )
    first_snapshot_df = Output(spark, tmp_path).table("search_index").read("index-0")
    assert_same_rows(first_snapshot_df.select("url", "text"), [(a, PROSE), (b, PROSE)])
    assert len(parse_log.read_text()) == 5
    assert not list(Path(get_checkpoint_dir(spark)).glob("drafts-*"))


def test_micro_batches_reuse_parsed_rendered_pages(spark, tmp_path, monkeypatch):
    a, b = f"{SITE}/a", f"{SITE}/b"
    rendered = [
        make_rendering(a, page()),
        make_rendering(a, f"<p>{RENDERED_PROSE}", millis=2),
    ]
    stream_input = StreamInputDir(
        tmp_path, "responses", write_tables(tmp_path / "in", rendered_pages=rendered)
    )
    stream_input.add(
        [response(a, page())], [response(a, page(), seconds=20), response(b, page())]
    )
    parse_log = tmp_path / "parses"
    original_outline = markup.Outline
    original_versions = RecordBuilder.versions
    versions_calls = []

    def spy_outline(html, is_wanted):
        with parse_log.open("a") as log_file:
            log_file.write("r" if RENDERED_PROSE in html else "p")
        return original_outline(html, is_wanted)

    def spy_versions(*args):
        versions_calls.append(args)
        return original_versions(*args)

    monkeypatch.setattr(markup, "Outline", spy_outline)
    monkeypatch.setattr(RecordBuilder, "versions", spy_versions)
    index_df = stream_index_pages(
        spark, stream_input.source, tmp_path, FINAL_RUN_SETTINGS
    )
    assert_same_rows(index_df.select("url", "text"), [(a, RENDERED_PROSE), (b, PROSE)])
    first_snapshot_df = Output(spark, tmp_path).table("search_index").read("index-0")
    assert_same_rows(first_snapshot_df.select("url", "text"), [(a, RENDERED_PROSE)])
    assert (sorted(parse_log.read_text()), len(versions_calls)) == (list("pppr"), 2)


def test_indexes_duplicates_and_pages_without_url_or_body(spark, tmp_path):
    stream_input = StreamInputDir(tmp_path, "responses")
    a = f"{SITE}/a"
    b = f"{SITE}/b"
    stream_input.add([*[response(a, page())] * 2, response(None, page()), response(b)])
    stream_input.add([response(a, f"<p>{RENDERED_PROSE}", seconds=20)] * 2)
    index_df = stream_index_pages(
        spark, stream_input.source, tmp_path, FINAL_RUN_SETTINGS
    )
    assert_same_rows(
        index_df.select("url", "text"), [(a, RENDERED_PROSE), (None, PROSE), (b, "")]
    )
    read_batch_output = Output(spark, tmp_path).table("search_index").written
    assert_same_rows(
        read_batch_output("index-0").select("url"), [[a], [a], [None], [b]]
    )
    assert_same_rows(read_batch_output("index-1").select("url"), [[a], [a]])


def test_single_response_file_uses_all_cores_in_union_with_rendered_pages(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(parallel, "_MIN_BYTES_PER_TASK", 0)
    urls = [f"{SITE}/{n}" for n in range(100)]
    write_part_files(
        tmp_path, "rendered_pages", [make_rendering(url, page()) for url in urls]
    )
    source = write_tables(tmp_path, responses=[response(url, page()) for url in urls])
    input_dfs = [
        read_table(spark, source, name) for name in ("responses", "rendered_pages")
    ]
    pages_df = union_raw_and_rendered(*input_dfs, ExtractionSettings()).selectExpr(
        "fetch_id", "spark_partition_id()"
    )
    partition_ids = {
        partition_id for fetch_id, partition_id in pages_df.collect() if fetch_id
    }
    assert len(partition_ids) == spark.sparkContext.defaultParallelism
