"""Tests that expensive transforms run on exactly the selected rows, for any number of passes."""

from pathlib import Path

import pytest
from pyspark.sql.functions import col, md5

from tests.odd_rows import RENDERED_PROSE, SITE, page, make_rendering, response
from tests.tables import assert_same_rows, write_tables
from tests.test_scale import get_executed_plan
from trawline import PAGE_LIMITS
from trawline.cluster.scratch import materialize
from trawline.functions import markup
from trawline.operators import selection
from trawline.operators.selection import with_row_position, transform_selected_rows
from trawline.plans.index import RecordBuilder, get_latest_fetch_ids
from trawline.sources.inputs import read_table
from trawline.sources.outputs import Output


@pytest.fixture(scope="module")
def wide_rows(spark):
    df = spark.range(3000, numPartitions=3).withColumn(
        "body", md5(col("id").cast("string"))
    )
    return with_row_position(materialize(df))


@pytest.mark.parametrize("words_per_pass, passes", [(1000, 1), (40, 2), (10, 6)])
def test_transforms_only_selected_rows(wide_rows, monkeypatch, words_per_pass, passes):
    monkeypatch.setattr(selection, "WORDS_PER_PASS", words_per_pass)
    selected_df = wide_rows.filter("pmod(hash(id), 3) = 0")
    plans = []
    result_df = transform_selected_rows(
        selected_df, lambda df: plans.append(get_executed_plan(df)) or df, wide_rows
    )
    assert_same_rows(result_df, selected_df.select("id", "body"))
    assert len(plans) == passes and not [plan for plan in plans if " Exchange" in plan]


def test_skips_files_without_selected_rows(spark):
    input_df = with_row_position(materialize(spark.range(200, numPartitions=2)))
    selected_df = materialize(input_df.filter("id IN (63, 64)"))
    second_file = Path(max(input_df.inputFiles()).removeprefix("file://"))
    second_file.write_bytes(b"made unreadable for the test")
    assert_same_rows(
        transform_selected_rows(selected_df, lambda df: df, input_df), [[63], [64]]
    )


def test_supports_non_file_sources_and_empty_selection(spark):
    input_df = with_row_position(spark.range(100).union(spark.range(100)))
    assert_same_rows(
        transform_selected_rows(input_df.filter("id = 7"), lambda df: df, input_df),
        [[7]] * 2,
    )
    assert transform_selected_rows(
        input_df.filter("id < 0"), lambda df: df, input_df
    ).isEmpty()


def test_selected_pages_and_latest_renderings_are_parsed_once(
    spark, tmp_path, monkeypatch
):
    urls = [f"{SITE}/{n}" for n in range(10)]
    fetches = [
        response(url, page(), seconds=second) for url in urls for second in range(3)
    ]
    renderings = [
        make_rendering(url, f"<p>{RENDERED_PROSE}")
        for url in [*urls[:4], f"{SITE}/other"]
    ] * 2
    source = write_tables(tmp_path, responses=fetches, rendered_pages=renderings)
    log_path = tmp_path / "parses"
    original_outline = markup.Outline

    def spy_outline(html, is_wanted):
        with log_path.open("a") as log_file:
            log_file.write("x")
        return original_outline(html, is_wanted)

    monkeypatch.setattr(markup, "Outline", spy_outline)
    responses_df = read_table(spark, source, "responses")
    selected_df = get_latest_fetch_ids(responses_df).filter(col("url").isin(urls[2:8]))
    builder = RecordBuilder(source, Output(spark, tmp_path), PAGE_LIMITS)
    method_counts_df = (
        builder.drafts(responses_df, selected_df).groupBy("method").count()
    )
    assert_same_rows(
        method_counts_df, [("main_content", 4), ("rendered+main_content", 2)]
    )
    assert len(log_path.read_text()) == 6 + 2
