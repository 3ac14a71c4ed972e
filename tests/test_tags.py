"""Tests that start tag extraction in Spark matches the tokenizer. All test pages are synthetic."""

import random
import re
import time

import pytest
from pyspark.sql.functions import col

from tests.odd_rows import jsonld, page, make_request
from tests.tables import assert_same_rows, write_tables
from tests.test_scale import JOBS, get_executed_plan
from trawline.functions.markup import Needs
from trawline.functions.selectors import first_value
from trawline.functions.tags import start_tags, extract_start_tags
from trawline.functions.tokens import parse_attributes, tokenize
from trawline.operators.pages import parse_pages

HTML_FRAGMENTS = [
    *"< </ > /> = =' ' \" =\" / <a <A <abbr <meta <p <br> </a> <!-- --> --!> <! <? x é".split(),
    *"href HREF name &amp; &copy &copy= &#65 &#x1F600; &notit; &#0; & <script <script>".split(),
    *"<style> </script> </SCRIPT </style> <title> <title/> </title> <textarea> </textarea>".split(),
    *(" ", " ", " ", ">", ">", "<a ", "<meta ", "\r\n", "\r", "\t", "\0"),
]


def extract_tags_with_tokenizer(html, tag_names):
    for raw_tag, raw_source, _, slash, tag, source, _ in tokenize(html):
        name = (raw_tag or tag or "").lower()
        if name and not slash and (tag_names is None or name in tag_names):
            yield name, parse_attributes(raw_source or source or "")


def extract_tags_with_spark(spark, pages, tag_names):
    pages_df = spark.createDataFrame([[html] for html in pages], "html string")
    raw_tags_df = pages_df.select(
        extract_start_tags(col("html"), tag_names).alias("tags")
    )
    parsed_rows = raw_tags_df.select(start_tags("tags")).collect()
    return [[(tag.tag, tag.attrs) for tag in tags] for [tags] in parsed_rows]


@pytest.mark.parametrize("names", [{"a", "meta"}, {"script", "title"}, None])
def test_spark_tags_match_tokenizer_on_random_html(spark, names):
    rng = random.Random(3)
    pages = [
        "".join(rng.choices(HTML_FRAGMENTS, k=rng.randrange(60))) for _ in range(4000)
    ]
    for html, tags in zip(
        pages, extract_tags_with_spark(spark, pages, names), strict=True
    ):
        assert tags == list(extract_tags_with_tokenizer(html, names)), html


def test_pathological_html_does_not_overflow_stack_or_take_quadratic_time(spark):
    fragments = ["<div>a", "<a b='", "<script><!--", "<", "<a href=x>", "<!-- -- >"]
    pages = [fragment * (300_000 // len(fragment)) for fragment in fragments]
    pages += ["<script><!--" + "<script></script>" * 20_000 + "--></script><a>"]
    pages += ["<a " + "".join(f"n{n % 20_000}={n} " for n in range(40_000)) + ">"]
    start_time = time.monotonic()
    actual = extract_tags_with_spark(spark, [None, *pages], {"a"})
    assert time.monotonic() - start_time < 30
    assert actual == [
        list(extract_tags_with_tokenizer(html, {"a"})) for html in ["", *pages]
    ]


def test_titles_are_decoded_once_and_hidden_tags_are_skipped(spark, tmp_path):
    head = "<!-- <title>no</title> --><TITLE> a&amp;lt;\r\n<b> &copy 1</title><title>second</title>"
    body = "<script>'<a href=no>'</script><p title='<a href=no>'><A\nHREF='?a&copy=1&amp;b'><a>"
    source = write_tables(
        tmp_path, extract_requests=[make_request(page(body, head)), make_request(None)]
    )
    result_df = JOBS["page_tags"](spark, source).select("title", "hrefs")
    assert_same_rows(result_df, [("a&lt; <b> © 1", ["?a&copy=1&b"]), (None, [])])


def test_selector_without_tag_name_matches_any_element(spark):
    pages_df = spark.createDataFrame(
        [["<p>a<span itemprop=author content=Ann>"]], "html string"
    )
    selectors = ("[itemprop=author]@content",)
    result_df = parse_pages(pages_df, Needs(selectors=selectors)).select(
        first_value(selectors)
    )
    assert_same_rows(result_df, [["Ann"]])


@pytest.mark.parametrize("job", ["page_tags", "meta_keywords", "extract_emails"])
def test_tag_only_jobs_scan_pages_once_without_python_udfs(spark, crawl, job):
    plan = get_executed_plan(JOBS[job](spark, crawl))
    assert "Python" not in plan and plan.count(r"(?s)\G") == 1


def test_only_jsonld_blocks_are_passed_to_python_udf(spark, tmp_path):
    ignored_html = (
        f"""<!--{jsonld('{"@type": "No"}')}--><script>{{"@type": "No"}}</script>"""
    )
    html = page(
        ignored_html
        + jsonld('[{"@type": "A&amp;"},\r\n1]', "{broken", '{"@type": "B"}')
    )
    items_df = JOBS["jsonld_items"](
        spark, write_tables(tmp_path, extract_requests=[make_request(html)])
    )
    assert re.findall(
        r"EvalPython \[\w+\((\w+)#\d+\)", get_executed_plan(items_df)
    ) == ["jsonld_blocks"]
    assert_same_rows(items_df.select("pos", "item_type"), [(0, "A&amp;"), (1, "B")])
