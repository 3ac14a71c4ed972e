"""Tests for browser-compatible parsing of malformed HTML. All test pages are synthetic."""

import time

import pytest
from hypothesis import given
from hypothesis import strategies as st

from trawline.functions.outline import Outline
from trawline.functions.tokens import parse_attributes


def blocks(html):
    outline = Outline(html)
    paths = [" ".join(path[1:]) for path in outline.ancestors()]
    return [(path, text) for path, (text, _) in zip(paths, outline.blocks)]


@pytest.mark.parametrize(
    "html, expected",
    [
        ("<p>a<div>b</div>c</p>d", [("p", "a"), ("div", "b"), ("", "c"), ("", "d")]),
        (
            "<ul><li>a<ul><li>b</ul><li>c",
            [("ul li", "a"), ("ul li ul li", "b"), ("ul li", "c")],
        ),
        ("<li><div>a<li>b", [("li div", "a"), ("li", "b")]),
        ("<h1>a<h2>b</h1>c", [("h1", "a"), ("h2", "b"), ("", "c")]),
        (
            "<table><td>a<tr><th>b</table>c",
            [("table tr td", "a"), ("table tr th", "b"), ("", "c")],
        ),
        ("<div><table><td>a</div>b", [("div table tr td", "ab")]),
        ("<td>a</td><tr>b</div>c</body></html>d", [("", "abcd")]),
        ("<b><p>a</b>b</p><span><div>c</span>d", [("p", "ab"), ("div", "cd")]),
        ("<form>a<form>b</form>c", [("form", "ab"), ("", "c")]),
        ("<form><div>a</form>b</div>c", [("form div", "ab"), ("", "c")]),
        ("<form><p>a</form>b", [("form p", "a"), ("", "b")]),
        (
            "<table><tr><td>a</td></tr><p>b</p></table>",
            [("p", "b"), ("table tr td", "a")],
        ),
        (
            "a<table>b<tr><i>c<td>d</table>e",
            [("", "abc"), ("table tr td", "d"), ("", "e")],
        ),
        (
            "<table><tr></tr><table><td>a</table><p>b",
            [("table tr td", "a"), ("p", "b")],
        ),
        ("<table><td><table><td>a", [("table tr td table tr td", "a")]),
        ("<table><form><td>a</form>b", [("table tr td", "ab")]),
        ("<head><template><div>a</div></template><title>b</title>c", [("", "c")]),
        ("a<template><table><td>b</template>c", [("", "ac")]),
        (f"&#{'9' * 5000};&#{'0' * 5000}65;", [("", "\N{REPLACEMENT CHARACTER}A")]),
        ("<svg><title/><path/></svg><p>a", [("p", "a")]),
        ("<div/>a</br>b", [("div", "a b")]),
        ("<body>a<noscript><p>b</p></noscript>c", [("", "ac")]),
        ("<noscript><p>a</p></noscript><title>b</title>c", [("", "c")]),
        ("<title>a<p>b</TITLE ><textarea><p>&lt;</textarea>", [("", "<p><")]),
        ("<script>'</scripts><p>'</script>a<style>b", [("", "a")]),
        ("<script><!-- write('<script></script>'); x(); --></script>a", [("", "a")]),
        ("<script><!-- x(); </script>a", [("", "a")]),
        ("a<!-->b<!-- <p> --!>c<?php x ?>d<![CDATA[x]]>e</ x>f</>g", [("", "abcdefg")]),
        ("1 < 2 <3 <p title='>'>a<a href='b>c", [("", "1 < 2 <3"), ("p", "a")]),
        ("&amp;lt;&nbsp;&copy 1&#x80;&bogus;\0\x1f", [("", "&lt; © 1€&bogus;\x1f")]),
        ("\ufeff<title>a</title>b", [("", "b")]),
    ],
    ids=lambda value: value[:40] if isinstance(value, str) else "",
)
def test_blocks(html, expected):
    assert blocks(html) == expected


@pytest.mark.parametrize(
    "html, expected",
    [
        ("<p>a <a>b c</a> d", [2]),
        ("<p><a>b<p>cd</a>e", [1, 2]),
        ("<table><td><a>b<td>c", [1, 0]),
    ],
)
def test_unclosed_link_extends_to_end_of_cell(html, expected):
    assert [link_chars for _, link_chars in Outline(html).blocks] == expected


@pytest.mark.parametrize(
    "source, expected",
    [
        (' A = 1 a=2 b c=\'x "y\' d=""/', {"a": "1", "b": "", "c": 'x "y', "d": ""}),
        (" href=/a/b/", {"href": "/a/b/"}),
        (
            " href='?a&copy=1&amp;amp;&copy &#64;&notit'",
            {"href": "?a&copy=1&amp;© @&notit"},
        ),
    ],
)
def test_attributes(source, expected):
    assert parse_attributes(source) == expected


def test_parses_deeply_nested_html():
    [(path, text)] = blocks(
        "<div>" * 600 + "<noscript><p>a</p></noscript><nav><ul><li>b"
    )
    assert (path, text) == ("div " * 600 + "nav ul li", "b")


@pytest.mark.parametrize(
    "piece",
    [
        "<div>a",
        "<b></i>",
        "<a b='",
        "<script><!--",
        "<li><ul>",
        "<b></p>",
        "<form><b></form>",
    ],
)
def test_pathological_html_does_not_take_quadratic_time(piece):
    start_time = time.process_time()
    Outline(piece * (300_000 // len(piece)))
    assert time.process_time() - start_time < 5


TAGS = "a b p div li ul table tr td tbody form h1 dd button br".split()


@given(
    st.lists(
        st.sampled_from(["x", *[f"<{s}{tag}>" for tag in TAGS for s in ("", "/")]])
    )
)
def test_arbitrary_nesting_does_not_drop_or_duplicate_text(fragments):
    outline = Outline("".join(fragments))
    assert "".join(block[0] for block in outline.blocks).count("x") == fragments.count(
        "x"
    )
    for *_, first_text, end_text, first_block, end_block in outline.elements:
        assert first_text <= end_text <= len(outline.texts)
        assert first_block <= end_block <= len(outline.blocks)
