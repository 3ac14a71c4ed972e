"""Fuzz tests comparing column expressions with pure-Python references on edge-case strings."""

import random
import re
from collections import Counter
from html import unescape

import pyarrow as pa
from pyspark.sql.functions import array, col, lower

from tests.brute_force import contacts, pages
from tests.brute_force import urls as plain_urls
from trawline.functions import arrays, keywords, robots, text, urls
from trawline.functions.contacts import ANCHOR_NEEDS, emails
from trawline.functions.entities import decode_entities
from trawline.operators.pages import parse_pages

URL_PIECES = [*"/ / / . .. a B ? & = ; # : @ sid=1 _ga=2 :80".split(), " "]


def random_strings(tokens, prefixes=("",), seed=0):
    rng = random.Random(seed)
    return [
        rng.choice(prefixes) + "".join(rng.choices(tokens, k=rng.randrange(12)))
        for _ in range(4000)
    ]


def evaluate(spark, expr_fn, *columns):
    df = spark.createDataFrame(
        pa.table({f"c{i}": values for i, values in enumerate(columns)})
    )
    return [row[0] for row in df.select(expr_fn(*map(col, df.columns))).collect()]


def assert_matches_reference(spark, expr_fn, reference_fn, *columns):
    for args, actual in zip(
        zip(*columns), evaluate(spark, expr_fn, *columns), strict=True
    ):
        assert actual == reference_fn(*args), args


def test_resolve_url_matches_reference(spark):
    bases = random_strings(
        URL_PIECES, ["http://h", "http://h/b/c/", "//h/", "h.example/"], seed=1
    )
    links = random_strings(URL_PIECES, ["", "", "", "//g", "https:", "../"])
    assert_matches_reference(spark, urls.resolve_url, plain_urls.resolve, bases, links)


def test_resolve_url_handles_very_long_path(spark):
    link = "a/" * 200_000 + "../" * 199_999 + "b"
    assert evaluate(spark, urls.resolve_url, ["http://h/"], [link]) == ["http://h/a/b"]


def test_host_parsing_and_web_url_check_match_reference(spark):
    samples = random_strings(
        [*URL_PIECES, "[::1]", "\xa0"], ["http://", "HTTPS://", "x+y://", "http:"]
    )
    assert_matches_reference(spark, urls.parsed_host, plain_urls.host, samples)
    assert_matches_reference(spark, urls.is_web_url, plain_urls.is_web, samples)


def test_registered_domain_uses_longest_matching_suffix(spark):
    hosts = ["a.b.K12.ca.us", "a.b.ca.us", "a.b.us", "ca.us", "10.0.0.1"]
    actual = evaluate(
        spark, lambda h: urls.registered_domain(h, ["ca.us", "k12.ca.us"]), hosts
    )
    assert actual == ["b.k12.ca.us", "b.ca.us", "b.us", "ca.us", "10.0.0.1"]


def test_detects_repeated_path_segments(spark):
    def has_repeated_segment(url):
        return any(
            n >= 3 for s, n in Counter(plain_urls.split(url)[2].split("/")).items() if s
        )

    samples = random_strings("/ /a /a /ab b ?".split(), ["http://a"])
    assert_matches_reference(
        spark,
        lambda url: urls.has_repeated_segment(url, 3),
        has_repeated_segment,
        samples,
    )


def test_url_rewriting_and_normalization_are_idempotent(spark):
    samples = random_strings(URL_PIECES, ["HTTP://Host/", "https://h:443?"])
    for transform in (urls.rewrite_url, urls.normalize_url):
        first_pass = evaluate(spark, transform, samples)
        assert (
            first_pass != samples
            and evaluate(spark, transform, first_pass) == first_pass
        )


def test_robots_wildcards_match_reference(spark):
    def matches_rule(rule, target):
        rules = robots.sort_rules_by_precedence(array(rule), array(rule))
        return robots.find_matching_rule(rules, target).isNotNull()

    def reference_matches_rule(rule, target):
        pattern = ".*".join(map(re.escape, rule.removesuffix("$").split("*")))
        return bool((re.fullmatch if rule.endswith("$") else re.match)(pattern, target))

    rules = [rule[:6] for rule in random_strings("aé**$", ["/", "*"])]
    assert_matches_reference(
        spark,
        matches_rule,
        reference_matches_rule,
        rules,
        random_strings("aaé$", ["/"], seed=1),
    )


def test_decode_entities_matches_html_unescape(spark):
    named_tokens = "& & ; amp lt not in copy Aacute hellip x é"
    numeric_tokens = (
        "&# &#233 &#x1F600; &#0; &#128; &#x81; &#xD800; &#99999999999999999999;"
    )
    samples = random_strings([*named_tokens.split(), *numeric_tokens.split()])
    assert_matches_reference(spark, decode_entities, unescape, samples)


def test_snippet_matches_reference(spark):
    samples = random_strings([". ", ".", " ", "\n\xa0", "x" * 79, "\U0001f600" * 40])
    assert_matches_reference(
        spark, lambda column: text.snippet(column, 160), pages.snippet, samples
    )


def test_keyword_cleaning_matches_reference(spark):
    samples = random_strings([*",;|\n\t•·-_ .):+1É\xa0", "the", "ab", "۲"])
    cleaned = evaluate(
        spark, lambda column: keywords.clean_keywords(array(column)), samples
    )
    assert cleaned == [pages.clean_keywords([sample]) for sample in samples]
    assert_matches_reference(
        spark,
        lambda c: keywords.clean_model_keywords(c, 12),
        pages.clean_reply,
        samples,
    )


def test_extracts_emails_after_very_long_words(spark):
    samples = random_strings("@ @ . .co a b- 1 % é".split())
    html_table = pa.table(
        {"html": [*samples, "x" * 900_000 + " word" * 20_000 + " a@b.cc"]}
    )
    rows = (
        parse_pages(spark.createDataFrame(html_table), ANCHOR_NEEDS)
        .select(emails())
        .collect()
    )
    assert [row[0] for row in rows] == [*map(contacts.emails, samples), ["a@b.cc"]]


def test_array_value_counts_and_deduplication_match_reference(spark):
    lists = [list(sample) for sample in random_strings("abAB")]
    assert_matches_reference(
        spark, arrays.tally, lambda items: sorted(Counter(items).items()), lists
    )

    def deduplicate_ignore_case(items):
        keys = [item.lower() for item in items]
        return [item for i, item in enumerate(items) if keys.index(item.lower()) == i]

    assert_matches_reference(
        spark,
        lambda items: arrays.distinct_by(items, lower),
        deduplicate_ignore_case,
        lists,
    )
