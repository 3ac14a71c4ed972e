"""Test that backfill derives missing fields from each record's text and preserves other fields."""

import math
import re
from collections import Counter

from tests.odd_rows import PROSE
from tests.streams import stopping
from tests.tables import assert_same_rows, at, plain, write_tables
from trawline.functions.keywords import STOP_WORDS
from trawline.operators.backfill import GENERATED_FIELDS
from trawline.plans.index import backfill_index_fields
from trawline.sources.outputs import Output


def is_blank(value):
    values = value if isinstance(value, list) else [value]
    return not any(str(item or "").strip() for item in values)


def top_terms(texts):
    tokens_by_url = {
        url: re.findall(r"[^\W_]+", text.lower()) for url, text in texts.items()
    }
    term_freqs = {
        url: Counter(w for w in tokens if 2 <= len(w) <= 100 and w not in STOP_WORDS)
        for url, tokens in tokens_by_url.items()
    }
    doc_freqs = Counter(term for tf in term_freqs.values() for term in tf)

    def select_top_terms(tf):
        scores = {
            term: n * math.log((len(texts) + 1) / doc_freqs[term])
            for term, n in tf.items()
        }
        return sorted(scores, key=lambda term: (-scores[term], term))[:12]

    return {url: select_top_terms(tf) for url, tf in term_freqs.items()}


def test_backfill_fills_only_missing_fields_and_detects_languages(
    spark, tables, tmp_path
):
    records = [dict(row) for row in tables["search_index"]]
    held_out = {}
    for row in records[::4]:
        held_out[row["url"]], row["languages"] = row["languages"], [None, " "]
    blank_fields = dict(description=" ", keywords=[""], company_id="", indexed_at=at(0))
    records += [
        dict.fromkeys(records[0]) | blank_fields | dict(url=url, text=text)
        for url, text in {
            "long": f"{PROSE} " * 400 + "zeppelin " * 3000,
            "short": f" {'x' * 49} ",
            "no words": "-" * 60,
        }.items()
    ]
    actual = backfill_index_fields(
        spark, write_tables(tmp_path, search_index=records)
    ).collect()
    actual = {row.url: row for row in actual}
    corpus = {
        r["url"]: r["text"] for r in records if len((r["text"] or "").strip()) >= 50
    }
    terms = top_terms(corpus)

    assert len(actual) == len(records) and actual["long"].keywords[0] == "zeppelin"
    for before in records:
        url, after, expected = before["url"], actual[before["url"]], dict(before)
        missing = {
            name for name, value in before.items() if url in corpus and is_blank(value)
        }
        has_letters = any(map(str.isalpha, before["text"] or ""))
        can_fill = {"keywords": terms.get(url), "languages": has_letters}
        missing = {name for name in missing if can_fill.get(name, True)}
        assert list(after[-3:]) == [name in missing for name in GENERATED_FIELDS]
        fill_values = dict(company_id=url, keywords=terms.get(url))
        fill_values |= dict(description=after.description, languages=after.languages)
        expected |= {
            name: value for name, value in fill_values.items() if name in missing
        }
        assert plain(after[:-3]) == plain(expected)

    train_labels = [
        r["languages"]
        for r in records
        if r["url"] in corpus and r["url"] not in held_out
    ]
    eval_urls = [
        url for url in corpus if held_out.get(url) and held_out[url] in train_labels
    ]
    correct_urls = [
        url for url in eval_urls if actual[url].languages[0] in held_out[url]
    ]
    assert len(correct_urls) >= 0.85 * len(eval_urls) > 0


def test_in_place_backfill_preserves_extra_columns_and_recovers_from_failure(
    spark, tmp_path
):
    record = dict(url="a", text=PROSE, languages=["En"], indexed_at=at(0))
    original_df = spark.read.parquet(
        write_tables(tmp_path / "in", search_index=[record])
    )
    index = Output(spark, tmp_path).table("search_index")
    index.publish(original_df.withColumn("author", original_df.url))
    with stopping("search_index", version=2):
        backfill_index_fields(spark, tmp_path, tmp_path)
    assert_same_rows(index.read().drop("author"), original_df)

    for expect_filled in (True, False):
        backfilled_df = backfill_index_fields(spark, tmp_path, tmp_path)
        assert backfilled_df.first()[-3:] == (expect_filled, expect_filled, False)
    assert index.read().select("description", "company_id", "author").first() == (
        PROSE,
        "a",
        "a",
    )
