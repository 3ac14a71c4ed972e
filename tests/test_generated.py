"""Tests for inferred outputs: summaries, detected languages, model responses and provenance."""

import math
import os
import re
import tracemalloc
import uuid
from collections import Counter
from datetime import date
from statistics import mean

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import col, inline

from tests.brute_force import pages, request_jobs
from tests.odd_rows import PROSE, SITE, jsonld, page, make_request
from tests.tables import assert_same_rows, write_tables
from trawline import Settings, Source
from trawline.functions import summaries, text_models, trigrams
from trawline.functions.trigrams import BUCKETS
from trawline.operators import languages
from trawline.operators.languages import LanguageDetector
from trawline.plans.descriptions import (
    apply_text_model,
    resolve_descriptions,
    summarize_texts,
)
from trawline.plans.keywords import (
    resolve_keywords,
    tfidf_keywords,
    whole_text_keywords,
)
from trawline.plans.languages import (
    detect_languages,
    fit_language_profiles,
    resolve_languages,
    whole_text_languages,
)
from trawline.plans.pages import infer_page_provenance, main_content
from trawline.settings import ExtractionSettings
from trawline.sources.outputs import Output
from trawline.sources.schemas import SCHEMAS


def extraction(**overrides):
    return Settings().updated({"extraction": overrides})


def letters(text):
    return sum(map(str.isalpha, text or ""))


def cosine_similarity(left, right):
    a, b = [Counter(re.findall(r"[^\W_]+", text.lower())) for text in (left, right)]
    norm_product = math.hypot(*a.values()) * math.hypot(*b.values())
    return sum(a[word] * b[word] for word in a) / norm_product if norm_product else 0


def test_summary_similarity_exceeds_lead_sentence_baseline(spark, crawl, tables):
    rows = {row.doc_id: row for row in summarize_texts(spark, crawl).collect()}
    assert len(rows) == len(tables["documents"])
    summary_scores, baseline_scores = [], []
    for document in tables["documents"]:
        row, sentences = rows[document["doc_id"]], pages.sentences(document["text"])
        assert row.sentence_count == len(sentences)
        assert row.picked == sorted(set(row.picked)) and len(row.picked) == min(
            3, len(sentences)
        )
        selected_text = " ".join(sentences[pos] for pos in row.picked)
        assert row.summary == (pages.snippet(selected_text) if sentences else None)
        if len(sentences) >= 10:
            summary_scores.append(cosine_similarity(selected_text, document["text"]))
            baseline_scores.append(
                cosine_similarity(" ".join(sentences[:3]), document["text"])
            )
    assert mean(summary_scores) >= 1.15 * mean(baseline_scores)


@pytest.mark.parametrize("height", [12, 70, 400, 900])
@pytest.mark.parametrize("themes", [1, 3])
def test_sentence_weights_match_exact_svd(height, themes):
    rng = np.random.default_rng(7)
    sentence_ids = rng.integers(0, height, height * 15)
    term_ids = (rng.zipf(1.5, len(sentence_ids)) + sentence_ids % themes * 40) % 120
    matrix = np.zeros((height, 120))
    np.add.at(matrix, (sentence_ids, term_ids), 1)
    left_vectors, singular_values, _ = np.linalg.svd(matrix, full_matrices=False)
    expected = ((left_vectors * singular_values)[:, :3] ** 2).sum(axis=1)
    actual = summaries._topic_weights(sentence_ids, term_ids, height, 120)
    assert actual == pytest.approx(expected, abs=1e-8 * expected.max())


def test_detects_languages_of_held_out_texts(spark, crawl, tables):
    rows = {row.doc_id: row for row in detect_languages(spark, crawl).collect()}
    assert len(rows) == len(tables["documents"])
    eval_pairs = []
    for document in tables["documents"]:
        row = rows[document["doc_id"]]
        assert row.held_out == (document["doc_id"] % 5 == 0)
        assert row.probabilities == sorted(row.probabilities, reverse=True)
        assert all(0.2 <= probability <= 1 for probability in row.probabilities)
        assert bool(row.languages) == bool(letters(document["text"]))
        if row.held_out and document["lang"] and letters(document["text"]) >= 200:
            eval_pairs.append((document["lang"], row.languages))
    assert mean(label in predicted for label, predicted in eval_pairs) >= 0.95
    assert mean(label == predicted[0] for label, predicted in eval_pairs) >= 0.90
    assert mean(len(predicted) for _, predicted in eval_pairs) <= 1.5


def test_saved_profiles_detect_second_language_in_leading_lines(spark, tmp_path):
    samples = {"aa": "kalo mira sule tano " * 20, "bb": "zwirch pfundt gräx " * 20}
    train_docs = [
        dict(doc_id=n, lang=lang, text=samples[lang]) for n, lang in enumerate(samples)
    ]
    fit_language_profiles(
        spark, write_tables(tmp_path / "fit", documents=train_docs), tmp_path
    )

    texts = [
        "\n \n12\nzwirch pfundt\n" + samples["aa"],
        "kalo\nmira\nsule tano\nzwirch",
    ]
    batch_dir = write_tables(
        tmp_path, documents=[dict(doc_id=n, text=t) for n, t in enumerate(texts)]
    )
    source = Source(batch_dir, {"trigram_counts": f"{tmp_path}/language_profiles"})
    detected_df = detect_languages(spark, source).select("doc_id", "languages")
    assert_same_rows(detected_df, [(0, ["aa", "bb"]), (1, ["aa"])])


def test_detects_hundreds_of_languages_regardless_of_block_size(spark, monkeypatch):
    trigram_by_lang = {f"x{n}": chr(0x4E00 + n) * 3 for n in range(300)}
    rows = [
        (lang, ngram, 50)
        for lang, trigram in trigram_by_lang.items()
        for ngram in (trigram, "abc")
    ]
    counts_df = spark.createDataFrame(rows, SCHEMAS["trigram_counts"])
    texts_df = spark.createDataFrame(
        [(lang, trigram * 9) for lang, trigram in trigram_by_lang.items()],
        ["lang", "text"],
    )

    def detect_with_block_size(block_size):
        monkeypatch.setattr(languages, "LANGUAGES_PER_BLOCK", block_size)
        detected_df = LanguageDetector(counts_df).with_likely(
            texts_df, col("text"), ExtractionSettings()
        )
        return detected_df.select("lang", inline("likely")).collect()

    single_block_rows = detect_with_block_size(1000)
    assert sorted((row.lang, row.language) for row in single_block_rows) == sorted(
        zip(trigram_by_lang, trigram_by_lang)
    )
    assert_same_rows(detect_with_block_size(100), single_block_rows)


@given(st.lists(st.text("aBéΣİ日 \0.1😀", max_size=20), max_size=5), st.integers(1, 9))
def test_bucket_counts_are_independent_of_window_size(texts, window):
    def hash_trigram(trigram):
        return (
            sum(ord(c) * 0x110000**power for c, power in zip(trigram, (2, 1, 0)))
            % BUCKETS
        )

    expected, actual = Counter(), Counter()
    for text_index, text in enumerate(texts):
        words = "".join(c if c.isalpha() else " " for c in text.lower()).split()
        padded = f" {' '.join(words)} "
        expected.update(
            (text_index, hash_trigram(padded[i : i + 3]))
            for i in range(len(padded) - 2)
        )
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(trigrams, "_WINDOW_CHARS", window)
        for text_indices, buckets, counts in trigrams.count_trigram_buckets(texts):
            actual.update(dict(zip(zip(text_indices, buckets), counts)))
    assert actual == expected


def test_scoring_large_text_against_200_languages_uses_bounded_memory():
    weights = (
        np.random.default_rng(0).uniform(-6, -1, (BUCKETS, 200)).astype(np.float32)
    )
    repeats = 5_000_000 // len(PROSE)
    texts = [PROSE, PROSE * 2, "", PROSE * repeats]
    tracemalloc.start()
    (single_scores, double_scores, _, repeated_scores), has_letters = (
        trigrams.sum_trigram_weights(texts, weights)
    )
    peak_bytes = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak_bytes < 30_000_000 and list(has_letters) == [True, True, False, True]
    assert np.array_equal(
        repeated_scores, single_scores + (repeats - 1) * (double_scores - single_scores)
    )


def test_pages_without_declared_languages_fall_back_to_detection(spark, crawl, tables):
    rows = {row.request_id: row for row in resolve_languages(spark, crawl).collect()}
    html_by_id = {
        r["request_id"]: r["html_content"] for r in request_jobs.accepted(tables)
    }
    declared = {
        request_id: list(pages.declared_languages(html_by_id[request_id]))
        for request_id in html_by_id
    }
    trained_languages = {codes[0] for codes in declared.values() if len(codes) == 1}
    assert rows.keys() == declared.keys()
    for request_id, row in rows.items():
        assert row.declared_count == len(declared[request_id])
        if declared[request_id]:
            assert (row.languages, row.method) == (
                declared[request_id][:4],
                "extracted",
            )
        elif row.languages:
            assert row.method == "detected" and set(row.languages) <= trained_languages
        else:
            assert (row.languages, row.method) == (None, "none")
            assert letters(pages.main_content(html_by_id[request_id])) < 200


def test_detector_trained_on_pages_matches_declared_languages(spark, crawl, tmp_path):
    resolved_df = resolve_languages(spark, crawl, tmp_path).filter("declared_count = 1")
    detector = LanguageDetector(Output(spark, tmp_path).table("trigram_counts").read())
    texts_df = resolved_df.join(main_content(spark, crawl), "request_id")
    detected_df = detector.with_likely(texts_df, col("content"), ExtractionSettings())
    eval_rows = [row for row in detected_df.collect() if letters(row.content) >= 200]
    assert mean(row.likely[0].language == row.languages[0] for row in eval_rows) >= 0.85


def test_descriptions_use_highest_priority_available_source(spark, crawl, tables):
    rows = {row.request_id: row for row in resolve_descriptions(spark, crawl).collect()}
    replies = request_jobs.get_latest_replies(tables, "summary")
    for request in request_jobs.accepted(tables):
        row, html = rows.pop(request["request_id"]), request["html_content"]
        assert row.description_length == len(row.description)
        if pages.own_description(html)[0]:
            assert (row.description, row.source) == pages.own_description(html)
        elif reply := pages.snippet(replies.get(row.request_id)):
            assert (row.description, row.source) == (reply, "generated:model")
        else:
            assert row.source == "generated:lsa" and 0 < len(row.description) <= 161
            assert row.description.split()[0].rstrip("…") in pages.main_content(html)
    assert not rows


@pytest.mark.parametrize(
    "mode, expected",
    [
        ("model", ("generated:model", "at, dawn., It, carries,…")),
        ("extractive", ("generated:lsa", "The harbour ferry leaves at…")),
        ("none", (None, None)),
    ],
)
def test_description_mode_and_length_are_configurable(spark, tmp_path, mode, expected):
    settings = extraction(
        description_mode=mode,
        description_chars=30,
        summary_model=text_models.trial_model,
    )
    source = write_tables(tmp_path, extract_requests=[make_request(page())])
    descriptions_df = resolve_descriptions(spark, source, settings)
    assert_same_rows(descriptions_df.select("source", "description"), [expected])


def test_models_generate_only_missing_descriptions_and_keywords(spark, tmp_path):
    def fake_predict(text):
        if "unanswerable" in text:
            raise RuntimeError("out of memory")
        return (
            "1. Ferry, 2. Bread" if "key phrases" in text else " All  about a ferry. "
        )

    def load_model():
        return lambda texts: list(map(fake_predict, texts))

    meta_tags = "<meta name=description content=Own><meta name=keywords content=own>"
    requests = [
        make_request(page(head=meta_tags)),
        make_request(page()),
        make_request(page("<p>unanswerable")),
    ]
    source = write_tables(tmp_path, extract_requests=requests)
    settings = extraction(
        summary_model=load_model, keyword_model=load_model, max_generated_keywords=1
    )
    assert_same_rows(
        resolve_descriptions(spark, source, settings).select("source", "description"),
        [
            ("main_content", "Own"),
            ("generated:model", "All about a ferry."),
            ("generated:lsa", f"{PROSE} unanswerable"),
        ],
    )
    assert_same_rows(
        resolve_keywords(spark, source, settings=settings).select("source", "keywords"),
        [("meta", ["own"]), ("model", ["ferry"]), ("tfidf", ["unanswerable"])],
    )


def test_model_is_loaded_once_per_worker_and_called_in_batches(spark):
    def load_model():
        load_id = f"{os.getpid()} {uuid.uuid4()}"
        return lambda texts: [f"{load_id} {len(texts)}"] * len(texts)

    texts_df = spark.range(2000, numPartitions=40).select(
        col("id").cast("string").alias("text")
    )
    replies = texts_df.select(
        text_models.generate_reply(col("text"), load_model)
    ).collect()
    worker_pids, load_ids, batch_sizes = map(
        set, zip(*[reply.split() for [reply] in replies])
    )
    assert len(load_ids) == len(worker_pids) < 40
    assert max(map(int, batch_sizes)) == text_models.TEXTS_PER_CALL


def test_model_load_error_fails_job(spark, tmp_path):
    source = write_tables(tmp_path, documents=[dict(doc_id=1, text=PROSE)])
    with pytest.raises(Exception, match="no_such_package"):
        apply_text_model(
            spark, source, extraction(summary_model="no_such_package:load")
        ).collect()


def test_new_batches_are_scored_with_saved_document_frequencies(spark, tmp_path):
    texts = ["the ferry", "ferry bread", "", None]
    corpus = [dict(doc_id=n, text=text) for n, text in enumerate(texts)]
    tfidf_keywords(spark, write_tables(tmp_path / "corpus", documents=corpus), tmp_path)

    batch_dir = write_tables(
        tmp_path, documents=[dict(doc_id=9, text="Ferry, ferry, ferry! Island")]
    )
    source = Source(
        batch_dir, {"document_frequencies": f"{tmp_path}/document_frequencies"}
    )
    assert_same_rows(
        tfidf_keywords(spark, source),
        [(9, 1, "ferry", 3 * math.log(4 / 2)), (9, 2, "island", math.log(4 / 1))],
    )


def test_provenance_uses_highest_priority_available_source(spark, tmp_path):
    # The authors and publishers are fictional test data.
    requests = [
        make_request(
            page(
                head="<meta name=author content='Ada Quill'><meta name=pubdate content=19.05.2022>"
                "<meta property=og:site_name content=Gazette>"
                "<meta property=article:section content=Travel>"
                "<meta property=article:tag content=Boats>"
            )
        ),
        make_request(
            page(
                head=jsonld(
                    '{"author": [{"name": "Bo Reed"}], "datePublished": "2021-08-18T22:30:00Z",'
                    ' "publisher": {"name": "Herald"}, "articleSection": ["Local", "Sea"]}'
                )
                + "<meta name=pubdate content=2021-02-30>"
            )
        ),
        make_request(
            page(
                "<p class=post-byline>By Cy O'Hara on March 3rd, 2020<a href=/tag/old%20ports/>",
                "<title>Ferries | Island Post</title>",
            ),
            f"{SITE}/en/category/sea-life/ferries",
        ),
        make_request(
            page(
                "<p>Von Di Müller, Kiel<footer>© 2019-2023 Ferry Works. All rights reserved."
            ),
            f"{SITE}/news/2019/7/04/ferries",
        ),
        make_request(
            page(
                "<p>By the way, no byline.<p>Published 5 Jan 2018<p>Filed under: Coast"
                "<p>Tags: tides, fog<nav><a href=/tag/everything>all</a></nav>"
            ),
            "http://WWW.odd.example",
        ),
        make_request(None, None),
    ]
    provenance_df = infer_page_provenance(
        spark, write_tables(tmp_path, extract_requests=requests)
    )
    rows = provenance_df.orderBy("request_id").collect()
    assert [(row.author, row.author_source) for row in rows] == [
        ("Ada Quill", "declared"),
        ("Bo Reed", "jsonld"),
        ("Cy O'Hara", "byline"),
        ("Di Müller", "text"),
        (None, None),
        (None, None),
    ]
    assert [(row.date, row.date_source) for row in rows] == [
        (date(2022, 5, 19), "declared"),
        (date(2021, 8, 18), "jsonld"),
        (date(2020, 3, 3), "byline"),
        (date(2019, 7, 4), "url"),
        (date(2018, 1, 5), "text"),
        (None, None),
    ]
    assert [(row.site_name, row.categories, row.tags) for row in rows] == [
        ("Gazette", ["travel"], ["boats"]),
        ("Herald", ["local", "sea"], []),
        ("Island Post", ["sea life"], ["old ports"]),
        ("Ferry Works", ["news"], []),
        ("odd.example", ["coast"], ["tides", "fog"]),
        (None, [], []),
    ]


def test_whole_text_keywords_count_terms_beyond_prefix(spark, tmp_path):
    documents = [
        {"doc_id": 1, "text": ". " * 3000 + "ferry quay"},
        {"doc_id": 2, "text": "ferry"},
    ]
    source = write_tables(tmp_path, documents=documents)
    rare_idf = math.log(3)
    common_idf = math.log(1.5)
    expected = [
        (1, 1, "quay", rare_idf),
        (1, 2, "ferry", common_idf),
        (2, 1, "ferry", common_idf),
    ]
    assert_same_rows(whole_text_keywords(spark, source), expected)
    assert_same_rows(tfidf_keywords(spark, source), [(2, 1, "ferry", rare_idf)])


def test_whole_text_languages_score_text_beyond_prefix(spark, tmp_path):
    english = "the ferry leaves at dawn "
    german = "die Fähre legt früh ab "
    documents = [
        {"doc_id": 1, "text": english, "lang": "en"},
        {"doc_id": 2, "text": german, "lang": "de"},
        {"doc_id": 5, "text": "1\n2\n3\n" + english * 900 + german * 9000},
    ]
    source = write_tables(tmp_path, documents=documents)
    assert whole_text_languages(spark, source).filter("held_out").first().languages == [
        "de"
    ]
    assert detect_languages(spark, source).filter("held_out").first().languages == [
        "en"
    ]
