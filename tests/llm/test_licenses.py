"""Test detection of all license name occurrences and fuzzy matching of edited license texts."""

import re

import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from tests.llm.brute_force import LOWER_ASCII
from tests.tables import assert_same_rows
from trawline.llm.license_texts import NOTICES
from trawline.llm.licenses import LicenseScanner, scan_licenses
from trawline.llm.queries import license_report
from trawline.llm.suffix_automaton import SuffixAutomaton
from trawline.llm.tables import SCHEMAS, get_table_path

PHRASES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}
SCANNER = LicenseScanner()
TOKENS = st.lists(st.integers(0, 2), max_size=12)


def spans(text):
    return SCANNER.scan(pa.array([text])).to_pylist()[0]["spans"]


def expected_base_report(doc_id, text):
    words = re.findall(
        r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(LOWER_ASCII)
    )
    hits = [
        (start, label)
        for phrase, label in zip(map(str.split, PHRASES), PHRASES.values(), strict=True)
        for start, word in enumerate(words)
        if word == phrase[0] and words[start : start + len(phrase)] == phrase
    ]
    starts = [start for start, _ in hits]
    labels = ",".join(sorted({label for _, label in hits}))
    return (
        doc_id,
        len(words),
        len(hits),
        min(starts, default=None),
        max(starts, default=None),
        labels,
    )


@given(st.lists(TOKENS, max_size=4), TOKENS)
def test_suffix_automaton_finds_longest_match_and_end_positions(sequences, text):
    automaton = SuffixAutomaton(sequences)

    def find_ends(pattern):
        positions = [
            (n, end)
            for n, seq in enumerate(sequences)
            for end in range(1, len(seq) + 1)
        ]
        return [
            (n, end)
            for n, end in positions
            if sequences[n][:end][-len(pattern) :] == pattern
        ]

    for end, (state, length) in enumerate(automaton.matches(text), 1):
        assert length == max(
            (end - i for i in range(end) if find_ends(text[i:end])), default=0
        )
        assert not length or sorted(automaton.ends[state]) == find_ends(
            text[end - length : end]
        )


@pytest.mark.parametrize("notice", NOTICES, ids=lambda notice: notice.label)
def test_reflowed_and_edited_notice_is_labeled_correctly(notice):
    words = re.findall(r"\w+", notice.text.upper())
    edited_words = [
        "altered wording" if i % 13 == 8 else word for i, word in enumerate(words)
    ]
    for body, min_coverage in ((words, 1), (edited_words, 0.85)):
        matched_spans = spans("two words\n# " + "\n# ".join(body) + " import os")
        [span] = [
            span for span in matched_spans if span["end_word"] - span["first_word"] > 8
        ]
        assert (span["label"], span["first_word"]) == (notice.label, 2)
        assert min_coverage <= span["coverage"] <= 1


def test_scattered_or_reordered_fragments_do_not_match():
    words = next(notice.text for notice in NOTICES if notice.label == "mit").split()
    fragments = [
        " ".join(words[start : start + 6]) for start in range(0, len(words), 6)
    ]
    assert spans(" ".join(reversed(fragments))) == []
    assert spans((" filler" * 30 + " ").join(fragments)) == []


def test_corpus_report_with_edge_case_rows(spark, rows_of, tmp_path):
    edge_cases = [
        None,
        "",
        "…",
        "mit",
        "license",
        "MIT_License",
        "MIT\xa0License",
        "cc cc by by CC-BY-NC",
    ]
    edge_cases += [
        "GNU General Public Licence",
        "émit license",
        "mit license, apache license " * 40_000,
    ]
    docs = [(row["doc_id"], row["text"]) for row in rows_of("documents")]
    docs += [*enumerate(edge_cases, -100), (None, "cc by"), (None, "cc by")]
    df = spark.createDataFrame(
        [(*doc, None, None, None) for doc in docs], SCHEMAS["documents"]
    )
    df.write.parquet(get_table_path(tmp_path, "documents"))

    report = license_report(spark, str(tmp_path)).collect()
    assert_same_rows(
        [row[:6] for row in report], [expected_base_report(*doc) for doc in docs]
    )
    for row in report:
        assert set(row.base_labels.split(",")) - {""} <= set(row.labels.split(","))
        assert (0.5 <= row.score <= 1) if row.labels else row.score == 0
    assert "cc-by,cc-by-nc" in {row.labels for row in report}


def test_score_increases_with_matched_word_count(spark, tmp_path):
    notice = next(notice.text for notice in NOTICES if notice.label == "artistic")
    texts = [
        "no terms",
        "please cc by monday",
        "GNU Library General Public License",
        notice,
    ]
    rows = [(doc_id, text, None, None, None) for doc_id, text in enumerate(texts)]
    df = spark.createDataFrame(rows, SCHEMAS["documents"])
    df.write.parquet(get_table_path(tmp_path, "documents"))
    report = sorted(license_report(spark, str(tmp_path)).collect())
    assert [row.labels for row in report] == ["", "cc-by", "lgpl", "artistic"]
    assert [row.score for row in report] == pytest.approx(
        [0, 0.5, 0.8, 0.98], abs=0.005
    )


def test_column_name_collisions_and_empty_input(spark):
    df = spark.createDataFrame(
        [("cc by", 1, 2)], "text string, licenses int, spans int"
    )
    [row] = scan_licenses(df).collect()
    assert (row.licenses.spans[0].label, row.spans) == ("cc-by", 2)
    assert scan_licenses(df.filter("spans = 0")).collect() == []
