"""Test that BPE encoding and decoding match the tokenizers library."""

import json
import os
import random
from functools import cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.llm.brute_force import get_executed_plan, sha256
from tests.tables import assert_same_rows
from trawline.llm import bpe
from trawline.llm.merges import MergeRules
from trawline.llm.queries import TOKENIZER_FILE, token_digests

TOKENIZER_FILES = [TOKENIZER_FILE, "byte_bpe_50k.json"]
EDGE_CASE_TEXTS = [
    "",
    " \t\n ",
    "It's 2024, they'LL say:  \"don't\"\n\n  x \xa0 y\u0085z\x1c\x1f\0 ",
    "ΟΔΟΣ Σ İstanbul ẞ e\u0301 \u0301 ﬁ Ⅷ ² 東京 👩\u200d👩\u200d👧 한글 \u1100\u1161",
    "a<|endoftext|>b <|startoftext|><|endoftext|> <|ENDOFTEXT|> <|endoftext| >\u0338",
    "a\u1c89\ua7cbz \U00011935\U00011930 a\u1df9\u0316 \U0001e5f1\U00010d50",
    "aaaaaaaaa " + "!" * 333 + " " + "ha" * 201,
]


@cache
def both(name):
    path = Path(os.environ["TOKENIZER_DIR"]) / name
    return bpe.Codec.from_file(name), Tokenizer.from_file(str(path))


def assert_matches_reference_tokenizer(name, texts):
    codec, reference = both(name)
    expected = [reference.encode(text, add_special_tokens=False).ids for text in texts]
    encoded = codec.encode(pa.array(texts, pa.string()))
    assert encoded.to_pylist() == expected
    assert codec.decode(encoded).to_pylist() == [
        reference.decode(ids, False) for ids in expected
    ]


@pytest.mark.parametrize("name", TOKENIZER_FILES)
def test_edge_case_texts_match_reference(name):
    assert_matches_reference_tokenizer(name, EDGE_CASE_TEXTS * 2)
    assert_matches_reference_tokenizer(name, [""])
    assert_matches_reference_tokenizer(name, [])


@pytest.mark.parametrize("name", TOKENIZER_FILES)
@settings(deadline=None, max_examples=60)
@given(
    st.lists(st.lists(st.text(max_size=4) | st.sampled_from([" ", "'s", "the", "\n"])))
)
def test_arbitrary_texts_match_reference(name, fragment_lists):
    assert_matches_reference_tokenizer(
        name, ["".join(fragments) for fragments in fragment_lists]
    )


@pytest.mark.parametrize("name", TOKENIZER_FILES)
@pytest.mark.parametrize(
    "letters", ["etaoinshr", "ab", "!.", ["o" * 77, "l", "s"], "a"]
)
def test_very_long_words_match_reference(name, letters):
    assert_matches_reference_tokenizer(
        name, ["".join(random.Random(1).choices(letters, k=20_000))[:60_000]]
    )


def test_newly_formed_higher_priority_pair_merges_first():
    merges = MergeRules(np.array([[2, 0, 3], [0, 1, 2]]), reach=3)
    tokens, offsets = merges.apply(np.array([0, 1, 0, 1], np.int32), np.array([0, 4]))
    assert (tokens.tolist(), offsets.tolist()) == ([3, 1], [0, 2])


def test_round_trip_with_nulls_duplicates_and_column_name_collisions(spark):
    texts = [None, *EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS, "word " * 1_000_000]
    rows = [(text, "old", 1) for text in texts]
    docs_df = spark.createDataFrame(rows, "text string, token_ids string, x int")
    codec = both(TOKENIZER_FILES[1])[0]
    decoded_df = bpe.decode(bpe.encode(docs_df, codec), codec)
    assert decoded_df.columns == ["text", "token_ids", "x", "decoded"]
    assert [r.decoded for r in decoded_df.select("decoded").collect()] == [
        t or "" for t in texts
    ]
    assert "Exchange" not in get_executed_plan(decoded_df)
    assert bpe.encode(docs_df.filter("x = 0"), codec).collect() == []


def test_decode_skips_null_and_unknown_ids(spark):
    df = spark.createDataFrame(
        [[None], [[64, None, -1, 10**6, 65]]], "token_ids array<long>"
    )
    assert [
        row.decoded for row in bpe.decode(df, both(TOKENIZER_FILES[1])[0]).collect()
    ] == ["", "ab"]


def test_rejects_unsupported_normalizer():
    spec = json.loads(both(TOKENIZER_FILES[1])[1].to_str()) | {
        "normalizer": {"type": "StripAccents"}
    }
    with pytest.raises(ValueError, match="unsupported normalizer"):
        bpe.Codec(spec)


def test_corpus_token_digests_match_reference(spark, corpus, rows_of):
    reference, expected = both(TOKENIZER_FILE)[1], []
    for doc in rows_of("documents"):
        ids = reference.encode(doc["text"] or "", add_special_tokens=False).ids
        digests = sha256(" ".join(map(str, ids))), sha256(reference.decode(ids, False))
        expected.append((doc["doc_id"], len(ids), *digests))
    assert_same_rows(token_digests(spark, corpus), expected)
