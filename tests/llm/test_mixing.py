"""Tests that source mixes meet their size targets and match a sort-by-hash reference."""

import random
import re
from collections import Counter, defaultdict
from itertools import cycle

import pytest
from pyspark.sql.functions import col, lit

from tests.llm.brute_force import get_executed_plan, words
from tests.tables import assert_same_rows
from trawline.llm import joins
from trawline.llm.mixing import SourceMix
from trawline.llm.queries import source_mix

SCHEMA = "doc_id long, source string, text string"


def allocate_budget(sizes, weights, budget):
    targets, uncapped = {}, set(sizes)
    while True:
        remaining, total_weight = budget - sum(targets.values()), sum(
            weights[source] for source in uncapped
        )
        shares = {
            source: remaining * weights[source] / total_weight for source in uncapped
        }
        if not (
            over_cap := {
                source for source in uncapped if shares[source] > 3 * sizes[source]
            }
        ):
            return targets | shares
        targets |= {source: 3 * sizes[source] for source in over_cap}
        uncapped -= over_cap


def assert_mix_matches_targets(mix_rows, docs):
    sizes = Counter()
    sampled_sizes = Counter()
    max_doc_sizes = Counter()
    for _, source, text in docs:
        sizes[source] += len(words(text))
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source))
    targets = allocate_budget(
        sizes, dict(zip(sorted_sources, cycle([1, 2, 3]))), sizes.total()
    )
    assert_same_rows(
        [(r.doc_id, r["size"]) for r in mix_rows],
        [(k, len(words(t))) for k, _, t in docs],
    )
    for row in mix_rows:
        assert row.source_size == sizes[row.source]
        assert row.target == pytest.approx(targets[row.source])
        assert 0 <= row.copies <= 3
        sampled_sizes[row.source] += row.copies * row["size"]
        max_doc_sizes[row.source] = max(max_doc_sizes[row.source], row["size"])
    assert all(
        abs(sampled_sizes[source] - targets[source]) <= max_doc_sizes[source]
        for source in sizes
    )


def test_source_mix_meets_targets_on_corpus(spark, corpus, rows_of):
    mix_df = source_mix(spark, corpus)
    rows = mix_df.collect()
    assert_mix_matches_targets(
        rows, [(d["doc_id"], d["source"], d["text"]) for d in rows_of("documents")]
    )
    assert all(row.taken == row.copies * row["size"] for row in rows)
    assert not re.search("Python|Arrow|Sort", get_executed_plan(mix_df))


def test_handles_skewed_source_copy_limits_and_edge_case_rows(spark, monkeypatch):
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", 0)
    rng = random.Random(0)
    sources = (
        ["hot"] * 900 + ["Z"] * 5 + ["é"] * 60 + ["\U0001f600"] * 120 + ["\uffff"] * 70
    )
    docs = [
        (n, s, "w " * rng.randrange(40)) for n, s in enumerate(sources + [None] * 90)
    ]
    docs += [(None, "hot", "no id"), (-1, "blank", None), (-2, "blank", ""), docs[0]]
    docs_df = spark.createDataFrame(docs, SCHEMA).withColumns(
        {"plan": lit(7), "size": lit("x")}
    )
    mix = SourceMix(docs_df, [1, 2, 3])
    mix_rows = mix.draw().collect()
    assert_mix_matches_targets(mix_rows, docs)
    assert {row.plan for row in mix_rows} == {7}
    assert_same_rows(
        mix.rows(), [(*row[:4], "x") for row in mix_rows for _ in range(row.copies)]
    )


def test_thresholds_match_sort_by_hash_and_samples_are_nested(spark):
    docs_df = spark.range(20_000).selectExpr(
        "id as doc_id", "'a' as source", "id % 7 + 1 as tokens"
    )
    mix, previous_copies = SourceMix(
        docs_df, {"a": 1}, size=col("tokens")
    ), defaultdict(int)
    by_hash = docs_df.orderBy(mix._hash).collect()
    for fraction in (0.3, 0.31, 1.6):
        remaining_tokens, expected = (
            fraction % 1 * sum(row.tokens for row in by_hash),
            {},
        )
        for row in by_hash:
            expected[row.doc_id] = int(fraction) + (2 * remaining_tokens >= row.tokens)
            remaining_tokens -= row.tokens
        assert dict(mix.draw(fraction).select("doc_id", "copies").collect()) == expected
        assert all(previous_copies[doc_id] <= expected[doc_id] for doc_id in expected)
        previous_copies = expected


def test_excludes_unweighted_sources_even_when_budget_is_unreachable(spark):
    docs_df = spark.createDataFrame(
        [(1, "a", "x"), (2, None, "x"), (3, "b", "x " * 500_000)], SCHEMA
    )
    mix_df = SourceMix(docs_df, {"a": 1, None: 5}).draw()
    assert_same_rows(mix_df.select("doc_id", "copies"), [(1, 3), (2, 3), (3, 0)])


def test_handles_empty_input(spark):
    assert SourceMix(spark.createDataFrame([], SCHEMA), [1]).draw().collect() == []
