"""Tests that shards have exact sizes and contiguous slots, and that rows are shuffled uniformly."""

import math
import re
import zlib
from collections import Counter
from itertools import pairwise
from statistics import correlation, mean, pvariance

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, lit

from tests.llm.brute_force import get_executed_plan
from tests.tables import assert_same_rows
from trawline.llm import joins, queries
from trawline.llm.hypergeometric import sample_hypergeometric, sample_contingency_table
from trawline.llm.sharding import shuffle_into_shards, write_shards


def draw_samples(spark, num_samples, *params):
    sample_col = sample_hypergeometric(
        *[lit(count).cast("long") for count in params], col("id")
    )
    return [value for [value] in spark.range(num_samples).select(sample_col).collect()]


def assert_chi_square_fit(observed, expected, dof):
    """Assert that Pearson's chi-square statistic is within four standard deviations of its mean."""
    statistic = sum(
        (observed[key] - count) ** 2 / count for key, count in expected.items()
    )
    assert set(observed) <= set(expected) and abs(statistic - dof) < 4 * math.sqrt(
        2 * dof
    )


def assert_exact_shard_slots(rows, num_shards):
    expected_slots = [(i % num_shards, i // num_shards) for i in range(len(rows))]
    assert sorted((row.shard, row.slot) for row in rows) == sorted(expected_slots)


@pytest.mark.parametrize(
    "total, marked, taken", [(10, 4, 5), (12, 9, 8), (500, 3, 200)]
)
def test_samples_follow_hypergeometric_distribution(spark, total, marked, taken):
    outcomes = range(taken + 1)
    combinations = {
        k: math.comb(marked, k) * math.comb(total - marked, taken - k) for k in outcomes
    }
    expected = {
        k: 40_000 * count / math.comb(total, taken)
        for k, count in combinations.items()
        if count
    }
    assert_chi_square_fit(
        Counter(draw_samples(spark, 40_000, total, marked, taken)),
        expected,
        len(expected) - 1,
    )


def test_large_population_samples_have_expected_mean_and_variance(spark):
    samples = draw_samples(spark, 300, 10**12, 10**10, 10**7)
    assert mean(samples) == pytest.approx(10**5, abs=75)
    assert pvariance(samples) == pytest.approx(0.99 * 10**5, rel=0.3)


def test_contingency_table_preserves_marginals_and_matches_uniform_shuffle(spark):
    row_sums = [300, 900, 0] * 23
    column_sums = [920, 1840] * 10
    contingency_df = sample_contingency_table(spark, row_sums, column_sums, seed=1)
    cells = {(row, column): count for row, column, count in contingency_df.collect()}
    for axis, sums in enumerate((row_sums, column_sums)):
        marginals = Counter(cell[axis] for cell in Counter(cells).elements())
        assert [marginals[i] for i in range(len(sums))] == sums
    expected = {
        (row, column): row_sum * column_sum / sum(row_sums)
        for row, row_sum in enumerate(row_sums)
        for column, column_sum in enumerate(column_sums)
        if row_sum
    }
    assert_chi_square_fit(Counter(cells), expected, 45 * 19)


def test_sorted_rows_in_skewed_partitions_are_shuffled_uniformly(
    spark, monkeypatch, configure
):
    df = spark.range(8000, numPartitions=1).union(
        spark.range(8000, 24_003, numPartitions=9)
    )
    sharded_df = shuffle_into_shards(df, 5, segment_rows=2000)
    sharded_rows = sorted(sharded_df.collect(), key=lambda row: (row.shard, row.slot))
    assert_exact_shard_slots(sharded_rows, 5)
    assert not re.search(
        "Python|Arrow|rangepartitioning", get_executed_plan(sharded_df)
    )

    shuffled_ids = [row.id for row in sharded_rows if row.id < 24_000]
    transitions = Counter(
        (old // 1200, new // 1200) for new, old in enumerate(shuffled_ids)
    )
    assert_chi_square_fit(
        transitions, {(old, new): 60 for old in range(20) for new in range(20)}, 19 * 19
    )
    assert abs(correlation(*zip(*pairwise(shuffled_ids)))) < 0.03

    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", 0)
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    assert_same_rows(shuffle_into_shards(df, 5, segment_rows=2000), sharded_rows)
    assert (
        len(set(shuffle_into_shards(df, 5, seed=1).collect()) & set(sharded_rows)) < 10
    )


@pytest.mark.parametrize("count, shards", [(0, 3), (6, 1), (6, 50)])
def test_handles_edge_case_rows(spark, count, shards):
    rows = [(None, None), (1, ""), (1, ""), (2, "long " * 500_000), (3, "a"), (4, "a")][
        :count
    ]
    extra_cols = {
        name: lit(name) for name in ("row", "place", "segment", "a.b", "shard", "slot")
    }
    docs_df = spark.createDataFrame(rows, "doc_id long, text string").withColumns(
        extra_cols
    )
    sharded_rows = shuffle_into_shards(docs_df, shards).collect()
    assert_exact_shard_slots(sharded_rows, shards)
    assert_same_rows(
        [row[:-2] for row in sharded_rows],
        [(*row, *list(extra_cols)[:4]) for row in rows],
    )


def test_shard_files_are_written_in_slot_order(spark, tmp_path):
    write_shards(
        shuffle_into_shards(spark.range(1000), 2, segment_rows=100), f"{tmp_path}/out"
    )
    files = sorted(tmp_path.glob("out/shard=1/part-*"))
    slots = [slot for file in files for slot in pq.read_table(file)["slot"].to_pylist()]
    assert len(files) == 5 and slots == list(range(500))


def test_shard_slots_assigns_every_corpus_document(spark, corpus, rows_of):
    sharded_rows = queries.shard_slots(spark, corpus).collect()
    assert_exact_shard_slots(sharded_rows, 24)
    texts = [
        (doc["doc_id"], (doc["text"] or "").encode()) for doc in rows_of("documents")
    ]
    expected = [
        (doc_id, len(text) + 8, zlib.crc32(text), "rows", None)
        for doc_id, text in texts
    ]
    assert_same_rows([(*row[:4], row.grown_shard) for row in sharded_rows], expected)
