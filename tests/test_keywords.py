"""Tests that keyword extraction on a large corpus shuffles only candidate terms."""

import math
from random import Random

import pytest
from pyspark.sql import DataFrameWriter

from tests.tables import sorted_rows, write_tables
from trawline.operators import merging
from trawline.plans.keywords import tfidf_keywords, whole_text_keywords


def generate_texts(num_texts, words_per_text):
    """Generate synthetic texts whose word frequencies follow a Zipf distribution."""
    rng, ranks = Random(0), range(1, 3000)
    weights = [1 / rank for rank in ranks]
    samples = (rng.choices(ranks, weights, k=words_per_text) for _ in range(num_texts))
    return [" ".join(f"w{rank}" for rank in sample) for sample in samples]


def count_shuffled_term_rows(node):
    """Count the document-term rows written by shuffle exchanges in an executed plan."""
    if node.nodeName() == "AdaptiveSparkPlan":
        return count_shuffled_term_rows(node.executedPlan())
    if node.nodeName().endswith("QueryStage"):
        return count_shuffled_term_rows(node.plan())
    child_total = sum(
        count_shuffled_term_rows(node.children().apply(n))
        for n in range(node.children().size())
    )
    columns = set(node.schema().fieldNames())
    if (
        node.nodeName() == "Exchange"
        and "doc_id" in columns
        and columns & {"term", "keyword"}
    ):
        return child_total + node.metrics().apply("shuffleRecordsWritten").value()
    return child_total


def assert_term_shuffle_is_bounded(
    spark, job, texts, input_dir, configure, monkeypatch
):
    source = write_tables(
        input_dir, documents=[dict(doc_id=n, text=t) for n, t in enumerate(texts)]
    )
    expected = sorted_rows(job(spark, source))
    shuffle_counts = []
    original_init = DataFrameWriter.__init__

    def spy_init(writer, df):
        df.collect()
        shuffle_counts.append(
            count_shuffled_term_rows(df._jdf.queryExecution().executedPlan())
        )
        original_init(writer, df)

    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    monkeypatch.setattr(merging, "LARGE_TABLE_BYTES", 0)
    monkeypatch.setattr(DataFrameWriter, "__init__", spy_init)
    assert sorted_rows(job(spark, source)) == expected
    assert len(expected) == 12 * len(texts) <= sum(shuffle_counts) < 80 * len(texts)


def test_whole_text_keywords_term_shuffle_is_bounded(
    spark, tmp_path, configure, monkeypatch
):
    job = whole_text_keywords
    texts = generate_texts(100, 1500)
    assert_term_shuffle_is_bounded(spark, job, texts, tmp_path, configure, monkeypatch)


def test_tfidf_keywords_term_shuffle_is_bounded(
    spark, tmp_path, configure, monkeypatch
):
    job = tfidf_keywords
    texts = generate_texts(100, 3000)
    assert_term_shuffle_is_bounded(spark, job, texts, tmp_path, configure, monkeypatch)


def count_shuffled_frequency_rows(node):
    """Count the document-frequency rows written by shuffle exchanges in an executed plan."""
    if node.nodeName() == "AdaptiveSparkPlan":
        return count_shuffled_frequency_rows(node.executedPlan())
    if node.nodeName().endswith("QueryStage"):
        return count_shuffled_frequency_rows(node.plan())
    if node.nodeName() == "Exchange" and set(node.schema().fieldNames()) == {
        "term",
        "documents",
    }:
        return node.metrics().apply("shuffleRecordsWritten").value()
    children = node.children()
    return sum(
        count_shuffled_frequency_rows(children.apply(n)) for n in range(children.size())
    )
