"""Tests for approximate nearest neighbour search against a brute-force reference."""

import numpy as np
import pytest
from pyspark.sql.functions import col, lit

from tests.llm.brute_force import cosine_similarity, is_valid_vector
from tests.tables import assert_same_rows
from trawline.llm.neighbours import NeighbourIndex
from trawline.llm.queries import nearest_embeddings

SCHEMA = "vec_id long, embedding array<double>"


def exact_neighbours(vectors, query_id, k):
    query = vectors[query_id]
    scores = [
        (-cosine_similarity(query, v), i)
        for i, v in vectors.items()
        if i != query_id and len(v) == len(query)
    ]
    return [
        (query_id, rank, i, -score)
        for rank, (score, i) in enumerate(sorted(scores)[:k], 1)
    ]


def compute_recall(neighbours, vectors, query_ids, k):
    """Validate every rank and score, then return recall@k."""
    ground_truth = {
        (q, i)
        for query_id in query_ids
        for q, _, i, _ in exact_neighbours(vectors, query_id, k)
    }
    assert sorted(row[:2] for row in neighbours) == [
        (q, r + 1) for q in query_ids for r in range(k)
    ]
    assert sorted(neighbours) == sorted(
        neighbours, key=lambda row: (row.query_id, -row.score, row.vec_id)
    )
    for row in neighbours:
        exact_score = cosine_similarity(vectors[row.query_id], vectors[row.vec_id])
        assert row.score == pytest.approx(exact_score, abs=1e-14)
    return len(ground_truth & {(row.query_id, row.vec_id) for row in neighbours}) / len(
        ground_truth
    )


def test_nearest_embeddings_meets_recall_target_on_corpus(spark, corpus, rows_of):
    rows = rows_of("embeddings")
    vectors = {
        row["vec_id"]: row["embedding"]
        for row in rows
        if is_valid_vector(row["embedding"])
    }
    neighbours = nearest_embeddings(spark, corpus).collect()
    assert (
        compute_recall(
            neighbours, vectors, sorted(i for i in vectors if i % 50 == 0), 5
        )
        >= 0.9
    )


def test_clustered_vectors_need_few_leaves_and_recall_holds_for_unaudited_queries(
    spark,
):
    rng = np.random.default_rng(0)
    points = rng.normal(size=(60, 24)).repeat(70, axis=0) + rng.normal(
        0, 0.3, (4200, 24)
    )
    points[::3] = points[0]
    vectors = dict(enumerate(points.tolist()))
    df = spark.createDataFrame(vectors.items(), SCHEMA)
    index = NeighbourIndex(df, sample_rows=1000, block_rows=50)
    neighbours = index.search(
        df.filter(col("vec_id") % 20 == 0), 5, audit_queries=100
    ).collect()
    assert compute_recall(neighbours, vectors, range(0, 4200, 20), 5) >= 0.9
    assert [row.vec_id for row in sorted(neighbours) if row.query_id == 60] == [
        0,
        3,
        6,
        9,
        12,
    ]
    assert (
        index._audit(index._rows.filter("id % 80 = 1").toArrow(), 5, 0.95).leaves <= 8
    )


def test_reranked_share_decreases_with_table_size_for_isotropic_vectors(spark):
    points = np.random.default_rng(2).normal(size=(16_400, 32))
    reranked_shares = []
    unit_vectors = points / np.linalg.norm(points, axis=1, keepdims=True)
    for count in (1_100, 16_400):
        df = spark.createDataFrame(list(enumerate(points[:count].tolist())), SCHEMA)
        neighbours = NeighbourIndex(df).search(df.filter("vec_id < 300"), 5).collect()
        ground_truth = np.argsort(-unit_vectors[:300] @ unit_vectors[:count].T)[:, 1:6]
        recall = np.mean(
            [row.vec_id in ground_truth[row.query_id] for row in neighbours]
        )
        assert len(neighbours) == 1500 and recall >= 0.9
        assert neighbours[0].audit_recall == pytest.approx(recall, abs=0.03)
        reranked_shares.append(neighbours[0].reranked_share)
    assert 0 < reranked_shares[1] < reranked_shares[0] / 2 < 0.4


def test_high_dimensional_vectors_use_smaller_forest_that_indexes_all_rows(spark):
    rng = np.random.default_rng(1)
    sample_parts = 24 * 256
    points = rng.normal(size=(50, 256)).repeat(8, axis=0) + rng.normal(
        0, 0.3, (400, 256)
    )
    vectors = dict(enumerate(points.tolist()))
    df = spark.createDataFrame(vectors.items(), SCHEMA)
    index = NeighbourIndex(df, sample_parts=sample_parts)
    assert 0 < index.forest.normals.size <= sample_parts / 2
    neighbours = index.search(df.filter(col("vec_id") % 20 == 0), 5).collect()
    assert compute_recall(neighbours, vectors, range(0, 400, 20), 5) >= 0.9


def test_handles_edge_case_rows(spark):
    valid = {1: [1.0, 0.0], 2: [2.0, 0.0], 3: [4.0, 0.0], 4: [-1.0, 1.0]}
    valid |= {5: [1.0] * 3, 6: [2.0] * 3}
    invalid = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, float("nan")],
        [float("-inf"), 1.0],
    ]
    rows = [*valid.items(), (2, [2.0, 0.0]), (4, [3.0, 1.0]), (None, [1.0, 0.0])]
    df = spark.createDataFrame([*rows, *enumerate(invalid, 10)], SCHEMA)
    df = df.withColumns({name: lit("x") for name in ("id", "leaf", "score")})
    neighbours_df = (
        NeighbourIndex(df).search(df, 5).drop("audit_recall", "reranked_share")
    )
    assert_same_rows(
        neighbours_df,
        [row for query_id in valid for row in exact_neighbours(valid, query_id, 5)],
    )


def test_handles_empty_input(spark):
    df = spark.createDataFrame([], SCHEMA)
    assert NeighbourIndex(df).search(df).collect() == []
