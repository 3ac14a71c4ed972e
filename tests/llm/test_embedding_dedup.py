"""Test embedding similarity links and clusters against a brute-force all-pairs comparison."""

from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from tests.llm.brute_force import components, is_valid_vector
from tests.tables import assert_same_rows
from trawline.llm import embedding_dedup
from trawline.llm.embedding_dedup import GraphSearchConfig, cluster_embeddings
from trawline.llm.queries import embedding_duplicates
from trawline.llm.small_world import SmallWorld
from trawline.llm.vectors import normalize_rows

SCHEMA = "vec_id long, embedding array<double>, label int"


def brute_force_duplicates(rows, threshold):
    valid_rows = [row for row in rows if is_valid_vector(row[1]) and row[2] is not None]
    ids, vectors, labels = map(np.array, zip(*valid_rows, strict=True))
    is_link = (normalize_rows(vectors) @ normalize_rows(vectors).T >= threshold) & (
        labels[:, None] == labels
    )
    links = ids[np.argwhere(np.triu(is_link, 1))].tolist()
    component_ids = components([row[0] for row in rows], links)
    degrees = Counter(node for link in links for node in link)
    return [(vec_id, degrees[vec_id], component_ids[vec_id]) for vec_id, *_ in rows]


def rotate_vectors(unit_vectors, cosine, rng):
    noise = rng.normal(size=unit_vectors.shape)
    noise = normalize_rows(
        noise - unit_vectors * (noise * unit_vectors).sum(axis=1, keepdims=True)
    )
    return cosine * unit_vectors + np.sqrt(1 - cosine**2) * noise


def collect_audited_groups(spark, vectors, config=GraphSearchConfig()):
    df = spark.createDataFrame(
        [(*row, 0) for row in enumerate(vectors.tolist())], SCHEMA
    )
    return sorted(
        cluster_embeddings(df, 0.93, search=config, with_audit=True).collect()
    )


def test_original_links_to_all_near_duplicates_in_star_shaped_cluster(spark):
    rng = np.random.default_rng(3)
    base = normalize_rows(rng.normal(size=(19_800, 64)))
    vectors = np.vstack([base, rotate_vectors(base[[0] * 200], 0.94, rng)])
    degrees = np.concatenate(
        [(batch @ vectors.T >= 0.93).sum(1) - 1 for batch in np.split(vectors, 40)]
    )
    assert (degrees[0], np.count_nonzero(degrees)) == (200, 201)

    rows = [(vec_id, vector, 0) for vec_id, vector in enumerate(vectors.tolist())]
    actual = cluster_embeddings(spark.createDataFrame(rows, SCHEMA), 0.93).collect()
    expected = [
        (i, degree, 0 if degree else i) for i, degree in enumerate(degrees.tolist())
    ]
    assert min(actual).n_links == 200
    assert sorted(map(tuple, actual)) == expected


@pytest.mark.parametrize("pairs, needed_beam", [(5, 32), (1200, 32), (1200, 10_000)])
def test_audit_detects_missed_links_and_widens_beam(
    spark, monkeypatch, pairs, needed_beam
):
    rng = np.random.default_rng(4)
    base = normalize_rows(rng.normal(size=(2000, 64)))
    vectors = rng.permutation(
        np.vstack([base, rotate_vectors(base[:pairs], 0.96, rng)])
    )

    def search_with_low_recall(graph, queries, beam):
        scores = queries @ graph.units.T
        scores[
            (np.abs(scores - 0.96) < 1e-4) & (beam < min(needed_beam, len(vectors)))
        ] = -1
        nodes = np.argsort(-scores)[:, :beam]
        return nodes, np.take_along_axis(scores, nodes, 1)

    monkeypatch.setattr(SmallWorld, "search", search_with_low_recall)
    actual = collect_audited_groups(spark, vectors)
    assert sum(row.n_links for row in actual) // 2 == pairs
    assert [row.n_links for row in actual] == list(
        (vectors @ vectors.T >= 0.93).sum(axis=1) - 1
    )
    assert (actual[0].link_recall, actual[0].beam) == (
        1,
        32 if needed_beam == 32 else 8192,
    )


def test_graph_search_finds_links_with_few_exact_scans(spark, monkeypatch, tmp_path):
    rng = np.random.default_rng(5)
    log_path = tmp_path / "scans"
    scan = embedding_dedup._Shard.scan
    base = normalize_rows(rng.normal(size=(6000, 32)))
    duplicates = rotate_vectors(base[1:21], 0.94, rng), rotate_vectors(
        base[[0] * 90], 0.99, rng
    )
    vectors = np.vstack([base, *duplicates])

    def scan_spy(shard, requester, queries):
        with log_path.open("a") as log_file:
            log_file.write("x" * len(queries))
        return scan(shard, requester, queries)

    monkeypatch.setattr(embedding_dedup._Shard, "scan", scan_spy)
    actual = collect_audited_groups(
        spark, vectors, GraphSearchConfig(shard_rows=2100, audit_queries=300)
    )
    assert [row.n_links for row in actual] == list(
        (vectors @ vectors.T >= 0.93).sum(axis=1) - 1
    )
    assert (
        len(log_path.read_text()) == 3 * 300
        and actual[0].link_recall >= 0.99
        and actual[0].beam <= 16
    )


@pytest.mark.parametrize("copies", [120, 400])
def test_dense_cluster_is_fully_linked_while_other_vectors_use_graph_search(
    spark, copies
):
    rng = np.random.default_rng(6)
    base = normalize_rows(rng.normal(size=(3000, 32)))
    vectors = np.vstack([base, base[0] + rng.normal(0, 0.01, (copies, 32))])
    actual = collect_audited_groups(spark, vectors)
    assert sum(row.n_links for row in actual) == (copies + 1) * copies
    assert actual[0].beam <= GraphSearchConfig().crowd_beam


def test_broken_graph_search_reports_zero_recall(spark, monkeypatch):
    def search_with_no_matches(graph, queries, beam):
        return np.zeros((len(queries), 1), int), np.full((len(queries), 1), -np.inf)

    monkeypatch.setattr(SmallWorld, "search", search_with_no_matches)
    actual = collect_audited_groups(spark, np.array([[1, i / 100] for i in range(20)]))
    assert {(row.n_links, row.link_recall) for row in actual} == {(0, 0)}


def test_finds_pairs_chains_duplicates_and_dense_clusters_across_shards(spark):
    rng = np.random.default_rng(0)
    base = rng.normal(size=(1500, 32))
    near_duplicates = base[:300] + rng.normal(size=(300, 32)) * rng.uniform(
        0.1, 0.5, (300, 1)
    )
    dense_cluster = base[300] + rng.normal(0, 0.25, (600, 32))
    chain = base[301] + rng.normal(0, 0.3, (60, 32)).cumsum(axis=0)
    vectors = np.vstack([base, near_duplicates, dense_cluster, chain, base[[0] * 300]])
    labels = (rng.random(len(vectors)) < 0.2).astype(int).tolist()
    rows = list(
        zip(
            rng.permutation(len(vectors)).tolist(),
            vectors.tolist(),
            labels,
            strict=True,
        )
    )

    df = spark.createDataFrame(rows, SCHEMA)
    config = GraphSearchConfig(shard_rows=700)
    actual = sorted(cluster_embeddings(df, 0.93, ["label"], search=config).collect())
    expected = sorted(brute_force_duplicates(rows, 0.93))
    assert all(
        a[1] <= b[1] and a[2] >= b[2] for a, b in zip(actual, expected, strict=True)
    )
    linked_rows = {row for row in expected if row[1]}
    assert len(linked_rows & set(map(tuple, actual))) >= 0.99 * len(linked_rows)


def test_high_dimensional_vectors_use_smaller_shards_without_missing_links(
    spark, monkeypatch
):
    rng, shard_sizes = np.random.default_rng(2), []
    vectors = np.tile(rng.normal(size=(40, 1024)), (3, 1)) + rng.normal(
        0, 0.1, (120, 1024)
    )
    rows = [(vec_id, vector, 0) for vec_id, vector in enumerate(vectors.tolist())]
    search_shards = embedding_dedup._search_shards

    def search_shards_spy(shards_df, *args):
        shard_sizes.extend(
            size for [size] in shards_df.select(F.size("members")).collect()
        )
        return search_shards(shards_df, *args)

    monkeypatch.setattr(embedding_dedup, "_search_shards", search_shards_spy)
    df = spark.createDataFrame(rows, SCHEMA)
    config = GraphSearchConfig(shard_parts=30 * 1024)
    assert_same_rows(
        cluster_embeddings(df, 0.93, search=config), brute_force_duplicates(rows, 0.93)
    )
    assert len(shard_sizes) == 4 and max(shard_sizes) < 60


def test_recall_increases_with_beam_width_and_reaches_one():
    rng = np.random.default_rng(1)
    vectors, queries = (
        normalize_rows(rng.normal(size=(count, 48))) for count in (2000, 200)
    )
    graph = SmallWorld.load(
        vectors, SmallWorld.build(vectors, degree=8, beam=24).dump()
    )
    nearest = (queries @ vectors.T).argmax(axis=1)[:, None]
    recalls = [
        (graph.search(queries, b)[0] == nearest).any(axis=1).mean()
        for b in (4, 128, 2000)
    ]
    assert len(graph.layers) > 2
    assert recalls[0] < 0.9 < recalls[1] <= recalls[2] == 1


def test_edge_case_rows(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, float("nan")],
        [float("inf"), 1.0],
    ]
    expected = [
        (1, [1.0, 0.0], 0, 3, 1),
        (2, [1e300, 0.0], 0, 3, 1),
        (3, [1.0, 0.1], 0, 3, 1),
        (3, [1.0, 0.1], 0, 3, 1),
        (4, [1.0, 0.0], 1, 0, 4),
        (5, [1.0, 0.0], None, 0, 5),
        (6, [1.0, 0.0], None, 0, 6),
        (7, [1.0, 0.0, 0.0], 0, 0, 7),
        (8, [-1.0, 0.0], 0, 0, 8),
        (None, [1.0, 0.0], 0, 0, None),
        *[
            (vec_id, vector, 0, 0, vec_id)
            for vec_id, vector in enumerate(invalid_vectors * 2, 10)
        ],
    ]
    df = spark.createDataFrame([row[:3] for row in expected], SCHEMA)
    df = df.withColumns({name: lit("x") for name in ("id", "group", "n_links")})
    groups_df = cluster_embeddings(df, 0.93, ["label"])
    assert_same_rows(
        groups_df, [(vec_id, degree, root) for vec_id, _, _, degree, root in expected]
    )


def test_empty_input(spark):
    assert cluster_embeddings(spark.createDataFrame([], SCHEMA)).collect() == []


def test_corpus_duplicates_match_brute_force(spark, corpus, rows_of):
    expected = brute_force_duplicates(
        [tuple(row.values()) for row in rows_of("embeddings")], 0.93
    )
    actual = embedding_duplicates(spark, corpus).collect()
    assert_same_rows(
        [row[:4] for row in actual], [(*row, row[0] == row[2]) for row in expected]
    )
    assert min(row.link_recall for row in actual if row.beam) >= 0.99
