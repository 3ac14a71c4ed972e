"""Test that the Jaccard similarity join exactly matches a brute-force all-pairs comparison."""

import random

import duckdb
import pytest

from tests.llm.brute_force import components, shingle_set, find_similar_pairs
from tests.tables import assert_same_rows
from trawline.llm import crowds, joins, sql
from trawline.llm.components import connected_components
from trawline.llm.jaccard import JaccardJoin, drop_near_duplicates
from trawline.llm.queries import similar_documents

SCHEMA = "doc_id long, text string"


def random_words(rng, count):
    return [f"w{rng.randrange(10**9)}" for _ in range(count)]


def apply_random_edits(rng, words, num_edits):
    words = list(words)
    for _ in range(num_edits):
        position = rng.randrange(len(words) + 1)
        words[position : position + rng.randrange(3)] = random_words(
            rng, rng.randrange(3)
        )
    return words


def make_near_duplicate_texts(seed):
    """Generate texts by successive small edits, so many pairs are near the similarity threshold."""
    rng, texts = random.Random(seed), []
    shared_suffix = random_words(rng, 60)
    for length in (4, 9, 20, 70, 78, 160, 320):
        variants = [random_words(rng, length) + shared_suffix * (length > 100)]
        for _ in range(35):
            variants.append(
                apply_random_edits(
                    rng, rng.choice(variants), rng.randrange(2 + length // 40)
                )
            )
        texts += map(" ".join, variants)
    texts += [" ".join(rng.choices("abc", k=rng.randrange(30))) for _ in range(60)]
    return list(zip(rng.sample(range(-500, 500), len(texts)), texts, strict=True))


@pytest.mark.parametrize("n, threshold", [(3, 0.9), (5, 0.8), (2, 0.4)])
def test_groups_and_pairs_match_brute_force(spark, monkeypatch, n, threshold):
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", 0 if n == 5 else 10**6)
    docs = make_near_duplicate_texts(seed=n)
    pairs = find_similar_pairs(docs, n, threshold)
    component_ids = components(dict(docs), pairs)
    join = JaccardJoin(spark.createDataFrame(docs, SCHEMA), n, threshold, block_rows=8)
    assert_same_rows(
        join.groups(), [(i, len(shingle_set(t, n)), component_ids[i]) for i, t in docs]
    )

    duplicates = dict(join.copies().collect())
    expected_pairs = {
        tuple(sorted(pair)) for pair in pairs if not duplicates.keys() & pair
    }
    assert_same_rows(join.pairs().select("left_id", "right_id"), expected_pairs)


def test_edge_case_rows(spark, monkeypatch):
    eleven_words = "a b c d e f g h i j k"
    long_text = " ".join(map(str, range(200_000)))
    expected = [
        (1, None, 0, 1),
        (2, "", 0, 2),
        (3, " \t\n", 0, 3),
        (4, "Two Words", 1, 4),
        (5, "\x0btwo\r\nwords ", 1, 4),
        (5, "\x0btwo\r\nwords ", 1, 4),
        (6, "two\xa0words", 1, 6),
        (7, "É", 1, 7),
        (8, "é", 1, 8),
        (None, "two words", 1, None),
        (9, eleven_words, 9, 9),
        (10, f"{eleven_words} l", 10, 9),
        (11, f"{eleven_words} x y", 11, 11),
        (12, long_text, 199_998, 12),
        (13, f"{long_text} more", 199_999, 12),
        (13, "another text", 1, 12),
    ]
    rows = [(key, text, 0, "x") for key, text, *_ in expected]
    df = spark.createDataFrame(rows, f"{SCHEMA}, id int, redundant_id string")
    assert_same_rows(
        JaccardJoin(df, 3, 0.9).groups(), [(k, *rest) for k, _, *rest in expected]
    )

    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", 0)
    deduped_df = drop_near_duplicates(df.union(df.filter("doc_id = 4")), 3, 0.9)
    assert deduped_df.columns == df.columns
    assert_same_rows(
        deduped_df.select("doc_id"), [[k] for k, *_, root in expected if k == root]
    )


def test_empty_input(spark):
    assert JaccardJoin(spark.createDataFrame([], SCHEMA)).groups().collect() == []


def test_dense_cluster_avoids_all_pairs_verification(spark, monkeypatch):
    rng = random.Random(3)
    verify = JaccardJoin._verify
    verified_pairs = []
    original = random_words(rng, 200)
    docs = [
        (n, " ".join(apply_random_edits(rng, original, 1 if n < 900 else 7)))
        for n in range(920)
    ]

    def verify_spy(join, pairs_df):
        verified_pairs.extend(pairs_df.select("left", "right").collect())
        return verify(join, pairs_df)

    monkeypatch.setattr(JaccardJoin, "_verify", verify_spy)
    groups_df = JaccardJoin(spark.createDataFrame(docs, SCHEMA), 3, 0.9).groups()
    assert groups_df.filter("doc_id < 900 and component_id != 0").isEmpty()
    assert len(verified_pairs) == len(set(verified_pairs)) < 20 * len(docs)


def make_borderline_clusters(cluster_size):
    """Generate two clusters whose cross-cluster similarity is just below the threshold.

    Filler documents raise the document frequency of both clusters' suffixes.
    """
    rng = random.Random(6)
    body = random_words(rng, 379)
    suffixes = [random_words(rng, 21), random_words(rng, 21)]
    texts = [
        body + suffix + random_words(rng, 1)
        for suffix in suffixes
        for _ in range(cluster_size)
    ]
    common_words = [word for suffix in suffixes for word in body[-2:] + suffix]
    texts += [common_words + random_words(rng, 30) for _ in range(3 * cluster_size)]
    return list(enumerate(map(" ".join, texts)))


def test_borderline_clusters_avoid_quadratic_verification(spark, monkeypatch):
    verify = JaccardJoin._verify
    verified_pairs = []
    cluster_size = 300

    def verify_spy(join, pairs_df):
        verified_pairs.extend(pairs_df.select("left", "right").collect())
        return verify(join, pairs_df)

    monkeypatch.setattr(JaccardJoin, "_verify", verify_spy)
    docs = make_borderline_clusters(cluster_size)
    groups_df = JaccardJoin(spark.createDataFrame(docs, SCHEMA), 3, 0.9).groups()
    expected = [
        (n, n - n % cluster_size if n < 2 * cluster_size else n) for n, _ in docs
    ]
    assert_same_rows(groups_df.drop("n_shingles"), expected)
    assert len(verified_pairs) == len(set(verified_pairs)) < 10 * 2 * cluster_size


def test_finds_single_link_between_dense_clusters(spark):
    rng = random.Random(7)
    body = random_words(rng, 379)
    suffixes = [random_words(rng, 21), random_words(rng, 21)]
    texts = [
        body + suffix + random_words(rng, 1) for suffix in suffixes for _ in range(80)
    ]
    # Only these two cluster members share the header. Its shingles are so frequent in the filler
    # documents that prefix filtering excludes them from both members' prefixes.
    header = random_words(rng, 8)
    texts += [header + body + suffix for suffix in suffixes]
    common_words = (
        header + body[:2] + [word for suffix in suffixes for word in body[-2:] + suffix]
    )
    texts += [common_words + random_words(rng, 30) for _ in range(240)]
    docs = list(enumerate(map(" ".join, texts)))
    component_ids = components(dict(docs), find_similar_pairs(docs, 3, 0.9))
    assert component_ids[80] == 0 and not find_similar_pairs(
        [docs[0], docs[161]], 3, 0.9
    )
    groups_df = JaccardJoin(spark.createDataFrame(docs, SCHEMA), 3, 0.9).groups()
    assert_same_rows(
        groups_df.drop("n_shingles"), [(n, component_ids[n]) for n, _ in docs]
    )


def test_groups_are_independent_of_batch_and_cluster_size_settings(spark, monkeypatch):
    for name, value in {
        "CROWD_ROWS": 2,
        "CROWDS_PER_BUCKET": 2,
        "WAVE_GROWTH": 1,
    }.items():
        monkeypatch.setattr(crowds, name, value)
    docs = make_near_duplicate_texts(seed=8)
    component_ids = components(dict(docs), find_similar_pairs(docs, 3, 0.9))
    groups_df = JaccardJoin(
        spark.createDataFrame(docs, SCHEMA), 3, 0.9, block_rows=4
    ).groups()
    assert_same_rows(
        groups_df.drop("n_shingles"), [(n, component_ids[n]) for n, _ in docs]
    )


def test_templated_pages_are_pruned_before_candidate_generation(spark, monkeypatch):
    rng = random.Random(5)
    generate_candidates = JaccardJoin._candidates
    probe_counts = []
    template = random_words(rng, 102)
    docs = [(n, " ".join(template + random_words(rng, 5 + n % 7))) for n in range(700)]

    def candidates_spy(join, members_df):
        probe_counts.append(members_df.filter("probes").count())
        return generate_candidates(join, members_df)

    monkeypatch.setattr(JaccardJoin, "_candidates", candidates_spy)
    groups_df = JaccardJoin(spark.createDataFrame(docs, SCHEMA), 3, 0.9).groups()
    assert_same_rows(
        groups_df, [(n, 105 + n % 7, 0 if n % 7 < 2 else n) for n in range(700)]
    )
    assert probe_counts[0] < 50 and probe_counts[1] == 0


def test_connected_components_when_edges_exceed_task_limit(spark):
    rng = random.Random(4)
    chain = rng.sample(range(1000), 150)
    edges = [
        *zip(chain, chain[1:]),
        *((5000, n) for n in range(2000, 2200)),
        (7000, 7000),
    ]
    edges += [
        (rng.randrange(3000, 3200), rng.randrange(3000, 3200)) for _ in range(120)
    ]
    edges_df = spark.createDataFrame([*edges, *edges, (None, 1)], "a long, b long")
    component_ids = components([node for edge in edges for node in edge], edges)
    expected = [(node, root) for node, root in component_ids.items() if node != root]
    assert_same_rows(connected_components(edges_df, edges_per_task=40), expected)


def test_corpus_groups_match_sql(spark, corpus):
    connection = duckdb.connect()
    connection.execute(
        f"CREATE VIEW documents AS SELECT * FROM '{corpus}/documents.parquet'"
    )
    expected = connection.sql(sql.SIMILAR_DOCUMENTS).fetchall()
    assert any(doc_id != component_id for doc_id, _, component_id in expected)
    assert_same_rows(similar_documents(spark, corpus), expected)
