"""Tests that secrets are masked and false positives are not. All credentials here are fake."""

import random
import re
import string
from fractions import Fraction

import pytest
from pyspark.sql.functions import col, concat, lit

from tests.llm.brute_force import get_executed_plan, sha256
from tests.llm.secret_cases import CLEAN_CASES, SECRET_CASES
from tests.tables import assert_same_rows
from trawline.llm import queries
from trawline.llm.random_forest import (
    LEAF,
    bootstrap_counts,
    split_feature_candidates,
    fit_forest,
)
from trawline.llm.secret_examples import generate_synthetic_findings
from trawline.llm.secret_scan import candidates, fit_secret_model, scan_secrets
from trawline.llm.tables import SCHEMAS


def random_string(length, alphabet=string.ascii_letters + string.digits):
    return "".join(random.Random(length).choices(alphabet, k=length))


HEX = random_string(40, "0123456789abcdef")
KEY_BLOCK = f"-----BEGIN RSA PRIVATE KEY-----\n{random_string(64)}\nAb==\n-----END RSA PRIVATE KEY-----"
SECRETS = [
    ('größe 😀 token = "{}" rest', HEX),
    ("deploy with {} today", f"ghp_{random_string(36)}"),
    ("some words {} more words", f"AKIA{random_string(16, string.ascii_uppercase)}"),
    ("aws_secret_access_key={}", random_string(40)),
    ("db:\n  password: {}\n", "t7#Lq9!xPz2"),
    ("mysql://root:{}@db.invalid/shop", random_string(14)),
    ("curl -H 'Authorization: Bearer {}'", random_string(32)),
    ("{}\n", KEY_BLOCK),
]
HARMLESS = [
    f"see commit {HEX} for details",
    f'"request_id": "{HEX}"',
    'api_key = "YOUR_API_KEY_HERE"',
    "password = os.environ.DATABASE_PASSWORD",
    "Die Donaudampfschifffahrtsgesellschaft: internationalization",
    "https://news.example.org/2021/05/a-very-long-article-slug-here?lang=english",
    "AbstractSingletonProxyFactoryBean, call: 555-010-99887, mail: some.body@example.org",
]


@pytest.fixture(scope="module")
def model(spark):
    return fit_secret_model(generate_synthetic_findings(spark))


def scan(spark, model, texts):
    rows = [(text, None, 1) for text in texts]
    docs_df = spark.createDataFrame(rows, "text string, path string, secrets int")
    return [
        row.secrets
        for row in scan_secrets(docs_df, model, path_column="path").collect()
    ]


def test_locates_and_masks_secrets(spark, model):
    texts = [template.format(value) for template, value in SECRETS]
    for (template, value), result in zip(
        SECRETS, scan(spark, model, texts), strict=True
    ):
        assert result.masked == template.format("[SECRET]")
        assert [finding[:2] for finding in result.findings] == [
            (template.index("{}"), len(value))
        ]


def test_masks_short_multiword_and_padded_values_and_keys_with_headers(spark, model):
    # Fake credentials, like all others in this module.
    headers = f"Proc-Type: 4,ENCRYPTED\nDEK-Info: AES-128-CBC,{HEX[:32]}\n\n"
    secrets = [
        ('password = "{}"', "hunter2"),
        ("MY_APPLICATION_DB_PASSWORD_PROD={}\n", "x7Kp2"),
        ("mysql://root:{}@db.invalid/shop", "k9Zt4w"),
        ('passphrase = "{}" rest', "correct horse battery staple"),
        ("'password' => '{}',", r"it\'s a quiet harbour"),
        ("password:      {}\n", "t7#Lq9!xPz2"),
        ("password" + " " * 60 + "=" + " " * 60 + "{}\n", "t7#Lq9!xPz2"),
        ("a {} b", KEY_BLOCK.replace("\n", f"\n{headers}", 1)),
        ("a {} b", KEY_BLOCK.replace("RSA PRIVATE KEY", "PGP PRIVATE KEY BLOCK")),
    ]
    results = scan(
        spark, model, [template.format(value) for template, value in secrets]
    )
    assert [result.masked for result in results] == [
        template.format("[SECRET]") for template, _ in secrets
    ]

    clean_texts = [
        "password = None",
        "auth: true",
        'sort_key = "name"',
        "the key: patience",
    ]
    results = scan(spark, model, clean_texts)
    assert [(result.masked, result.n_candidates) for result in results] == [
        (text, 1) for text in clean_texts
    ]


def test_fully_masks_handwritten_secrets_and_preserves_prose_and_code(spark, model):
    # Handwritten fake credentials, independent of the synthetic training data generator.
    secrets = [
        ("DB_PASSWORD={}", "Xk9&pQ2;zLm4(vB7"),
        ("password: {}", "Tr0ub4dor?3xYz99"),
        ("mysql://root:{}@db.invalid/shop", "p4ss@w0rd.x9"),
        ("Authorization: Basic {}", "dXNlcjpwYXNzMTIz"),
        ("--password {}", "Xk9pQ2zLm4"),
        ("<password>{}</password>", "Xk9pQ2zLm4vB"),
        ('password = "{}"', "admin"),
        ("Server=db.invalid;Password={};Database=shop", "n0t:4<Real"),
        ("https://api.invalid/v1?token={}&page=2", "q8Zr2LmX0vT5aa91"),
        ("Sure, my password is {} if you need it", "Wint3r!2031"),
        ("docker run -e 'REDIS_PASSWORD={}' cache", "r3d,1s#Zq8"),
        ("redis://:{}@cache.invalid:6379", "a7/Kq+2mZ9x"),
    ]
    results = scan(
        spark, model, [template.format(value) for template, value in secrets]
    )
    assert [result.masked for result in results] == [
        template.format("[SECRET]") for template, _ in secrets
    ]

    clean_texts = [
        "The secret: practice every day.",
        "Your password is incorrect.",
        "The key is under the mat, and the secret is safe with me",
        "Basic training starts on Monday",
        "Bearer bonds were common then",
        "token = lexer.next_token()",
        "def connect(host, password=None):",
        "psql --password $PGPASSWORD",
        "<password>${env.DEPLOY_PASSWORD}</password>",
    ]
    results = scan(spark, model, clean_texts)
    assert [result.masked for result in results if result.n_candidates] == clean_texts


def test_masks_secrets_across_formats_and_preserves_clean_text(spark, model):
    texts = [template.format(value) for template, value in SECRET_CASES]
    masked = [template.format("[SECRET]") for template, _ in SECRET_CASES]
    actual = [result.masked for result in scan(spark, model, texts + CLEAN_CASES)]
    assert [
        text
        for text, expected in zip(actual, masked + CLEAN_CASES, strict=True)
        if text != expected
    ] == []


def test_forest_splits_and_scores_match_reference(spark):
    rng = random.Random(6)
    rows = [[float(rng.randrange(n)) for n in (2, 3, 9, 40, 1)] for _ in range(150)]
    labels = [int(row[0] * 9 + row[2] + rng.randrange(8) > 12) for row in rows]
    forest = fit_forest(rows, labels, trees=4, depth=5, seed=3)
    expected_scores = [0] * len(rows)

    def split_rows(row_ids, feature, threshold):
        return [
            [n for n in row_ids if (rows[n][feature] > threshold) == is_above]
            for is_above in (False, True)
        ]

    def positive_rate(row_ids):
        return Fraction(sum(labels[n] for n in row_ids), len(row_ids))

    def impurity(parts):
        return sum(
            len(part) * positive_rate(part) * (1 - positive_rate(part))
            for part in parts
        )

    def check_node(node, sample_ids, routed_ids, depth):
        candidate_splits, fallback_splits = (
            [
                parts
                for f in features
                for threshold in range(40)
                if all(parts := split_rows(sample_ids, f, threshold))
            ]
            for features in split_feature_candidates(3, node, 5)
        )
        split = forest.features[node], forest.values[node]
        if (
            depth == 5
            or positive_rate(sample_ids) in (0, 1)
            or not candidate_splits + fallback_splits
        ):
            assert split == (LEAF, pytest.approx(positive_rate(sample_ids)))
            for row_id in routed_ids:
                expected_scores[row_id] += positive_rate(sample_ids) / 4
            return
        assert impurity(split_rows(sample_ids, *split)) == min(
            map(impurity, candidate_splits or fallback_splits)
        )
        for child_offset, parts in enumerate(
            zip(split_rows(sample_ids, *split), split_rows(routed_ids, *split))
        ):
            check_node(forest.lows[node] + child_offset, *parts, depth + 1)

    for tree in range(4):
        sample_ids = [
            n
            for n, count in enumerate(bootstrap_counts(3, tree, len(rows)))
            for _ in range(count)
        ]
        check_node(tree, sample_ids, range(len(rows)), 0)
    features_df = spark.createDataFrame([[row] for row in rows], "row array<double>")
    scores = [
        score for [score] in features_df.select(forest.score(col("row"))).collect()
    ]
    assert scores == pytest.approx(expected_scores)


def test_removes_false_positives(spark, model):
    for text, result in zip(HARMLESS, scan(spark, model, HARMLESS), strict=True):
        assert (result.masked, result.findings) == (text, []) and result.n_candidates


def test_classifies_held_out_findings_from_text(spark, model):
    held_out_df = generate_synthetic_findings(spark, 900, seed=1)
    docs_df = held_out_df.withColumn("text", concat("before", "value", "after"))
    rows = scan_secrets(docs_df, model, path_column="path").collect()
    for label in (0, 1):
        predictions = [bool(row.secrets.findings) for row in rows if row.label == label]
        assert predictions.count(label) >= 0.95 * len(predictions)


def test_handles_edge_case_rows(spark, model):
    line = f'token = "{HEX}"\n'
    texts = [None, "", line, line, "word " * 300_000 + line * 1500, "=" + "a" * 200_000]
    null, empty, first, second, long_doc, long_token = scan(spark, model, texts)
    assert (tuple(null), tuple(empty), first) == ((0, [], None), (0, [], ""), second)
    assert [f.start for f in long_doc.findings] == [
        m.start() for m in re.finditer(HEX, texts[4])
    ]
    assert long_token.masked == texts[5]
    assert scan(spark, model, []) == []


def test_model_learns_path_features_from_labelled_findings(spark):
    text = lit(f'token = "{HEX}"')
    [[[candidate]]] = spark.range(1).select(candidates(text)).collect()
    rows = [
        (f"{directory}/{n}.py", candidate.before, candidate.value, None, label)
        for n in range(30)
        for directory, label in (("tests", 0), ("src", 1), ("src", None))
    ]
    labelled_df = spark.createDataFrame(
        [*rows, (None,) * 5], SCHEMAS["secret_findings"]
    )
    trained_model = fit_secret_model(labelled_df, trees=8, depth=2)
    assert trained_model == fit_secret_model(
        labelled_df.union(labelled_df).repartition(3), trees=8, depth=2
    )
    docs_df = spark.createDataFrame([["tests/x.py"], ["src/x.py"]], "p string")
    docs_df = docs_df.withColumn("text", text)
    scanned = scan_secrets(
        docs_df, trained_model, threshold=0, path_column="p"
    ).collect()
    tests_score, src_score = (row.secrets.findings[0].score for row in scanned)
    assert tests_score < 0.5 < src_score
    assert (
        scan_secrets(docs_df, fit_secret_model(labelled_df.limit(0)))
        .first()
        .secrets.findings
    )


def test_secret_report_finds_only_expected_tokens_in_corpus(
    spark, model, corpus, rows_of, monkeypatch
):
    monkeypatch.setattr(queries, "fit_secret_model", lambda findings: model)
    report_df = queries.secret_report(spark, corpus)
    expected = []
    for doc in rows_of("documents"):
        masked, count = re.subn(
            r'(?i)(?<=token = ")[0-9a-f]{40}', "[SECRET]", doc["text"] or ""
        )
        expected.append(
            (doc["doc_id"], count, None if doc["text"] is None else sha256(masked))
        )
    assert_same_rows(report_df.select("doc_id", "n_secrets", "masked_sha256"), expected)
    assert not re.search("Python|Arrow", get_executed_plan(report_df))
