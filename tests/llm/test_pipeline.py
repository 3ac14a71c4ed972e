"""Tests that each pipeline stage is applied to the output of the previous stage."""

from collections import Counter

import pyarrow as pa
import pytest
from pyspark.sql.functions import lit

import corpus_pipeline
from tests.llm.brute_force import components, find_similar_pairs, words
from trawline.llm import queries
from trawline.llm.bpe import Codec
from trawline.llm.tables import SCHEMAS, read_table, get_table_path


@pytest.fixture(scope="module", autouse=True)
def one_secret_model(spark, corpus):
    model = queries.secret_model(spark, corpus)
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(queries, "secret_model", lambda *_: model)
        yield


def test_pipeline_applies_stages_in_order(spark, corpus, rows_of, monkeypatch):
    stage_inputs = []

    def capture_input(stage):
        def wrapper(session, docs_df, corpus_dir):
            assert (
                docs_df.columns == read_table(session, corpus_dir, "documents").columns
            )
            stage_inputs.append(docs_df.collect())
            return stage(session, docs_df, corpus_dir)

        return wrapper

    stages = [(name, capture_input(stage)) for name, stage in corpus_pipeline.STAGES]
    monkeypatch.setattr(corpus_pipeline, "STAGES", stages)
    tokenized = corpus_pipeline.run(spark, corpus).collect()
    raw, filtered, deduplicated, masked, mixed = stage_inputs

    assert set(filtered) < set(raw)
    accepted_ids = {doc.doc_id for doc in filtered}
    labels = [row for row in rows_of("labels") if row["quality"] is not None]
    assert sum(
        (r["doc_id"] in accepted_ids) == r["quality"] for r in labels
    ) >= 0.97 * len(labels)

    component_ids = components(
        accepted_ids, find_similar_pairs([doc[:2] for doc in filtered], 5, 0.8)
    )
    assert (
        set(deduplicated)
        == {doc for doc in filtered if component_ids[doc.doc_id] == doc.doc_id}
        != set(filtered)
    )

    with_secrets = {doc for doc in deduplicated if 'token = "' in (doc.text or "")}
    assert (
        with_secrets
        and set(deduplicated) - set(masked) == with_secrets
        and len(masked) == len(deduplicated)
    )
    for doc in set(masked) - set(deduplicated):
        assert 'token = "[SECRET]"' in doc.text and doc.n_chars == len(doc.text)

    assert set(mixed) < set(masked) and 1 < max(Counter(mixed).values()) <= 3
    word_counts = [
        sum(len(words(doc.text)) for doc in docs) for docs in (masked, mixed)
    ]
    assert word_counts[1] == pytest.approx(word_counts[0], rel=0.05)

    token_ids = Codec.from_file(queries.TOKENIZER_FILE).encode(
        pa.array([d.text or "" for d in mixed])
    )
    expected = zip([doc.doc_id for doc in mixed], token_ids.to_pylist(), strict=True)
    assert sorted((row.doc_id, row.token_ids) for row in tokenized) == sorted(expected)


@pytest.mark.parametrize("is_empty", [False, True])
def test_edge_case_rows_and_extra_columns_pass_through(spark, tmp_path, is_empty):
    spark.createDataFrame([], SCHEMAS["labels"]).write.parquet(
        get_table_path(tmp_path, "labels")
    )
    rows = [
        (None,) * 5,
        (1, "", None, None, None),
        *[(2, "same text", "en", None, 9)] * 2,
    ]
    rows.append((3, "same" + " text" * 200_000, "en", None, None))
    extra_cols = {
        name: lit(name) for name in ("score", "id", "secrets", "plan", "size", "coded")
    }
    docs_df = spark.createDataFrame(
        [] if is_empty else rows, SCHEMAS["documents"]
    ).withColumns(extra_cols)
    docs_df = docs_df.withColumn("n_tokens", lit("replaced"))
    for name, stage in corpus_pipeline.STAGES:
        stage(spark, docs_df, str(tmp_path)).write.parquet(str(tmp_path / name))
        docs_df = spark.read.parquet(str(tmp_path / name))
    expected = [] if is_empty else [(None, 0), (1, 0), (2, 2), (3, 200_001)]
    actual = (
        docs_df.orderBy("doc_id").select("doc_id", "n_tokens", *extra_cols).collect()
    )
    assert actual == [(*row, *extra_cols) for row in expected]
