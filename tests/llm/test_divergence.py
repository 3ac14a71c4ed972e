"""Test transducer minimality and key ordinals, and compare divergences with the reference SQL."""

import random

import duckdb
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from tests.tables import assert_same_rows
from trawline.llm import divergence, queries, sql, term_counts, vocabulary
from trawline.llm.divergence import SourceDivergence
from trawline.llm.transducer import ABSENT, Transducer

KEYS = st.lists(st.sampled_from(b"\0ab\xff"), max_size=5).map(bytes)
SCHEMA = pa.schema(dict.fromkeys(("lang", "source", "text"), pa.string()))


def make_arrow_table(rows):
    return pa.Table.from_pylist([dict(zip(SCHEMA.names, row)) for row in rows], SCHEMA)


def compute_divergences_with_sql(documents):
    connection = duckdb.connect()
    connection.register("documents", documents)
    return connection.sql(sql.SOURCE_DIVERGENCES).fetchall()


@given(st.sets(KEYS.filter(len), min_size=1), st.lists(KEYS))
def test_transducer_is_minimal_and_maps_keys_to_ordinals(keys, extra_keys):
    keys, lookup_keys = sorted(keys), [*extra_keys, *keys]
    transducer = Transducer.load(Transducer.of_sorted(keys).dump())
    expected = [keys.index(key) if key in keys else ABSENT for key in lookup_keys]
    assert list(transducer.ordinals(pa.array(lookup_keys))) == expected

    prefixes = {key[:length] for key in keys for length in range(len(key) + 1)}
    suffix_sets = {
        tuple(key[len(p) :] for key in keys if key.startswith(p)) for p in prefixes
    }
    assert len(transducer.is_final) == len(suffix_sets)


@pytest.mark.parametrize("keys", [[b"b", b"a"], [b"a", b"a"], [b""]])
def test_rejects_unsorted_duplicate_or_empty_keys(keys):
    with pytest.raises(ValueError, match="rising order"):
        Transducer.of_sorted(keys)


@pytest.mark.parametrize("bound", [10**9, 0], ids=["broadcast", "routed"])
def test_matches_sql_with_many_shards_tiles_and_blocks(
    spark, monkeypatch, configure, bound
):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": "30"})
    monkeypatch.setattr(vocabulary, "MAX_BROADCAST_BYTES", bound)
    monkeypatch.setattr(vocabulary, "SHARD_KEY_BYTES", 500)
    monkeypatch.setattr(vocabulary, "KEYS_PER_TASK", 300)
    monkeypatch.setattr(term_counts, "_HELD_BYTES", 100_000)
    monkeypatch.setattr(divergence, "SOURCES_PER_TILE", 2)
    monkeypatch.setattr(divergence, "TERMS_PER_BLOCK", 250)
    rng = random.Random(2)
    texts = ["".join(rng.choices("aBbcZéÉ～😀 1_@", k=400)) for _ in range(400)]
    rows = [(rng.choice(["e", "en"]), rng.choice("hhhabcdef"), text) for text in texts]
    report = (
        SourceDivergence(spark.createDataFrame(make_arrow_table(rows)))
        .report()
        .collect()
    )
    assert_same_rows(report, compute_divergences_with_sql(make_arrow_table(rows)))
    assert max(row.rank for row in report) == 200


@pytest.mark.parametrize("count", [0, 4, 20])
def test_edge_case_rows(spark, count):
    rows = [(None, None, None), ("", "", ""), ("xx", "a", "rare"), ("xx", "b", "12 34")]
    rows += [(None, "a", "Tie also " + "z" * 3000)] * 3 + [
        ("", None, "tie ALSO " * 200_000)
    ]
    rows += [("", "mute", None), ("\0", "a", "tie"), *[("\0", "b", "a\0b tie")] * 3]
    extra_columns = {
        c: lit(c) for c in ("term", "count", "key", "ordinal", "value", "rank")
    }
    docs_df = spark.createDataFrame(
        rows[:count], "lang string, source string, text string"
    )
    report_df = SourceDivergence(docs_df.withColumns(extra_columns)).report()
    assert_same_rows(
        report_df, compute_divergences_with_sql(make_arrow_table(rows[:count]))
    )


def test_corpus_divergences_match_sql(spark, corpus, rows_of):
    report_df = queries.source_divergences(spark, corpus)
    assert report_df.dtypes[-2:] == [("value", "bigint"), ("rank", "int")]
    assert_same_rows(
        report_df,
        compute_divergences_with_sql(pa.Table.from_pylist(rows_of("documents"))),
    )
