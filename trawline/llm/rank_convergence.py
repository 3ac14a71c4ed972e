"""Parallel Viterbi decoding over chunks of long conversations (Maleki et al., PPoPP 2014).

A chunk's backward costs depend on a boundary vector that the next chunk has not computed yet, so
every chunk first runs speculatively as if it ended the conversation. A fix-up pass then reruns the
chunks from the newly produced vectors. A rerun stops as soon as its vector differs from the
speculative one only by a constant, usually after one or two messages.

Some chunks never converge, such as those with a single role. Propagating a vector by one chunk per
pass would then take as many passes as there are chunks, so each pass evaluates every new vector on
every chunk. There are only a few dozen distinct vectors regardless of the data, and iteration stops
when a pass produces no new ones. Stitching the results together then takes one lookup per chunk.
"""

from collections.abc import Iterator
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    asc,
    col,
    concat,
    desc,
    explode,
    transform,
    when,
)

from trawline.cluster.scratch import AppendOnlyTable, materialize
from trawline.functions.batches import apply_row_udf
from trawline.llm.batches import map_rows
from trawline.llm.literals import nested_literal
from trawline.llm.turn_order import STATES, Vector, Viterbi

_VECTOR_TYPE = pa.list_(pa.int32())


def with_boundary_states(chunks: DataFrame, viterbi: Viterbi) -> DataFrame:
    """Add the exact cost vector `after` each chunk and its entry `state` on the optimal path.

    Each chunk needs a `conv_id`, a unique and increasing `chunk` ID, its `symbols`, and `is_first`
    and `is_last` flags for its position in the conversation.
    """
    runs, evaluated_vectors = _run_speculative_passes(chunks, viterbi)
    vectors = nested_literal(evaluated_vectors, "array<array<int>>")
    vector_indices = transform(
        "before", lambda vector: array_position(vectors, vector) - 1
    )
    stitched = runs.drop("before").join(
        _propagate_outcomes(runs, vector_indices, desc("chunk")), "chunk"
    )

    def compute_exit_states(symbols: str, after: list[int]) -> list[int]:
        costs = viterbi.backward(symbols, tuple(after))
        return [viterbi.trace(symbols, costs, state)[1] for state in STATES]

    traced = materialize(
        stitched.withColumn("after", vectors[col("received")])
        .withColumn(
            "exits",
            apply_row_udf(
                compute_exit_states, _VECTOR_TYPE, col("symbols"), col("after")
            ),
        )
        .drop("received")
    )
    entry_states = _propagate_outcomes(traced, col("exits"), asc("chunk")).toDF(
        "chunk", "state"
    )
    return traced.drop("exits").join(entry_states, "chunk")


def _run_speculative_passes(
    chunks: DataFrame, viterbi: Viterbi
) -> tuple[DataFrame, list[Vector]]:
    """Return the chunks with one `before` vector per evaluated boundary vector, and those vectors."""

    def compute_before_vectors(after_vectors: list[Vector]) -> Column:
        def fix_up(symbols: str) -> list[Vector]:
            speculative_costs = viterbi.backward(symbols, viterbi.at_end)
            return [
                viterbi.fix_up(symbols, after, speculative_costs)
                for after in after_vectors
            ]

        return apply_row_udf(fix_up, pa.list_(_VECTOR_TYPE), col("symbols"))

    def find_new_vectors(runs: DataFrame) -> list[Vector]:
        # Speculation is exact for a last chunk, and a first chunk has no predecessor to propagate to.
        candidates = when(col("is_last"), F.slice("before", 1, 1)).otherwise(
            col("before")
        )
        vector_rows = (
            runs.filter(~col("is_first"))
            .select(explode(candidates))
            .distinct()
            .collect()
        )
        return sorted(
            {tuple(vector) for [vector] in vector_rows} - set(evaluated_vectors)
        )

    evaluated_vectors = [viterbi.at_end]
    runs = AppendOnlyTable(
        chunks.withColumn("before", compute_before_vectors(evaluated_vectors))
    )
    while new_vectors := find_new_vectors(runs.newest):
        runs.replace(
            runs.newest.withColumn(
                "before", concat("before", compute_before_vectors(new_vectors))
            )
        )
        evaluated_vectors = evaluated_vectors + new_vectors
    return runs.newest, evaluated_vectors


def _propagate_outcomes(
    chunks: DataFrame, outcomes: Column, order: Column
) -> DataFrame:
    """Propagate an index through each conversation's chunks in the given order.

    `received` is 0 for the first `chunk`, then the previous chunk's `outcomes[received]`.
    """

    def propagate(rows: Iterator[dict]) -> Iterator[dict]:
        for _, conversation in groupby(rows, itemgetter("conv_id")):
            received = 0
            for row in conversation:
                yield {"chunk": row["chunk"], "received": received}
                received = row["outcomes"][received]

    transitions = chunks.select(
        "conv_id", "chunk", outcomes.alias("outcomes")
    ).repartition("conv_id")
    schema = pa.schema({"chunk": pa.int64(), "received": pa.int32()})
    return map_rows(
        transitions.sortWithinPartitions("conv_id", order), propagate, schema
    )
