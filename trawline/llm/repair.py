"""Repair conversation structure with minimum-cost edits and record the edits applied.

A message is assigned the first fault that applies: `blank`, if it has only ASCII whitespace;
`duplicate`, if an earlier message in its conversation has the same role and text; `truncated`, if
it does not end in `.`, `!` or `?`. Blank and duplicate messages are always deleted. Every other
message is kept, deleted or given a new role, and empty messages are inserted, so that the roles
follow the order defined in `turn_order`.

All messages are range-sorted once and split into fixed-size blocks, regardless of conversation
boundaries. A chunk is the part of a conversation within one block. A chunk in the interior of its
block is a complete conversation, so its boundary states are known; `rank_convergence` computes the
rest. Every chunk is then traced independently, so no task holds more than one block, however long a
conversation or a turn is.

Edge cases: a null role or text is treated as empty. Rows with a null `conv_id` form one
conversation, and null turns sort first. Rows with the same turn are ordered by role, text prefix
and then a digest of the full text; a repeated row is a duplicate. Texts of any length are read in
full. Other columns are ignored, and empty input produces an empty result.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    collect_list,
    concat_ws,
    isnull,
    lag,
    lead,
    lit,
    md5,
    monotonically_increasing_id,
    posexplode,
    right,
    rtrim,
    size,
    spark_partition_id,
    substring,
    unhex,
    upper,
    when,
)

from trawline.cluster.scratch import materialize, materialize_with_cleanup
from trawline.functions.batches import apply_row_udf
from trawline.llm.batches import to_list_array, map_batches, map_rows, whole_text
from trawline.llm.joins import find_duplicates_with_original
from trawline.llm.rank_convergence import with_boundary_states
from trawline.llm.turn_order import (
    CLOSING_EDITS,
    EXPECTED_ROLE,
    MUST_DELETE,
    START,
    EditCosts,
    Viterbi,
    next_state,
)
from trawline.operators.merging import join_where

_WHITE_SPACE = " \t\n\x0b\x0c\r"
# A range sort samples its keys, so sort on a text prefix of this length followed by the digest.
_SORTED_CHARS = 100
_MESSAGE_FIELDS = {"turn": pa.int64(), "role": pa.string(), "text": pa.string()}
_MESSAGE_FIELDS |= {"digest": pa.binary(), "symbol": pa.string()}
_CHUNKS_SCHEMA = pa.schema(
    {"conv_id": pa.int64(), "chunk": pa.int64(), "at_edge": pa.bool_()}
    | {f"{name}s": pa.list_(dtype) for name, dtype in _MESSAGE_FIELDS.items()}
)
_EDIT_TYPE = pa.struct(
    {"edit": pa.string(), "turn": pa.int64()}
    | dict.fromkeys(("old_role", "role", "text", "fault"), pa.string())
)
_PARTS_SCHEMA = pa.schema(
    {"conv_id": pa.int64(), "part": pa.int64(), "is_whole": pa.bool_()}
    | {"cost": pa.int64(), "edits": pa.list_(_EDIT_TYPE)}
)


def repair_conversations(
    messages: DataFrame, costs: EditCosts = EditCosts(), chunk_rows: int = 256
) -> DataFrame:
    """Compute the minimum-cost `edits` per conversation from rows with `turn`, `role` and `text`.

    Each edit has an `edit` code (K, R, D or I) and the message's `turn`, `old_role`, new `role`,
    `text` and `fault`, if any. Ties between edit scripts are broken by ASCII order of their codes.
    A conversation is returned as one row with `is_whole` set, or as several ordered by `part`, each
    with its own `cost`. `chunk_rows` only affects how conversations are split into parts.
    """
    viterbi = Viterbi(costs)
    chunks = materialize(_chunk_messages(messages, chunk_rows))
    boundaries = materialize_with_cleanup(
        messages.sparkSession,
        lambda: with_boundary_states(
            _edge_chunks_with_duplicates(chunks), viterbi
        ).drop("conv_id", "symbols"),
    )
    boundary_defaults = {
        "is_first": True,
        "is_last": True,
        "state": START,
        "after": list(viterbi.at_end),
    }
    chunks_with_boundaries = join_where(
        chunks.drop("digests"), col("at_edge"), boundaries, "chunk"
    ).withColumns(
        {name: coalesce(name, lit(value)) for name, value in boundary_defaults.items()}
    )

    def trace_chunks(rows: Iterator[dict]) -> Iterator[dict]:
        return (_trace_chunk_edits(chunk, viterbi) for chunk in rows)

    return map_rows(chunks_with_boundaries, trace_chunks, _PARTS_SCHEMA)


def extract_repaired_messages(parts: DataFrame) -> DataFrame:
    """Return `conv_id`, zero-based `turn`, `role` and `text` for the messages left after editing."""
    retained = parts.withColumn(
        "edits", F.filter("edits", lambda edit: edit["edit"] != "D")
    )
    conv_window = Window.partitionBy("conv_id").orderBy("part")
    is_split = ~col("is_whole")
    preceding_window = conv_window.rowsBetween(Window.unboundedPreceding, -1)
    offsets = retained.filter(is_split).select(
        "part", F.sum(size("edits")).over(preceding_window).alias("start")
    )
    exploded = join_where(retained, is_split, offsets, "part").select(
        "*", posexplode("edits")
    )
    turn = coalesce("start", lit(0)) + col("pos")
    return exploded.select("conv_id", turn.alias("turn"), "col.role", "col.text")


def _chunk_messages(messages: DataFrame, chunk_rows: int) -> DataFrame:
    """Sort messages and pack them into chunks. A `chunk` ID is the position of its first message."""

    def pack_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        for batch in batches:
            conv_ids = batch["conv_id"]
            id_values = conv_ids.fill_null(0).to_numpy()
            is_null = np.asarray(conv_ids.is_null())
            is_edge = np.arange(len(batch) + 1) % chunk_rows == 0
            is_edge[-1] = True
            is_new_conv = (id_values[1:] != id_values[:-1]) | (
                is_null[1:] != is_null[:-1]
            )
            offsets = np.flatnonzero(is_edge | np.pad(is_new_conv, 1))
            starts = offsets[:-1]
            at_edge = is_edge[offsets[:-1]] | is_edge[offsets[1:]]
            list_arrays = [
                to_list_array(batch[name].cast(dtype), offsets)
                for name, dtype in _MESSAGE_FIELDS.items()
            ]
            yield [
                conv_ids.take(starts),
                batch["position"].take(starts),
                at_edge,
                *list_arrays,
            ]

    role, text = col("role"), col("text")
    dedup_key = concat_ws(":", coalesce(F.hex("conv_id"), lit("")), F.hex(role), text)
    normalized = messages.select(
        *[col(name).cast("long") for name in ("conv_id", "turn")],
        *[whole_text(name).alias(name) for name in ("role", "text")],
    ).withColumns({"digest": unhex(md5(dedup_key)), "task": spark_partition_id()})
    # The input partition ID salts the sort key, so even identical rows spread across ranges.
    ordered = normalized.orderBy(
        "conv_id", "turn", role, text.substr(1, _SORTED_CHARS), "digest", "task"
    )
    indexed = ordered.withColumns(
        {"symbol": _message_symbol(), "position": monotonically_increasing_id()}
    )
    return map_batches(indexed, pack_chunks, _CHUNKS_SCHEMA).withColumn(
        "symbols", array_join("symbols", "")
    )


def _message_symbol() -> Column:
    """Derive a message's symbol from its own role and text, before duplicate detection."""
    last_char = right(rtrim("text", lit(_WHITE_SPACE)), lit(1))
    role_initial = substring("role", 1, 1)
    role_symbol = when(role_initial.isin(*"sua"), role_initial).otherwise("o")
    return (
        when(last_char == "", MUST_DELETE)
        .when(last_char.isin(*".!?"), role_symbol)
        .otherwise(upper(role_symbol))
    )


def _edge_chunks_with_duplicates(chunks: DataFrame) -> DataFrame:
    """Return the chunks at block edges, with the indices of duplicate messages in `repeats`."""

    def mark_duplicates(symbols: str, duplicate_indices: list[int] | None) -> str:
        marked = list(symbols)
        for index in duplicate_indices or ():
            marked[index] = MUST_DELETE
        return "".join(marked)

    edge_chunks = chunks.filter("at_edge")
    digests = edge_chunks.select(
        "chunk", posexplode("digests").alias("place", "digest")
    )
    position = col("chunk") + col("place")
    duplicates = find_duplicates_with_original(digests, "digest", position).filter(
        position > col("original")
    )
    duplicates_by_chunk = duplicates.groupBy("chunk").agg(
        collect_list("place").alias("repeats")
    )
    conv_window = Window.partitionBy("conv_id").orderBy("chunk")
    first_last_flags = [
        isnull(offset_fn("chunk").over(conv_window)) for offset_fn in (lag, lead)
    ]
    return (
        edge_chunks.select("conv_id", "chunk", "symbols")
        .join(
            edge_chunks.select("chunk", *first_last_flags).toDF(
                "chunk", "is_first", "is_last"
            ),
            "chunk",
        )
        .join(duplicates_by_chunk, "chunk", "left")
        .withColumn(
            "symbols", apply_row_udf(mark_duplicates, pa.string(), "symbols", "repeats")
        )
    )


def _trace_chunk_edits(chunk: dict, viterbi: Viterbi) -> dict:
    """Trace the optimal edits for a chunk with known boundary states and return them as a part."""
    symbols, faults = zip(*_classify_messages(chunk), strict=True)
    state, edit_script = chunk["state"], []
    best_edits, exit_state = viterbi.trace(
        symbols, viterbi.backward(symbols, tuple(chunk["after"])), state
    )
    steps = list(
        zip(best_edits, symbols, chunk["turns"], chunk["roles"], chunk["texts"], faults)
    )
    if chunk["is_last"]:
        steps.append((CLOSING_EDITS[exit_state], "", None, None, None, None))
    for edits, symbol, turn, role, text, fault in steps:
        for edit in edits:
            if edit == "I":
                edit_script.append((edit, None, None, EXPECTED_ROLE[state], "", None))
            else:
                new_role = {"K": role, "R": EXPECTED_ROLE[state]}.get(edit)
                edit_script.append((edit, turn, role, new_role, text, fault))
            state = next_state(state, edit, symbol)
    cost = sum(viterbi.price(edits, symbol) for edits, symbol, *_ in steps)
    is_whole = chunk["is_first"] and chunk["is_last"]
    return dict(
        zip(
            _PARTS_SCHEMA.names,
            (chunk["conv_id"], chunk["chunk"], is_whole, cost, edit_script),
        )
    )


def _classify_messages(chunk: dict) -> Iterator[tuple[str, str | None]]:
    """Yield the final symbol and fault for each message in a chunk."""
    duplicate_indices = set(chunk["repeats"] or ())
    first_indices = {}
    for index, message in enumerate(zip(chunk["roles"], chunk["texts"], strict=True)):
        if (symbol := chunk["symbols"][index]) == MUST_DELETE:
            yield symbol, "blank"
        elif (
            first_indices.setdefault(message, index) < index
            or index in duplicate_indices
        ):
            yield MUST_DELETE, "duplicate"
        else:
            yield symbol, "truncated" if symbol.isupper() else None
