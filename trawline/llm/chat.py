"""Reconstruct conversations from a chat event log and render them with a loss mask.

The log has one row per event, with a `conv_id`, the `turn` it applies to, a `seq` number, a
`kind`, a `role` and a `text`.

| Kind         | Effect on the turn's message                                        |
| ------------ | ------------------------------------------------------------------- |
| `message`    | Starts a message. Any existing message in the turn is also kept.    |
| `delta`      | Appends streamed text.                                              |
| `edit`       | Replaces the text.                                                  |
| `regenerate` | Discards the response so far and restarts with this text, if any.   |
| `delete`     | Removes it. Later deltas are ignored, but it can be recreated.      |

The log is partitioned by conversation, sorted by turn and sequence number, and replayed as a
stream, in one shuffle. A very long conversation is first split into turn ranges, which are replayed
by separate tasks and emitted as multiple parts. Each range's width is its target turn count, so
gaps and outliers in the turn numbers can only make it smaller. No task holds more than one part in
memory.

Edge cases: null texts and roles are treated as empty, and a null kind as `message`; unknown kinds
are ignored. Events with a null `conv_id` form one conversation, and null turns and sequence numbers
sort last. An event with no preceding `message` starts one. Duplicate events are deduplicated unless
their `seq` is null. Ties are broken by kind, in table order, then by role and text. Other columns
are ignored. Empty input, or a conversation with no remaining messages, produces no rows.
"""

from collections.abc import Iterable, Iterator, Sequence
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    asc_nulls_last,
    coalesce,
    col,
    count_if,
    expr,
    floor,
    greatest,
    isnotnull,
    lit,
    octet_length,
    when,
)

from trawline.cluster.scratch import materialize
from trawline.llm.batches import map_rows, whole_text
from trawline.llm.chat_template import TURN_END, render_turn
from trawline.llm.joins import num_blocks, broadcast_if_small

_EVENT_KINDS = ["message", "delta", "edit", "regenerate", "delete"]
_MESSAGE, _DELTA, _EDIT, _REGENERATE, _DELETE = range(len(_EVENT_KINDS))
_EVENT_BYTES = 64
_LAST_SECTION = 2**63 - 1
_PARTS_SCHEMA = pa.schema(
    {
        "conv_id": pa.int64(),
        "section": pa.int64(),
        "part": pa.int32(),
        "is_whole": pa.bool_(),
        "text": pa.string(),
        "loss_spans": pa.list_(pa.struct({"start": pa.int32(), "end": pa.int32()})),
    }
)


def format_chats(
    events: DataFrame,
    loss_roles: Sequence[str] = ("assistant",),
    train_on_turn_end: bool = False,
    part_size: int = 4_000_000,
) -> DataFrame:
    """Render each conversation as `text` with `loss_spans` in zero-based code point offsets.

    The spans cover messages from `loss_roles`, plus the end-of-turn marker if `train_on_turn_end`
    is set. A conversation produces one row with `is_whole` set, unless it exceeds `part_size` bytes
    of events or characters of text. In that case it is split at turn boundaries into multiple rows,
    whose order is given by `section` and `part`.
    """

    def replay_and_render(rows: Iterator[dict]) -> Iterator[dict]:
        for (conv_id, section), section_events in groupby(
            rows, itemgetter(*partition_keys)
        ):
            parts = _render_parts(
                _replay_events(section_events), loss_roles, train_on_turn_end, part_size
            )
            for part, (text, spans, is_last) in enumerate(parts):
                is_whole = is_last and part == 0 and section is None
                values = conv_id, section or 0, part, is_whole, text, spans
                yield dict(zip(_PARTS_SCHEMA.names, values, strict=True))

    kind = array_position(lit(_EVENT_KINDS), coalesce("kind", lit("message"))) - 1
    normalized_df = events.select(
        col("conv_id").cast("long"),
        col("turn").cast("long"),
        "seq",
        kind.alias("kind"),
        whole_text("role").alias("role"),
        whole_text("text").alias("text"),
    ).filter(col("kind") >= 0)
    partition_keys = ["conv_id", "section"]
    sort_keys = [asc_nulls_last("turn"), asc_nulls_last("seq"), "kind", "role", "text"]
    partitioned_df = _with_sections(normalized_df, part_size).repartition(
        *partition_keys
    )
    return map_rows(
        partitioned_df.sortWithinPartitions(*partition_keys, *sort_keys),
        replay_and_render,
        _PARTS_SCHEMA,
    )


def messages_to_events(messages: DataFrame) -> DataFrame:
    """Convert complete messages, stored as rows of `turn`, `role` and `text`, to an event log."""
    return messages.withColumns({"seq": lit(None).cast("long"), "kind": lit("message")})


def _with_sections(events: DataFrame, section_bytes: int) -> DataFrame:
    """Add a `section` column: an equal-width turn range in long conversations, otherwise null."""
    num_sections = num_blocks(F.sum(octet_length("text") + _EVENT_BYTES), section_bytes)
    width = greatest(floor(count_if(col("kind") == _MESSAGE) / num_sections), lit(1))
    long_conversations = materialize(
        events.groupBy(col("conv_id").alias("long_id"))
        .agg(when(num_sections > 1, width).alias("width"))
        .filter(isnotnull("width"))
    )
    join_condition = col("conv_id").eqNullSafe(col("long_id"))
    is_split = isnotnull("width")
    section = when(is_split, coalesce(expr("turn div width"), lit(_LAST_SECTION)))
    return events.join(
        broadcast_if_small(long_conversations), join_condition, "left"
    ).select(*events.columns, section.alias("section"))


def _replay_events(events: Iterable[dict]) -> Iterator[tuple[str, str]]:
    """Replay sorted events and yield the role and final text of each message."""
    for _, turn_events in groupby(events, itemgetter("turn")):
        role, chunks, previous = "", None, None
        for event in turn_events:
            kind, is_first = event["kind"], previous is None
            is_duplicate = event == previous and event["seq"] is not None
            previous = event
            if is_duplicate:
                continue
            if kind == _MESSAGE and chunks is not None:
                yield role, "".join(chunks)
            if kind == _MESSAGE or not role:
                role = event["role"]
            if kind == _DELETE:
                chunks = None
            elif kind != _DELTA or is_first:
                chunks = [event["text"]]
            elif chunks is not None:
                chunks.append(event["text"])
        if chunks is not None:
            yield role, "".join(chunks)


def _render_parts(
    messages: Iterable[tuple[str, str]],
    loss_roles: Sequence[str],
    train_on_turn_end: bool,
    part_chars: int,
) -> Iterator[tuple[str, list[tuple[int, int]], bool]]:
    """Render messages into parts, yielding `(text, loss_spans, is_last)` for each."""
    chunks, spans, length = [], [], 0
    for role, text in messages:
        if length >= part_chars:
            yield "".join(chunks), spans, False
            chunks, spans, length = [], [], 0
        header, body, footer = render_turn(role, text)
        start = length + len(header)
        if role in loss_roles:
            spans.append((start, start + len(body) + train_on_turn_end * len(TURN_END)))
        chunks += header, body, footer
        length = start + len(body) + len(footer)
    if chunks:
        yield "".join(chunks), spans, True
