"""Compute digests from rendered text and loss masks to verify conversation contents."""

import hashlib
from collections.abc import Iterable, Iterator
from itertools import chain, groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lower
from pyspark.sql.pandas.types import to_arrow_schema

from trawline.llm.batches import map_rows
from trawline.llm.chat_template import parse_turns, unescape

_DIGEST_SCHEMA = pa.schema(
    {
        "conv_id": pa.int64(),
        "n_turns": pa.int64(),
        "turns_sha256": pa.binary(),
        "loss_chars": pa.int64(),
        "loss_sha256": pa.binary(),
        "formatted_chars": pa.int64(),
    }
)


def compute_chat_digests(formatted_df: DataFrame) -> DataFrame:
    """Compute counts and SHA-256 digests of each conversation's turns and loss-span text.

    A turn is hashed as its role and its text, each followed by a newline. Unsplit conversations are
    hashed before the shuffle. Partial SHA-256 digests cannot be merged, so the parts of a split
    conversation are streamed through a single task in order, one at a time.
    """

    def digest_unsplit(parts: Iterator[dict]) -> Iterator[dict]:
        for part in parts:
            if part["is_whole"]:
                part = {
                    "conv_id": part["conv_id"],
                    "done": _digest_conversation([part]),
                }
            yield part

    def finalize_digests(rows: Iterator[dict]) -> Iterator[dict]:
        for _, parts in groupby(rows, itemgetter("conv_id")):
            first = next(parts)
            yield first["done"] or _digest_conversation(chain([first], parts))

    schema = to_arrow_schema(formatted_df.schema).append(
        pa.field("done", pa.struct(_DIGEST_SCHEMA))
    )
    partial_df = map_rows(formatted_df, digest_unsplit, schema).repartition("conv_id")
    partial_df = partial_df.sortWithinPartitions("conv_id", "section", "part")
    hex_columns = {name: lower(F.hex(name)) for name in ("turns_sha256", "loss_sha256")}
    return map_rows(partial_df, finalize_digests, _DIGEST_SCHEMA).withColumns(
        hex_columns
    )


def _digest_conversation(parts: Iterable[dict]) -> dict:
    turns_hash = hashlib.sha256()
    loss_hash = hashlib.sha256()
    totals = dict.fromkeys(("n_turns", "loss_chars", "formatted_chars"), 0)
    for part in parts:
        totals["conv_id"] = part["conv_id"]
        totals["formatted_chars"] += len(part["text"])
        for role, text in parse_turns(part["text"]):
            turns_hash.update(f"{role}\n{text}\n".encode())
            totals["n_turns"] += 1
        for span in part["loss_spans"]:
            loss_text = unescape(part["text"][span["start"] : span["end"]])
            loss_hash.update(loss_text.encode())
            totals["loss_chars"] += len(loss_text)
    return totals | {
        "turns_sha256": turns_hash.digest(),
        "loss_sha256": loss_hash.digest(),
    }
