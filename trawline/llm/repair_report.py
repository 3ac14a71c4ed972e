"""Report each conversation's faults, with an audit trail and checksum of its repair."""

import hashlib
from collections import Counter
from collections.abc import Iterable, Iterator
from itertools import chain, groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import asc_nulls_last
from pyspark.sql.pandas.types import to_arrow_schema

from trawline.llm.batches import map_rows

_COUNT_COLUMNS = ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")
_REPORT_SCHEMA = pa.schema(
    dict.fromkeys(("conv_id", *_COUNT_COLUMNS), pa.int64())
    | dict.fromkeys(("audit", "repaired_sha256"), pa.string())
)
_VALID_ROLE_TRANSITIONS = {("s", "u"), ("u", "a"), ("a", "u")}


def build_repair_report(
    parts: DataFrame, expected: DataFrame | None = None
) -> DataFrame:
    """Build one report row per `conv_id` in the `repair_conversations` output or in `expected`.

    Each row counts the `gaps` in turn numbers, each fault type, and the `illegal` role transitions,
    all before the repair. `audit` is the concatenated edit codes, and `repaired_sha256` is the
    digest of the repaired messages as `role:text` lines. An expected conversation with no messages
    gets zero counts, an empty audit and the digest of the empty string.

    Single-part conversations are summarized before the shuffle. Partial SHA-256 digests cannot be
    merged, so the parts of other conversations are streamed through one task in order.
    """

    def summarize_unsplit(rows: Iterator[dict]) -> Iterator[dict]:
        for part in rows:
            if part["is_whole"]:
                part |= {"done": _summarize_repairs([part]), "edits": None}
            yield part

    def finalize_reports(rows: Iterator[dict]) -> Iterator[dict]:
        for _, conv_parts in groupby(rows, itemgetter("conv_id")):
            first = next(conv_parts)
            yield first["done"] or _summarize_repairs(chain([first], conv_parts))

    schema = to_arrow_schema(parts.schema).append(
        pa.field("done", pa.struct(_REPORT_SCHEMA))
    )
    preaggregated = map_rows(parts, summarize_unsplit, schema)
    if expected is not None:
        preaggregated = preaggregated.unionByName(
            expected.select("conv_id").distinct(), allowMissingColumns=True
        )
    ordered = preaggregated.repartition("conv_id").sortWithinPartitions(
        "conv_id", asc_nulls_last("part")
    )
    return map_rows(ordered, finalize_reports, _REPORT_SCHEMA)


def _summarize_repairs(parts: Iterable[dict]) -> dict:
    counts = Counter()
    audit = []
    digest = hashlib.sha256()
    prev_turn = None
    prev_role_initial = None
    separator = ""
    for part in parts:
        conv_id, edits = part["conv_id"], part["edits"] or []
        counts["cost"] += part["cost"] or 0
        audit.append("".join(edit["edit"] for edit in edits))
        for edit in edits:
            if edit["edit"] != "D":
                digest.update(f"{separator}{edit['role']}:{edit['text']}".encode())
                separator = "\n"
            if edit["edit"] != "I":
                transition = prev_role_initial, edit["old_role"][:1]
                counts[edit["fault"]] += 1
                counts["illegal"] += (
                    prev_role_initial is not None
                    and transition not in _VALID_ROLE_TRANSITIONS
                )
                counts["gaps"] += (
                    0 if prev_turn is None else max(0, edit["turn"] - prev_turn - 1)
                )
                prev_turn = edit["turn"]
                prev_role_initial = transition[1]
    values = (
        conv_id,
        *(counts[name] for name in _COUNT_COLUMNS),
        "".join(audit),
        digest.hexdigest(),
    )
    return dict(zip(_REPORT_SCHEMA.names, values, strict=True))
