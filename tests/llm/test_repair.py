"""Tests that repairs have minimum cost, with ties broken in ASCII order, regardless of chunking.

All conversation turns are synthetic.
"""

import heapq
import random
import re
from collections import defaultdict
from itertools import pairwise, product

import pytest
from pyspark.sql.functions import count_distinct, lit, shiftright

from tests.llm.brute_force import sha256
from tests.tables import assert_same_rows
from trawline.cluster.scratch import AppendOnlyTable, materialize
from trawline.llm import queries
from trawline.llm.repair import repair_conversations, extract_repaired_messages
from trawline.llm.repair_report import build_repair_report
from trawline.llm.tables import SCHEMAS
from trawline.llm.turn_order import CLOSING_EDITS, START, EditCosts, Viterbi

ROLES = ("user", "assistant")


def find_faults(messages):
    seen = set()
    for role, text in messages:
        last_char = text.rstrip(" \t\n\v\f\r")[-1:]
        is_duplicate = (role, text) in seen
        seen.add((role, text))
        checks = {
            "blank": not last_char,
            "duplicate": is_duplicate,
            "truncated": last_char not in ".!?",
        }
        yield next((fault for fault, applies in checks.items() if applies), None)


def find_min_cost_repair(messages):
    """Search all edit scripts and return the optimal repair's cost, audit string and messages."""
    faults = list(find_faults(messages))
    heap = [(0, "", 0, ())]
    visited = set()
    while True:
        cost, audit, position, repaired = heapq.heappop(heap)
        initials = "".join(role[:1] or "-" for role, _ in repaired)
        if (position, initials[-1:]) in visited or not re.fullmatch(
            "s?(ua)*u?", initials
        ):
            continue
        visited.add((position, initials[-1:]))
        if position == len(messages) and re.fullmatch("(s?(ua)+)?", initials):
            return cost, audit, repaired
        edits = [(3, "I", 0, [(role, "")]) for role in ROLES]
        for (role, text), fault in zip(
            messages[position : position + 1], faults[position:]
        ):
            edits.append((4, "D", 1, []))
            if fault in (None, "truncated"):
                edits.append((3 * bool(fault), "K", 1, [(role, text)]))
                edits += [
                    (3 + 3 * bool(fault), "R", 1, [(new_role, text)])
                    for new_role in ROLES
                ]
        for edit_cost, op, step, added in edits:
            heapq.heappush(
                heap,
                (cost + edit_cost, audit + op, position + step, (*repaired, *added)),
            )


def group_by_conversation(rows):
    grouped = defaultdict(list)
    for conv_id, turn, role, text in rows:
        grouped[conv_id].append((turn is not None, turn or 0, role or "", text or ""))
    return {conv_id: sorted(conv_rows) for conv_id, conv_rows in grouped.items()}


def expected_report(rows):
    for conv_id, conv_rows in group_by_conversation(rows).items():
        turns, messages = {row[1] for row in conv_rows if row[0]}, [
            row[2:] for row in conv_rows
        ]
        gaps = max(turns) - min(turns) + 1 - len(turns) if turns else 0
        fault_counts = map(
            list(find_faults(messages)).count, ("blank", "duplicate", "truncated")
        )
        invalid_transitions = sum(
            a[0][:1] + b[0][:1] not in ("su", "ua", "au") for a, b in pairwise(messages)
        )
        cost, audit, repaired = find_min_cost_repair(messages)
        digest = sha256("\n".join(map(":".join, repaired)))
        yield conv_id, gaps, *fault_counts, invalid_transitions, cost, audit, digest


def random_rows(conv_id, length, rng):
    for turn in range(length):
        role = rng.choice([ROLES[turn % 2]] * 4 + [*ROLES, "system", "tool"])
        text = rng.choice([f"Reply {turn}."] * 4 + [f"Reply {turn}", "Again?", " \n"])
        yield conv_id, turn + rng.randrange(2), role, text


def make_conversations_df(spark, rows):
    return spark.createDataFrame(rows, SCHEMAS["conversations"])


def test_viterbi_finds_optimal_edit_script_for_all_short_sequences():
    viterbi = Viterbi(EditCosts())
    for symbols in (
        seq for length in range(6) for seq in product("suaoUx", repeat=length)
    ):
        texts = [
            {"x": "", "U": f"{n}"}.get(symbol, f"{n}.")
            for n, symbol in enumerate(symbols)
        ]
        edits, final_state = viterbi.trace(
            symbols, viterbi.backward(symbols, viterbi.at_end), START
        )
        cost = sum(map(viterbi.price, edits, symbols)) + viterbi.price(
            CLOSING_EDITS[final_state]
        )
        messages = list(zip(map(str.lower, symbols), texts))
        assert (
            cost,
            "".join(edits) + CLOSING_EDITS[final_state],
        ) == find_min_cost_repair(messages)[:2]


def test_cost_vector_count_is_bounded_and_fix_up_stops_on_convergence(monkeypatch):
    viterbi, step_calls = Viterbi(EditCosts()), []
    vectors = {viterbi.at_end}
    while (
        new_vectors := {viterbi.backward(s, v)[0] for v in vectors for s in "suaoSUAOx"}
        - vectors
    ):
        vectors |= new_vectors
    assert len(vectors) < 100

    symbols = "ua" * 500
    speculative_vectors = viterbi.backward(symbols, viterbi.at_end)
    original_step = viterbi._step
    expected = [viterbi.backward(symbols, end_vector)[0] for end_vector in vectors]
    monkeypatch.setattr(
        viterbi, "_step", lambda *args: step_calls.append(1) or original_step(*args)
    )
    assert [
        viterbi.fix_up(symbols, end_vector, speculative_vectors)
        for end_vector in vectors
    ] == expected
    assert len(step_calls) <= 4 * len(vectors)


@pytest.mark.parametrize("chunk_rows", [1, 7])
def test_chunked_repair_matches_optimal_repair(spark, chunk_rows):
    rng = random.Random(chunk_rows)
    lengths = [500, *rng.choices(range(14), k=150)]
    rows = [
        row for n, length in enumerate(lengths) for row in random_rows(n, length, rng)
    ]
    parts_df = materialize(
        repair_conversations(make_conversations_df(spark, rows), chunk_rows=chunk_rows)
    )
    assert_same_rows(build_repair_report(parts_df), expected_report(rows))
    expected = [
        (conv_id, turn, *message)
        for conv_id, conv_rows in group_by_conversation(rows).items()
        for turn, message in enumerate(
            find_min_cost_repair([row[2:] for row in conv_rows])[2]
        )
    ]
    assert_same_rows(extract_repaired_messages(parts_df), expected)


def test_skewed_non_converging_conversations_are_split_across_tasks_with_bounded_passes(
    spark, monkeypatch, configure
):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    rows = [(1, turn, "user", f"Hello {turn}?") for turn in range(601)]
    rows += [
        (2, 0, "system", "Be brief."),
        *[(2, 1, "user", "Same.")] * 900,
        (2, 2, "tool", "Ok."),
    ]
    passes = []
    original_replace = AppendOnlyTable.replace
    monkeypatch.setattr(
        AppendOnlyTable, "replace", lambda *args: passes.append(original_replace(*args))
    )
    parts_df = materialize(
        repair_conversations(make_conversations_df(spark, rows), chunk_rows=5)
    )
    assert_same_rows(build_repair_report(parts_df), expected_report(rows))
    task_counts_df = parts_df.groupBy("conv_id").agg(
        count_distinct(shiftright("part", 33))
    )
    assert 1 <= len(passes) <= 5 and all(
        count > 1 for _, count in task_counts_df.collect()
    )


def test_handles_edge_case_rows(spark):
    rows = [
        (None, None, None, None),
        (None, 3, "user", "Lost?"),
        (0, None, "assistant", "First."),
    ]
    rows += [
        (0, -(2**40), "user", "word " * 400_000),
        (0, 7, "admin", "Ünïcode 😀!\x0b"),
    ]
    rows += [(1, 0, "user", "B."), *[(1, 0, "user", "A.")] * 2, (2, None, "", "\xa0")]
    extra_cols = {
        name: lit(name) for name in ("chunk", "part", "cost", "digest", "state")
    }
    messages_df = make_conversations_df(spark, rows).withColumns(extra_cols)
    expected_ids_df = spark.createDataFrame([[0], [None], [9], [9]], "conv_id long")
    empty_conv_row = (9, 0, 0, 0, 0, 0, 0, "", sha256(""))
    report_df = build_repair_report(repair_conversations(messages_df), expected_ids_df)
    assert_same_rows(report_df, [*expected_report(rows), empty_conv_row])
    assert (
        build_repair_report(repair_conversations(messages_df.limit(0))).collect() == []
    )


def test_edit_costs_are_configurable_and_validated(spark):
    messages_df = make_conversations_df(
        spark, [(1, 0, "user", "Hi."), (1, 1, "user", "Anyone?")]
    )
    report_df = build_repair_report(
        repair_conversations(messages_df, EditCosts(rerole=9, insert=1))
    )
    assert report_df.select("cost", "audit").first() == (2, "KIKI")
    with pytest.raises(ValueError):
        EditCosts(insert=0)


def test_conversation_repairs_match_reference_on_corpus(spark, corpus, rows_of):
    rows = [tuple(row.values()) for row in rows_of("conversations")]
    assert_same_rows(queries.conversation_repairs(spark, corpus), expected_report(rows))
