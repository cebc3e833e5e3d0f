"""Test conversation repair against an exhaustive reference search. All chat turns are synthetic."""

import random
from itertools import product

import pytest

from demandkit.llm import conversation_repair, queries
from demandkit.llm.conversation_repair import (
    repair_conversations,
    build_repair_report,
    apply_repairs,
)
from demandkit.llm.role_edits import EditCosts
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    get_physical_plan,
    prose,
)
from tests.llm.plain_repair import reference_reports
from tests.support import recorded

ROLES = ["system", "user", "assistant", "tool"]


def table(spark, rows):
    turns_df = spark.createDataFrame(
        rows, "conv_id long, turn long, role string, text string"
    )
    return turns_df.selectExpr("*", "1 AS position", "'clash' AS talk", "2 AS cost")


def reports(spark, rows, **kwargs):
    report_rows = build_repair_report(
        repair_conversations(table(spark, rows), **kwargs)
    ).collect()
    return {row.conv_id: tuple(row) for row in report_rows}


@pytest.mark.parametrize("chunk_turns", [2, 64])
def test_all_short_conversations_match_reference(spark, chunk_turns):
    turn_templates = [*product(ROLES, ["Turn {}.", "Turn {}"]), ("user", " ")]
    conversations = (
        conv
        for length in range(1, 5)
        for conv in product(turn_templates, repeat=length)
    )
    rows = [
        (conv_id, turn, role, text.format(turn))
        for conv_id, conv in enumerate(conversations)
        for turn, (role, text) in enumerate(conv)
    ]
    assert reports(spark, rows, chunk_turns=chunk_turns) == reference_reports(rows)


def test_handles_edge_case_long_tied_and_duplicate_rows_with_skew(spark):
    rng = random.Random(0)
    texts = [*EDGE_CASE_TEXTS, "Yes.", "Yes. \n", "No?!", "cut off\t", "a:b."]
    roles = [*ROLES, *ROLES[1:3] * 3, None, "", "User", "agent"]
    rows = [
        (
            rng.choice([None, *range(30)]),
            *map(rng.choice, ([None, *range(-3, 15)], roles, texts)),
        )
        for _ in range(400)
    ]
    rows += [(40, 2**40, "user", prose(100_000, 1))] * 2
    rows += [
        (99, k // 2, rng.choice(roles), f"Say {rng.randrange(900)}.")
        for k in range(700)
    ]
    assert reports(spark, rows, chunk_turns=7) == reference_reports(rows)


def test_exact_fallback_runs_only_when_fix_up_passes_do_not_converge(spark):
    shifted_rows = [(1, k, ROLES[2 - k % 2], f"Turn {k}.") for k in range(201)]
    with recorded(conversation_repair, "_exact_tails") as calls:
        assert (
            reports(spark, shifted_rows, chunk_turns=8)
            == reference_reports(shifted_rows)
            and not calls
        )
        # Long-range dependency: whether the first turn stays unchanged depends on the last turn.
        long_range_rows = [
            (2, 0, "assistant", "First."),
            *((2, k, "user", "") for k in range(1, 200)),
        ]
        long_range_rows += [
            (2, 200, "assistant", "Last."),
            *((3, k, "tool", f"{k}.") for k in range(201)),
        ]
        assert (
            reports(spark, long_range_rows, chunk_turns=8)
            == reference_reports(long_range_rows)
            and len(calls) == 1
        )


def test_edits_and_repaired_turns_match_worked_example(spark):
    rows = [
        (1, 0, "system", "Be brief."),
        (1, 2, "assistant", "Hi."),
        (1, 3, "assistant", "Hi."),
    ]
    rows += [(1, 4, "user", "And then")]
    edits_df = repair_conversations(table(spark, rows), EditCosts(rerole=9, delete=7))
    assert [
        (row.fault, row.edits, row.cost)
        for row in collect_sorted_by_id(edits_df, "position")
    ] == [
        (None, "K", 0),
        (None, "IK", 3),
        ("duplicate", "D", 7),
        ("truncated", "KI", 6),
    ]
    roles = ["system", "user", "assistant", "user", "assistant"]
    expected = zip([1] * 5, range(5), roles, ["Be brief.", "", "Hi.", "And then", ""])
    assert collect_sorted_by_id(apply_repairs(edits_df), "turn") == list(expected)


def test_empty_input_reports_only_requested_conversations(spark):
    edits_df = repair_conversations(table(spark, []))
    assert edits_df.collect() == []
    requested_df = table(spark, [(7, 0, "user", "Gone.")] * 2)
    assert build_repair_report(edits_df, requested_df).collect() == list(
        reference_reports([], [7]).values()
    )


def test_full_table_matches_reference_with_one_scan_and_shuffle(spark, larger_dir):
    turns_df = queries.read_table(spark, larger_dir, "conversations")
    expected = reference_reports(turns_df.collect())
    report_df = build_repair_report(repair_conversations(turns_df))
    assert (
        get_physical_plan(report_df).count("Exchange")
        == get_physical_plan(report_df).count("FileScan")
        == 1
    )
    assert collect_sorted_by_id(report_df, "conv_id") == sorted(expected.values())
