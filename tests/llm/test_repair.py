"""Tests for conversation repair. All chat turns are synthetic."""

import hashlib
import itertools
import random

import pytest

from rallylab.llm import queries, repair
from rallylab.llm.role_edits import EditCosts, RoleEditor
from tests.llm import plain_repair
from tests.llm.corpora import sorted_tuples, get_executed_plan, table

TURNS_SCHEMA = "conv_id bigint, turn bigint, role string, text string"
ROLES = {"s": "system", "u": "user", "a": "assistant", "x": "tool"}


def assert_min_cost_repair(editor, costs, symbols):
    rows = [(ROLES[symbol[0]], "text") for symbol in symbols]
    cost, audit, _ = plain_repair.cheapest(
        rows, [symbol[1] for symbol in symbols], costs
    )
    assert editor.cheapest("".join(symbols))[:2] == (audit, cost), symbols


def reference_reports(rows):
    conv_ids = {row[0] for row in rows}
    return sorted_tuples(
        plain_repair.build_report_row(
            conv_id, [row[1:] for row in rows if row[0] == conv_id]
        )
        for conv_id in conv_ids
    )


@pytest.fixture(scope="module")
def odd_turns():
    rng = random.Random(3)
    roles = (
        ["user"] * 5
        + ["assistant"] * 5
        + ["system", "tool", "unknown", "User", "", None]
    )

    def make_turn(conv_id, index):
        texts = [f"Fine {index}.", f"Why {index}? \n"] * 3 + [
            f"cut {index}",
            "Same!",
            " ",
            " \t",
            "",
            None,
        ]
        return (
            conv_id,
            rng.choice([index] * 8 + [index + 3, 5, None]),
            rng.choice(roles),
            rng.choice(texts),
        )

    lengths = {
        None: 9,
        0: 60,
        **{conv_id: rng.randint(1, 12) for conv_id in range(1, 40)},
    }
    rows = [
        make_turn(conv_id, index)
        for conv_id, length in lengths.items()
        for index in range(length)
    ]
    rows += (
        [(0, 7, "user", "Again.")] * 20
        + [(41, None, "user", "word " * 300_000)]
        + [(42, 0, "tool", "")] * 9
    )
    return rng.sample(rows, len(rows)) + rows[:30]


def test_all_short_conversations_get_min_cost_edits():
    editor = RoleEditor(EditCosts())
    for length in range(4):
        for symbols in itertools.product(
            [role + defect for role in ROLES for defect in "-tb"], repeat=length
        ):
            assert_min_cost_repair(editor, EditCosts(), symbols)


@pytest.mark.parametrize(
    "costs",
    [EditCosts(), EditCosts(1, 1, 1, 0), EditCosts(5, 9, 2, 1), EditCosts(2, 1, 4, 7)],
)
def test_edits_for_repeated_symbols_match_row_by_row_reference(costs):
    rng, editor = random.Random(4), RoleEditor(costs)
    for _ in range(40):
        runs = [
            [rng.choice("suuaax") + rng.choice("--td")] * rng.randint(1, 9)
            for _ in range(3)
        ]
        assert_min_cost_repair(editor, costs, sum(runs, []))


def test_long_run_takes_logarithmic_number_of_steps():
    editor = RoleEditor(EditCosts())
    path = editor.cheapest("u-" * 1_000_001)
    assert (path.cost, path.audit[:7], len(path.audit)) == (
        1_500_003,
        "KIKRKRK",
        1_000_002,
    )
    assert (
        editor._power.cache_info().misses == 20
        and editor._unroll.cache_info().misses < 200
    )


def test_repairs_example_conversation(spark):
    turns = [
        (0, "system", "Be brief."),
        (1, "user", "Hi."),
        (1, "user", "Hi."),
        (4, "user", "Well?"),
        (5, "user", "So"),
    ]
    [row] = repair.repair(
        table(spark, [(1, *turn) for turn in turns], TURNS_SCHEMA)
    ).collect()
    assert sorted_tuples(row.turns) == sorted_tuples(
        [("system", "Be brief.", 0), ("user", "Hi.", 1), ("assistant", "Well?", 4)]
    )
    assert row[3:] == (2, 0, 1, 1, 3, 11, "KKDRD")


def test_edge_case_rows_match_reference(spark, odd_turns):
    repaired_df = repair.repair(table(spark, odd_turns, TURNS_SCHEMA, clashing=True))
    assert get_executed_plan(repaired_df).count("Exchange") == 1
    assert sorted_tuples(
        repair.build_repair_report(repaired_df).collect()
    ) == reference_reports(odd_turns)


def test_conversations_split_into_parts_match_reference(at_scale, odd_turns):
    repaired_df = repair.repair(
        table(at_scale, odd_turns, TURNS_SCHEMA, clashing=True), turns_per_part=4
    )
    parts = repaired_df.where("conv_id = 0").collect()
    assert len(parts) > 20 and all(
        len(part.audit.replace("I", "")) <= 4 for part in parts
    )
    assert sorted_tuples(
        repair.build_repair_report(repaired_df).collect()
    ) == reference_reports(odd_turns)


def test_empty_input(spark):
    repaired_df = repair.repair(table(spark, [], TURNS_SCHEMA))
    assert repair.build_repair_report(repaired_df).collect() == []
    report = repair.build_repair_report(
        repaired_df, table(spark, [(7,), (7,), (None,)], "conv_id bigint")
    ).collect()
    assert sorted_tuples(report) == [
        (conv_id, 0, 0, 0, 0, 0, 0, "", hashlib.sha256().hexdigest())
        for conv_id in (7, None)
    ]


def test_job_matches_reference_on_sample_conversations(spark, sample_logs):
    rows = queries.read_corpus(spark, sample_logs, "conversations").collect()
    assert sorted_tuples(
        queries.repair_conversations(spark, sample_logs).collect()
    ) == reference_reports(rows)
