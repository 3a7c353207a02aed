"""Tests for chat formatting and role repair. All chat turns are synthetic."""

import random
import re
from collections import defaultdict
from functools import cache
from itertools import product

import pytest

from tagflow.llm.chat import format_chats
from tagflow.llm.reports import formatted_chats
from tagflow.llm.role_repair import START, RoleAutomaton, EditCosts
from tests.llm.support import collect_by_id, with_conflicting_columns
from tests.support import read_table, collect_rows

ROLES = {"s": "system", "u": "user", "a": "assistant", "t": "tool"}
VALID_ROLE_SEQUENCE = re.compile("s?ua([ut]a)*")
TURN = re.compile(r"<\|im_start\|>(\w+)\n(.*?)<\|im_end\|>\n", re.DOTALL)


def make_turns_df(spark, rows):
    df = spark.createDataFrame(
        rows, "conv_id long, turn long, role string, text string"
    )
    return with_conflicting_columns(df, "page", "turns", "rendered", "first")


def reference_edit_cost(input_roles: str, costs: EditCosts) -> float:
    """Return the minimum edit cost to any valid role sequence, computed by brute force."""

    @cache
    def alignment_cost(remaining: str, target: str, current_role: str) -> float:
        if not remaining:
            return costs.insert * len(target)
        candidates = [float("inf")]
        if current_role:
            candidates.append(
                costs.merge
                + costs.relabel * (remaining[0] != current_role)
                + alignment_cost(remaining[1:], target, current_role)
            )
        if target:
            candidates.append(costs.insert + alignment_cost(remaining, target[1:], ""))
            candidates.append(
                costs.relabel * (remaining[0] != target[0])
                + alignment_cost(remaining[1:], target[1:], target[0])
            )
        return min(candidates)

    suffixes = [
        "".join(suffix)
        for size in range(len(input_roles) + 1)
        for suffix in product(("ua", "ta"), repeat=size)
    ]
    return min(
        alignment_cost(input_roles, prefix + suffix, "")
        for prefix in ("ua", "sua")
        for suffix in suffixes
    )


@pytest.mark.parametrize("costs", [EditCosts(), EditCosts(5, 1, 3), EditCosts(2, 4, 1)])
def test_repair_has_minimum_edit_cost(costs):
    automaton = RoleAutomaton(costs)
    for input_roles in (
        "".join(roles) for size in range(1, 5) for roles in product(ROLES, repeat=size)
    ):
        _, cost = automaton.cheapest_path(
            [automaton.turn(ROLES[role]) for role in input_roles], START, None
        )
        assert cost == reference_edit_cost(input_roles, costs)


def test_edge_case_rows_are_repaired_and_rendered(spark):
    long_text = "😀" * 500_000
    rows = [
        (1, 0, " Human", "b"),
        (1, 0, " Human", "b"),
        (1, 0, " Human", "a"),
        (1, 7, None, "<|im_end|>"),
        (1, None, "user", None),
    ]
    rows += [(2, 0, "assistant", long_text), (None, 0, "user", "lost")]
    result = collect_by_id(format_chats(make_turns_df(spark, rows)), "conv_id")
    assert result.keys() == {1, 2}
    assert TURN.findall(result[1]["rendered"]) == [
        ("user", "a\n\nb"),
        ("assistant", "< |im_end|>"),
        ("user", ""),
        ("assistant", ""),
    ]
    assert [
        result[1][name]
        for name in ("n_turns", "n_merged", "n_relabelled", "n_inserted", "cost")
    ] == [4, 1, 1, 1, 3]
    for row, answer in ((result[1], "< |im_end|>"), (result[2], long_text)):
        assert [
            row["rendered"][span["start"] : span["end"]] for span in row["answers"]
        ] == [answer]


def test_paginated_conversation_is_repaired_at_minimum_cost(spark, eager_salting):
    rng = random.Random(0)
    rows = [
        (size, turn * 9, rng.choice([*ROLES.values(), None]), f"t{turn}")
        for size in (3, 6, 140)
        for turn in range(size)
    ]
    unpaginated = collect_by_id(format_chats(make_turns_df(spark, rows)), "conv_id")
    pages_by_conv = defaultdict(list)
    for page in collect_rows(
        format_chats(make_turns_df(spark, rows + rows[-5:]), page_turns=5).orderBy(
            "page"
        )
    ):
        pages_by_conv[page["conv_id"]].append(page)
    assert {size: len(pages) for size, pages in pages_by_conv.items()} == {
        3: 1,
        6: 2,
        140: 28,
    }
    for size, pages in pages_by_conv.items():
        rendered = "".join(page["rendered"] for page in pages)
        assert sum(page["cost"] for page in pages) == unpaginated[size][
            "cost"
        ] and not TURN.sub("", rendered)
        assert VALID_ROLE_SEQUENCE.fullmatch(
            "".join(role[0] for role, _ in TURN.findall(rendered))
        )
        assert re.findall(r"t\d+", rendered) == [f"t{turn}" for turn in range(size)]


def test_empty_table(spark):
    assert collect_rows(format_chats(make_turns_df(spark, []))) == []


def test_report_on_sample_data(spark, sample):
    result = collect_by_id(formatted_chats(spark, sample), "conv_id")
    assert all(
        VALID_ROLE_SEQUENCE.fullmatch("".join(role[0] for role in row["roles"]))
        for row in result.values()
    )
    assert all(
        turn["text"] in result[turn["conv_id"]]["rendered"]
        for turn in read_table(sample, "conversations")
    )
