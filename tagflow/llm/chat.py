"""Repair conversation roles and render conversations as training text.

A typical conversation is collected in one shuffle and repaired as a whole. A very long one is split
into pages. Each page is reduced to a cost matrix, the minimum-cost path through these matrices gives the
state at every page boundary, and the pages are then repaired independently at the same total cost.
"""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tagflow.execution import stage
from tagflow.functions.columns import all_not_null
from tagflow.llm.frames import look_up
from tagflow.llm.role_repair import (
    ASSISTANT,
    START,
    STATES,
    RoleAutomaton,
    EditCosts,
    min_plus_product,
    role_to_state,
)
from tagflow.operators.timeline import Timeline, sum_before

_PAGE_SCHEMA = (
    "n_turns long, n_merged long, n_relabelled long, n_inserted long, cost double, "
    "roles array<string>, rendered string, answers array<struct<start: long, end: long>>"
)


@dataclass(frozen=True)
class ChatTemplate:
    """Turn delimiters (ChatML by default) and the separator between merged turns."""

    begin: str = "<|im_start|>"
    end: str = "<|im_end|>"
    joint: str = "\n\n"

    def opening(self, state: int) -> str:
        return f"{self.begin}{STATES[state]}\n"

    def closing(self) -> str:
        return f"{self.end}\n"

    def defused(self, text: str) -> str:
        """Escape each delimiter with a space after its first character, so the text cannot inject a turn."""
        for delimiter in (self.begin, self.end):
            text = text.replace(delimiter, f"{delimiter[:1]} {delimiter[1:]}")
        return text


def format_chats(
    turns: DataFrame,
    costs: EditCosts = EditCosts(),
    template: ChatTemplate = ChatTemplate(),
    page_turns: int = 1_000,
) -> DataFrame:
    """Repair and render conversations, returning one row per ``conv_id`` and ``page``.

    A page covers at most ``page_turns`` input rows of (conv_id, turn, role, text). ``rendered`` is the
    repaired page text; concatenating a conversation's pages, numbered from 0, gives its full text.
    ``roles`` lists the turns that start on the page, and ``answers`` holds the code point ranges of assistant
    content, excluding inserted and empty turns. The edit counts and their ``cost`` are also returned.

    Duplicate rows count once. Rows with the same ``turn`` are ordered by role and text, and null turns sort
    last. Null text is treated as empty, and a null or unknown role is assigned whichever role fits. Rows with
    a null ``conv_id`` are dropped, as are extra columns. Ties between equal-cost repairs are broken by the
    order of ``STATES``. Long texts are not truncated, and empty input returns no rows.
    """
    if page_turns < 2:
        raise ValueError("a page holds at least two turns")
    automaton = RoleAutomaton(costs)
    turns = turns.where(all_not_null("conv_id")).select(
        "conv_id",
        F.struct(
            F.col("turn").isNull().alias("is_unplaced"), "turn", "role", "text"
        ).alias("turn"),
    )
    long_conversations = stage(
        turns.groupBy("conv_id").count().where(F.col("count") > page_turns)
    )
    if long_conversations.isEmpty():
        pages = _build_single_pages(turns)
    else:
        joined = look_up(turns, long_conversations, "conv_id", "count", "turn", "left")
        short, long = (
            joined.where(cond).drop("count")
            for cond in (~all_not_null("count"), all_not_null("count"))
        )
        pages = _build_single_pages(short).unionByName(
            _paginate_with_boundary_states(long, automaton, page_turns)
        )

    @F.udf(_PAGE_SCHEMA, useArrow=True)
    def repair_page(roles, texts, start_state, end_state):
        return _render(
            list(roles),
            list(texts),
            int(start_state),
            _decode_end_state(end_state),
            automaton,
            template,
        )

    page = repair_page("turns.role", "turns.text", "first", "last")
    return pages.select("conv_id", "page", page.alias("repaired")).select(
        "conv_id", "page", "repaired.*"
    )


def _render(
    roles: list[str | None],
    texts: list[str | None],
    start_state: int,
    end_state: int | None,
    automaton: RoleAutomaton,
    template: ChatTemplate,
) -> tuple:
    """Repair and render one page.

    A turn stays open until the next turn starts or the conversation ends, as the next page may merge into it.
    """
    states, cost = automaton.cheapest_path(
        [automaton.turn(role) for role in roles], start_state, end_state
    )
    parts, opened_states, answer_spans, offset, n_merged = [], [], [], 0, 0
    for prev_state, state, text in zip([start_state, *states], states, texts):
        filler_states = automaton.fillers.get((prev_state, state))
        if filler_states is None:
            prefix, n_merged = template.joint, n_merged + 1
        else:
            opened_states += [*filler_states, state]
            prefix = "" if prev_state == START else template.closing()
            prefix += template.closing().join(
                map(template.opening, (*filler_states, state))
            )
        content = template.defused(text or "")
        parts += [prefix, content]
        offset += len(prefix) + len(content)
        if state == ASSISTANT and content:
            answer_spans.append((offset - len(content), offset))
    if end_state is None:
        closing_states = automaton.closers[states[-1]]
        opened_states += closing_states
        parts += [
            template.closing(),
            *(template.opening(state) + template.closing() for state in closing_states),
        ]
    n_relabelled = sum(
        state != role_to_state(role) for state, role in zip(states, roles)
    )
    n_inserted = len(opened_states) + n_merged - len(roles)
    repaired_roles = [STATES[state] for state in opened_states]
    return (
        len(roles),
        n_merged,
        n_relabelled,
        n_inserted,
        cost,
        repaired_roles,
        "".join(parts),
        answer_spans,
    )


def _build_single_pages(turns: DataFrame) -> DataFrame:
    return _collect_page_turns(
        turns.withColumn("page", F.lit(0).cast("long"))
    ).withColumns(_outer_boundary_states())


def _paginate_with_boundary_states(
    turns: DataFrame, automaton: RoleAutomaton, page_turns: int
) -> DataFrame:
    """Split long conversations into pages, each with its start state (``first``) and end state (``last``)."""
    sorted_turns = (
        turns.distinct()
        .orderBy("conv_id", "turn")
        .withColumn("place", F.monotonically_increasing_id())
    )
    numbered = (
        Timeline.of(stage(sorted_turns), ["conv_id"], "place")
        .scan(earlier=sum_before(F.lit(1)))
        .rows()
    )
    pages = stage(
        _collect_page_turns(
            numbered.withColumn("page", F.floor(F.zeroifnull("earlier") / page_turns))
        )
    )

    @F.udf("binary", useArrow=True)
    def compute_page_costs(roles):
        return min_plus_product([automaton.turn(role) for role in roles]).tobytes()

    page_costs = pages.select(
        "conv_id", "page", compute_page_costs("turns.role").alias("costs")
    )
    return pages.join(
        _compute_boundary_states(page_costs, automaton, page_turns), ["conv_id", "page"]
    )


def _compute_boundary_states(
    page_costs: DataFrame, automaton: RoleAutomaton, fan_in: int
) -> DataFrame:
    """Compute page boundary states recursively from those of groups of ``fan_in`` pages."""

    def decode_matrices(buffers) -> list[np.ndarray]:
        return [
            np.frombuffer(buffer).reshape(len(STATES), len(STATES))
            for buffer in buffers
        ]

    @F.udf("binary", useArrow=True)
    def combine_costs(buffers):
        return min_plus_product(decode_matrices(buffers)).tobytes()

    @F.udf("array<struct<page: long, first: int, last: int>>", useArrow=True)
    def resolve_boundaries(pages, buffers, start_state, end_state):
        states, _ = automaton.cheapest_path(
            decode_matrices(buffers), int(start_state), _decode_end_state(end_state)
        )
        return list(
            zip(
                map(int, pages),
                [int(start_state), *states],
                [*states[:-1], int(end_state)],
            )
        )

    groups = page_costs.groupBy(
        "conv_id", F.floor(F.col("page") / fan_in).alias("volume")
    )
    groups = groups.agg(
        F.sort_array(F.collect_list(F.struct("page", "costs"))).alias("pages")
    )
    groups = stage(groups.withColumnRenamed("volume", "page"))
    if groups.where(F.col("page") > 0).isEmpty():
        groups = groups.withColumns(_outer_boundary_states())
    else:
        group_costs = groups.select(
            "conv_id", "page", combine_costs("pages.costs").alias("costs")
        )
        groups = groups.join(
            _compute_boundary_states(group_costs, automaton, fan_in),
            ["conv_id", "page"],
        )
    return groups.select(
        "conv_id",
        F.inline(resolve_boundaries("pages.page", "pages.costs", "first", "last")),
    )


def _collect_page_turns(turns: DataFrame) -> DataFrame:
    return turns.groupBy("conv_id", "page").agg(
        F.sort_array(F.collect_set("turn")).alias("turns")
    )


def _outer_boundary_states() -> dict[str, Column]:
    """Return the boundary states of a whole conversation.

    No transition returns to ``START``, so in ``last`` it serves as the end-of-conversation sentinel.
    """
    return {"first": F.lit(START), "last": F.lit(START)}


def _decode_end_state(end_state: int) -> int | None:
    return None if end_state == START else int(end_state)
