"""Minimum-cost repair of invalid chat role sequences.

The automaton's state is the role of the previous turn. Assigning a role to a turn transitions to that
state. The cost is a relabelling cost if the turn had a different role, plus a transition cost: zero for
a valid transition, a merge if the role repeats, or otherwise the empty turns needed for a valid path.
Each turn is therefore a cost matrix, the repair is the minimum-cost path through the matrices, and
consecutive turns can be replaced by the min-plus product of their matrices.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

import numpy as np

STATES = ("start", "user", "assistant", "system", "tool")
START, USER, ASSISTANT, SYSTEM, TOOL = range(len(STATES))

# Roles allowed after each state. A conversation must end with an assistant turn.
VALID_TRANSITIONS = {
    START: (USER, SYSTEM),
    SYSTEM: (USER,),
    USER: (ASSISTANT,),
    ASSISTANT: (USER, TOOL),
    TOOL: (ASSISTANT,),
}

# Role names used by common chat datasets.
_ROLE_ALIASES = {
    USER: ("user", "human"),
    ASSISTANT: ("assistant", "bot", "gpt", "model"),
    SYSTEM: ("system", "developer"),
    TOOL: ("tool", "function"),
}
_STATE_BY_ALIAS = {
    alias: state for state, aliases in _ROLE_ALIASES.items() for alias in aliases
}


@dataclass(frozen=True)
class EditCosts:
    """Cost of each edit. By default, merging costs least as it preserves attribution, and relabelling most."""

    merge: float = 1
    insert: float = 2
    relabel: float = 3


def role_to_state(role: str | None) -> int | None:
    """Return the state for a role name (case-insensitive), or None if the role is missing or unknown."""
    return _STATE_BY_ALIAS.get((role or "").strip().lower())


class RoleAutomaton:
    """Per-turn cost matrices and the edits they correspond to.

    ``fillers`` maps each transition to the empty turns to insert; a transition not in it is a merge.
    ``closers`` maps each state to the empty turns needed to end the conversation.
    """

    def __init__(self, costs: EditCosts):
        self.fillers = {
            (state, path[-1]): path[:-1]
            for state in VALID_TRANSITIONS
            for path in _shortest_paths(state)
        }
        self.closers = {
            state: (*self.fillers[state, ASSISTANT], ASSISTANT)
            for state in VALID_TRANSITIONS
        }
        self.closers[ASSISTANT] = ()
        self._closing = np.array(
            [costs.insert * len(self.closers[state]) for state in range(len(STATES))]
        )
        transition_costs = np.full((len(STATES), len(STATES)), np.inf)
        for transition, filler in self.fillers.items():
            transition_costs[transition] = costs.insert * len(filler)
        for state in _ROLE_ALIASES:
            if costs.merge <= transition_costs[state, state]:
                transition_costs[state, state] = costs.merge
                self.fillers.pop((state, state), None)
        targets = np.arange(len(STATES))
        self._turns = {
            state: transition_costs + costs.relabel * (targets != state)
            for state in _ROLE_ALIASES
        }
        self._turns[None] = transition_costs + costs.relabel * ~np.isin(
            targets, (USER, ASSISTANT)
        )

    def turn(self, role: str | None) -> np.ndarray:
        """Return a turn's cost matrix. An unknown role can be relabelled as user or assistant at no cost."""
        return self._turns[role_to_state(role)]

    def cheapest_path(
        self, matrices: Sequence[np.ndarray], start_state: int, end_state: int | None
    ) -> tuple[list[int], float]:
        """Return the state after each matrix on the minimum-cost (Viterbi) path, and the total cost.

        If ``end_state`` is None, the cost of ending the conversation is included.
        """
        path_costs = np.where(np.arange(len(STATES)) == start_state, 0, np.inf)
        backpointers = []
        for matrix in matrices:
            candidate_costs = path_costs[:, None] + matrix
            backpointers.append(candidate_costs.argmin(axis=0))
            path_costs = candidate_costs.min(axis=0)
        if end_state is None:
            path_costs = path_costs + self._closing
            end_state = int(path_costs.argmin())
        path = [end_state]
        for predecessors in reversed(backpointers[1:]):
            path.append(int(predecessors[path[-1]]))
        return path[::-1], float(path_costs[end_state])


def min_plus_product(matrices: Sequence[np.ndarray]) -> np.ndarray:
    """Return the minimum cost between each pair of states through the sequence of matrices."""
    return reduce(lambda acc, matrix: (acc[:, :, None] + matrix).min(axis=1), matrices)


def _shortest_paths(state: int) -> list[tuple[int, ...]]:
    """Return the shortest valid role sequence from ``state`` to each reachable role, by breadth-first search."""
    paths = [(role,) for role in VALID_TRANSITIONS[state]]
    for path in paths:
        paths += [
            (*path, role)
            for role in VALID_TRANSITIONS[path[-1]]
            if all(role != visited[-1] for visited in paths)
        ]
    return paths
