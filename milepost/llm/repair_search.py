"""Find the minimum-cost edits for one page of a conversation by depth-first branch and bound.

A conversation is well formed if it is empty, or is an optional system turn followed by pairs of a
user turn and a reply. A *state* tracks the position of the edited turns in that grammar, and a
*step* lists the valid moves from each state. A page is a semicolon-separated list of step codes:

- a turn is encoded as its role's initial followed by its condition;
- ``END`` follows a conversation's last turn;
- a whole page can be one step of a parent page, encoded by ``summarize``.
"""

import json
from collections.abc import Iterator, Sequence
from dataclasses import astuple, dataclass
from itertools import pairwise, product
from math import inf
from typing import NamedTuple

from milepost.errors import InvalidRequestError

START, AFTER_SYSTEM, AFTER_USER, AFTER_REPLY, DONE = range(5)
KEEP = "K"
REROLE = "R"
DELETE = "D"
INSERT = "I"
END = "."
SOUND, TRUNCATED, UNUSABLE = "+", "~", "-"

# Maps each state to the initial of the expected role and the next state after such a turn.
_EXPECTED_TRANSITIONS = {
    START: ("u", AFTER_USER),
    AFTER_SYSTEM: ("u", AFTER_USER),
    AFTER_USER: ("a", AFTER_REPLY),
    AFTER_REPLY: ("u", AFTER_USER),
}


@dataclass(frozen=True)
class EditCosts:
    """The cost of each edit. Keeping a turn is free, apart from a penalty if it is ``truncated``."""

    rerole: int = 1
    delete: int = 2
    insert: int = 5
    truncated: int = 5

    def __post_init__(self):
        if min(astuple(self)) < 0 or self.insert < 1:
            raise InvalidRequestError(
                "no cost may be negative, and inserting must cost something"
            )


class Move(NamedTuple):
    """An edit, its cost and the resulting state. Every edit except insertion consumes its step."""

    cost: int
    edit: str
    state: int


Step = Sequence[Sequence[Move]]


def route(page: str, entry: int, goal: int, costs: EditCosts) -> list[tuple]:
    """Return the optimal path from ``entry`` to ``goal`` as ``(step index, prior state, *move)``."""
    steps = _steps(page, costs)
    _, edits = _search(steps, _lower_bounds(steps), entry, goal)
    pos, state, moves = 0, entry, []
    for edit in edits.removesuffix(END):
        move = next(move for move in steps[pos][state] if move.edit == edit)
        moves.append((pos, state, *move))
        pos, state = pos + (edit != INSERT), move.state
    return moves


def summarize(page: str, costs: EditCosts) -> str:
    """Encode the page as a single step whose moves are the optimal paths between pairs of states.

    No path's edit string is a prefix of another's, so ties across pages can be broken by each
    path's rank in ASCII order. Storing that rank as the edit keeps a summary small regardless of
    how many turns it covers.
    """
    steps = _steps(page, costs)
    bounds, summary = _lower_bounds(steps), []
    goals = {move.state for moves in steps[-1] for move in moves if move.edit != INSERT}
    for entry in _EXPECTED_TRANSITIONS:
        best = {goal: _search(steps, bounds, entry, goal) for goal in goals}
        paths = sorted(
            (edits, cost, goal) for goal, (cost, edits) in best.items() if cost < inf
        )
        summary.append(
            [(cost, str(rank), goal) for rank, (_, cost, goal) in enumerate(paths)]
        )
    return json.dumps(summary)


def _search(
    steps: Sequence[Step], bounds: list[int], entry: int, goal: int
) -> tuple[float, str]:
    """Return the minimum cost and its edit string, breaking ties lexicographically.

    The cost is infinite if ``goal`` is unreachable. A prefix is pruned if its lower bound cannot
    beat the incumbent, or if a better prefix has reached the same step in the same state. The
    incumbent is optimal once the stack is empty.
    """
    incumbent: tuple[float, str] = inf, ""
    best_prefixes: dict[tuple[int, int], tuple[int, str]] = {}
    # States before the first user turn cannot be re-entered, so prune paths that pass such a goal.
    max_state = goal if goal < AFTER_USER else DONE
    stack = [(bounds[0], "", 0, 0, entry)]
    while stack:
        estimate, edits, cost, pos, state = stack.pop()
        dominated = (cost, edits) >= best_prefixes.get((pos, state), (inf, ""))
        if dominated or state > max_state or (estimate, edits) >= incumbent:
            continue
        best_prefixes[pos, state] = cost, edits
        if pos == len(steps):
            incumbent = (cost, edits) if state == goal else incumbent
            continue
        branches = []
        for move in steps[pos][state]:
            total = cost + move.cost
            next_pos = pos + (move.edit != INSERT)
            branches.append(
                (
                    total + bounds[next_pos],
                    edits + move.edit,
                    total,
                    next_pos,
                    move.state,
                )
            )
        stack += sorted(branches, reverse=True)
    return incumbent


def _lower_bounds(steps: Sequence[Step]) -> list[int]:
    """Return a lower bound per suffix, from best-case costs of single steps and adjacent pairs."""
    bounds = [0, 0]
    for next_step, step in pairwise([None, *reversed(steps)]):
        non_inserts = [move for moves in step for move in moves if move.edit != INSERT]
        bound = bounds[-1] + min(non_inserts).cost
        if next_step:
            pair_cost = min(
                move.cost + min(next_step[move.state]).cost for move in non_inserts
            )
            bound = max(bound, bounds[-2] + pair_cost)
        bounds.append(bound)
    return bounds[:0:-1]


def _steps(page: str, costs: EditCosts) -> list[Step]:
    codes = page.split(";")
    step_by_code = {code: [] for code in codes}
    for code, state in product(step_by_code, _EXPECTED_TRANSITIONS):
        step_by_code[code].append(list(_candidate_moves(code, state, costs)))
    return [step_by_code[code] for code in codes]


def _candidate_moves(code: str, state: int, costs: EditCosts) -> Iterator[Move]:
    if code.startswith("["):
        yield from map(Move._make, json.loads(code)[state])
        return
    expected_role, next_state = _EXPECTED_TRANSITIONS[state]
    yield Move(costs.insert, INSERT, next_state)
    if code == END:
        if state in (START, AFTER_REPLY):
            yield Move(0, END, DONE)
        return
    role, condition = code
    yield Move(costs.delete, DELETE, state)
    if condition != UNUSABLE:
        keep_cost = costs.truncated if condition == TRUNCATED else 0
        yield Move(keep_cost + costs.rerole, REROLE, next_state)
        if role == expected_role:
            yield Move(keep_cost, KEEP, next_state)
        elif role == "s" and state == START:
            yield Move(keep_cost, KEEP, AFTER_SYSTEM)
