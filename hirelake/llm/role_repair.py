"""Find the minimum-cost edits that make a sequence of chat roles valid.

A state machine defines the allowed role transitions. Each turn is kept, relabelled or merged into
the previous turn, and empty turns may be inserted before it. Dynamic programming over the states
finds the edits with the lowest total cost.
"""

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass, field
from functools import cached_property
from typing import Any, NamedTuple

START = "start"


class Edit(NamedTuple):
    """An edit to one turn: empty turns inserted before it, its role, and whether it is merged."""

    inserted: tuple[str, ...]
    role: str | None
    merged: bool = False


class Transition(NamedTuple):
    """A weighted transition to ``state``. Lists of transitions are ordered by preference."""

    state: str
    cost: int
    label: Any = None


Step = Mapping[str, Sequence[Transition]]


@dataclass(frozen=True)
class TurnRules:
    """Allowed role transitions, the roles that may end a chat, and edit costs.

    A state is the role of the last turn, or ``START``. Roles are trimmed, lower-cased and mapped
    through ``aliases`` before comparison. A null or unknown role is never valid, so it is always
    relabelled.
    """

    follows: Mapping[str, tuple[str, ...]] = field(
        default_factory=lambda: {
            START: ("user", "system"),
            "system": ("user",),
            "user": ("assistant",),
            "assistant": ("user", "tool"),
            "tool": ("assistant",),
        }
    )
    final: tuple[str, ...] = ("assistant",)
    aliases: Mapping[str, str] = field(
        default_factory=lambda: {
            "human": "user",
            "bot": "assistant",
            "function": "tool",
        }
    )
    merge_cost: int = 2
    insert_cost: int = 3
    relabel_cost: int = 5

    def known_role(self, role: str | None) -> str | None:
        name = (role or "").strip().lower()
        name = self.aliases.get(name, name)
        return name if name in self.steps else None

    @cached_property
    def steps(self) -> dict[str | None, Step]:
        """The allowed transitions from each state, keyed by a turn's normalized role."""
        roles = [state for state in self.follows if state != START]
        return {
            input_role: {
                state: self._moves(state, input_role) for state in self.follows
            }
            for input_role in [*roles, None]
        }

    @cached_property
    def ending(self) -> Step:
        """The last step of a chat, which inserts any turns needed to reach a final state."""
        return {
            state: [
                Transition(START, self.insert_cost * len(path), Edit(path, None))
                for end_state, path in [(state, ()), *self._paths(state).items()]
                if end_state in self.final
            ]
            for state in self.follows
        }

    def _moves(self, state: str, input_role: str | None) -> list[Transition]:
        edits = [Edit(path[:-1], role) for role, path in self._paths(state).items()]
        edits += [Edit((), state, merged=True)] * (state != START)

        def edit_cost(edit: Edit) -> int:
            cost = self.merge_cost * edit.merged + self.relabel_cost * (
                edit.role != input_role
            )
            return cost + self.insert_cost * len(edit.inserted)

        return [
            Transition(edit.role, edit_cost(edit), edit)
            for edit in sorted(edits, key=edit_cost)
        ]

    def _paths(self, state: str) -> dict[str, tuple[str, ...]]:
        """Return the shortest valid sequence of turns from ``state`` to each reachable role."""
        paths = {}
        queue = [(role,) for role in self.follows[state]]
        for path in queue:
            if paths.setdefault(path[-1], path) is path:
                queue += [(*path, role) for role in self.follows[path[-1]]]
        return paths


def min_cost_paths(start: str, steps: Iterable[Step]) -> list[Transition]:
    """Return the minimum-cost path through ``steps`` to each state, with the labels along it.

    Ties go to the path that first takes a preferred transition, and the result is in that order
    too. The paths through one chunk of a chat can therefore serve as a single step of the whole
    chat, and the result does not depend on how the chat is chunked.
    """
    paths = {start: (0, None)}
    for step in steps:
        next_paths = {}
        for state, (path_cost, backpointer) in paths.items():
            for target, cost, label in step[state]:
                if target not in next_paths or path_cost + cost < next_paths[target][0]:
                    next_paths.pop(target, None)
                    next_paths[target] = (path_cost + cost, (backpointer, label))
        paths = next_paths
    return [
        Transition(state, cost, _backtrack(backpointer))
        for state, (cost, backpointer) in paths.items()
    ]


def _backtrack(backpointer: tuple | None) -> list:
    labels = []
    while backpointer:
        backpointer, label = backpointer
        labels.append(label)
    return labels[::-1]
