"""Probabilistic automata for string formats, inferred by ALERGIA (Carrasco and Oncina, 1994).

Builds a frequency prefix tree from the examples, then merges states whose suffix distributions are
statistically compatible. A fixed prefix remains a chain of states; a random body becomes a loop.
"""

import math
from collections import Counter
from collections.abc import Sequence
from dataclasses import dataclass, field

_END = ""
_PRINTABLE_CHARACTERS = 95


@dataclass(frozen=True)
class Automaton:
    """Per-state transitions as (cost in bits, next state), with a fallback for unseen symbols."""

    moves: list[dict[str, tuple[float, int]]]
    unseen: list[tuple[float, int] | None]
    shortest: int

    def bits(self, value: str) -> float:
        """Return the negative log likelihood of `value`, or infinity if it is rejected."""
        if len(value) < self.shortest:
            return math.inf
        total, state = 0.0, 0
        for symbol in (*value, _END):
            transition = self.moves[state].get(symbol, self.unseen[state])
            if transition is None:
                return math.inf
            total = total + transition[0]
            state = transition[1]
        return total


@dataclass(eq=False)
class _State:
    counts: Counter = field(default_factory=Counter)
    children: dict = field(default_factory=dict)


def infer_automaton(examples: Sequence[str], significance: float = 0.05) -> Automaton:
    """Infer an automaton from one or more examples. Lower `significance` merges more states."""
    root = _State()
    for example in sorted(examples):
        state = root
        for symbol in example:
            state.counts[symbol] += 1
            state = state.children.get(symbol) or state.children.setdefault(
                symbol, _State()
            )
        state.counts[_END] += 1

    bound_factor = math.sqrt(math.log(2 / significance) / 2)
    state_ids = {root: 0}
    while frontier := [
        (parent, symbol, child)
        for parent in state_ids
        for symbol, child in parent.children.items()
        if child not in state_ids
    ]:
        parent, symbol, child = max(frontier, key=lambda edge: edge[2].counts.total())
        # A low-count state is compatible with any other, so try the nearest states first.
        candidates = (parent, *reversed(state_ids))
        target = next(
            (
                state
                for state in candidates
                if _is_compatible(state, child, bound_factor)
            ),
            None,
        )
        if target is None:
            state_ids[child] = len(state_ids)
        else:
            parent.children[symbol] = target
            _merge_subtree(target, child)
    transitions, fallbacks = zip(
        *(_build_transitions(state, state_ids) for state in state_ids)
    )
    return Automaton(list(transitions), list(fallbacks), min(map(len, examples)))


def _is_compatible(state: _State, subtree: _State, bound_factor: float) -> bool:
    """Check that frequencies agree within the Hoeffding bound, including in descendant states."""
    stack = [(state, subtree)]
    while stack:
        left, right = stack.pop()
        n, m = left.counts.total(), right.counts.total()
        bound = bound_factor * (n**-0.5 + m**-0.5)
        if bound_factor * m**-0.5 >= 1:
            continue
        for symbol in left.counts | right.counts:
            if abs(left.counts[symbol] / n - right.counts[symbol] / m) > bound:
                return False
            if symbol in left.children and symbol in right.children:
                stack.append((left.children[symbol], right.children[symbol]))
    return True


def _merge_subtree(state: _State, subtree: _State) -> None:
    """Merge the counts and transitions of `subtree` into `state` and its descendants, in place."""
    stack = [(state, subtree)]
    while stack:
        target, source = stack.pop()
        target.counts.update(source.counts)
        for symbol, child in source.children.items():
            if target.children.setdefault(symbol, child) is not child:
                stack.append((target.children[symbol], child))


def _build_transitions(
    state: _State, state_ids: dict[_State, int]
) -> tuple[dict, tuple[float, int] | None]:
    """Build a state's transitions, estimating unseen-symbol mass from singletons (Good-Turing)."""
    singleton_count = sum(count == 1 for count in state.counts.values())
    total = state.counts.total() + singleton_count
    transitions = {
        symbol: (math.log2(total / count), state_ids[state.children.get(symbol, state)])
        for symbol, count in state.counts.items()
    }
    if not singleton_count:
        return transitions, None
    fallback_state = transitions[state.counts.most_common(1)[0][0]][1]
    return transitions, (
        math.log2(total / singleton_count * _PRINTABLE_CHARACTERS),
        fallback_state,
    )
