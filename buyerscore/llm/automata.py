"""Probabilistic automata, inferred from examples by merging states of their prefix tree.

See Carrasco and Oncina, "Learning stochastic regular grammars by means of a state merging method"
(ICGI 1994). Strings are bytes whose values are symbols from 0 to ``alphabet_size - 1``.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterable
from dataclasses import dataclass, field

_END_SYMBOL = -1
# Pseudocount added to every symbol in every state, so that no string has zero probability.
_SMOOTHING = 0.02


@dataclass(eq=False)
class _State:
    """An automaton state with its visit count, per-symbol counts and outgoing transitions."""

    visits: int = 0
    counts: Counter[int] = field(default_factory=Counter)
    children: dict[int, _State] = field(default_factory=dict)


@dataclass(frozen=True)
class Automaton:
    """Transitions and log probabilities by state and symbol. The last symbol is end-of-string."""

    moves: tuple[tuple[int, ...], ...]
    log_chances: tuple[tuple[float, ...], ...]

    @classmethod
    def infer(
        cls, examples: Iterable[bytes], alphabet_size: int, alpha: float
    ) -> Automaton:
        """Infer an automaton by merging states indistinguishable at significance level ``alpha``.

        Uses red-blue state merging: the most visited frontier state is merged into the first
        compatible red (finalised) state, or promoted to red if there is none.
        """
        red_states = {_build_prefix_tree(examples): 0}
        margin = math.sqrt(math.log(2 / alpha) / 2)
        while frontier := [
            (parent, symbol, child)
            for parent in red_states
            for symbol, child in sorted(parent.children.items())
            if child not in red_states
        ]:
            parent, symbol, child = max(frontier, key=lambda edge: edge[2].visits)
            target = next(
                (
                    state
                    for state in red_states
                    if _are_compatible(state, child, margin)
                ),
                None,
            )
            if target is None:
                red_states[child] = len(red_states)
            else:
                parent.children[symbol] = target
                _fold(target, child)

        symbols = range(alphabet_size)
        transitions = [
            [red_states[state.children.get(s, state)] for s in symbols]
            for state in red_states
        ]
        log_probs = [
            _compute_log_probs(state, [*symbols, _END_SYMBOL]) for state in red_states
        ]
        return cls(tuple(map(tuple, transitions)), tuple(log_probs))

    def log_likelihood(self, string: bytes) -> float:
        """Return the log probability that the automaton generates exactly this string."""
        state, total = 0, 0.0
        for symbol in string:
            total += self.log_chances[state][symbol]
            state = self.moves[state][symbol]
        return total + self.log_chances[state][_END_SYMBOL]


def _build_prefix_tree(examples: Iterable[bytes]) -> _State:
    root = _State()
    for example in examples:
        state = root
        for symbol in example:
            state.visits += 1
            state.counts[symbol] += 1
            if symbol not in state.children:
                state.children[symbol] = _State()
            state = state.children[symbol]
        state.visits += 1
        state.counts[_END_SYMBOL] += 1
    return root


def _are_compatible(red_state: _State, subtree: _State, margin: float) -> bool:
    """Check that two states and their corresponding descendants agree within Hoeffding's bound."""
    pairs = [(red_state, subtree)]
    while pairs:
        left, right = pairs.pop()
        bound = margin * (left.visits**-0.5 + right.visits**-0.5)
        for symbol in left.counts.keys() | right.counts.keys():
            if (
                abs(
                    left.counts[symbol] / left.visits
                    - right.counts[symbol] / right.visits
                )
                > bound
            ):
                return False
        # Prune states with at most margin**2 visits: they and their descendants always pass.
        pairs += [
            (left.children[symbol], child)
            for symbol, child in right.children.items()
            if symbol in left.children and child.visits > margin**2
        ]
    return True


def _fold(red_state: _State, subtree: _State) -> None:
    """Merge a subtree's counts and transitions into the corresponding states from ``red_state``."""
    pairs = [(red_state, subtree)]
    while pairs:
        target, source = pairs.pop()
        target.visits += source.visits
        target.counts.update(source.counts)
        for symbol, child in source.children.items():
            if symbol in target.children:
                pairs.append((target.children[symbol], child))
            else:
                target.children[symbol] = child


def _compute_log_probs(state: _State, symbols: list[int]) -> tuple[float, ...]:
    total = state.visits + _SMOOTHING * len(symbols)
    return tuple(
        math.log((state.counts[symbol] + _SMOOTHING) / total) for symbol in symbols
    )
