"""Epsilon-free weighted finite-state transducers over the real semiring (Mohri, 2009).

A path's weight is the product of its arc weights and its final weight; an input's weight is the sum over its paths.
"""

from __future__ import annotations

from collections.abc import Callable, Hashable, Iterable
from typing import NamedTuple

State = Hashable


class Arc(NamedTuple):
    output: int
    state: State
    weight: float = 1.0


class Transducer(NamedTuple):
    """``arcs(state, symbol)`` returns the transitions on an input symbol; ``final`` is 0 for non-accepting states."""

    start: State
    arcs: Callable[[State, int], Iterable[Arc]]
    final: Callable[[State], float] = lambda state: 1.0


def compose(first: Transducer, second: Transducer) -> Transducer:
    """Return the transducer that feeds the output of ``first`` into ``second``."""

    def composed_arcs(states: tuple[State, State], symbol: int) -> Iterable[Arc]:
        for first_arc in first.arcs(states[0], symbol):
            for second_arc in second.arcs(states[1], first_arc.output):
                yield Arc(
                    second_arc.output,
                    (first_arc.state, second_arc.state),
                    first_arc.weight * second_arc.weight,
                )

    return Transducer(
        (first.start, second.start),
        composed_arcs,
        lambda states: first.final(states[0]) * second.final(states[1]),
    )


class ArcTable:
    """Precomputed transition table of a transducer's reachable states, indexed by state ID for repeated evaluation."""

    def __init__(self, transducer: Transducer, symbol_count: int):
        states = [transducer.start]
        state_ids = {transducer.start: 0}

        def encode_arc(arc: Arc) -> tuple[int, int, float]:
            if arc.state not in state_ids:
                state_ids[arc.state] = len(states)
                states.append(arc.state)
            return arc.output, state_ids[arc.state], arc.weight

        # Breadth-first traversal: ``encode_arc`` appends newly discovered states to ``states`` during iteration.
        self._arcs = [
            [
                list(map(encode_arc, transducer.arcs(state, symbol)))
                for symbol in range(symbol_count)
            ]
            for state in states
        ]
        self._final = list(map(transducer.final, states))

    def weigh(self, symbols: Iterable[int], rewrite_weights: Iterable[float]) -> float:
        """Return the input's total weight. Arcs that change a symbol are scaled by that position's rewrite weight."""
        state_weights = {0: 1.0}
        for symbol, rewrite_weight in zip(symbols, rewrite_weights):
            previous_weights, state_weights = state_weights, {}
            for state, prefix_weight in previous_weights.items():
                for output, next_state, weight in self._arcs[state][symbol]:
                    step_weight = (
                        weight if output == symbol else weight * rewrite_weight
                    )
                    state_weights[next_state] = (
                        state_weights.get(next_state, 0.0) + prefix_weight * step_weight
                    )
        return sum(
            weight * self._final[state] for state, weight in state_weights.items()
        )
