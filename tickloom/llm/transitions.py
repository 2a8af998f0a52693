"""A compressed transition table for a byte-level automaton, with vectorized lookups."""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np

_SYMBOLS = 256


class Transitions(NamedTuple):
    """A row-displacement table (Tarjan and Yao, 1979) in which each state is the start offset of its sparse row.

    Rows are interleaved, so the table size is close to the number of edges.
    """

    symbols: np.ndarray
    targets: np.ndarray

    @classmethod
    def of(cls, edges: Sequence[dict[int, int]]) -> tuple["Transitions", np.ndarray]:
        """Return the table and each node's state, where ``edges[n]`` maps node n's input bytes to target nodes."""
        states = _compute_row_offsets(edges)
        slots = [state + symbol for state, row in zip(states, edges) for symbol in row]
        states = np.array(states, np.int32)
        symbols = np.full(states.max() + _SYMBOLS, -1, np.int16)
        targets = np.zeros(states.max() + _SYMBOLS, np.int32)
        symbols[slots] = [symbol for row in edges for symbol in row]
        targets[slots] = states[[target for row in edges for target in row.values()]]
        return cls(symbols, targets), states

    def step(
        self, states: np.ndarray, symbols: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return whether each state has a transition on its symbol, and the next state (valid only if it does)."""
        slots = states + symbols
        return self.symbols.take(slots) == symbols, self.targets.take(slots)


def _compute_row_offsets(edges: Sequence[dict[int, int]]) -> list[int]:
    """Assign each row a unique offset so that no edges collide. Dense rows are placed first; sparse rows fill gaps."""
    offsets = [0] * len(edges)
    used_offsets = set()
    used_slots = set()
    size_class, offset = None, 0
    for node in sorted(range(len(edges)), key=lambda node: -len(edges[node])):
        row = edges[node]
        if len(row).bit_length() != size_class:
            size_class, offset = len(row).bit_length(), 0
        while offset in used_offsets or not used_slots.isdisjoint(
            map(offset.__add__, row)
        ):
            offset += 1
        offsets[node] = offset
        used_offsets.add(offset)
        used_slots.update(map(offset.__add__, row))
    return offsets
