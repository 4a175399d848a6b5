"""An Aho-Corasick automaton over integer symbols, stored in flat arrays at 16 bytes per state.

States are numbered in breadth-first order, by parent and then by symbol. The edge array is
therefore sorted, and an edge's index is its target state (Aho and Corasick, "Efficient String
Matching", 1975). State 0 is the root, and symbol 0 never appears in a pattern.
"""

from itertools import pairwise
from typing import NamedTuple

import numpy as np

from tillflow.llm.arrays import lengths_to_offsets

# Lane width as a multiple of the longest pattern length, which is the warm-up each lane needs.
_PATTERNS_PER_LANE = 6


class Automaton(NamedTuple):
    """Per-state arrays of incoming edges (``parent << 32 | symbol``), failure links and outputs.

    A state's output is the longest pattern ending there, identified by the pattern's terminal
    state. ``levels`` holds the first state at each depth, and ``from_root`` maps each symbol to a
    child of the root.
    """

    edges: np.ndarray
    failure: np.ndarray
    output: np.ndarray
    levels: np.ndarray
    from_root: np.ndarray

    def step(self, states: np.ndarray, symbols: np.ndarray) -> np.ndarray:
        """Return the next state for each state and input symbol."""
        next_states = self.from_root[symbols]
        pending = np.flatnonzero((states > 0) & (symbols > 0))
        # Sort by state to improve CPU cache locality in the binary searches over the edges.
        pending = pending[np.argsort(states[pending])]
        states = states[pending]
        while len(pending):
            edge_keys = states.astype(np.int64) << 32 | symbols[pending]
            children = np.searchsorted(self.edges, edge_keys, "right") - 1
            has_edge = self.edges[children] == edge_keys
            next_states[pending[has_edge]] = children[has_edge]
            states = self.failure[states]
            needs_fallback = ~has_edge & (states > 0)
            pending = pending[needs_fallback]
            states = states[needs_fallback]
        return next_states

    def matches(self, symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the start, end and pattern of every match, sorted by end position."""
        ends = [np.arange(1, len(symbols) + 1)]
        patterns = [self.output[self._walk(symbols)]]
        while (is_match := patterns[-1] > 0).any():
            ends.append(ends[-1][is_match])
            patterns.append(self.output[self.failure[patterns[-1][is_match]]])
        ends = np.concatenate(ends)
        patterns = np.concatenate(patterns)
        match_indices = np.flatnonzero(patterns)
        match_indices = match_indices[np.argsort(ends[match_indices], kind="stable")]
        lengths = np.searchsorted(self.levels, patterns[match_indices], "right") - 1
        return (
            ends[match_indices] - lengths,
            ends[match_indices],
            patterns[match_indices],
        )

    def _walk(self, symbols: np.ndarray) -> np.ndarray:
        """Return the state after each input symbol.

        A state depends on at most as many symbols as the longest pattern. The input is therefore
        split into lanes that overlap by that length, and each step is vectorised across all lanes.
        """
        max_length = len(self.levels) - 2
        width = _PATTERNS_PER_LANE * max(max_length, 1)
        num_lanes = -(-len(symbols) // width)
        padded = np.pad(symbols, (max_length, num_lanes * width - len(symbols)))
        states = np.zeros((1 + max_length + width, num_lanes), np.int32)
        for offset in range(max_length + width):
            states[offset + 1] = self.step(
                states[offset], padded[offset::width][:num_lanes]
            )
        return states[-width:].T.ravel()[: len(symbols)]


def build_automaton(
    symbols: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> tuple[Automaton, np.ndarray]:
    """Build an automaton from patterns given as slices of ``symbols``.

    Return the automaton and the terminal state of each pattern.
    """
    pattern_states = np.zeros(len(starts), np.int64)
    edges = [np.zeros(1, np.int64)]
    for depth in range(lengths.max(initial=0)):
        active = np.flatnonzero(lengths > depth)
        edge_keys = pattern_states[active] << 32 | symbols[starts[active] + depth]
        level, children = np.unique(edge_keys, return_inverse=True)
        pattern_states[active] = sum(map(len, edges)) + children
        edges.append(level)
    levels = lengths_to_offsets(list(map(len, edges)))
    edges = np.concatenate(edges)

    failure = np.zeros(len(edges), np.int32)
    output = np.zeros(len(edges), np.int32)
    from_root = np.zeros(symbols.max(initial=0) + 1, np.int32)
    automaton = Automaton(edges, failure, output, levels, from_root)
    output[pattern_states] = pattern_states
    for start, end in pairwise(levels[1:]):
        level = np.arange(start, end)
        parents, last_symbols = np.divmod(edges[level], 1 << 32)
        if parents[0] == 0:
            from_root[last_symbols] = level
        else:
            failure[level] = automaton.step(failure[parents], last_symbols)
            output[level] = np.maximum(output[level], output[failure[level]])
    return automaton, pattern_states
