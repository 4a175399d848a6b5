import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from tillflow.llm.arrays import lengths_to_offsets
from tillflow.llm.automaton import build_automaton


def make_automaton(patterns):
    lengths = np.array(list(map(len, patterns)), np.int64)
    symbols = np.array([symbol for pattern in patterns for symbol in pattern], np.int32)
    return build_automaton(symbols, lengths_to_offsets(lengths)[:-1], lengths)


def assert_matches_brute_force(patterns, text):
    automaton, states = make_automaton(patterns)
    alphabet = {symbol for pattern in patterns for symbol in pattern}
    symbols = np.array(
        [symbol if symbol in alphabet else 0 for symbol in text], np.int32
    )
    starts, ends, match_states = automaton.matches(symbols)
    assert ends.tolist() == sorted(ends)
    assert sorted(zip(starts, ends, match_states, strict=True)) == sorted(
        {
            (start, start + len(pattern), state)
            for pattern, state in zip(patterns, states, strict=True)
            for start in range(len(text))
            if text[start : start + len(pattern)] == pattern
        }
    )


@settings(deadline=None, database=None, max_examples=300)
@given(
    st.lists(st.lists(st.integers(1, 3), min_size=1, max_size=6), max_size=12),
    st.lists(st.integers(0, 3), max_size=200),
)
def test_finds_all_nested_and_overlapping_matches(patterns, text):
    assert_matches_brute_force(patterns, text)


def test_finds_matches_across_lane_boundaries():
    assert_matches_brute_force([[1] * 10, [1] * 3, [1, 2]], [1] * 1_000 + [2])


def test_uses_at_most_16_bytes_per_state():
    symbols = np.random.default_rng(0).integers(1, 500, 20_000, np.int32)
    starts = np.arange(len(symbols) - 9)
    automaton, _ = build_automaton(symbols, starts, np.full(len(starts), 10))
    assert sum(array.nbytes for array in automaton) < 16 * 10 * len(symbols)
