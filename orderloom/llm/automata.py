"""Suffix automaton construction and vectorized greedy parsing of text batches."""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np

LANE_BYTES = 512
"""Texts are split into lanes of this length and parsed in parallel. Phrases never span lanes."""

_PADDING = b"\0"


class SuffixAutomaton(NamedTuple):
    """An automaton that accepts exactly the substrings of a sample of ``size`` bytes.

    ``edges`` holds packed int32 triples of (state, byte, next state). State 0 is the initial state.
    """

    size: int
    edges: bytes


def build_automaton(sample: bytes) -> SuffixAutomaton:
    """Build the automaton one byte at a time, in linear time (Blumer et al., 1985)."""
    transitions: list[dict[int, int]] = [{}]
    suffix_link, max_length, last = [-1], [0], 0
    for byte in sample:
        state, last = last, len(transitions)
        transitions.append({})
        suffix_link.append(0)
        max_length.append(max_length[state] + 1)
        while state >= 0 and byte not in transitions[state]:
            transitions[state][byte] = last
            state = suffix_link[state]
        if state < 0:
            continue
        target = suffix_link[last] = transitions[state][byte]
        if max_length[target] > max_length[state] + 1:
            clone = len(transitions)
            transitions.append(dict(transitions[target]))
            suffix_link.append(suffix_link[target])
            max_length.append(max_length[state] + 1)
            suffix_link[target] = suffix_link[last] = clone
            while state >= 0 and transitions[state].get(byte) == target:
                transitions[state][byte] = clone
                state = suffix_link[state]
    edges = [
        (state, *edge)
        for state, outgoing in enumerate(transitions)
        for edge in outgoing.items()
    ]
    return SuffixAutomaton(len(sample), np.array(edges, np.int32).tobytes())


def pack_lanes(texts: Sequence[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Return a matrix with one lane per column, and the index of each text's first lane.

    Texts must be non-empty and contain no zero bytes.
    """
    padded = [text + _PADDING * (-len(text) % LANE_BYTES) for text in texts]
    lanes = np.frombuffer(b"".join(padded), np.uint8).reshape(-1, LANE_BYTES)
    lane_counts = np.array([len(text) // LANE_BYTES for text in padded])
    return np.ascontiguousarray(lanes.T), lane_counts.cumsum() - lane_counts


def count_phrases(automaton: SuffixAutomaton, lanes: np.ndarray) -> np.ndarray:
    """Count the phrases in each lane's greedy parse. A byte not in the sample is its own phrase."""
    table, byte_to_column = _build_transition_table(automaton)
    # Start in the unknown-byte state so that the first byte begins a new phrase.
    row_offsets = np.full(lanes.shape[1], table.size - table.shape[1], np.int32)
    phrase_counts = np.zeros(lanes.shape[1], np.int32)
    for current_bytes in lanes:
        entries = table.take(row_offsets + byte_to_column.take(current_bytes))
        phrase_counts += entries & 1
        row_offsets = entries >> 1
    return phrase_counts.astype(np.int64)


def _build_transition_table(
    automaton: SuffixAutomaton,
) -> tuple[np.ndarray, np.ndarray]:
    """Build a dense transition table in which a byte that extends no match starts a new phrase.

    Each entry is twice the offset of the next row, plus one if a phrase starts. An extra last row
    is the state after an unknown byte. Column 0 is for unknown bytes and column 1 for padding.
    """
    states, symbols, targets = np.frombuffer(automaton.edges, np.int32).reshape(-1, 3).T
    is_start_edge = states == 0
    alphabet = symbols[is_start_edge]
    width = len(alphabet) + 2
    unknown_state = targets.max() + 1
    byte_to_column = np.zeros(256, np.int32)
    byte_to_column[ord(_PADDING)] = 1
    byte_to_column[alphabet] = np.arange(2, width)
    fallback_row = (
        2 * width * np.r_[unknown_state, unknown_state, targets[is_start_edge]] + 1
    )
    fallback_row[1] -= 1
    table = np.tile(fallback_row.astype(np.int32), (unknown_state + 1, 1))
    table[states, byte_to_column[symbols]] = 2 * width * targets
    return table, byte_to_column
