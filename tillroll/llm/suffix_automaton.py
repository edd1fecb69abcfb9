"""Build the suffix automaton of a sample text and greedily parse other texts against it."""

import numpy as np

# A byte that never occurs in UTF-8. It pads blocks to equal length and belongs to no phrase.
PADDING = 0xFF


def build_automaton(sample: bytes) -> np.ndarray:
    """Return the automaton's transitions as `(state, byte, next state)`; state 0 is the start.

    Its paths match exactly the substrings of `sample`. There are at most three transitions per
    byte. See Blumer et al., "The smallest automaton recognizing the subwords of a text" (1985).
    """
    transitions: list[dict[int, int]] = [{}]
    suffix_link, max_length, last = [-1], [0], 0

    def add_state(length: int, link: int, outgoing: dict[int, int]) -> int:
        transitions.append(outgoing)
        suffix_link.append(link)
        max_length.append(length)
        return len(transitions) - 1

    for byte in sample:
        state, last = last, add_state(max_length[last] + 1, 0, {})
        while state >= 0 and byte not in transitions[state]:
            transitions[state][byte] = last
            state = suffix_link[state]
        if state < 0:
            continue
        target = suffix_link[last] = transitions[state][byte]
        if max_length[target] > max_length[state] + 1:
            clone = add_state(
                max_length[state] + 1, suffix_link[target], dict(transitions[target])
            )
            suffix_link[target] = suffix_link[last] = clone
            while state >= 0 and transitions[state][byte] == target:
                transitions[state][byte] = clone
                state = suffix_link[state]
    edges = [
        (state, *edge)
        for state, outgoing in enumerate(transitions)
        for edge in outgoing.items()
    ]
    return np.array(edges, np.int32).reshape(-1, 3)


def count_phrases(automaton: np.ndarray, blocks: np.ndarray) -> np.ndarray:
    """Count the phrases in each column of `blocks` by greedy longest match against the sample.

    A byte missing from the sample counts as its own phrase. Parsing is vectorised across columns,
    with one table lookup per byte.
    """
    table, byte_to_symbol, start_entry = _build_transition_table(automaton)
    entries = np.full(blocks.shape[1], start_entry, table.dtype)
    phrase_counts = np.zeros(blocks.shape[1], table.dtype)
    for row in blocks:
        entries = table.take((entries >> 1) + byte_to_symbol.take(row))
        phrase_counts += entries & 1
    return phrase_counts


def _build_transition_table(
    automaton: np.ndarray,
) -> tuple[np.ndarray, np.ndarray, int]:
    """Build a dense table; each entry is twice the next row's offset, plus 1 if a phrase starts."""
    states, byte_values, targets = automaton.T
    alphabet = np.flatnonzero(np.bincount(byte_values, minlength=256))
    unknown_symbol = len(alphabet)
    padding_symbol = len(alphabet) + 1
    width = len(alphabet) + 2
    byte_to_symbol = np.full(256, unknown_symbol, np.intp)
    byte_to_symbol[alphabet] = np.arange(len(alphabet))
    byte_to_symbol[PADDING] = padding_symbol

    # An extra state with no transitions represents the boundary between phrases.
    boundary_state = int(targets.max(initial=0)) + 1
    new_phrase_row = np.full(width, 2 * width * boundary_state + 1, np.int32)
    new_phrase_row[byte_to_symbol[byte_values[states == 0]]] = (
        2 * width * targets[states == 0] + 1
    )
    new_phrase_row[padding_symbol] = 2 * width * boundary_state
    table = np.tile(new_phrase_row, boundary_state + 1)
    table[states * width + byte_to_symbol[byte_values]] = 2 * width * targets
    return table, byte_to_symbol, 2 * width * boundary_state
