"""Represent all windows of a text with a sparse set of suffixes, and find the repeated windows.

A window is a substring of the minimum repeat length. Its anchor (minimizer) is the quarter-length
substring with the smallest hash, so equal windows have their anchor at the same offset. Adjacent
windows usually share an anchor, and one suffix starting there represents all of them: it extends to
the end of the last window and stores the left context back to the start of the first. See Roberts
et al., "Reducing storage requirements for biological sequence comparison" (2004).
"""

from collections.abc import Iterator, Sequence

import numpy as np

from tillroll.llm.sorted_runs import Suffix, compute_lcp_array

# A byte range within one document: (doc_key, doc_tag, start, exclusive end).
Span = tuple[int, int, int, int]

WINDOWS_AT_ONCE = 2**15
_BASE = 0x9E3779B97F4A7C15
_POSITION_MASK = np.uint64(2**24 - 1)


class AnchorFinder:
    """Finds the anchor (minimizer) of each sliding window of `window` bytes."""

    def __init__(self, window: int):
        self.window = window
        self.length = max(window // 4, 1)
        table_size = WINDOWS_AT_ONCE + window
        self._powers = np.full(table_size, _BASE, np.uint64).cumprod() * np.uint64(
            _BASE
        )
        self._inverses = np.full(table_size, pow(_BASE, -1, 2**64), np.uint64).cumprod()
        self._positions = np.arange(table_size, dtype=np.uint64)

    def of(self, text: bytes) -> Iterator[tuple[int, int, int]]:
        """Yield (first window start, anchor start, last window end) for each anchor."""
        for chunk_start in range(0, len(text) - self.window + 1, WINDOWS_AT_ONCE):
            anchors = self._choose(
                text[chunk_start : chunk_start + WINDOWS_AT_ONCE + self.window - 1]
            )
            change_points = np.flatnonzero(anchors[1:] != anchors[:-1]) + 1
            boundaries = np.concatenate([[0], change_points, [len(anchors)]])
            yield from zip(
                (boundaries[:-1] + chunk_start).tolist(),
                (anchors[boundaries[:-1]] + chunk_start).tolist(),
                (boundaries[1:] + (chunk_start + self.window - 1)).tolist(),
            )

    def _choose(self, chunk: bytes) -> np.ndarray:
        """Return the position of each window's anchor, choosing the leftmost on hash ties."""
        n_hashes = len(chunk) - self.length + 1
        prefix_sums = np.zeros(len(chunk) + 1, np.uint64)
        np.cumsum(
            np.frombuffer(chunk, np.uint8) * self._powers[: len(chunk)],
            out=prefix_sums[1:],
        )
        hashes = (prefix_sums[self.length :] - prefix_sums[:n_hashes]) * self._inverses[
            :n_hashes
        ]
        minima = hashes & ~_POSITION_MASK | self._positions[:n_hashes]
        n_covered = 1
        n_candidates = self.window - self.length + 1
        while n_covered < n_candidates:
            step = min(n_covered, n_candidates - n_covered)
            minima = np.minimum(minima[:-step], minima[step:])
            n_covered = n_covered + step
        return minima & _POSITION_MASK


def find_repeated_windows(
    suffixes: Sequence[Suffix], lcps: np.ndarray, window: int
) -> tuple[list[Span], np.ndarray]:
    """Given sorted suffixes and their LCPs, find the windows that also occur at an earlier location.

    The windows starting `offset` bytes before two suffixes are equal if the suffixes share a prefix
    of `window - offset` bytes and their left contexts share the last `offset` bytes. All windows of
    a suffix contain its anchor, so the repeated ones form a single span.

    Returns the spans and the indexes of the suffixes whose windows are all repeated.
    """
    max_lcps = np.maximum(lcps, np.append(lcps[1:], 0))
    context_lengths = np.array([len(suffix[1]) for suffix in suffixes])
    candidates = np.flatnonzero(max_lcps + context_lengths >= window).tolist()
    if not candidates:
        return [], np.array([], np.intp)
    sorted_candidates = np.array(
        sorted(candidates, key=lambda index: suffixes[index][2:])
    )
    texts, left_contexts, *locations = zip(
        *(suffixes[index] for index in sorted_candidates.tolist())
    )
    locations = np.array(locations)
    max_lcps = max_lcps[sorted_candidates]
    context_lengths = context_lengths[sorted_candidates]
    # Duplicate rows share a location and get the same rank, so neither counts as earlier.
    location_rank = np.append(
        0, (locations[:, 1:] != locations[:, :-1]).any(axis=0).cumsum()
    )
    context_rank, context_lcps = _rank_reversed_texts(left_contexts)

    n_repeated, min_offsets, max_offsets = np.zeros(
        (3, len(sorted_candidates)), np.int64
    )
    for offset in range(int(context_lengths.max()) + 1):
        active = np.flatnonzero(
            (context_lengths >= offset) & (max_lcps >= window - offset)
        )
        text_group = np.cumsum(lcps < window - offset)[sorted_candidates[active]]
        context_group = np.cumsum(context_lcps < offset)[context_rank[active]]
        window_keys = text_group * (len(sorted_candidates) + 1) + context_group
        _, first_indexes, group_ids = np.unique(
            window_keys, return_index=True, return_inverse=True
        )
        repeated = active[
            location_rank[active] > location_rank[active[first_indexes]][group_ids]
        ]
        min_offsets[repeated[n_repeated[repeated] == 0]] = offset
        max_offsets[repeated] = offset
        n_repeated[repeated] += 1

    doc_keys, doc_tags, positions = locations
    spans = np.array(
        [doc_keys, doc_tags, positions - max_offsets, positions - min_offsets + window]
    )
    n_windows = context_lengths + np.array([len(text) for text in texts]) - window + 1
    return (
        list(zip(*spans[:, n_repeated > 0].tolist())),
        sorted_candidates[n_repeated == n_windows],
    )


def _rank_reversed_texts(texts: Sequence[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Return the sort rank of each reversed text, and the LCP array for that order."""
    reversed_texts = [text[::-1] for text in texts]
    order = sorted(range(len(texts)), key=reversed_texts.__getitem__)
    return np.argsort(order), np.array(
        compute_lcp_array([reversed_texts[index] for index in order])
    )
