"""Sorted runs of suffixes: front coding for the shuffle, and k-way merging with an LCP loser tree.

A suffix is a tuple `(text, left_context, doc_key, doc_tag, position)`: its leading bytes, some bytes
that precede it, and its location. Each run entry pairs a suffix with its LCP, the length of the
longest common prefix with the previous entry. See Bingmann, Sanders and Schimek,
"Communication-Efficient String Sorting" (2020).
"""

from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import zstandard

Suffix = tuple[bytes, bytes, int, int, int]
RunEntry = tuple[int, Suffix]

_FIELDS = 6
_EXHAUSTED = (-1, None)


def common_prefix(first: bytes, second: bytes, known: int = 0) -> int:
    """Return the common prefix length, assuming the first `known` bytes already match."""
    # Most strings differ early, so catching IndexError is cheaper than checking bounds.
    try:
        while first[known] == second[known]:
            known += 1
    except IndexError:
        pass
    return known


def compute_lcp_array(texts: Sequence[bytes]) -> list[int]:
    """Return the LCP array of sorted strings."""
    return list(map(common_prefix, [b"", *texts], texts))


def pack_run(suffixes: Sequence[Suffix]) -> bytes:
    """Front-code and compress sorted suffixes, omitting the prefix each shares with the previous one."""
    texts, left_contexts, *locations = zip(*suffixes)
    lcps = compute_lcp_array(texts)
    tails = [text[lcp:] for text, lcp in zip(texts, lcps)]
    metadata = np.array(
        [lcps, list(map(len, left_contexts)), list(map(len, tails)), *locations], "<i8"
    )
    # Group bytes by significance so the mostly zero byte planes compress to almost nothing.
    byte_planes = (
        metadata.view(np.uint8).reshape(_FIELDS, -1, 8).transpose(0, 2, 1).tobytes()
    )
    header = zstandard.compress(byte_planes)
    body = zstandard.compress(b"".join(map(bytes.__add__, left_contexts, tails)))
    return len(header).to_bytes(4, "little") + header + body


def unpack_run(packed: bytes) -> Iterator[RunEntry]:
    header_end = 4 + int.from_bytes(packed[:4], "little")
    byte_planes = np.frombuffer(zstandard.decompress(packed[4:header_end]), np.uint8)
    metadata = (
        byte_planes.reshape(_FIELDS, 8, -1)
        .transpose(0, 2, 1)
        .copy()
        .view("<i8")[:, :, 0]
    )
    body = zstandard.decompress(packed[header_end:])
    text = b""
    end = 0
    for lcp, context_length, tail_length, doc_key, doc_tag, position in zip(
        *metadata.tolist()
    ):
        start, tail_start = end, end + context_length
        end = tail_start + tail_length
        text = text[:lcp] + body[tail_start:end]
        yield lcp, (text, body[start:tail_start], doc_key, doc_tag, position)


def merge_runs(runs: Sequence[Iterable[RunEntry]]) -> Iterator[RunEntry]:
    """Merge sorted runs into a single run, yielding each suffix with its LCP.

    Each tree node stores the loser of its comparison and that loser's LCP with the winner. After a
    winner is emitted, its successor replays the comparisons on the path to the root, where all LCPs
    are relative to the emitted suffix. The longer LCP wins outright. Bytes are compared only when
    the LCPs are equal, starting from that offset.
    """
    iterators = [iter(run) for run in runs]
    n_runs = len(iterators)
    heads: list[Suffix | None] = [None] * n_runs
    losers, loser_lcps = [-1] * n_runs, [0] * n_runs

    def advance(run: int) -> tuple[int, int]:
        lcp, heads[run] = next(iterators[run], _EXHAUSTED)
        node = (n_runs + run) >> 1
        while node:
            other_lcp = loser_lcps[node]
            if losers[node] < 0:
                # During initialization, store the first run to reach a node until a second arrives.
                losers[node], loser_lcps[node] = run, lcp
                break
            if other_lcp > lcp:
                losers[node], run = run, losers[node]
                loser_lcps[node], lcp = lcp, other_lcp
            elif other_lcp == lcp >= 0:
                text = heads[run][0]
                other_text = heads[losers[node]][0]
                pair_lcp = loser_lcps[node] = common_prefix(text, other_text, lcp)
                if other_text[pair_lcp : pair_lcp + 1] < text[pair_lcp : pair_lcp + 1]:
                    losers[node], run = run, losers[node]
            node >>= 1
        return run, lcp

    winner, lcp = 0, -1
    for run in range(n_runs):
        winner, lcp = advance(run)
    while lcp >= 0:
        yield lcp, heads[winner]
        winner, lcp = advance(winner)
