"""Detect benchmark contamination in documents using approximate string matching.

An item allowed `e` edits is split into `e + 1` segments. Each edit affects at most one, so every
match contains at least one exact segment. A single Aho-Corasick pass finds the segments of all
items, and only the surrounding windows are verified with Myers' bit-parallel edit distance. No
match within the edit limit is missed. Matching is case-insensitive and collapses whitespace.
"""

from collections import defaultdict
from collections.abc import Iterator
from functools import reduce

import ahocorasick
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.llm.support.documents import (
    DOC_KEY_COLUMNS,
    DOC_KEY_SCHEMA,
    join_results,
    select_with_doc_key,
    text_bytes,
    exclude_documents,
)
from tillroll.llm.support.staging import stage
from tillroll.llm.support.tasks import Rows, map_rows

ERROR_RATE = 0.05
MIN_ITEM_CHARS = 20
BLOCK_BYTES = 4 * 1024**2


def mark_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    error_rate: float = ERROR_RATE,
    min_item_chars: int = MIN_ITEM_CHARS,
) -> DataFrame:
    """Add a `contaminated` flag and `leaks`, the `(item_id, distance)` of each matching item.

    `benchmark` has the columns `item_id` and `text`. An item matches if a substring of the document
    is within `floor(error_rate * item length)` edits of it; `distance` is the minimum edit
    distance. Leaks are sorted by id, and items with the same id (including null) count as one.

    Null items are ignored, as are items under `min_item_chars` characters, which would match by
    chance. Null and empty texts never match. An empty benchmark flags no documents. Null ids,
    duplicate rows and other columns follow the package conventions.
    """
    leaks = (
        _find_contamination(docs, benchmark, error_rate, min_item_chars)
        .groupBy(*DOC_KEY_COLUMNS, "item_id")
        .agg(F.min("distance").alias("distance"))
        .groupBy(*DOC_KEY_COLUMNS)
        .agg(F.expr("sort_array(collect_list(struct(item_id, distance))) AS leaks"))
    )
    return join_results(docs, stage(leaks)).withColumns(
        {
            "contaminated": F.col("leaks").isNotNull(),
            "leaks": F.coalesce("leaks", F.array()),
        }
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    error_rate: float = ERROR_RATE,
    min_item_chars: int = MIN_ITEM_CHARS,
) -> DataFrame:
    """Drop the rows that `mark_contaminated` would flag and return the rest unchanged."""
    return exclude_documents(
        docs, _find_contamination(docs, benchmark, error_rate, min_item_chars)
    )


def normalise_text(text: bytes) -> str:
    return " ".join(text.decode(errors="replace").lower().split())


def infix_edit_distance(pattern: str, text: str) -> int:
    """Return the minimum edit distance between a non-empty `pattern` and any substring of `text`.

    Bit i of `vert_pos` or `vert_neg` marks a vertical delta of +1 or -1 at row i of the current
    edit matrix column. See Myers, "A fast bit-vector algorithm for approximate string matching"
    (1999).
    """
    char_masks: dict[str, int] = defaultdict(int)
    for index, character in enumerate(pattern):
        char_masks[character] |= 1 << index
    all_rows_mask = (1 << len(pattern)) - 1
    last_row_mask = 1 << (len(pattern) - 1)
    vert_pos, vert_neg = all_rows_mask, 0
    min_distance = distance = len(pattern)
    for character in text:
        match_mask = char_masks.get(character, 0) | vert_neg
        diag_zero = (((match_mask & vert_pos) + vert_pos) ^ vert_pos) | match_mask
        horiz_pos = vert_neg | ~(diag_zero | vert_pos)
        horiz_neg = vert_pos & diag_zero
        distance += bool(horiz_pos & last_row_mask) - bool(horiz_neg & last_row_mask)
        min_distance = min(min_distance, distance)
        vert_neg = (horiz_pos << 1) & diag_zero & all_rows_mask
        vert_pos = (horiz_neg << 1 | ~(horiz_pos << 1 | diag_zero)) & all_rows_mask
    return min_distance


class PigeonholeMatcher:
    """Reusable approximate matcher that indexes the segments of a block of normalised items."""

    def __init__(self, items: list[tuple[int | None, str]], error_rate: float):
        self._items = [
            (item_id, text, int(len(text) * error_rate)) for item_id, text in items
        ]
        postings_by_segment = defaultdict(list)
        for item_index, (_, text, max_edits) in enumerate(self._items):
            offsets = [len(text) * i // (max_edits + 1) for i in range(max_edits + 2)]
            for start, end in zip(offsets, offsets[1:]):
                # Record how far a match can extend before and after the end of this segment.
                postings_by_segment[text[start:end]].append(
                    (item_index, end + max_edits, len(text) - end + max_edits)
                )
        self._pieces = ahocorasick.Automaton()
        for segment, postings in postings_by_segment.items():
            self._pieces.add_word(segment, postings)
        self._pieces.make_automaton()

    def leaks(self, text: str) -> Iterator[tuple[int | None, int]]:
        """Yield the id and edit distance of each item found in the normalised `text`."""
        for item_index, windows in self._windows(text).items():
            item_id, pattern, max_edits = self._items[item_index]
            distance = min(
                infix_edit_distance(pattern, text[start:end]) for start, end in windows
            )
            if distance <= max_edits:
                yield item_id, distance

    def _windows(self, text: str) -> dict[int, list[tuple[int, int]]]:
        """Return the candidate windows around each item's segment matches, merging overlaps."""
        windows = defaultdict(list)
        for match_end, postings in self._pieces.iter(text) if self._items else ():
            for item_index, before, after in postings:
                start = max(match_end + 1 - before, 0)
                end = match_end + 1 + after
                merged = windows[item_index]
                while merged and merged[-1][1] >= start:
                    prev_start, prev_end = merged.pop()
                    start = min(start, prev_start)
                    end = max(end, prev_end)
                merged.append((start, end))
        return windows


def _find_contamination(
    docs: DataFrame, benchmark: DataFrame, error_rate: float, min_item_chars: int
) -> DataFrame:
    """Scan the documents once per block of about `BLOCK_BYTES` of items, without shuffling them."""
    if not 0 <= error_rate < 1 or min_item_chars < 1:
        raise ValueError("error_rate must be in [0, 1) and min_item_chars positive")
    texts = select_with_doc_key(docs, text_bytes().alias("text"))
    items = benchmark.select(
        F.col("item_id").cast("long"), text_bytes().alias("text")
    ).distinct()
    n_blocks = (
        items.selectExpr("coalesce(sum(length(text) + 8), 0)").first()[0] // BLOCK_BYTES
        + 1
    )
    block_matches = []
    for block in range(n_blocks):
        block_items = items.filter(
            F.pmod(F.xxhash64("item_id", "text"), F.lit(n_blocks)) == block
        )
        normalised = [
            (item_id, normalise_text(text)) for item_id, text in block_items.collect()
        ]
        eligible_items = [item for item in normalised if len(item[1]) >= min_item_chars]
        block_matches.append(_scan_for_matches(texts, eligible_items, error_rate))
    return reduce(DataFrame.union, block_matches)


def _scan_for_matches(
    texts: DataFrame, items: list[tuple[int | None, str]], error_rate: float
) -> DataFrame:
    items_broadcast = texts.sparkSession.sparkContext.broadcast(items)

    def find_matches(rows: Rows) -> Rows:
        matcher = PigeonholeMatcher(items_broadcast.value, error_rate)
        for *key, text in rows:
            yield from ((*key, *leak) for leak in matcher.leaks(normalise_text(text)))

    matches = stage(
        map_rows(texts, find_matches, f"{DOC_KEY_SCHEMA}, item_id long, distance int")
    )
    items_broadcast.unpersist()
    return matches
