"""Exact substring deduplication using a sparse suffix array built by a distributed merge sort.

1. Each task splits its documents into anchored suffixes (`sparse_suffixes`), partitions them into
   buckets by their leading bytes, and sorts and front-codes one run per bucket (`sorted_runs`).
2. The runs are shuffled. A loser tree merges each bucket's runs into its part of the suffix array
   and LCP array, from which the repeated spans are derived. The number of shuffles is logarithmic
   in the bucket count (`Grid`), so runs stay long and trees stay small at any scale.
3. The spans are joined back to their documents and removed from the text.

The result is exact: bytes are compared, and hashes only select anchors and buckets. Skew is limited
in two ways. Each task deduplicates identical suffixes locally and shuffles only the first. For hot
anchors, which occur in many distinct contexts, each window is routed and sorted individually.
"""

import math
from collections import defaultdict
from collections.abc import Container, Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import count, groupby, islice
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from tillroll.llm.sorted_runs import Suffix, merge_runs, pack_run, unpack_run
from tillroll.llm.sparse_suffixes import AnchorFinder, Span, find_repeated_windows
from tillroll.llm.support.documents import (
    DOC_KEY_COLUMNS,
    DOC_KEY_SCHEMA,
    join_results,
    select_with_doc_key,
    text_bytes,
)
from tillroll.llm.support.grouping import get_shuffle_partitions
from tillroll.llm.support.staging import stage
from tillroll.llm.support.tasks import Rows, make_batch_udf, map_groups, map_rows

MIN_BYTES = 100
# Sort batch size, target bucket size and merge batch size, all in suffixes.
RUN_SUFFIXES = 200_000
BUCKET_SUFFIXES = 150_000
MERGE_SUFFIXES = 250_000
# Splitting a task's suffixes into more runs than this costs more than an extra shuffle.
MAX_FAN_OUT = 2**14
# Hot anchors are detected by sampling. They affect load balancing only, never the result.
SAMPLE_SHARE = 0.02
MAX_CROWDED_ANCHORS = 100_000

_SPANS = "array<struct<start: long, end: long>>"
_RUN_SCHEMA = "bucket long, n_suffixes long, packed binary"


@dataclass(frozen=True)
class Grid:
    """Multi-level shuffle layout in which bucket ids have `levels` digits in base `fan_out`.

    A suffix can start in any bucket. Each shuffle sets one more digit of its bucket id to the
    matching digit of its routing key's hash, so a bucket sends to only `fan_out` others.
    """

    fan_out: int
    levels: int

    @classmethod
    def covering(cls, n_buckets: int) -> "Grid":
        levels = next(digits for digits in count(1) if MAX_FAN_OUT**digits >= n_buckets)
        return cls(math.ceil(n_buckets ** (1 / levels)), levels)

    def bucket_of(self, content: bytes) -> int:
        return xxh3_64_intdigest(content) % self.fan_out**self.levels

    def deal(
        self, keyed_suffixes: Iterable[tuple[bytes, Suffix]], level: int
    ) -> dict[int, list[Suffix]]:
        """Partition suffixes by one digit of their routing key's hash, preserving order."""
        place_value = self.fan_out**level
        by_digit = defaultdict(list)
        for routing_key, suffix in keyed_suffixes:
            by_digit[
                xxh3_64_intdigest(routing_key) // place_value % self.fan_out
            ].append(suffix)
        return by_digit

    def with_digit(self, bucket: int, level: int, digit: int) -> int:
        place_value = self.fan_out**level
        return bucket + (digit - bucket // place_value % self.fan_out) * place_value


def remove_repeated_substrings(
    docs: DataFrame, min_bytes: int = MIN_BYTES
) -> DataFrame:
    """Remove every byte covered by a substring of `min_bytes` bytes that also occurs earlier.

    Texts are treated as UTF-8 and matches never cross documents. An earlier occurrence starts in an
    earlier document or at a lower offset in the same one, and the two may overlap. Matches are
    evaluated on the original input.

    Adds `removed_spans` (maximal byte ranges with an exclusive end), `kept_bytes` and `kept_text`,
    in which a partially removed character appears as U+FFFD. No rows are dropped, and nothing is
    removed from null, empty or short texts. Duplicate rows count as one document and do not match
    each other. Null ids and other columns follow the package conventions.
    """
    if not 1 <= min_bytes <= 2**16:
        raise ValueError("min_bytes must be from 1 to 65,536")
    spans = _find_repeated_spans(
        select_with_doc_key(docs, text_bytes().alias("text")), min_bytes
    )
    spans_by_doc = spans.groupBy(*DOC_KEY_COLUMNS).agg(
        F.expr("collect_set(array(start, end)) AS removed_spans")
    )
    remove_spans_udf = make_batch_udf(
        docs.sparkSession,
        lambda: _remove_spans,
        f"struct<spans: {_SPANS}, kept: binary>",
    )
    results = join_results(docs, stage(spans_by_doc)).withColumn(
        "removed_spans",
        remove_spans_udf(F.struct(text_bytes().alias("text"), "removed_spans")),
    )
    kept_bytes = F.col("removed_spans.kept")
    return results.withColumns(
        {
            "removed_spans": F.col("removed_spans.spans"),
            "kept_bytes": kept_bytes,
            "kept_text": F.make_valid_utf8(kept_bytes.cast("string")),
        }
    )


def _find_repeated_spans(texts: DataFrame, window: int) -> DataFrame:
    spark = texts.sparkSession
    n_bytes = texts.selectExpr("coalesce(sum(length(text)), 0)").first()[0]
    n_suffixes = 2 * n_bytes // (window - AnchorFinder(window).length + 2)
    n_buckets = max(n_suffixes // BUCKET_SUFFIXES, 4 * get_shuffle_partitions(spark))
    hot_anchors = spark.sparkContext.broadcast(
        _find_hot_anchors(texts, window, n_suffixes / n_buckets)
    )
    grid = Grid.covering(n_buckets)

    def build_runs(documents: Rows) -> Rows:
        return _build_initial_runs(
            _generate_keyed_suffixes(documents, window, hot_anchors.value), grid
        )

    def repartition_runs(level: int, key: tuple, rows: Rows) -> Rows:
        return _merge_and_repartition_runs(
            rows, key[0], grid, level, AnchorFinder(window), hot_anchors.value
        )

    # A run's destination depends on which suffixes it contains. Deterministic ordering ensures that
    # a retried task emits the same runs, some of which may already have been merged.
    runs = map_rows(
        texts.sortWithinPartitions(*DOC_KEY_COLUMNS), build_runs, _RUN_SCHEMA
    )
    for level in range(1, grid.levels):
        runs = map_groups(
            runs, ["bucket"], partial(repartition_runs, level), _RUN_SCHEMA, ["packed"]
        )
    schema = f"{DOC_KEY_SCHEMA}, start long, end long"
    return map_groups(runs, ["bucket"], partial(_merge_bucket, window), schema)


def _find_hot_anchors(
    texts: DataFrame, window: int, bucket_size: float
) -> frozenset[bytes]:
    """Return the anchors estimated to have enough distinct suffixes to fill a whole bucket."""

    def hash_anchor_contexts(documents: Rows) -> Rows:
        anchor_finder = AnchorFinder(window)
        for (text,) in documents:
            for start, anchor, end in anchor_finder.of(text):
                digest = xxh3_64_intdigest(text[start:end]) >> 1
                yield text[anchor : anchor + anchor_finder.length], digest

    sample = texts.select("text").sample(SAMPLE_SHARE, seed=0)
    contexts = map_rows(
        sample, hash_anchor_contexts, "anchor binary, surroundings long"
    ).distinct()
    counts = contexts.groupBy("anchor").count()
    hot_anchors = counts.filter(F.col("count") > max(bucket_size * SAMPLE_SHARE, 64))
    top_anchors = hot_anchors.orderBy(F.desc("count")).limit(MAX_CROWDED_ANCHORS)
    return frozenset(bytes(row.anchor) for row in top_anchors.collect())


def _generate_keyed_suffixes(
    documents: Rows, window: int, crowded: Container[bytes]
) -> Iterator[tuple[bytes, Suffix]]:
    """Yield `(routing_key, suffix)` pairs, with one per window for the hot anchors in `crowded`."""
    anchor_finder = AnchorFinder(window)
    for doc_key, doc_tag, text in documents:
        for start, anchor, end in anchor_finder.of(text):
            anchor_bytes = text[anchor : anchor + anchor_finder.length]
            if anchor_bytes not in crowded:
                yield anchor_bytes, (
                    text[anchor:end],
                    text[start:anchor],
                    doc_key,
                    doc_tag,
                    anchor,
                )
                continue
            for position in range(start, end - window + 1):
                window_bytes = text[position : position + window]
                yield window_bytes, (window_bytes, b"", doc_key, doc_tag, position)


def _get_routing_key(
    suffix: Suffix, anchor_finder: AnchorFinder, crowded: Container[bytes]
) -> bytes:
    """Return the routing key that `_generate_keyed_suffixes` assigned to a suffix."""
    text, left_context = suffix[:2]
    if not left_context and len(text) == anchor_finder.window:
        _, anchor, _ = next(anchor_finder.of(text))
        if text[anchor : anchor + anchor_finder.length] in crowded:
            return text
    return text[: anchor_finder.length]


def _build_initial_runs(
    keyed_suffixes: Iterator[tuple[bytes, Suffix]], grid: Grid
) -> Rows:
    """Build the sorted runs for the first shuffle. Each batch is hashed to a starting bucket."""
    while by_digit := grid.deal(islice(keyed_suffixes, RUN_SUFFIXES), level=0):
        for suffixes in by_digit.values():
            suffixes.sort()
        min_suffix = min(suffixes[0] for suffixes in by_digit.values())
        yield from _flush_runs(
            by_digit, grid.bucket_of(repr(min_suffix).encode()), grid, level=0
        )


def _merge_and_repartition_runs(
    rows: Rows,
    bucket: int,
    grid: Grid,
    level: int,
    anchor_finder: AnchorFinder,
    crowded: Container[bytes],
) -> Rows:
    """Merge an intermediate bucket's runs in batches and repartition them for the next shuffle."""

    def repartition_batch(runs: list[bytes]) -> Rows:
        merged = (suffix for _, suffix in merge_runs([unpack_run(run) for run in runs]))
        # The loser tree orders by text only, but deduplication needs duplicates to be adjacent.
        ordered = (
            suffix
            for _, ties in groupby(merged, itemgetter(0))
            for suffix in sorted(ties)
        )
        keyed_suffixes = (
            (_get_routing_key(suffix, anchor_finder, crowded), suffix)
            for suffix in ordered
        )
        return _flush_runs(grid.deal(keyed_suffixes, level), bucket, grid, level)

    runs, n_buffered = [], 0
    for n_suffixes, packed in rows:
        if not n_suffixes:
            yield bucket, 0, packed
            continue
        if n_buffered >= MERGE_SUFFIXES:
            yield from repartition_batch(runs)
            runs, n_buffered = [], 0
        runs.append(packed)
        n_buffered += n_suffixes
    yield from repartition_batch(runs)


def _flush_runs(
    by_digit: dict[int, list[Suffix]], source_bucket: int, grid: Grid, level: int
) -> Rows:
    """Drain sorted lists into rows of packed runs. Duplicate spans go in a row with `n_suffixes` = 0."""
    duplicate_spans: list[Span] = []
    while by_digit:
        digit, suffixes = by_digit.popitem()
        unique_suffixes = _deduplicate_suffixes(suffixes, duplicate_spans)
        yield grid.with_digit(source_bucket, level, digit), len(
            unique_suffixes
        ), pack_run(unique_suffixes)
    if duplicate_spans:
        packed = np.array(_merge_spans(duplicate_spans), "<i8").tobytes()
        yield grid.bucket_of(packed), 0, packed


def _deduplicate_suffixes(
    suffixes: list[Suffix], duplicate_spans: list[Span]
) -> list[Suffix]:
    """Keep each suffix's first occurrence and append the full spans of later ones to `duplicate_spans`."""
    unique_suffixes = suffixes[:1]
    for suffix in suffixes:
        text, left_context, doc_key, doc_tag, position = suffix
        if text != unique_suffixes[-1][0] or left_context != unique_suffixes[-1][1]:
            unique_suffixes.append(suffix)
        elif suffix != unique_suffixes[-1]:
            duplicate_spans.append(
                (doc_key, doc_tag, position - len(left_context), position + len(text))
            )
    return unique_suffixes


def _merge_bucket(window: int, _bucket: tuple, rows: Rows) -> Iterator[Span]:
    """Merge a bucket's runs in batches and yield the repeated spans.

    Only suffixes containing the first occurrence of a window are carried into the next batch.
    """
    runs, n_buffered = [], 0
    for n_suffixes, packed in rows:
        if not n_suffixes:
            yield from np.frombuffer(packed, "<i8").reshape(-1, 4).tolist()
            continue
        if n_buffered >= MERGE_SUFFIXES:
            spans, remaining_suffixes = _merge(runs, window)
            yield from spans
            runs = [pack_run(remaining_suffixes)]
            n_buffered = 0
        runs.append(packed)
        n_buffered += n_suffixes
    if runs:
        yield from _merge(runs, window)[0]


def _merge(runs: list[bytes], window: int) -> tuple[list[Span], list[Suffix]]:
    lcps, suffixes = [], []
    for lcp, suffix in merge_runs([unpack_run(run) for run in runs]):
        lcps.append(lcp)
        suffixes.append(suffix)
    spans, fully_repeated = find_repeated_windows(suffixes, np.array(lcps), window)
    for index in fully_repeated.tolist():
        suffixes[index] = None
    return spans, list(filter(None, suffixes))


def _merge_spans(spans: list) -> list[list[int]]:
    """Merge adjacent or overlapping `(*key, start, end)` spans that have the same key."""
    merged: list[list[int]] = []
    for *key, start, end in sorted(spans):
        if merged and start <= merged[-1][-1] and key == merged[-1][:-2]:
            merged[-1][-1] = max(merged[-1][-1], end)
        else:
            merged.append([*key, start, end])
    return merged


def _remove_spans(documents: pa.StructArray) -> list[tuple[list[tuple], bytes]]:
    results = []
    for text, raw_spans in zip(*(column.to_pylist() for column in documents.flatten())):
        spans = _merge_spans(raw_spans or [])
        boundaries = [0, *(offset for span in spans for offset in span), len(text)]
        kept_bytes = b"".join(
            text[start:end] for start, end in zip(boundaries[::2], boundaries[1::2])
        )
        results.append((list(map(tuple, spans)), kept_bytes))
    return results
