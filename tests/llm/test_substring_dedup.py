import hashlib
import os
import random
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpora import (
    collect_by_id,
    create_documents_df,
    create_documents_from_texts,
    generate_text,
)
from tillroll.llm import jobs, sorted_runs, sparse_suffixes, substring_dedup
from tillroll.llm.sorted_runs import merge_runs, pack_run, unpack_run
from tillroll.llm.substring_dedup import remove_repeated_substrings


def reference_substring_dedup(texts: dict, window: int) -> dict:
    seen, results = set(), {}
    for doc_id, text in sorted(texts.items()):
        data = (text or "").encode()
        removal_mask = bytearray(len(data))
        for start in range(len(data) - window + 1):
            if data[start : start + window] in seen:
                removal_mask[start : start + window] = b"x" * window
            seen.add(data[start : start + window])
        kept_bytes = b"".join(
            data[slice(*run.span())] for run in re.finditer(b"\0+", removal_mask)
        )
        results[doc_id] = (
            [run.span() for run in re.finditer(b"x+", removal_mask)],
            kept_bytes,
        )
    return results


def assert_matches_reference(spark, texts: list, window: int) -> None:
    result = remove_repeated_substrings(
        create_documents_from_texts(spark, texts), window
    )
    expected = reference_substring_dedup(dict(enumerate(texts)), window)
    assert collect_by_id(result, "removed_spans", "kept_bytes") == expected


def build_sorted_runs(groups: list[list[bytes]]) -> list[list]:
    suffixes = [
        sorted((text, b"x", -(2**63), 2**63 - 1, 7) for text in group)
        for group in groups
    ]
    return [list(unpack_run(pack_run(run))) if run else [] for run in suffixes]


@settings(max_examples=300, deadline=None, database=None)
@given(
    st.lists(
        st.lists(st.text("ab\0", max_size=6).map(str.encode), max_size=8), max_size=11
    )
)
def test_merging_packed_runs_yields_sorted_suffixes_with_lcp_lengths(groups):
    texts = sorted(text for group in groups for text in group)
    lcp_lengths = [
        len(os.path.commonprefix(pair)) for pair in zip([b"", *texts], texts)
    ]
    suffixes = [(text, b"x", -(2**63), 2**63 - 1, 7) for text in texts]
    assert list(merge_runs(build_sorted_runs(groups))) == list(
        zip(lcp_lengths, suffixes)
    )


def test_merge_does_not_recompare_known_prefixes(monkeypatch):
    rng = random.Random(2)
    runs = build_sorted_runs(
        [[b"p" * 90 + rng.randbytes(3) for _ in range(50)] for _ in range(13)]
    )
    match_lengths = []
    original_common_prefix = sorted_runs.common_prefix

    def common_prefix_spy(first: bytes, second: bytes, known_length: int) -> int:
        match_lengths.append(
            original_common_prefix(first, second, known_length) - known_length
        )
        return known_length + match_lengths[-1]

    monkeypatch.setattr(sorted_runs, "common_prefix", common_prefix_spy)
    merged_lcp_total = sum(lcp for lcp, _ in merge_runs(runs))
    assert sum(match_lengths) == merged_lcp_total - sum(
        lcp for run in runs for lcp, _ in run
    )


def test_match_requires_full_window_within_one_document(spark):
    passage = random.Random(1).randbytes(75).hex()
    texts = [
        passage,
        f"<{passage[:100]}>",
        f"[{passage[3:102]}]",
        passage[:60],
        passage[60:],
    ]
    result = remove_repeated_substrings(
        create_documents_from_texts(spark, [*texts, "z" * 250, None, ""])
    )
    assert collect_by_id(result, "kept_text") == dict(
        enumerate([passage, "<>", *texts[2:], "z", "", ""])
    )


@pytest.mark.parametrize("window", [1, 7, 16, 100])
def test_spliced_texts_match_reference(spark, window):
    rng = random.Random(window)
    source = "".join(rng.choices("abé", k=3_000))
    starts = [
        [rng.randrange(3_000) for _ in range(rng.randrange(5))] for _ in range(80)
    ]
    texts = [
        "".join(source[start : start + rng.randrange(2 * window)] for start in row)
        for row in starts
    ]
    assert_matches_reference(
        spark, [*texts, "ab" * 400, generate_text(9_000, 1) * 2], window
    )


@pytest.mark.parametrize(
    "n_buckets, levels", [(1, 1), (2**14, 1), (2**14 + 1, 2), (10**9, 3)]
)
def test_grid_routes_key_to_same_bucket_from_any_start(n_buckets, levels):
    grid = substring_dedup.Grid.covering(n_buckets)
    assert grid.levels == levels and grid.fan_out <= substring_dedup.MAX_FAN_OUT
    assert n_buckets <= grid.fan_out**levels <= 1.02 * n_buckets
    for start in range(20):
        bucket = grid.bucket_of(bytes([start]))
        for level in range(levels):
            (digit,) = grid.deal([(b"leading", None)], level)
            bucket = grid.with_digit(bucket, level, digit)
        assert bucket == grid.bucket_of(b"leading")


@pytest.mark.parametrize("fan_out", [16, 4, 3], ids=["one exchange", "two", "three"])
def test_matches_reference_with_small_runs_batched_merges_and_hot_anchors(
    spark, monkeypatch, fan_out
):
    monkeypatch.setattr(substring_dedup, "MAX_FAN_OUT", fan_out)
    monkeypatch.setattr(substring_dedup, "RUN_SUFFIXES", 500)
    monkeypatch.setattr(substring_dedup, "MERGE_SUFFIXES", 400)
    monkeypatch.setattr(substring_dedup, "SAMPLE_SHARE", 1.0)
    monkeypatch.setattr(sparse_suffixes, "WINDOWS_AT_ONCE", 64)
    line = generate_text(30, 0)[:93]
    texts = [
        f"{generate_text(4, seed % 150)} {line} {generate_text(4, seed % 170 + 500)}"
        for seed in range(400)
    ]
    binary_df = create_documents_from_texts(spark, texts).selectExpr(
        "binary(text) AS text"
    )
    assert substring_dedup._find_hot_anchors(binary_df, 100, 130)
    assert_matches_reference(spark, texts + [generate_text(60, 1)] * 200, 100)


def test_duplicate_rows_keep_their_text_and_null_ids_sort_last(spark):
    text = generate_text(40, 1)
    result = remove_repeated_substrings(
        create_documents_df(spark, [(None, text), *[(3, text)] * 5])
    )
    assert sorted(row.kept_text for row in result.collect()) == ["", *[text] * 5]


def test_repeated_substrings_job_matches_reference(spark, medium_dir, medium_texts):
    expected = {
        doc_id: (
            size,
            size - len(kept_bytes),
            len(spans),
            hashlib.sha256(kept_bytes).hexdigest(),
        )
        for doc_id, (spans, kept_bytes) in reference_substring_dedup(
            medium_texts, 100
        ).items()
        for size in [len(medium_texts[doc_id].encode())]
    }
    result = jobs.repeated_substrings(spark, medium_dir)
    assert (
        collect_by_id(result, "n_bytes", "n_removed", "n_spans", "kept_sha256")
        == expected
    )
