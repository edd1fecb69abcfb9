import random

import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpora import collect_by_id, create_documents_from_texts, generate_text
from tillroll.llm import decontamination, jobs
from tillroll.llm.decontamination import (
    PigeonholeMatcher,
    drop_contaminated,
    infix_edit_distance,
    mark_contaminated,
)
from tillroll.runtime.execution import create_small_dataframe


def reference_infix_distance(item: str, text: str) -> int:
    row = [0] * (len(text) + 1)
    for i, item_char in enumerate(item, start=1):
        prev_row, row = row, [i]
        for j, text_char in enumerate(text):
            row.append(
                min(
                    prev_row[j] + (item_char != text_char),
                    prev_row[j + 1] + 1,
                    row[-1] + 1,
                )
            )
    return min(row)


def create_benchmark_df(spark, rows):
    return create_small_dataframe(spark, rows, "item_id long, text string")


@settings(max_examples=500, deadline=None, database=None)
@given(st.text("abé", min_size=1, max_size=80), st.text("abéc", max_size=90))
def test_bit_parallel_edit_distance_matches_reference(item, text):
    assert infix_edit_distance(item, text) == reference_infix_distance(item, text)


@pytest.mark.parametrize("error_rate", [0, 0.1, 0.3])
def test_pigeonhole_matcher_finds_all_matches_within_error_rate(error_rate):
    rng = random.Random(3)
    items = [
        (item_id, "".join(rng.choices("abc", k=10 + 3 * item_id)))
        for item_id in range(8)
    ]
    matcher = PigeonholeMatcher(items, error_rate)
    for _ in range(150):
        mutated = list(rng.choice(items)[1])
        for _ in range(rng.randrange(8)):
            pos = rng.randrange(len(mutated))
            mutated[pos : pos + rng.randrange(2)] = rng.choices(
                "abc", k=rng.randrange(2)
            )
        text = "".join(
            rng.choices("abc", k=rng.randrange(9)) + mutated
        ) + "ab" * rng.randrange(4)
        distances = [
            (item_id, reference_infix_distance(item, text), len(item))
            for item_id, item in items
        ]
        expected = [
            (item_id, edits)
            for item_id, edits, length in distances
            if edits <= length * error_rate
        ]
        assert sorted(matcher.leaks(text)) == expected


@pytest.mark.parametrize("block_bytes", [150, decontamination.BLOCK_BYTES])
def test_detects_fuzzy_matches_and_keeps_clean_documents(
    spark, monkeypatch, block_bytes
):
    monkeypatch.setattr(decontamination, "BLOCK_BYTES", block_bytes)
    item = generate_text(30, 1)[:99] + "q"
    other_item = generate_text(30, 2)
    benchmark_df = create_benchmark_df(
        spark,
        [(1, item), (1, item), (None, other_item), (3, None), (4, "sk"), (5, " ")],
    )
    # Two copies of the item are deliberately corrupted, with five and six edits respectively.
    texts = [
        f"{generate_text(50_000, 3)} {item.upper().replace(' ', '  ')}",
        f"{item[:20]}##{item[20:70]}###{item[70:]}",
        f"{item[:20]}###{item[20:70]}###{item[70:]}",
        f"{other_item}\n{item}",
        item[:60],
        None,
        "",
    ]
    actual = collect_by_id(
        mark_contaminated(create_documents_from_texts(spark, texts), benchmark_df),
        "contaminated",
        "leaks",
    )
    expected_leaks = {
        0: (True, [(1, 0)]),
        1: (True, [(1, 5)]),
        3: (True, [(None, 0), (1, 0)]),
    }
    assert actual == dict.fromkeys(range(7), (False, [])) | expected_leaks
    assert set(
        collect_by_id(
            drop_contaminated(create_documents_from_texts(spark, texts), benchmark_df),
            "text",
        )
    ) == {2, 4, 5, 6}


def test_empty_benchmark_keeps_all_documents(spark):
    assert (
        drop_contaminated(
            create_documents_from_texts(spark, ["text", None]),
            create_benchmark_df(spark, []),
        ).count()
        == 2
    )


def test_benchmark_leaks_job_finds_all_exact_matches(spark, medium_dir, medium_texts):
    items = pq.read_table(f"{medium_dir}/benchmark.parquet").to_pydict()
    items = dict(zip(items["item_id"], items["text"]))
    leaks_by_id = collect_by_id(jobs.benchmark_leaks(spark, medium_dir), "leaks")
    assert leaks_by_id.keys() == medium_texts.keys() and any(leaks_by_id.values())
    for doc_id, text in medium_texts.items():
        exact_matches = {
            (item_id, 0) for item_id, item in items.items() if item in text
        }
        assert exact_matches <= set(leaks_by_id[doc_id])
        for item_id, distance in set(leaks_by_id[doc_id]) - exact_matches:
            normalised_pair = (
                decontamination.normalise_text(raw.encode())
                for raw in (items[item_id], text)
            )
            assert (
                distance
                == reference_infix_distance(*normalised_pair)
                <= 0.05 * len(items[item_id])
            )
