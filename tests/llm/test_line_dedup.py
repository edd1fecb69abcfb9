import random

import pytest

from tests.llm.corpora import (
    collect_by_id,
    create_documents_df,
    create_documents_from_texts,
)
from tillroll.llm.line_dedup import remove_repeated_lines


def reference_line_dedup(texts: list[str | None], width: int) -> dict:
    seen, results = set(), {}
    for doc_id, text in enumerate(texts):
        lines, removed_indices = text.split("\n") if text else [], set()
        for start in range(len(lines) - width + 1):
            window = "\n".join(lines[start : start + width])
            if window in seen and window.strip():
                removed_indices.update(range(start, start + width))
            seen.add(window)
        remaining_text = "\n".join(
            line for i, line in enumerate(lines) if i not in removed_indices
        )
        results[doc_id] = (text and remaining_text, len(lines), len(removed_indices))
    return results


def run_line_dedup(spark, texts, width=3) -> dict:
    result_df = remove_repeated_lines(create_documents_from_texts(spark, texts), width)
    return collect_by_id(result_df, "text", "n_lines", "n_removed_lines")


def test_removes_repeated_line_windows(spark):
    texts = [
        "a\nb\nc\nd",
        "x\na\nb\nc\nd\ny\n",
        "a\nb",
        "b\nc\nd",
        "z\nz\nz\nz\nz",
        None,
        "",
    ]
    assert run_line_dedup(spark, [*texts, "\n \n\n", "\n \n\n"]) == {
        0: ("a\nb\nc\nd", 4, 0),
        1: ("x\ny\n", 7, 4),
        2: ("a\nb", 2, 0),
        3: ("", 3, 3),
        4: ("z", 5, 4),
        5: (None, 0, 0),
        6: ("", 0, 0),
        7: ("\n \n\n", 4, 0),
        8: ("\n \n\n", 4, 0),
    }


@pytest.mark.parametrize("width", [1, 3, 4])
def test_random_and_long_texts_match_reference(spark, width):
    rng = random.Random(width)
    lines = ["", " ", "a", "b", "ab", "a\r", "é", *map(str, range(4))]
    texts = ["\n".join(rng.choices(lines, k=rng.randrange(30))) for _ in range(200)]
    texts.append("\n".join(map(str, rng.choices(range(70), k=200_000))))
    assert run_line_dedup(spark, texts, width) == reference_line_dedup(texts, width)


def test_identical_rows_keep_their_lines_and_null_ids_sort_last(spark):
    rows = [(None, "a\nb\nc\nlate"), (9, "a\nb\nc"), (9, "a\nb\nc"), (9, "other")]
    result_df = remove_repeated_lines(create_documents_df(spark, rows))
    assert sorted(row.text for row in result_df.collect()) == ["a\nb\nc"] * 2 + [
        "late",
        "other",
    ]
