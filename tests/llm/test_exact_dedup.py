from itertools import product

import pytest

from tests.llm.corpora import (
    collect_by_id,
    create_documents_df,
    create_documents_from_texts,
)
from tillroll.llm import exact_dedup
from tillroll.llm.exact_dedup import (
    drop_exact_duplicates,
    mark_exact_duplicates,
    assign_text_ids,
)


def assert_duplicate_groups(spark, texts: list, **options) -> None:
    ids_by_text = {}
    for doc_id, text in enumerate(texts):
        ids_by_text.setdefault(text or "", []).append(doc_id)
    expected = {
        n: (group[-1], len(group), n == group[-1])
        for group in ids_by_text.values()
        for n in group
    }
    marked_df = mark_exact_duplicates(
        create_documents_from_texts(spark, texts), **options
    )
    assert collect_by_id(marked_df, "keep_id", "group_size", "kept") == expected


@pytest.mark.parametrize("buckets", [1, exact_dedup.SORT_BUCKETS])
def test_distinguishes_short_texts_despite_hash_collisions(spark, monkeypatch, buckets):
    monkeypatch.setattr(exact_dedup, "SORT_BUCKETS", buckets)
    texts = [
        "".join(chars)
        for length in range(7)
        for chars in product("aé\0", repeat=length)
    ]
    assert_duplicate_groups(
        spark, [*texts, *texts[::5], None, "A", "a ", "é"], block_bytes=2
    )


def test_distinguishes_long_texts_differing_by_one_byte(spark):
    text = "0123456789" * 600_000
    assert_duplicate_groups(
        spark, [text, text + "0", text[:-1] + "x", "x" + text[1:], text]
    )


def test_frequent_text_is_dictionary_encoded(spark):
    texts = ["hot text"] * 900 + [f"text {i}" for i in range(1_800)]
    text_ids = collect_by_id(
        assign_text_ids(create_documents_from_texts(spark, texts)), "name"
    )
    assert {doc_id for doc_id, text_id in text_ids.items() if text_id < 0} == set(
        range(900)
    )
    assert_duplicate_groups(spark, texts, block_bytes=4)


def test_handles_null_and_duplicate_ids(spark):
    rows = [(None, "aaa"), (-1, "aaa"), *[(5, "bbb")] * 3, (5, "c"), *[(None, "d")] * 2]
    marked_df = mark_exact_duplicates(create_documents_df(spark, rows), block_bytes=2)
    assert sorted(
        marked_df.select("text", "kept", "keep_id", "group_size").collect()
    ) == [
        ("aaa", False, -1, 2),
        ("aaa", True, -1, 2),
        *[("bbb", True, 5, 3)] * 3,
        ("c", True, 5, 1),
        *[("d", True, None, 2)] * 2,
    ]
    deduplicated_df = drop_exact_duplicates(create_documents_df(spark, rows)).select(
        "text", "doc_id"
    )
    assert sorted(deduplicated_df.collect()) == [
        ("aaa", -1),
        ("bbb", 5),
        ("c", 5),
        ("d", None),
    ]
