import pytest

import corpus_pipeline
from tests.llm.corpora import collect_by_id, generate_text, with_conflicting_columns
from tillroll.runtime.execution import create_small_dataframe

DOCUMENT_SCHEMA = "doc_id long, text string, lang string"
BENCHMARK_TEXT = generate_text(30, 100)
CLEAN_ROWS = [
    (seed, generate_text(120, seed, lang), lang)
    for seed, lang in enumerate(["north", "south"] * 4)
]
INPUT_ROWS = [
    *CLEAN_ROWS,
    (10, None, "north"),
    (11, "", None),
    (12, "404 - 500", "south"),
    (13, CLEAN_ROWS[0][1], "north"),
    (14, CLEAN_ROWS[1][1] + " lami", "south"),
    (
        15,
        f"{generate_text(60, 15)} {BENCHMARK_TEXT[:50]}#{BENCHMARK_TEXT[50:]}",
        "north",
    ),
    *[(16, generate_text(80, 16), None)] * 2,
    (None, generate_text(2_000, 17), "north"),
]


def write_test_corpus(spark, corpus_dir, rows) -> str:
    docs = with_conflicting_columns(
        create_small_dataframe(spark, rows, DOCUMENT_SCHEMA)
    )
    docs.write.parquet(f"{corpus_dir}/documents.parquet")
    benchmark_df = create_small_dataframe(
        spark, [(1, BENCHMARK_TEXT), (None, None)], "item_id long, text string"
    )
    benchmark_df.write.parquet(f"{corpus_dir}/benchmark.parquet")
    return str(corpus_dir)


def test_each_stage_drops_expected_documents(spark, tmp_path, expected_ids):
    corpus_dir = write_test_corpus(spark, tmp_path, INPUT_ROWS)
    docs = spark.read.parquet(f"{corpus_dir}/documents.parquet")
    input_dtypes = docs.dtypes
    remaining_ids = [row[0] for row in INPUT_ROWS]
    dropped_ids_by_stage = [[10, 11, 12], [0, 16], [14], [15], []]
    for (stage_name, stage), dropped_ids in zip(
        corpus_pipeline.PIPELINE_STAGES, dropped_ids_by_stage, strict=True
    ):
        assert docs.dtypes == input_dtypes
        stage(spark, docs, corpus_dir).write.parquet(f"{corpus_dir}/{stage_name}")
        docs = spark.read.parquet(f"{corpus_dir}/{stage_name}")
        for doc_id in dropped_ids:
            remaining_ids.remove(doc_id)
        assert sorted(map(str, remaining_ids)) == sorted(
            str(row.doc_id) for row in docs.collect()
        )

    texts = {doc_id: text for doc_id, text, _ in INPUT_ROWS}
    expected = {doc_id: (expected_ids(texts[doc_id]), True) for doc_id in remaining_ids}
    assert collect_by_id(docs, "token_ids", "round_trips") == expected


@pytest.mark.parametrize(
    "rows, kept", [([], set()), (CLEAN_ROWS + INPUT_ROWS[8:14], {*range(1, 8), 13})]
)
def test_pipeline_end_to_end(spark, tmp_path, rows, kept):
    result_df = corpus_pipeline.run(spark, write_test_corpus(spark, tmp_path, rows))
    assert set(collect_by_id(result_df, "n_tokens")) == kept
