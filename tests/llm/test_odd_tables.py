"""Contract tests shared by all document operators."""

from collections import Counter
from functools import partial

import pytest
from pyspark.sql import functions as F

from tests.llm.corpora import (
    CONFLICTING_COLUMN_NAMES,
    create_documents_df,
    generate_text,
    with_conflicting_columns,
)
from tillroll.llm import byte_bpe
from tillroll.llm.decontamination import mark_contaminated
from tillroll.llm.exact_dedup import mark_exact_duplicates
from tillroll.llm.language_id import fit_language_model, identify_languages
from tillroll.llm.line_dedup import remove_repeated_lines
from tillroll.llm.near_dedup import mark_near_duplicates
from tillroll.llm.substring_dedup import remove_repeated_substrings
from tillroll.llm.support import grouping, staging
from tillroll.llm.training_shards import write_training_shards
from tillroll.llm.url_filter import classify_urls
from tillroll.runtime.execution import create_small_dataframe

EDGE_CASE_ROWS = [
    (None, None),
    (None, "no id"),
    (-(2**63), ""),
    (2**63 - 1, generate_text(40, 1)),
    *[(7, generate_text(40, 2))] * 2,
    (7, "another text with that id"),
]
RESULT_COLUMNS = [
    "token_ids",
    "score",
    "component_id",
    "n_lines",
    "kept_bytes",
    "leaks",
    "keep_id",
]


@pytest.fixture(scope="module")
def operators(spark, tokenizer) -> dict:
    schema = "item_id long, text string, lang string"
    reference_df = create_small_dataframe(
        spark, [(1, generate_text(9, 2), "north")], schema
    )
    transforms = [
        partial(byte_bpe.encode, tokenizer=tokenizer),
        partial(identify_languages, model=fit_language_model(reference_df)),
        mark_near_duplicates,
        remove_repeated_lines,
        remove_repeated_substrings,
        partial(mark_contaminated, benchmark=with_conflicting_columns(reference_df)),
        mark_exact_duplicates,
    ]
    return dict(zip(RESULT_COLUMNS, transforms, strict=True))


def create_edge_case_documents(spark):
    # This text is deliberately invalid UTF-8.
    invalid_utf8_df = spark.sql("SELECT 8L, string(X'61FF20C3')")
    return with_conflicting_columns(
        create_documents_df(spark, EDGE_CASE_ROWS).union(invalid_utf8_df)
    )


@pytest.mark.parametrize("result", RESULT_COLUMNS)
def test_preserves_edge_case_rows_and_extra_columns(spark, operators, result):
    docs = create_edge_case_documents(spark).withColumn(result.upper(), F.lit("stale"))
    rows = (
        operators[result](docs).withColumn("text", F.make_valid_utf8("text")).collect()
    )
    expected = [*EDGE_CASE_ROWS, (8, "a� �")]
    assert Counter((row.doc_id, row.text) for row in rows) == Counter(expected)
    assert {row[name] for row in rows for name in CONFLICTING_COLUMN_NAMES} == {"mine"}
    assert result.upper() not in rows[0].asDict() and "stale" not in [
        row[result] for row in rows
    ]


@pytest.mark.parametrize("result", RESULT_COLUMNS)
def test_empty_input_returns_empty_result(spark, operators, result):
    result_df = operators[result](create_documents_df(spark, []))
    assert result_df.collect() == [] and result in result_df.columns


def test_shard_writer_handles_edge_case_rows_and_extra_columns(
    spark, tokenizer, output
):
    (sequence,) = write_training_shards(
        create_edge_case_documents(spark), tokenizer, output
    ).collect()
    assert Counter(sequence.doc_ids) == {7: 3, 8: 1, 2**63 - 1: 1, None: 1}


def test_native_operators_use_no_python_udfs(spark, monkeypatch):
    staged_dfs, original_store = [], staging.store
    monkeypatch.setattr(
        staging,
        "store",
        lambda *args: staged_dfs.append(args[0]) or original_store(*args),
    )
    docs = create_documents_df(spark, EDGE_CASE_ROWS).withColumn(
        "url", F.lit("http://a.example/")
    )
    result_dfs = [
        mark_exact_duplicates(docs),
        remove_repeated_lines(docs),
        classify_urls(docs, docs),
    ]
    plans = " ".join(
        df._jdf.queryExecution().toString() for df in staged_dfs + result_dfs
    )
    assert len(staged_dfs) > 4 and not any(
        keyword in plans for keyword in ("Python", "Arrow", "Pandas")
    )


def test_hot_key_is_distributed_across_partitions(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", 32)
    session.conf.set("spark.sql.adaptive.enabled", False)
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    skewed_df = session.range(30_000).selectExpr("id", "IF(id % 2 = 0, -1, id) AS key")
    summary_df = grouping.with_group_summary(
        skewed_df, ["key"], [F.count("*").alias("n")], ["id"]
    )
    assert dict(summary_df.groupBy("n").count().collect()) == {
        1: 15_000,
        15_000: 15_000,
    }
    assert (
        max(dict(summary_df.groupBy(F.spark_partition_id()).count().collect()).values())
        < 4_000
    )
