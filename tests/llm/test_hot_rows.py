"""Data skew tests: if one row (same id) dominates a table, no task may read all its duplicates."""

import json
from collections.abc import Iterator
from contextlib import contextmanager
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from tests.llm.corpora import generate_text
from tests.llm.test_revisits import response, revisit
from tillroll.llm.decontamination import mark_contaminated
from tillroll.llm.exact_dedup import drop_exact_duplicates
from tillroll.llm.line_dedup import remove_repeated_lines
from tillroll.llm.near_dedup import drop_near_duplicates
from tillroll.llm.revisits import resolve_revisits
from tillroll.llm.substring_dedup import remove_repeated_substrings
from tillroll.llm.training_shards import write_training_shards
from tillroll.llm.url_filter import classify_urls
from tillroll.llm.warc import parse_records

COPIES, OTHERS, HOT_ID = 20_000, 40, 10**6
TEXT = "\n".join(generate_text(9, seed) for seed in range(3))
# AQE partition coalescing and skew-split thresholds, scaled down for the test tables.
SPARK_CONF = {
    "spark.sql.shuffle.partitions": 8,
    "spark.sql.autoBroadcastJoinThreshold": -1,
    "spark.sql.adaptive.coalescePartitions.enabled": False,
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
}


@pytest.fixture(scope="module")
def session(spark):
    skew_session = spark.newSession()
    for key, value in SPARK_CONF.items():
        skew_session.conf.set(key, value)
    return skew_session


@pytest.fixture
def docs(session):
    """Return the hot row's duplicates, a few short texts, and the hot text plus a line as id 0."""
    is_duplicate = F.col("id") >= OTHERS
    text = (
        F.when(is_duplicate, TEXT)
        .when(F.col("id") == 0, f"{TEXT}\nend")
        .otherwise(F.hex("id"))
    )
    doc_id = F.when(is_duplicate, HOT_ID).otherwise(F.col("id"))
    range_df = session.range(COPIES + OTHERS, numPartitions=8)
    return range_df.select(doc_id.alias("doc_id"), text.alias("text"))


@contextmanager
def event_log(spark, folder: Path) -> Iterator[None]:
    """Log Spark events as JSON Lines to `folder / "events"` while the context is active."""
    jvm, sc = spark._jvm, spark._jsc.sc()
    conf = sc.getConf().set("spark.eventLog.compress", "false")
    conf.set("spark.eventLog.rolling.enabled", "false")
    listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
        "events", jvm.scala.Option.empty(), jvm.java.net.URI(folder.as_uri()), conf
    )
    listener.start()
    sc.addSparkListener(listener)
    try:
        yield
    finally:
        sc.listenerBus().waitUntilEmpty()
        sc.removeSparkListener(listener)
        listener.stop()


@pytest.fixture(autouse=True)
def no_task_reads_most_copies(spark, tmp_path):
    with event_log(spark, tmp_path):
        yield
    events = map(json.loads, (tmp_path / "events").read_text().splitlines())
    task_metrics = [
        event["Task Metrics"] for event in events if "Task Metrics" in event
    ]
    assert (
        max(
            metrics["Shuffle Read Metrics"]["Total Records Read"]
            for metrics in task_metrics
        )
        < COPIES * 0.7
    )


@pytest.mark.parametrize(
    "drop, kept", [(drop_exact_duplicates, [0, HOT_ID]), (drop_near_duplicates, [0])]
)
def test_document_dedup_handles_skew(docs, drop, kept):
    assert sorted(row.doc_id for row in drop(docs).collect()) == sorted(
        [*kept, *range(1, OTHERS)]
    )


def test_line_dedup_handles_skew(docs):
    texts = [row.text for row in remove_repeated_lines(docs).collect()]
    assert (len(texts), texts.count("")) == (COPIES + OTHERS, COPIES)


def test_substring_dedup_handles_skew(docs):
    texts = [row.kept_text for row in remove_repeated_substrings(docs).collect()]
    assert (len(texts), texts.count("")) == (COPIES + OTHERS, COPIES)


def test_decontamination_handles_skew(session, docs):
    benchmark_df = session.range(1).select(
        F.col("id").alias("item_id"), F.lit(TEXT).alias("text")
    )
    assert (
        sum(row.contaminated for row in mark_contaminated(docs, benchmark_df).collect())
        == COPIES + 1
    )


def test_shard_writer_handles_skew(docs, tokenizer, expected_ids, output):
    duplicates_df = docs.filter(F.col("doc_id") == HOT_ID)
    index_df = write_training_shards(
        duplicates_df, tokenizer, output, shard_sequences=100
    )
    assert sum(row.n_tokens for row in index_df.collect()) == COPIES * (
        len(expected_ids(TEXT)) + 1
    )


def test_url_classification_handles_skew(docs):
    pages_df = docs.selectExpr("concat('http://a.example/', doc_id) AS url")
    classified_df = classify_urls(
        pages_df, pages_df.filter(F.col("url").endswith(str(HOT_ID)))
    )
    assert sum(row.listed for row in classified_df.collect()) == COPIES


def test_revisit_resolution_handles_skew(session):
    record = F.when(F.col("id") < COPIES, revisit("again", 2)).otherwise(
        response("first", 1)
    )
    records_df = session.range(2 * COPIES, numPartitions=16).select(
        record.alias("record")
    )
    resolved_rows = resolve_revisits(parse_records(records_df)).collect()
    assert [row.payload for row in resolved_rows] == [b"body first"] * COPIES
