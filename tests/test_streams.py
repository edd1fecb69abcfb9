"""Streaming results match batch results regardless of input batching or restarts."""

import os
import time
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from tests import shop
from tests.compare import assert_matches_sql, assert_rows_equal, to_tuples
from tests.shop import (
    make_ledger_row,
    csv_line,
    make_feed_message,
    make_raw_order,
    make_csv_line_rows,
)
from tillroll.plans import loading_sql, streams, streams_sql
from tillroll.plans.catalogue import JOBS
from tillroll.sources import tables as table_sources
from tillroll.sources.ledger_table import LedgerTable
from tillroll.streaming import reports
from tillroll.streaming.runner import STATE_STORE_SETTINGS, StreamFolder

SOURCE_TABLE_BY_STREAM = {
    "stream_csv_ingest": "order_csv_lines",
    "stream_clean_orders": "order_feed",
    "stream_ledger_upsert": "order_feed",
    "stream_monthly_revenue": "order_feed",
    "stream_model_error": "order_feed",
    "stream_dashboard_summary": "raw_orders",
    "stream_top_products": "order_ledger",
    "stream_request_health": "score_requests",
    "stream_predict_sales": "score_requests",
}


class FileStreamSource:
    """A test data directory in which one table is a streaming source that receives new files."""

    def __init__(self, folder: Path, table: str, ledger: list[dict]):
        self.data_dir, self._table = str(folder), table
        self._files = folder / f"{table}.parquet"
        self._files.mkdir(parents=True)
        if table != "order_ledger":
            self.set_ledger(ledger)

    def set_ledger(self, rows: list[dict]) -> None:
        shop.write_parquet_file(
            self._files.with_name("order_ledger.parquet"), "order_ledger", rows
        )

    def deliver(self, rows: list[dict]) -> None:
        file_index = len(list(self._files.iterdir()))
        path = self._files / f"part-{file_index}.parquet"
        shop.write_parquet_file(path, self._table, rows)
        # Backdate each file a month further than the last, as if it were restored from a backup.
        mtime = time.time() - file_index * 30 * 86_400
        os.utime(path, (mtime, mtime))


@pytest.mark.parametrize("name", SOURCE_TABLE_BY_STREAM)
def test_stream_recovers_from_failure_between_write_and_commit(
    spark, awkward_dir, tmp_path, output, monkeypatch, name
):
    edge_case_tables = shop.make_edge_case_tables()
    source = FileStreamSource(
        tmp_path / "shop",
        SOURCE_TABLE_BY_STREAM[name],
        edge_case_tables["order_ledger"],
    )
    for start in range(3):
        source.deliver(edge_case_tables[SOURCE_TABLE_BY_STREAM[name]][start::3])
    monkeypatch.setattr(table_sources, "MAX_BYTES_PER_TRIGGER", 1)
    original_run = StreamFolder.run

    def run_until_second_batch(stream_folder, stream_df, process_batch, *args):
        def process_and_fail(batch_df, batch_id):
            process_batch(batch_df, batch_id)
            if batch_id == 1:
                raise OSError("made-up power cut")

        original_run(stream_folder, stream_df, process_and_fail, *args)

    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="power cut"
    ):
        patch.setattr(StreamFolder, "run", run_until_second_batch)
        JOBS[name](spark, source.data_dir, output)

    resumed_df = JOBS[name](spark, source.data_dir, output)
    if sql := getattr(streams_sql, name.upper(), None):
        assert_matches_sql(resumed_df, awkward_dir, sql)
    else:
        assert_rows_equal(resumed_df, to_tuples(JOBS[name](spark, awkward_dir)))


@pytest.mark.parametrize("name", SOURCE_TABLE_BY_STREAM)
def test_stream_handles_empty_source_directory(spark, tmp_path, name):
    source = FileStreamSource(
        tmp_path, SOURCE_TABLE_BY_STREAM[name], [make_ledger_row()]
    )
    expected = (
        [(0, 0.0, 0.0, 0.0, "N/A", "N/A")] if name == "stream_dashboard_summary" else []
    )
    assert_rows_equal(JOBS[name](spark, source.data_dir), expected)
    assert all(
        spark.conf.get(setting, None) is None for setting in STATE_STORE_SETTINGS
    )


def test_streaming_ledger_upsert_matches_batch_upsert(spark, awkward_dir, output):
    streams.stream_ledger_upsert(spark, awkward_dir, output)
    table = LedgerTable(spark, f"{output}/ledger")
    assert_matches_sql(table.read(), awkward_dir, loading_sql.LEDGER_UPSERT)


def test_monthly_revenue_applies_corrections_and_ignores_stale_versions(
    spark, tmp_path, output
):
    source = FileStreamSource(tmp_path / "shop", "order_feed", [])

    def run_revenue_stream(*messages: dict):
        source.deliver(list(messages))
        return streams.stream_monthly_revenue(spark, source.data_dir, output)

    other_order = make_feed_message(2, order_id="A-2", sales="0.125")
    assert_rows_equal(
        run_revenue_stream(make_feed_message(1, 5, sales="1e300"), other_order),
        [("2024-03", 2, 1e300)],
    )
    corrected_revenue = [("2024-03", 1, 0.13), ("2024-04", 1, 7.0)]
    assert_rows_equal(
        run_revenue_stream(make_feed_message(3, 5, order_date="2024-04-01", sales="7")),
        corrected_revenue,
    )
    assert_rows_equal(
        run_revenue_stream(
            make_feed_message(4, 1, sales="99"),
            make_feed_message(5, 9, sales="-1"),
            other_order,
        ),
        corrected_revenue,
    )
    date_correction = make_feed_message(6, 9, order_id="A-2", order_date="2024-04-02")
    assert_rows_equal(run_revenue_stream(date_correction), [("2024-04", 2, 17.0)])


def test_monthly_revenue_tracks_order_state_without_per_key_python_calls(
    spark, tmp_path, output
):
    source = FileStreamSource(tmp_path / "shop", "order_feed", [])
    source.deliver(
        [make_feed_message(n, 5, order_id=f"A-{n}", sales="2") for n in range(3_000)]
    )
    streams.stream_monthly_revenue(spark, source.data_dir, output)
    updated_fields = {"order_date": "2024-04-01", "sales": "3"}
    source.deliver(
        [
            make_feed_message(3_000 + n, n % 10, order_id=f"A-{n}", **updated_fields)
            for n in range(1_000)
        ]
    )
    revenue_df = streams.stream_monthly_revenue(spark, source.data_dir, output)
    assert_rows_equal(
        revenue_df, [("2024-03", 2_500, 5_000.0), ("2024-04", 500, 1_500.0)]
    )
    state_metadata_df = spark.read.format("state-metadata").load(f"{output}/checkpoint")
    assert {row.operatorName for row in state_metadata_df.collect()} == {
        "stateStoreSave"
    }


def make_batch(table: str, batch_id: int) -> list[dict]:
    if table == "order_ledger":
        return [
            make_ledger_row(
                product_name=f"P{(batch_id + offset) % 9}", sales=batch_id + offset
            )
            for offset in range(3)
        ]
    order_date = f"2024-{batch_id % 12 + 1:02}-01"
    return [
        make_feed_message(
            batch_id,
            batch_id * 7 % 20,
            order_id=f"A-{batch_id % 6}",
            order_date=order_date,
            sales=str(batch_id + 1),
        )
    ]


@pytest.mark.parametrize("name", ["stream_monthly_revenue", "stream_top_products"])
def test_micro_batches_never_read_output_older_than_previous_batch(
    spark, tables, tmp_path, output, monkeypatch, name
):
    batches = [
        make_batch(SOURCE_TABLE_BY_STREAM[name], batch_id) for batch_id in range(20)
    ]
    source = FileStreamSource(tmp_path / "shop", SOURCE_TABLE_BY_STREAM[name], [])
    for rows in batches:
        source.deliver(rows)
    monkeypatch.setattr(table_sources, "MAX_BYTES_PER_TRIGGER", 1)
    original_run = StreamFolder.run
    corrupted_batch_ids = []

    def run_and_corrupt_older_batches(stream_folder, stream_df, process_batch, *args):
        def process_and_corrupt(batch_df, batch_id):
            process_batch(batch_df, batch_id)
            for path in Path(output).glob(f"*/batch={batch_id - 1}/*.parquet"):
                # Corrupt the file so that any later read of it fails.
                path.write_bytes(b"spoilt")
                corrupted_batch_ids.append(batch_id - 1)

        original_run(stream_folder, stream_df, process_and_corrupt, *args)

    monkeypatch.setattr(StreamFolder, "run", run_and_corrupt_older_batches)
    full_data_dir = tables(**{SOURCE_TABLE_BY_STREAM[name]: sum(batches, [])})
    result_df = JOBS[name](spark, source.data_dir, output)
    assert_matches_sql(result_df, full_data_dir, getattr(streams_sql, name.upper()))
    assert set(corrupted_batch_ids) == set(range(19))


def test_returns_promote_previously_excluded_product_into_top_products(
    spark, tables, tmp_path, output, monkeypatch
):
    monkeypatch.setattr(reports, "CONTENDERS", 6)
    source = FileStreamSource(tmp_path / "shop", "order_ledger", [])
    delivered_rows = []
    sale_rows = [
        make_ledger_row(product_name=f"P{n:02}", sales=100 - n // 2) for n in range(15)
    ]
    return_rows = [row | {"sales": -row["sales"]} for row in sale_rows]
    for rows in [sale_rows, return_rows[:1], return_rows[1:3], return_rows[3:9]]:
        source.deliver(rows)
        delivered_rows += rows
        result_df = streams.stream_top_products(spark, source.data_dir, output)
        assert_matches_sql(
            result_df,
            tables(order_ledger=delivered_rows),
            streams_sql.STREAM_TOP_PRODUCTS,
        )


def test_redelivered_messages_do_not_grow_change_log(spark, tmp_path, output):
    source = FileStreamSource(tmp_path / "shop", "order_feed", [make_ledger_row()] * 10)
    for _ in range(2):
        source.deliver([make_feed_message(1), make_feed_message(2, order_id="A-2")])
        streams.stream_ledger_upsert(spark, source.data_dir, output)
        assert LedgerTable(spark, f"{output}/ledger").logged_rows() == 2


def test_cleaning_reuses_initial_imputation_values_and_quarantines_invalid_rows(
    spark, tmp_path, output
):
    source = FileStreamSource(
        tmp_path / "shop", "order_feed", [make_ledger_row(region="First")]
    )
    source.deliver(
        [make_feed_message(1, region=None), make_feed_message(2, sales="tbd")]
    )
    streams.stream_clean_orders(spark, source.data_dir, output)
    source.set_ledger([make_ledger_row(region="Second")])
    source.deliver(
        [
            make_feed_message(3, region=None),
            make_feed_message(2, sales="tbd"),
            make_feed_message(4, quantity="0"),
        ]
    )

    clean_df = streams.stream_clean_orders(spark, source.data_dir, output)
    assert_rows_equal(
        clean_df.select("feed_id", "region"), [(1, "First"), (3, "First")]
    )
    quarantined_df = spark.read.parquet(f"{output}/quarantine").select(
        "feed_id", "sales", "reason"
    )
    assert_rows_equal(
        quarantined_df, [(2, "tbd", "no_sales"), (4, "10", "quantity_not_positive")]
    )


def test_csv_ingest_quarantines_invalid_lines_with_raw_text(spark, tables, output):
    reason_by_line = {
        csv_line(make_raw_order()) + ",extra": "malformed",
        csv_line(make_raw_order(order_date="soon")): "no_date",
        csv_line(make_raw_order(sales="$5")): "no_sales",
    }
    data_dir = tables(
        order_csv_lines=make_csv_line_rows(
            1, [*reason_by_line, csv_line(make_raw_order())]
        )
    )
    assert streams.stream_csv_ingest(spark, data_dir, output).count() == 1
    quarantined_df = spark.read.parquet(f"{output}/quarantine")
    assert_rows_equal(
        quarantined_df.select("line_text", "reason"), reason_by_line.items()
    )
