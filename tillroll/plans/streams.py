"""Streaming jobs that incrementally process files added to the shop's source tables.

Each run processes the files added since the last run with the same `output_dir` and returns the
resulting table. If a trigger `interval` such as "1 minute" is set, the job keeps running instead.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tillroll.models.bundle import SalesModel, require_bundle
from tillroll.models.scoring import ANSWERS
from tillroll.operators.cleaning import learn_order_fills
from tillroll.operators.imputation import FillValues
from tillroll.plans import inputs
from tillroll.runtime.execution import run_in_parallel, create_small_dataframe
from tillroll.runtime.outputs import resolve_output_folder
from tillroll.sources.csv_files import stream_lines
from tillroll.sources.ledger_table import LedgerTable
from tillroll.sources.tables import read_table_stream
from tillroll.streaming import orders, reports, serving
from tillroll.streaming.runner import StreamFolder


def stream_csv_ingest(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Deduplicate uploaded CSV records and append them to a typed table."""
    lines_stream = stream_lines(spark, data_dir)
    return orders.ingest_csv(
        lines_stream, _get_stream_folder(spark, output_dir, interval)
    )


def stream_clean_orders(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Clean incoming feed messages, imputing missing fields with values fitted once on the ledger."""
    stream_folder = _get_stream_folder(spark, output_dir, interval)
    feed_stream = read_table_stream(spark, data_dir, "order_feed")
    return orders.clean_feed(
        feed_stream, _get_fill_values(stream_folder, data_dir), stream_folder
    )


def stream_ledger_upsert(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Upsert the feed into `ledger`, a copy of the reporting table, and return its feed-sourced rows."""
    stream_folder = _get_stream_folder(spark, output_dir, interval)
    table = LedgerTable(spark, f"{stream_folder.path}/ledger")
    table.start_from(inputs.ledger(spark, data_dir))
    orders.upsert_feed(
        read_table_stream(spark, data_dir, "order_feed"), table, stream_folder
    )
    return table.read().filter("feed_id IS NOT NULL")


def stream_monthly_revenue(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Maintain monthly revenue from the feed, where a correction replaces its order's prior version."""
    feed_stream = read_table_stream(spark, data_dir, "order_feed")
    return reports.live_monthly_revenue(
        feed_stream, _get_stream_folder(spark, output_dir, interval)
    )


def stream_dashboard_summary(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Maintain the home page KPIs as running totals over incoming raw orders."""
    orders_stream = read_table_stream(spark, data_dir, "raw_orders")
    return reports.stream_dashboard(
        orders_stream, _get_stream_folder(spark, output_dir, interval)
    )


def stream_top_products(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Track each region's five best-selling products from incoming ledger rows."""
    ledger_stream = read_table_stream(spark, data_dir, "order_ledger")
    return reports.live_top_products(
        ledger_stream, _get_stream_folder(spark, output_dir, interval)
    )


def stream_request_health(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Maintain hourly counts of prediction requests, retries and validation failures."""
    requests_stream = read_table_stream(spark, data_dir, "score_requests")
    return serving.live_request_health(
        requests_stream, _get_stream_folder(spark, output_dir, interval)
    )


def stream_predict_sales(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    interval: str | None = None,
    bundle_dir: str | None = None,
) -> DataFrame:
    """Score incoming requests with the model in `bundle_dir`, or the ledger's linear model."""
    stream_folder = _get_stream_folder(spark, output_dir, interval)
    model = _load_served_model(stream_folder, data_dir, bundle_dir)
    if model is None:
        return create_small_dataframe(spark, [], ANSWERS)
    return serving.stream_predictions(
        read_table_stream(spark, data_dir, "score_requests"), model, stream_folder
    )


def stream_model_error(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    interval: str | None = None,
    bundle_dir: str | None = None,
) -> DataFrame:
    """Track daily error on the feed for the model in `bundle_dir`, or the ledger's linear model."""
    stream_folder = _get_stream_folder(spark, output_dir, interval)
    model, fill_values = run_in_parallel(
        spark,
        [
            partial(_load_served_model, stream_folder, data_dir, bundle_dir),
            partial(_get_fill_values, stream_folder, data_dir),
        ],
    )
    if model is None:
        return create_small_dataframe(spark, [], serving.DAILY_ERRORS_SCHEMA)
    return serving.live_model_error(
        read_table_stream(spark, data_dir, "order_feed"),
        fill_values,
        model,
        stream_folder,
    )


def _get_stream_folder(
    spark: SparkSession, output_dir: str | None, interval: str | None
) -> StreamFolder:
    return StreamFolder(spark, resolve_output_folder(spark, output_dir), interval)


def _get_fill_values(home: StreamFolder, data_dir: str) -> FillValues:
    return orders.load_or_compute_fill_values(
        home, lambda: learn_order_fills(inputs.labelled_rows(home.spark, data_dir))
    )


def _load_served_model(
    home: StreamFolder, data_dir: str, bundle_dir: str | None
) -> SalesModel | None:
    if bundle_dir is None:
        bundle_dir = f"{home.path}/bundle"
        if not inputs.ensure_served_model(home.spark, data_dir, bundle_dir):
            return None
    return require_bundle(home.spark, bundle_dir).model
