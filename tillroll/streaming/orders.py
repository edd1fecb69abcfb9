"""Streaming pipelines that ingest orders into tables."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll import schemas
from tillroll.operators.cleaning import drop_reason
from tillroll.operators.coercion import coerce_orders, date_features
from tillroll.operators.duplicates import ROW_KEY, select_typed_columns, with_row_key
from tillroll.operators.imputation import (
    FillValues,
    fill_missing,
    load_fill_values,
    save_fill_values,
)
from tillroll.operators.ledger import validate_messages
from tillroll.runtime.execution import cached, run_in_parallel, write_and_read
from tillroll.sources import csv_files
from tillroll.sources.ledger_table import LedgerTable
from tillroll.streaming.runner import StreamFolder, deduplicate_by_key

CLEAN_MESSAGES_SCHEMA = f"feed_id bigint, {schemas.CLEAN_SALES_SCHEMA}"


def ingest_csv(lines: DataFrame, folder: StreamFolder) -> DataFrame:
    """Append deduplicated CSV records to the typed `orders` table and return that table.

    Malformed lines and records without a date or sales go to `quarantine` with a reason. The
    state store holds a SHA-256 digest per record instead of the record itself.
    """
    records = with_row_key(csv_files.parse_with_malformed_flag(lines))
    key_expr = (
        f"IF(is_malformed, 'line ' || line_text, to_json(struct({', '.join(ROW_KEY)})))"
    )
    typed_df = select_typed_columns(
        records,
        "is_malformed",
        f"unhex(sha2({key_expr}, 256)) AS digest",
        f"struct({', '.join(lines.columns)}) AS line",
    )
    reason = """CASE WHEN is_malformed THEN 'malformed'
                     WHEN order_date IS NULL THEN 'no_date'
                     WHEN sales IS NULL THEN 'no_sales' END"""
    validated_df = typed_df.selectExpr(
        *schemas.ORDER_COLUMNS,
        "digest",
        f"{reason} AS reason",
        f"IF({reason} IS NULL, NULL, line) AS line",
    )

    def route_batch(batch: DataFrame) -> dict[str, DataFrame]:
        return {
            "orders": date_features(
                batch.filter("reason IS NULL").select(*schemas.ORDER_COLUMNS)
            ),
            "quarantine": batch.filter("reason IS NOT NULL").select("line.*", "reason"),
        }

    folder.append(deduplicate_by_key(validated_df, "digest"), route_batch)
    return folder.read("orders", schemas.CLEAN_SALES_SCHEMA)


def load_or_compute_fill_values(
    folder: StreamFolder, compute: Callable[[], FillValues]
) -> FillValues:
    """Load the stream's saved fill values, computing and saving them on the first run."""
    fill_values_path = f"{folder.path}/fill_values"
    fill_values = load_fill_values(folder.spark, fill_values_path)
    if fill_values is None:
        fill_values = compute()
        save_fill_values(folder.spark, fill_values, fill_values_path)
    return fill_values


def judge_messages(feed: DataFrame, fill_values: FillValues) -> DataFrame:
    """Deduplicate, cast, impute and validate feed messages.

    For rejected messages, `reason` holds the drop reason and `written` holds the raw message.
    """
    messages = deduplicate_by_key(feed, "feed_id").selectExpr(
        "*", "struct(*) AS written"
    )
    imputed_df = date_features(fill_missing(coerce_orders(messages), fill_values))
    return imputed_df.withColumn("reason", drop_reason()).withColumn(
        "written", F.expr("IF(reason IS NULL, NULL, written)")
    )


def clean_feed(
    feed: DataFrame, fill_values: FillValues, folder: StreamFolder
) -> DataFrame:
    """Append clean messages to `orders` and rejected ones to `quarantine`; return `orders`."""

    def route_batch(batch: DataFrame) -> dict[str, DataFrame]:
        return {
            "orders": batch.filter("reason IS NULL").select(
                "feed_id", *schemas.SALES_COLUMNS
            ),
            "quarantine": batch.filter("reason IS NOT NULL").select(
                "written.*", "reason"
            ),
        }

    folder.append(judge_messages(feed, fill_values), route_batch)
    return folder.read("orders", CLEAN_MESSAGES_SCHEMA)


def upsert_feed(feed: DataFrame, table: LedgerTable, folder: StreamFolder) -> None:
    """Upsert valid messages into `table` as they arrive and write invalid ones to `quarantine`.

    Message IDs are tracked in the state store, so each micro-batch appends only new messages
    without reading the table. The table itself resolves each order to its latest version.
    """

    def upsert_batch(batch: DataFrame, batch_id: int) -> None:
        changes_df, invalid_df = validate_messages(batch)
        quarantine_path = f"{folder.path}/quarantine/batch={batch_id}"
        with cached(batch):
            run_in_parallel(
                batch.sparkSession,
                [
                    partial(table.append, changes_df),
                    partial(write_and_read, invalid_df, quarantine_path),
                ],
            )

    folder.run(deduplicate_by_key(feed, "feed_id"), upsert_batch)
