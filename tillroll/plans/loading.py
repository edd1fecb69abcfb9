"""Jobs that move orders between CSV files, the feed and the reporting table."""

import uuid

from pyspark.sql import DataFrame, SparkSession

from tillroll.operators import coercion, defects, history
from tillroll.operators.cleaning import clean_sales
from tillroll.operators.ledger import conform_to_ledger_schema, validate_messages
from tillroll.plans import inputs
from tillroll.runtime.execution import (
    run_in_parallel,
    releasing_stages,
    stage,
    write_and_read,
)
from tillroll.runtime.outputs import resolve_output_folder
from tillroll.schemas import ORDER_COLUMNS
from tillroll.sources import csv_files, targets
from tillroll.sources.ledger_table import LedgerTable, RevenueReport


def _resolve_table_name(name: str, output_dir: str | None) -> str:
    """Add a unique suffix for runs without an `output_dir`, so they never modify the real table."""
    return name if output_dir else f"{name}_{uuid.uuid4().hex}"


def csv_scan(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """The records of the uploaded CSV files as text. Malformed lines go to `quarantine`."""
    return csv_files.scan_uploads(
        spark, data_dir, f"{resolve_output_folder(spark, output_dir)}/quarantine"
    )


def csv_upload_audit(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Account for every line of every uploaded file. Malformed lines go to `quarantine`."""
    quarantine_path = f"{resolve_output_folder(spark, output_dir)}/quarantine"
    csv_files.quarantine_malformed(spark, data_dir, quarantine_path)
    return csv_files.audit_uploads(csv_files.read_numbered_lines(spark, data_dir))


def preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first five records of each uploaded file."""
    return csv_files.preview(csv_files.read_numbered_lines(spark, data_dir))


def rename_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return uploaded records with file ID, line number and the reporting table's column names."""
    records = csv_files.filter_record_lines(
        csv_files.read_numbered_lines(spark, data_dir)
    )
    return coercion.rename_columns(
        csv_files.split_fields(records, "file_id", "line_no")
    )


def csv_sink(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the raw orders as CSV files to `export`, then read them back."""
    folder = f"{resolve_output_folder(spark, output_dir)}/export"
    csv_files.write_export(inputs.raw_orders(spark, data_dir), folder, "overwrite")
    return csv_files.read_export(spark, folder)


@releasing_stages()
def csv_to_sales_table(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Clean all uploaded CSV files together, and overwrite `retail_sales` with the result."""
    folder = resolve_output_folder(spark, output_dir)
    target = targets.FolderTarget(folder)
    targets.overwrite_sales_table(
        clean_sales(csv_scan(spark, data_dir, folder)), target
    )
    return target.read(spark)


@releasing_stages()
def table_sink(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Overwrite the catalog table `retail_sales` with the clean export, for use from SQL."""
    path = f"{resolve_output_folder(spark, output_dir)}/{targets.DEFAULT_TABLE}"
    target = targets.CatalogTarget(
        _resolve_table_name(targets.DEFAULT_TABLE, output_dir), path
    )
    targets.overwrite_sales_table(
        inputs.clean_sales(spark, data_dir, details=True), target
    )
    return target.read(spark)


def typed_sales_table(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load the raw orders into the typed catalog table, creating it if it does not exist.

    Rows with values too long or too large for its column types go to `quarantine`.
    """
    folder = resolve_output_folder(spark, output_dir)
    database = _resolve_table_name(targets.DEFAULT_DATABASE, output_dir)
    table = targets.create_typed_table(
        spark, f"{folder}/{targets.DEFAULT_DATABASE}", database
    )
    valid_df, rejected_df = conform_to_ledger_schema(inputs.raw_orders(spark, data_dir))
    run_in_parallel(
        spark,
        [
            lambda: valid_df.write.insertInto(table, overwrite=True),
            lambda: rejected_df.write.parquet(f"{folder}/quarantine", "overwrite"),
        ],
    )
    return spark.table(table)


def ledger_upsert(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert the feed into `ledger`, a copy of the reporting table, and return the merged rows.

    Messages that lack an ID, a date or sales, or overflow the column types, go to `quarantine`.
    """
    folder = resolve_output_folder(spark, output_dir)
    table = LedgerTable(spark, f"{folder}/ledger")
    changes, rejected_df = validate_messages(inputs.feed(spark, data_dir))
    run_in_parallel(
        spark,
        [
            lambda: table.start_from(inputs.ledger(spark, data_dir)),
            lambda: rejected_df.write.parquet(f"{folder}/quarantine", "overwrite"),
        ],
    )
    table.upsert(changes)
    return table.read()


def monthly_revenue_refresh(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Refresh the months of `revenue_report` affected by the feed, and report the changes."""
    ledger = inputs.ledger(spark, data_dir)
    changes, _ = validate_messages(inputs.feed(spark, data_dir))
    report = RevenueReport(
        spark, f"{resolve_output_folder(spark, output_dir)}/revenue_report"
    )
    report.start_from(ledger)
    report.refresh(ledger, changes)
    return report.read()


@releasing_stages()
def ledger_compaction(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compact the weekday messages into a snapshot of `ledger`, then upsert the full feed.

    Weekend messages are treated as late-arriving data. Returns the snapshot's rows as `kept` or
    `replaced`, and the late messages that supersede the snapshot's version as `added`.
    """
    table = LedgerTable(
        spark,
        f"{resolve_output_folder(spark, output_dir)}/ledger",
        compacts_itself=False,
    )
    changes, _ = run_in_parallel(
        spark,
        [
            lambda: stage(validate_messages(inputs.feed(spark, data_dir))[0]),
            lambda: table.start_from(inputs.ledger(spark, data_dir)),
        ],
    )
    on_time_changes = changes.filter("weekday(sent_at) < 5")
    # On a rerun the upsert is a no-op, so compact only if the first run stopped before compaction.
    if table.upsert(on_time_changes) or not (
        table.was_compacted() or on_time_changes.isEmpty()
    ):
        table.compact()
    table.upsert(changes)
    return table.row_states()


@releasing_stages()
def order_history(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write every version of every order, with its validity interval (SCD Type 2), to `history`."""
    changes, _ = validate_messages(inputs.feed(spark, data_dir))
    versions = history.order_history(inputs.ledger(spark, data_dir), changes)
    return write_and_read(
        versions, f"{resolve_output_folder(spark, output_dir)}/history"
    )


def inject_defects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inject nulls and duplicates into the ledger's orders at known rates, to test cleaning."""
    return defects.inject_defects(inputs.ledger(spark, data_dir).select(*ORDER_COLUMNS))
