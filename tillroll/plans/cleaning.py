"""Cleaning jobs for the raw export: the full pipeline, its individual steps and audits."""

from pyspark.sql import DataFrame, SparkSession

from tillroll.operators import audit, cleaning, coercion, duplicates, imputation
from tillroll.plans import inputs
from tillroll.runtime.outputs import resolve_output_folder
from tillroll.schemas import LABEL_COLUMNS


def clean_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the clean, typed sales that charts, reports and models are built on."""
    return inputs.clean_sales(spark, data_dir, details=True)


def approx_clean_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean sales using approximate medians, flagging imputed profits and quantities."""
    return cleaning.approx_clean_sales(inputs.raw_orders(spark, data_dir))


def dedup_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the raw orders and add each row's occurrence count."""
    return duplicates.dedup_rows(inputs.raw_orders(spark, data_dir))


def coerce_date(spark: SparkSession, data_dir: str, strict: bool = False) -> DataFrame:
    """Return raw and parsed order dates. With `strict`, an unparseable date is an error."""
    return coercion.date_report(inputs.raw_orders(spark, data_dir), strict)


def coerce_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each order's sales, profit and quantity, and count its unparseable fields."""
    return coercion.number_report(inputs.raw_orders(spark, data_dir))


def drop_missing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast the raw orders and drop rows whose date or sales value is null or unparseable."""
    return cleaning.drop_missing(
        coercion.coerce_orders(inputs.raw_orders(spark, data_dir))
    )


def impute_mode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute nulls in the raw orders' categorical columns with each column's mode."""
    labels = inputs.raw_orders(spark, data_dir).select("order_id", *LABEL_COLUMNS)
    return imputation.fill_and_count(
        labels, imputation.learn_fill_values(labels, LABEL_COLUMNS)
    )


def impute_median(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute nulls in the ledger's profit and quantity with each column's exact median."""
    columns = cleaning.MEDIAN_FILLED_COLUMNS
    numeric_df = cleaning.cast_numbers_to_double(inputs.ledger(spark, data_dir)).select(
        "order_id", *columns
    )
    medians = imputation.learn_fill_values(numeric_df, number_columns=columns)
    return imputation.fill_and_flag(numeric_df, medians, columns)


def filter_positive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter returns and empty orders out of the ledger, keeping sales made at a loss."""
    return cleaning.filter_positive(inputs.ledger(spark, data_dir))


def date_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive year and month from each ledger date, and flag mismatches with the booked period.

    A year or month is a mismatch only if both the date and the booked value are non-null.
    """
    booked_periods = inputs.ledger(spark, data_dir).selectExpr(
        "order_id",
        "order_date",
        "order_year AS booked_year",
        "order_month AS booked_month",
    )
    return coercion.date_features(booked_periods).selectExpr(
        "* EXCEPT (booked_year, booked_month)",
        "(order_year != booked_year OR order_month != booked_month) IS TRUE AS booked_elsewhere",
    )


def cleaning_audit(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Count dropped rows and imputed values, and write the dropped rows to `quarantine`."""
    trace = audit.trace_cleaning(inputs.raw_orders(spark, data_dir))
    quarantine_path = f"{resolve_output_folder(spark, output_dir)}/quarantine"
    audit.dropped_rows(trace).write.parquet(quarantine_path, "overwrite")
    return audit.count_cleaning_outcomes(trace)


def dashboard_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the dashboard's sales with the clean table's, per region."""
    return audit.reconcile_dashboard(inputs.raw_orders(spark, data_dir))


def order_id_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find order IDs with conflicting versions in the export, all of which would be counted."""
    return duplicates.order_id_conflicts(inputs.raw_orders(spark, data_dir))
