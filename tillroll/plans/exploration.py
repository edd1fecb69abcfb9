"""Exploratory data analysis jobs: profiles, summary statistics and chart tables."""

from pyspark.sql import DataFrame, SparkSession

from tillroll.operators import bootstrap, charts, duplicates, profiling, sketches
from tillroll.operators.coercion import coerce_numeric
from tillroll.plans import inputs
from tillroll.runtime.execution import (
    run_in_parallel,
    releasing_stages,
    stage,
    write_and_read,
)
from tillroll.runtime.outputs import resolve_output_folder, write_tables
from tillroll.schemas import DETAIL_COLUMNS


def schema_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each raw column's type and count its non-null, null and parseable values."""
    return profiling.schema_profile(inputs.raw_orders(spark, data_dir))


def null_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the nulls in each raw column."""
    return profiling.null_counts(inputs.raw_orders(spark, data_dir))


def describe_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact summary statistics of the export's parseable sales, profits and quantities."""
    return profiling.describe_numeric(
        coerce_numeric(inputs.raw_orders(spark, data_dir))
    )


def duplicate_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the duplicate rows and duplicate groups in the raw orders."""
    orders = inputs.raw_orders(spark, data_dir)
    return duplicates.duplicate_count(duplicates.count_by_row_key(orders))


def spelling_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find spelling variants of names in the ledger, and the sales reported under each."""
    return profiling.spelling_variants(inputs.ledger(spark, data_dir))


def correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise correlations of ledger sales, profit, quantity and booked month and year."""
    return profiling.correlation_matrix(inputs.ledger(spark, data_dir))


def sales_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum the clean sales by region."""
    return charts.group_totals(inputs.clean_sales(spark, data_dir), "region", "sales")


def sales_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum the clean sales by category."""
    return charts.group_totals(inputs.clean_sales(spark, data_dir), "category", "sales")


def profit_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum the profit on clean sales by category."""
    return charts.group_totals(
        inputs.clean_sales(spark, data_dir), "category", "profit"
    )


@releasing_stages()
def eda_chart_tables(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the five standard chart tables of the clean sales, each to a folder named after it."""
    tables = charts.standard_charts(inputs.clean_sales(spark, data_dir))
    written_tables = write_tables(
        spark, tables, resolve_output_folder(spark, output_dir)
    )
    return charts.union_charts(written_tables, "chart")


@releasing_stages()
def notebook_eda_report(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Build an EDA report of the export: nulls, duplicates, trend, group totals and correlations.

    Writes one folder per section, plus `schema_profile` and `describe_numeric`. With `strict`,
    an unparseable date fails the run.
    """
    orders = inputs.raw_orders(spark, data_dir)
    folder = resolve_output_folder(spark, output_dir)

    def write_sections() -> dict[str, DataFrame]:
        typed_df = stage(
            duplicates.distinct_orders(orders, strict).drop(*DETAIL_COLUMNS)
        )
        summary_path = f"{folder}/describe_numeric"
        return run_in_parallel(
            spark,
            [
                lambda: write_tables(
                    spark, charts.exploratory_charts(typed_df), folder
                ),
                lambda: write_and_read(
                    profiling.describe_numeric(typed_df, copies="copies"), summary_path
                ),
            ],
        )[0]

    def write_profile() -> DataFrame:
        return write_and_read(
            profiling.schema_profile(orders), f"{folder}/schema_profile"
        )

    sections, profile = run_in_parallel(spark, [write_sections, write_profile])
    null_counts_df = profile.selectExpr(
        "column_name AS label", "double(null_count) AS amount"
    )
    return charts.union_charts({"missing": null_counts_df, **sections}, "section")


def sales_total_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum ledger sales per region and per category, with 95% bootstrap confidence intervals."""
    return bootstrap.bootstrap_total_intervals(inputs.ledger(spark, data_dir))


def approx_describe_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute sales, profit and quantity statistics per product, with approximate quartiles."""
    return sketches.approx_describe(inputs.ledger(spark, data_dir))


def approx_distinct_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct order and product counts per month, per year and overall."""
    return sketches.approx_distinct_counts(inputs.ledger(spark, data_dir))


def approx_top_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find products with about 0.5% or more of total sales, without shuffling the long tail."""
    return sketches.approx_top_products(inputs.ledger(spark, data_dir))
