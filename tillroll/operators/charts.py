"""Aggregations for the standard charts. Every chart table has `label` and `amount` columns."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.functions.periods import format_year_month, month_start
from tillroll.operators.coercion import date_features
from tillroll.operators.duplicates import duplicate_count
from tillroll.operators.imputation import fill_missing, learn_fill_values
from tillroll.operators.profiling import correlation_matrix
from tillroll.operators.trends import monthly_sales_trend
from tillroll.runtime.execution import stage

STANDARD_CHARTS = (
    "monthly_sales_trend",
    "sales_by_region",
    "sales_by_category",
    "profit_by_category",
    "correlation",
)


def group_totals(sales: DataFrame, key: str, measure: str) -> DataFrame:
    """Return the unrounded sum of `measure` per non-null `key`, as `total_<measure>`."""
    total = F.expr(f"double(coalesce(sum({measure}), 0)) AS total_{measure}")
    return sales.filter(f"{key} IS NOT NULL").groupBy(key).agg(total)


def bar_chart(sales: DataFrame, key: str, measure: str) -> DataFrame:
    return group_totals(sales, key, measure).toDF("label", "amount")


def trend_chart(sales: DataFrame) -> DataFrame:
    trend_df = monthly_sales_trend(sales)
    return trend_df.select(format_year_month("month_start"), "total_sales").toDF(
        "label", "amount"
    )


def correlation_chart(sales: DataFrame) -> DataFrame:
    matrix_df = correlation_matrix(sales)
    return matrix_df.selectExpr(
        "concat(col_a, ':', col_b) AS label", "correlation AS amount"
    )


def standard_charts(clean_df: DataFrame) -> dict[str, DataFrame]:
    """Build the five chart tables for a training run."""
    subtotals_df = _subtotals(clean_df)
    tables = [
        trend_chart(subtotals_df),
        bar_chart(subtotals_df, "region", "sales"),
        bar_chart(subtotals_df, "category", "sales"),
        bar_chart(subtotals_df, "category", "profit"),
        correlation_chart(clean_df),
    ]
    return dict(zip(STANDARD_CHARTS, tables, strict=True))


def exploratory_charts(typed_df: DataFrame) -> dict[str, DataFrame]:
    """Build exploratory charts from staged `distinct_orders`, imputing nulls and dropping no rows."""
    fill_values = learn_fill_values(typed_df, ["region", "category"], ["profit"])
    sales = date_features(fill_missing(typed_df, fill_values))
    subtotals_df = _subtotals(sales)
    return {
        "duplicates": duplicate_count(typed_df).selectExpr(
            "'rows' AS label", "double(duplicate_rows) AS amount"
        ),
        "monthly_sales": trend_chart(subtotals_df),
        "sales_by_region": bar_chart(subtotals_df, "region", "sales"),
        "sales_by_category": bar_chart(subtotals_df, "category", "sales"),
        "correlation": correlation_chart(sales),
    }


def _subtotals(sales: DataFrame) -> DataFrame:
    """Pre-aggregate by month, region and category so that all charts of totals share one scan."""
    grouped = sales.groupBy(
        month_start("order_date").alias("order_date"), "region", "category"
    )
    return stage(
        grouped.agg(F.expr("sum(sales) AS sales"), F.expr("sum(profit) AS profit"))
    )


def union_charts(charts: Mapping[str, DataFrame], name_column: str) -> DataFrame:
    """Union all chart tables, with the chart name as the first column."""
    named_charts = [
        chart.select(F.lit(name).alias(name_column), "*")
        for name, chart in charts.items()
    ]
    return reduce(DataFrame.union, named_charts)
